"""Single-operator queries over the input tables.

Each applies one table operation or column function from
:mod:`amity.operators` / :mod:`amity.functions` to whole input tables, so
every building block of the larger jobs can be run, timed and checked on
real data by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions import arrays as array_functions
from amity.functions.ratings import parse_rating
from amity.functions.text import concat_fields, render_line, split_field, split_fields
from amity.operators import joins, pairs, relational
from amity.plans.graph import FriendGraph, closest_friend_per_user, merged_adjacency
from amity.plans.ratings import distinct_businesses
from amity.sources.friend_lists import read_friend_lists
from amity.sources.members import member_lines, read_members
from amity.sources.reviews import rated_reviews


def project_rename(reviews: DataFrame) -> DataFrame:
    """Reviews with columns picked and renamed: ``review_id, reviewer_id, business_id, rating_text``."""
    return relational.project_rename(reviews, {"review_id": "review_id", "user_id": "reviewer_id",
                                               "business_id": "business_id", "stars": "rating_text"})


def filter_field_count(members: DataFrame, n: int = 10) -> DataFrame:
    """Profile lines with exactly ``n`` comma-separated fields: ``user_id, fields``."""
    lines = member_lines(members).select("user_id", split_fields("line", ",").alias("fields"))
    return relational.filter_field_count(lines, "fields", n)


def filter_contains(businesses: DataFrame, needle: str) -> DataFrame:
    """Directory rows whose address contains ``needle`` exactly."""
    return relational.filter_contains(businesses, "full_address", needle)


def explode_friends(friend_lists: DataFrame) -> DataFrame:
    """One ``user_id, friend_id`` row per valid listed token, repeats kept."""
    return pairs.explode_friends(read_friend_lists(friend_lists))


def canonical_pairs(friend_lists: DataFrame) -> DataFrame:
    """Every listed (user, friend) token as an ordered pair ``user1 <= user2``."""
    return pairs.canonical_pairs(explode_friends(friend_lists), "user_id", "friend_id")


def join_inner(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews with each distinct directory row of their business (unknown businesses dropped)."""
    return joins.join_inner(reviews.select("review_id", "user_id", "business_id", "stars"),
                            distinct_businesses(businesses), "business_id")


def join_left_outer(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews with each distinct directory row of their business, NULL when there is none."""
    return joins.join_left_outer(reviews.select("review_id", "user_id", "business_id", "stars"),
                                 distinct_businesses(businesses), "business_id")


def enrich_pairs(friend_lists: DataFrame, members: DataFrame) -> DataFrame:
    """Friendships where both members have a strict profile, with both profiles."""
    return joins.enrich_pairs(FriendGraph(friend_lists).friendships, read_members(members, strict=True), "inner")


def distinct_rows(businesses: DataFrame) -> DataFrame:
    """Directory rows distinct on ``business_id, full_address``."""
    return relational.distinct_rows(businesses, ["business_id", "full_address"])


def group_mean(reviews: DataFrame) -> DataFrame:
    """Mean rating per business: ``business_id, avg``."""
    return relational.group_mean(rated_reviews(reviews), "business_id", "rating")


def group_collect_list(friend_lists: DataFrame) -> DataFrame:
    """All valid tokens each user lists over all rows, repeats kept, ascending."""
    return pairs.group_collect_list(explode_friends(friend_lists), ["user_id"], "friend_id", "friends")


def group_intersect(friend_lists: DataFrame) -> DataFrame:
    """Ids listed on every adjacency row of a user: ``user_id, common``."""
    return pairs.group_intersect(read_friend_lists(friend_lists), ["user_id"], "friends")


def count_rows(reviews: DataFrame) -> DataFrame:
    """Number of review rows."""
    return relational.count_rows(reviews)


def top_k(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k businesses with most review rows: ``rank, business_id, review_rows``."""
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("review_rows"))
    return relational.top_k(counts, [F.desc("review_rows"), F.asc("business_id")], k) \
        .select("rank", "business_id", "review_rows")


def split_fields_query(businesses: DataFrame) -> DataFrame:
    """Directory rows rendered as ``id::address::categories`` and split back by position."""
    line = render_line("::", "business_id", "full_address", "categories")
    return businesses.select(split_field(line, "::", 0).alias("business_id"),
                             split_field(line, "::", 1).alias("full_address"),
                             split_field(line, "::", 2).alias("categories"))


def concat_fields_query(members: DataFrame) -> DataFrame:
    """Each profile's five address parts joined with ``,``: ``user_id, full_address``."""
    return members.select("user_id", concat_fields(",", "street", "city", "state", "zipcode", "country")
                          .alias("full_address"))


def cast_fields(reviews: DataFrame) -> DataFrame:
    """Rating text to number and back: ``review_id, stars, rating, rating_text``."""
    return reviews.select("review_id", "stars", parse_rating("stars").alias("rating")) \
        .withColumn("rating_text", F.col("rating").cast("string"))


def round_half_up(reviews: DataFrame, digits: int = 1) -> DataFrame:
    """Mean rating per business rounded half away from zero: ``business_id, avg, rounded``."""
    return group_mean(reviews).withColumn("rounded", F.round("avg", digits))


def array_without(friend_lists: DataFrame) -> DataFrame:
    """Each user's clean list without their closest friend: ``user_id, friend_id, others``."""
    closest = closest_friend_per_user(friend_lists).select("user_id", "friend_id")
    return (merged_adjacency(friend_lists).join(closest, "user_id")
            .select("user_id", "friend_id", array_functions.array_without("friends", "friend_id").alias("others")))


def array_common(friend_lists: DataFrame) -> DataFrame:
    """Each user's listed ids that list them back: ``user_id, reciprocated, reciprocated_count``."""
    g = FriendGraph(friend_lists)
    mutual = (g.adjacency.groupBy("user_id")
              .agg(F.collect_list("friend_id").alias("mutual")))
    out = (merged_adjacency(friend_lists).join(mutual, "user_id", "left")
           .select("user_id",
                   array_functions.array_common("friends", F.coalesce("mutual", F.array().cast("array<bigint>")))
                   .alias("reciprocated")))
    return out.withColumn("reciprocated_count", F.size("reciprocated").cast("long"))
