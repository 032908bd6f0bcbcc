"""Each table operation on a few rows with a result worked out by hand."""

import pytest
from pyspark.sql import functions as F

from amity.operators.ranking import dense_rank_desc
from amity.plans import building_blocks as blocks
from tests.conftest import friend_lists_df


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def reviews(spark):
    return spark.createDataFrame(
        [("r1", "u1", "b1", "4.0"), ("r2", "u2", "b1", "5.0"), ("r3", "u1", "b2", "1.5"), ("r3", "u1", "b2", "1.5"),
         ("r4", "u3", "b9", None)],
        "review_id string, user_id string, business_id string, stars string")


@pytest.fixture
def businesses(spark):
    return spark.createDataFrame(
        [("b1", "1 Elm St", "Cafe"), ("b1", "1 Elm St", "Cafe"), ("b1", "1 Elm St", "Bar"), ("b2", "2 Oak St", None)],
        "business_id string, full_address string, categories string")


@pytest.fixture
def friends(spark):
    return friend_lists_df(spark, [(1, "2,3,2"), (1, "3,2"), (2, "1"), (3, "1,x"), (4, None)])


def test_project_rename(reviews):
    out = blocks.project_rename(reviews)
    assert out.columns == ["review_id", "reviewer_id", "business_id", "rating_text"]
    assert rows(out) == rows(reviews)


def test_filter_field_count(spark):
    columns = ["first_name", "last_name", "street", "city", "state", "zipcode", "country", "username", "birthday"]
    members = spark.createDataFrame([(1, *"abcdefghi"), (2, *"abcdefgh", "i,j")],
                                    "user_id long, " + ", ".join(f"{c} string" for c in columns))
    assert [(r.user_id, r.fields) for r in blocks.filter_field_count(members).collect()] == [(1, ["1", *"abcdefghi"])]


def test_listed_friends_one_by_one_and_as_pairs(friends):
    assert rows(blocks.explode_friends(friends)) == [(1, 2), (1, 2), (1, 2), (1, 3), (1, 3), (2, 1), (3, 1)]
    assert rows(blocks.canonical_pairs(friends)) == [(1, 2)] * 4 + [(1, 3)] * 3


def test_lists_of_a_member(friends):
    lists = {r.user_id: r.friends for r in blocks.group_collect_list(friends).collect()}
    assert lists == {1: [2, 2, 2, 3, 3], 2: [1], 3: [1]}
    common = {r.user_id: r.common for r in blocks.group_intersect(friends).where("user_id < 4").collect()}
    assert common == {1: [2, 3], 2: [1], 3: [1]}
    back = {r.user_id: (r.reciprocated, r.reciprocated_count) for r in blocks.array_common(friends).collect()}
    assert back == {1: ([2, 3], 2), 2: ([1], 1), 3: ([1], 1), 4: ([], 0)}
    assert rows(blocks.array_without(friends)) == [(1, 2, [3]), (2, 1, []), (3, 1, [])]


def test_joins_multiply_repeated_keys(businesses, reviews):
    known = [(b, r, u, s, a, c) for r, u, b, s in [("r1", "u1", "b1", "4.0"), ("r2", "u2", "b1", "5.0")]
             for a, c in [("1 Elm St", "Cafe"), ("1 Elm St", "Bar")]]
    known += [("b2", "r3", "u1", "1.5", "2 Oak St", None)] * 2
    columns = ["business_id", "review_id", "user_id", "stars", "full_address", "categories"]
    assert rows(blocks.join_inner(businesses, reviews).select(columns)) == sorted(known, key=repr)
    assert rows(blocks.join_left_outer(businesses, reviews).select(columns)) == sorted(
        [*known, ("b9", "r4", "u3", None, None, None)], key=repr)


def test_distinct_mean_and_count(businesses, reviews):
    assert rows(blocks.distinct_rows(businesses)) == [("b1", "1 Elm St"), ("b2", "2 Oak St")]
    timed = reviews.withColumn("review_time", F.lit(None).cast("timestamp"))
    assert rows(blocks.group_mean(timed)) == [("b1", 4.5), ("b2", 1.5)]
    assert rows(blocks.count_rows(reviews)) == [(5,)]


def test_ranks_do_not_depend_on_shared_exchanges(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = dense_rank_desc(spark.range(400_000).select(F.xxhash64("id").alias("v")), "v")
        assert ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first() == (1, 400_000, 400_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
