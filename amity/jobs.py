"""Runnable jobs over a folder of input tables.

Each function takes a session and the folder holding ``friend_lists``,
``members``, ``businesses`` and ``reviews`` (``<folder>/<table>.parquet``)
plus the job's parameters, and returns the lazy result DataFrame.  The
command line (``python -m amity``) and schedulers call these.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from amity.plans import (building_blocks, embeddings, erasure, fair_ratings, graph, graph_algorithms, history, influence,
                         learning, neighborhoods, profiles, quality, ratings, regions, sketches)
from amity import streaming
from amity.session import work_path
from amity.sources import friend_lists as fl_source
from amity.sources import members as members_source
from amity.sources import reviews as reviews_source
from amity.sources.tables import TABLES, load_table

log = logging.getLogger(__name__)

# The location text the business directory is usually queried for.
DEFAULT_NEEDLE = "Quillfield, CA"


def _t(spark: SparkSession, base, name: str) -> DataFrame:
    """Table ``name`` of ``base``: a folder of parquet tables, or a mapping of ready DataFrames."""
    if isinstance(base, Mapping):
        return base[name]
    return load_table(spark, base, name)


# -- readers -------------------------------------------------------------

def read_friend_lists(spark: SparkSession, base: str) -> DataFrame:
    return fl_source.read_friend_lists(_t(spark, base, "friend_lists"))


def read_members_strict(spark: SparkSession, base: str) -> DataFrame:
    return members_source.read_members(_t(spark, base, "members"), strict=True)


def read_members_lenient(spark: SparkSession, base: str) -> DataFrame:
    return members_source.read_members(_t(spark, base, "members"), strict=False)


def read_reviews_strict(spark: SparkSession, base: str) -> DataFrame:
    return reviews_source.read_reviews(_t(spark, base, "reviews"), strict=True)


def read_reviews_lenient(spark: SparkSession, base: str) -> DataFrame:
    return reviews_source.read_reviews(_t(spark, base, "reviews"), strict=False)


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return quality.table_row_counts({name: _t(spark, base, name) for name in TABLES})


# -- friendship graph ----------------------------------------------------

def merged_adjacency(spark, base):
    return graph.merged_adjacency(_t(spark, base, "friend_lists"))


def listed_friends(spark, base):
    return graph.listed_friends(_t(spark, base, "friend_lists"))


def mutual_friend_rows(spark, base):
    return graph.mutual_friend_rows(_t(spark, base, "friend_lists"))


def mutual_friendships(spark, base):
    return graph.mutual_friendships(_t(spark, base, "friend_lists"))


def mutual_friend_counts(spark, base):
    return graph.mutual_friend_counts(_t(spark, base, "friend_lists"))


def mutual_friend_lists(spark, base):
    return graph.mutual_friend_lists(_t(spark, base, "friend_lists"))


def top_mutual_pairs(spark, base, k: int = 10):
    return graph.top_mutual_pairs(_t(spark, base, "friend_lists"), k)


def user_degrees(spark, base):
    return graph.user_degrees(_t(spark, base, "friend_lists"))


def degree_distribution(spark, base):
    return graph.degree_distribution(_t(spark, base, "friend_lists"))


def high_degree_users(spark, base, k: int = 10):
    return graph.high_degree_users(_t(spark, base, "friend_lists"), k)


def mutual_count_histogram(spark, base):
    return graph.mutual_count_histogram(_t(spark, base, "friend_lists"))


def closest_friend_per_user(spark, base):
    return graph.closest_friend_per_user(_t(spark, base, "friend_lists"))


def mutual_friends_of_pair(spark, base, a: int | None = None, b: int | None = None):
    return graph.mutual_friends_of_pair(_t(spark, base, "friend_lists"), a, b)


def friend_jaccard_similarity(spark, base):
    return graph.friend_jaccard_similarity(_t(spark, base, "friend_lists"))


def local_clustering_coefficients(spark, base):
    return graph.local_clustering_coefficients(_t(spark, base, "friend_lists"))


def triangle_summary(spark, base):
    return graph.triangle_summary(_t(spark, base, "friend_lists"))


def approx_triangle_count(spark, base, sample: float = 1.0):
    return graph.approx_triangle_count(_t(spark, base, "friend_lists"), sample)


def one_sided_friendships(spark, base):
    return graph.one_sided_friendships(_t(spark, base, "friend_lists"))


def friend_list_quarantine(spark, base):
    return graph.friend_list_quarantine(_t(spark, base, "friend_lists"))


# -- profiles ------------------------------------------------------------

def top_pairs_with_profiles(spark, base, k: int = 10):
    return profiles.top_pairs_with_profiles(_t(spark, base, "friend_lists"), _t(spark, base, "members"), k, "inner")


def top_pairs_with_profiles_lenient(spark, base, k: int = 10):
    return profiles.top_pairs_with_profiles(_t(spark, base, "friend_lists"), _t(spark, base, "members"), k, "inner",
                                            strict=False)


def top_pairs_with_profiles_left(spark, base, k: int = 10):
    return profiles.top_pairs_with_profiles(_t(spark, base, "friend_lists"), _t(spark, base, "members"), k, "left")


def friendships_with_profiles(spark, base):
    return profiles.friendships_with_profiles(_t(spark, base, "friend_lists"), _t(spark, base, "members"))


def friendships_by_state(spark, base):
    return profiles.friendships_by_state(_t(spark, base, "friend_lists"), _t(spark, base, "members"))


def members_without_profiles(spark, base):
    return profiles.members_without_profiles(_t(spark, base, "friend_lists"), _t(spark, base, "members"))


def member_quarantine(spark, base):
    return profiles.member_quarantine(_t(spark, base, "members"))


# -- businesses and reviews ----------------------------------------------

def distinct_businesses(spark, base):
    return ratings.distinct_businesses(_t(spark, base, "businesses"))


def location_businesses(spark, base, needle: str = DEFAULT_NEEDLE):
    return ratings.location_businesses(_t(spark, base, "businesses"), needle)


def ratings_by_location(spark, base, needle: str = DEFAULT_NEEDLE):
    return ratings.ratings_by_location(_t(spark, base, "businesses"), _t(spark, base, "reviews"), needle)


def ratings_by_location_full_row(spark, base, needle: str = DEFAULT_NEEDLE):
    return ratings.ratings_by_location(_t(spark, base, "businesses"), _t(spark, base, "reviews"), needle,
                                       distinct_on=("business_id", "full_address", "categories"))


def business_average_ratings(spark, base):
    return ratings.business_average_ratings(_t(spark, base, "reviews"))


def top_rated_businesses(spark, base, k: int = 10):
    return ratings.top_rated_businesses(_t(spark, base, "businesses"), _t(spark, base, "reviews"), k)


def top_rated_businesses_rounded(spark, base, k: int = 10):
    return ratings.top_rated_businesses(_t(spark, base, "businesses"), _t(spark, base, "reviews"), k, round_to=1)


def top_rated_location_businesses(spark, base, needle: str = DEFAULT_NEEDLE, k: int = 10):
    return ratings.top_rated_location_businesses(_t(spark, base, "businesses"), _t(spark, base, "reviews"),
                                                 needle, k)


def location_rating_summary(spark, base, needle: str = DEFAULT_NEEDLE):
    return ratings.location_rating_summary(_t(spark, base, "businesses"), _t(spark, base, "reviews"), needle)


def business_review_counts(spark, base):
    return ratings.business_review_counts(_t(spark, base, "reviews"))


def business_rating_histograms(spark, base):
    return ratings.business_rating_histograms(_t(spark, base, "reviews"))


def business_rating_ranks(spark, base):
    return ratings.business_rating_ranks(_t(spark, base, "reviews"))


def businesses_without_reviews(spark, base):
    return ratings.businesses_without_reviews(_t(spark, base, "businesses"), _t(spark, base, "reviews"))


def orphan_review_businesses(spark, base):
    return ratings.orphan_review_businesses(_t(spark, base, "businesses"), _t(spark, base, "reviews"))


def rating_text_profile(spark, base):
    return ratings.rating_text_profile(_t(spark, base, "reviews"))


def reviewer_activity(spark, base):
    return ratings.reviewer_activity(_t(spark, base, "reviews"))


def top_reviewers(spark, base, k: int = 10):
    return ratings.top_reviewers(_t(spark, base, "reviews"), k)


def category_ratings(spark, base):
    return ratings.category_ratings(_t(spark, base, "businesses"), _t(spark, base, "reviews"))


def monthly_review_counts(spark, base):
    return ratings.monthly_review_counts(_t(spark, base, "reviews"))


def business_monthly_ratings(spark, base):
    return ratings.business_monthly_ratings(_t(spark, base, "reviews"))


# -- data quality --------------------------------------------------------

def review_quarantine(spark, base):
    return quality.review_quarantine(_t(spark, base, "reviews"), _t(spark, base, "businesses"))


def duplicate_review_ids(spark, base):
    return quality.duplicate_review_ids(_t(spark, base, "reviews"))


def latest_reviews(spark, base):
    return quality.latest_reviews(_t(spark, base, "reviews"))


def business_directory(spark, base):
    return quality.business_directory(_t(spark, base, "businesses"))


# -- iterative graph algorithms -------------------------------------------

def connected_components(spark, base):
    return graph_algorithms.connected_components(_t(spark, base, "friend_lists"))


def k_core_numbers(spark, base):
    return graph_algorithms.k_core_numbers(_t(spark, base, "friend_lists"))


def k_truss_numbers(spark, base):
    return graph_algorithms.k_truss_numbers(_t(spark, base, "friend_lists"))


def friend_communities(spark, base, rounds: int = 10):
    return graph_algorithms.friend_communities(_t(spark, base, "friend_lists"), rounds)


# -- sketches --------------------------------------------------------------

def approx_distinct_reviewers(spark, base, rsd: float = 0.03):
    return sketches.approx_distinct_reviewers(_t(spark, base, "reviews"), rsd)


def approx_rating_quantiles(spark, base):
    return sketches.approx_rating_quantiles(_t(spark, base, "reviews"))


def frequent_businesses(spark, base, s: float = 0.01):
    return sketches.frequent_businesses(_t(spark, base, "reviews"), s)


# -- learning --------------------------------------------------------------

def rating_prediction(spark, base, model_path: str | None = None):
    """Train on reviews before the cut-off, keep the model, score the later reviews."""
    path = model_path or work_path(spark, "rating-model")
    return learning.rating_prediction(_t(spark, base, "reviews"), model_path=path)


# -- streaming ---------------------------------------------------------------
#
# Each job streams the table file in order (as newly arriving files would
# be), runs until all available input is processed, and returns the
# resulting table.  Output and checkpoint folders go under
# spark.checkpoint.dir unless given; running again with the same folders
# resumes after the last committed batch.

def _stream_folders(spark, name, output, checkpoint):
    if output is None or checkpoint is None:
        work = work_path(spark, name)
        output = output or f"{work}/out"
        checkpoint = checkpoint or f"{work}/checkpoint"
    return output, checkpoint


def _await(query):
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")


def _table_path(base, name):
    from amity.sources.tables import table_path
    return table_path(base, name)


def stream_business_rating_totals(spark, base, output=None, checkpoint=None, max_files_per_trigger=None):
    output, checkpoint = _stream_folders(spark, "stream-business-rating-totals", output, checkpoint)
    src = streaming.review_stream(spark, _table_path(base, "reviews"), max_files_per_trigger)
    _await(streaming.start_business_rating_totals(src, output, checkpoint))
    return streaming.business_rating_totals_table(spark, output)


def stream_top_rated_businesses(spark, base, k: int = 10, output=None, checkpoint=None,
                                max_files_per_trigger=None):
    output, checkpoint = _stream_folders(spark, "stream-top-rated-businesses", output, checkpoint)
    src = streaming.review_stream(spark, _table_path(base, "reviews"), max_files_per_trigger)
    _await(streaming.start_top_rated_businesses(src, _t(spark, base, "businesses"), output, checkpoint, k))
    return streaming.top_rated_businesses_table(spark, output)


def stream_daily_review_counts(spark, base, output=None, checkpoint=None, max_files_per_trigger=None):
    output, checkpoint = _stream_folders(spark, "stream-daily-review-counts", output, checkpoint)
    src = streaming.review_stream(spark, _table_path(base, "reviews"), max_files_per_trigger)
    _await(streaming.start_daily_review_counts(src, output, checkpoint))
    return streaming.daily_review_counts_table(spark, output)


def stream_ratings_by_location(spark, base, needle: str = DEFAULT_NEEDLE, output=None, checkpoint=None,
                               max_files_per_trigger=None):
    output, checkpoint = _stream_folders(spark, "stream-ratings-by-location", output, checkpoint)
    src = streaming.review_stream(spark, _table_path(base, "reviews"), max_files_per_trigger)
    _await(streaming.start_ratings_by_location(src, _t(spark, base, "businesses"), needle, output, checkpoint))
    return spark.read.parquet(output).select("user_id", "rating_text")


def stream_latest_reviews(spark, base, output=None, checkpoint=None, max_files_per_trigger=None):
    output, checkpoint = _stream_folders(spark, "stream-latest-reviews", output, checkpoint)
    src = streaming.review_stream(spark, _table_path(base, "reviews"), max_files_per_trigger)
    _await(streaming.start_latest_reviews(src, output, checkpoint))
    return streaming.latest_reviews_table(spark, output)


def stream_clean_reviews(spark, base, output=None, checkpoint=None, max_files_per_trigger=None):
    output, checkpoint = _stream_folders(spark, "stream-clean-reviews", output, checkpoint)
    src = streaming.review_stream(spark, _table_path(base, "reviews"), max_files_per_trigger)
    _await(streaming.start_clean_reviews(src, _t(spark, base, "businesses"), output, checkpoint))
    return streaming.clean_reviews_table(spark, output)


def stream_mutual_friend_counts(spark, base, output=None, checkpoint=None, max_files_per_trigger=None):
    output, checkpoint = _stream_folders(spark, "stream-mutual-friend-counts", output, checkpoint)
    src = streaming.friend_list_stream(spark, _table_path(base, "friend_lists"), max_files_per_trigger)
    _await(streaming.start_mutual_friend_counts(src, output, checkpoint))
    return streaming.mutual_friend_counts_table(spark, output)


def stream_review_spikes(spark, base, least: int = 3, factor: float = 5, output=None, checkpoint=None,
                         max_files_per_trigger=None):
    output, checkpoint = _stream_folders(spark, "stream-review-spikes", output, checkpoint)
    src = streaming.review_stream(spark, _table_path(base, "reviews"), max_files_per_trigger)
    _await(streaming.start_review_spikes(src, output, checkpoint))
    return streaming.review_spikes_table(spark, output, least, factor)


# -- single-operator queries ---------------------------------------------------

def block_project_rename(spark, base):
    return building_blocks.project_rename(_t(spark, base, "reviews"))


def block_filter_field_count(spark, base):
    return building_blocks.filter_field_count(_t(spark, base, "members"))


def block_filter_contains(spark, base, needle: str = DEFAULT_NEEDLE):
    return building_blocks.filter_contains(_t(spark, base, "businesses"), needle)


def block_explode_friends(spark, base):
    return building_blocks.explode_friends(_t(spark, base, "friend_lists"))


def block_canonical_pairs(spark, base):
    return building_blocks.canonical_pairs(_t(spark, base, "friend_lists"))


def block_join_inner(spark, base):
    return building_blocks.join_inner(_t(spark, base, "businesses"), _t(spark, base, "reviews"))


def block_join_left_outer(spark, base):
    return building_blocks.join_left_outer(_t(spark, base, "businesses"), _t(spark, base, "reviews"))


def block_enrich_pairs(spark, base):
    return building_blocks.enrich_pairs(_t(spark, base, "friend_lists"), _t(spark, base, "members"))


def block_distinct_rows(spark, base):
    return building_blocks.distinct_rows(_t(spark, base, "businesses"))


def block_group_mean(spark, base):
    return building_blocks.group_mean(_t(spark, base, "reviews"))


def block_group_collect_list(spark, base):
    return building_blocks.group_collect_list(_t(spark, base, "friend_lists"))


def block_group_intersect(spark, base):
    return building_blocks.group_intersect(_t(spark, base, "friend_lists"))


def block_count_rows(spark, base):
    return building_blocks.count_rows(_t(spark, base, "reviews"))


def block_top_k(spark, base, k: int = 10):
    return building_blocks.top_k(_t(spark, base, "reviews"), k)


def block_split_fields(spark, base):
    return building_blocks.split_fields_query(_t(spark, base, "businesses"))


def block_concat_fields(spark, base):
    return building_blocks.concat_fields_query(_t(spark, base, "members"))


def block_cast_fields(spark, base):
    return building_blocks.cast_fields(_t(spark, base, "reviews"))


def block_round_half_up(spark, base):
    return building_blocks.round_half_up(_t(spark, base, "reviews"))


def block_array_without(spark, base):
    return building_blocks.array_without(_t(spark, base, "friend_lists"))


def block_array_common(spark, base):
    return building_blocks.array_common(_t(spark, base, "friend_lists"))


def business_recommendations(spark, base, k: int = 10):
    return learning.business_recommendations(_t(spark, base, "reviews"), _t(spark, base, "businesses"), k)


def business_recommendations_candidates(spark, base, k: int = 10, model_path: str | None = None):
    """Learn from earlier ratings, keep the model, recommend what co-reviewers know."""
    path = model_path or work_path(spark, "recommendation-model")
    return learning.business_recommendations_candidates(_t(spark, base, "reviews"), _t(spark, base, "businesses"), k, model_path=path)


def second_degree_reach(spark, base, heavy_degree: int = 1000):
    return neighborhoods.second_degree_reach(_t(spark, base, "friend_lists"), heavy_degree)


def co_reviewed_businesses(spark, base, m: int = 2, heavy_degree: int = 1000):
    return neighborhoods.co_reviewed_businesses(_t(spark, base, "reviews"), m, heavy_degree)


def friend_recommendations(spark, base, k: int = 10, heavy_degree: int = 1000):
    return neighborhoods.friend_recommendations(_t(spark, base, "friend_lists"), k, heavy_degree)


# -- influence and reach -------------------------------------------------------

def member_influence(spark, base, damping: float = 0.85):
    return influence.member_influence(_t(spark, base, "friend_lists"), damping)


def degrees_of_separation(spark, base, sources: int = 4096):
    return influence.degrees_of_separation(_t(spark, base, "friend_lists"), sources)


def second_degree_reach_estimate(spark, base, lg_k: int = 11):
    return influence.second_degree_reach_estimate(_t(spark, base, "friend_lists"), lg_k)


# -- fair ratings and history --------------------------------------------------

def leniency_adjusted_ratings(spark, base, strength: float = 5.0):
    return fair_ratings.leniency_adjusted_ratings(_t(spark, base, "reviews"), strength)


def review_history_features(spark, base):
    return history.review_history_features(_t(spark, base, "reviews"))


def review_arrival_lateness(spark, base):
    return history.review_arrival_lateness(_t(spark, base, "review_arrivals"))


def regional_review_report(spark, base):
    return regions.regional_review_report(_t(spark, base, "businesses"), _t(spark, base, "reviews"))


def business_rating_history(spark, base):
    return history.business_rating_history(_t(spark, base, "reviews"))


def erase_country_members(spark, base, country: str = "DE", output: str | None = None):
    """Write friend lists and profiles anew without the members of ``country``; -> the friend lists."""
    return erasure.erase_country_members(_t(spark, base, "friend_lists"), _t(spark, base, "members"), country,
                                         output or work_path(spark, "erased-country"))


def member_introductions(spark, base, start: int | None = None):
    return influence.member_introductions(_t(spark, base, "friend_lists"), start)


def member_embeddings(spark, base, d: int = 64):
    """Vectors of all members; how well they tell held-out friends from strangers is logged."""
    friend_lists = _t(spark, base, "friend_lists")
    vectors = embeddings.member_embeddings(friend_lists, d)
    quality_row = embeddings.embedding_quality(friend_lists, vectors).first()
    log.info("member vectors: closer to the friend in %s of %d held-out friendships", quality_row.closer, quality_row.pairs)
    return vectors
