"""Structured Streaming versions of the review and friendship jobs."""

from amity.streaming.sources import file_stream, friend_list_stream, review_stream
from amity.streaming.reviews import (
    business_rating_totals_table,
    clean_reviews_table,
    daily_review_counts_table,
    latest_reviews_table,
    quarantined_reviews_table,
    review_spikes_table,
    start_business_rating_totals,
    start_clean_reviews,
    start_daily_review_counts,
    start_latest_reviews,
    start_ratings_by_location,
    start_review_spikes,
    start_top_rated_businesses,
    top_rated_businesses_table,
)
from amity.streaming.graph import mutual_friend_counts_table, start_mutual_friend_counts

__all__ = [
    "file_stream", "friend_list_stream", "review_stream",
    "business_rating_totals_table", "clean_reviews_table", "daily_review_counts_table",
    "latest_reviews_table", "quarantined_reviews_table",
    "start_business_rating_totals", "start_clean_reviews", "start_daily_review_counts",
    "start_latest_reviews", "start_ratings_by_location", "start_top_rated_businesses",
    "review_spikes_table", "start_review_spikes",
    "top_rated_businesses_table",
    "mutual_friend_counts_table", "start_mutual_friend_counts",
]
