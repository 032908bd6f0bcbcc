"""Readers: parquet tables and the original delimited text layouts."""

from amity.sources.tables import TABLES, load_table, Tables
from amity.sources.friend_lists import read_friend_lists, listed_pairs
from amity.sources.reviews import read_reviews, rated_reviews
from amity.sources.text import (
    scan_text_lines,
    read_adjacency_text,
    read_members_text,
    read_businesses_text,
    read_reviews_text,
)

__all__ = [
    "TABLES", "load_table", "Tables",
    "read_friend_lists", "listed_pairs",
    
    "read_reviews", "rated_reviews",
    "scan_text_lines", "read_adjacency_text", "read_members_text",
    "read_businesses_text", "read_reviews_text",
]
