"""Reusable table operations."""

from amity.operators.relational import (
    count_rows,
    distinct_rows,
    filter_contains,
    filter_field_count,
    group_mean,
    project_rename,
    top_k,
)
from amity.operators.ranking import dense_rank_desc
from amity.operators.pairs import (
    canonical_pairs,
    explode_friends,
    group_collect_list,
    group_intersect,
)

__all__ = [
    "count_rows", "distinct_rows", "filter_contains", "filter_field_count",
    "group_mean", "project_rename", "top_k",
    
    "dense_rank_desc",
    "canonical_pairs", "explode_friends",
    "group_collect_list", "group_intersect",
]
