"""Column expressions shared by the readers and the analyses."""

from amity.functions.ids import id_tokens, parse_id_token, valid_id_tokens
from amity.functions.ratings import parse_rating, rating_field, RATING_PATTERN
from amity.functions.text import (
    concat_fields,
    field_count,
    render_line,
    split_field,
    split_fields,
)
from amity.functions.arrays import array_common, array_without

__all__ = [
    "id_tokens",
    "parse_id_token",
    "valid_id_tokens",
    "parse_rating",
    "rating_field",
    "RATING_PATTERN",
    "concat_fields",
    "field_count",
    "render_line",
    "split_field",
    "split_fields",
    "array_common",
    "array_without",
]
