"""Delimited text fields.

Source lines carry fields separated by a literal delimiter (tab, ``,``,
``::``).  Splitting keeps empty fields, and positions are picked with
``get`` so a short line yields NULL instead of an error.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def split_fields(line, sep: str) -> Column:
    """All fields of ``line`` split on the literal ``sep``, empty ones kept."""
    return F.split(_col(line), re.escape(sep), -1)


def split_field(line, sep: str, i: int) -> Column:
    """Field ``i`` (zero-based) of ``line``, or NULL when the line is shorter."""
    return F.get(split_fields(line, sep), i)


def field_count(line, sep: str) -> Column:
    """How many fields ``line`` has when split on ``sep``."""
    return F.size(split_fields(line, sep))


def concat_fields(sep: str, *cols) -> Column:
    """Join values with ``sep``, NULL values written as empty text.

    Unlike ``concat_ws`` alone, a NULL never shifts the later fields.
    """
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def render_line(sep: str, *cols) -> Column:
    """A record as one source line: its values joined by ``sep``, NULL as empty."""
    return concat_fields(sep, *cols)
