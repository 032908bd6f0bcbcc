"""Star ratings.

Ratings arrive as text.  The rating field is the text before any ``::``
(a stray extra field such as ``4.0::useful`` is cut off).  It reads as a
number when, without surrounding spaces, it is a finite decimal number in
ASCII: an optional sign, digits and an optional point.  ``NaN``, ``inf``,
letters, full-width digits, empty text and NULL give no rating.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fractional part, or a bare
# fractional part; nothing else, anchored at both ends.
RATING_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def rating_field(stars) -> Column:
    """The stars text up to its first ``::``; NULL stays NULL."""
    return F.substring_index(_col(stars), "::", 1)


def parse_number(text) -> Column:
    """DOUBLE value of a decimal-number text, NULL when it is not one or beyond what a DOUBLE holds."""
    t = F.trim(_col(text))
    value = t.try_cast("double")
    return F.when(t.rlike(RATING_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_rating(stars) -> Column:
    """The rating a stars text reads as (DOUBLE), or NULL."""
    return parse_number(rating_field(stars))
