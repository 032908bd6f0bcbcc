"""Array helpers for friend lists.

They need a member's whole list in one row.  For members who list a large share
of everyone, keep one row per listed id (``amity.plans.graph.listed_friends``) and
use joins: an anti-join instead of :func:`array_without`, and
``amity.plans.graph.mutual_friend_rows`` instead of :func:`array_common`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def array_without(array, element) -> Column:
    """``array`` with every occurrence of ``element`` removed."""
    return F.array_remove(_col(array), _col(element))


def array_common(a, b) -> Column:
    """Distinct elements both arrays hold, ascending; NULL elements never match."""
    return F.sort_array(F.array_intersect(F.array_compact(_col(a)), F.array_compact(_col(b))))
