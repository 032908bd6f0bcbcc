"""Friend-id tokens.

A friend list is text of comma-separated tokens.  A token is an id when,
without surrounding spaces, it is 1 to 19 ASCII digits (leading zeros
allowed) whose value fits in a BIGINT.  Everything else -- empty tokens,
signs, letters, points, non-ASCII digits, overflowing numbers -- is not an
id.  All checks are JVM-side expressions, so they stay inside whole-stage
codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1 to 19 ASCII digits, anchored at both ends of the text (\z, unlike $,
# does not accept a trailing line break).
ID_TOKEN_PATTERN = r"\A[0-9]{1,19}\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_id_token(token) -> Column:
    """The BIGINT value of one token, or NULL when it is not an id."""
    t = F.trim(_col(token))
    return F.when(t.rlike(ID_TOKEN_PATTERN), t.try_cast("bigint"))


def id_tokens(friends) -> Column:
    """The raw comma-separated tokens of a friend list, empty ones included."""
    return F.split(_col(friends), ",", -1)


def valid_id_tokens(friends) -> Column:
    """The ids of a friend list in written order, repeats kept, other tokens dropped.

    NULL stays NULL; an empty list gives an empty array.
    """
    return F.filter(
        F.transform(id_tokens(friends), lambda t: parse_id_token(t)),
        lambda x: x.isNotNull(),
    )
