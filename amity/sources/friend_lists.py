"""Typed adjacency lists and the listed-friend relation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions.ids import id_tokens, parse_id_token, valid_id_tokens


def read_friend_lists(friend_lists: DataFrame) -> DataFrame:
    """Apply the adjacency schema to every line.

    Lines without a list (NULL ``friends``) are malformed and dropped.  The
    rest keep their valid ids in written order, repeats and self-listings
    included; nothing is merged.  -> ``user_id, friends ARRAY<BIGINT>``
    """
    return (friend_lists
            .where(F.col("friends").isNotNull())
            .select("user_id", valid_id_tokens("friends").alias("friends")))


def listed_pairs(friend_lists: DataFrame) -> DataFrame:
    """One row per (user_id, friend_id) that the user lists on any of their rows.

    Invalid tokens, self-listings and repeats (also across a user's rows)
    are dropped.  This long form -- never one array per user -- is what the
    graph jobs join on, so a member with a huge list is just many rows.
    """
    # Tokens are exploded first and parsed as plain columns, which keeps the
    # parse in generated code (no per-element lambda).
    return (friend_lists
            .select("user_id", F.explode(id_tokens("friends")).alias("_token"))
            .select("user_id", parse_id_token("_token").alias("friend_id"))
            .where(F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id")))
            .distinct())
