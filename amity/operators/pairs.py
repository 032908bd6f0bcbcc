"""Pair keys, friend-list expansion and the common-neighbour operator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.operators.iteration import written

# Users with more ids than this stay in long form when lists are compared.
LONG_LIST = 1000


def explode_friends(adjacency: DataFrame, friends: str = "friends") -> DataFrame:
    """One row per listed friend: ``user_id, friend_id`` (NULL elements skipped)."""
    return (adjacency
            .select("user_id", F.explode(F.array_compact(F.col(friends))).alias("friend_id")))


def canonical_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Order each edge numerically so both directions share the key ``user1 < user2``."""
    rest = [c for c in df.columns if c not in (a, b)]
    return df.select(F.least(a, b).alias("user1"), F.greatest(a, b).alias("user2"), *rest)


def group_collect_list(df: DataFrame, keys: Sequence[str], value: str, alias: str = "values") -> DataFrame:
    """All values per key, duplicates kept, ascending.

    A key's values end up in one row.  Where a key can hold more than fits, keep the
    long form, as ``amity.plans.graph.listed_friends`` does for friend lists.
    """
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias(alias))


def group_intersect(df: DataFrame, keys: Sequence[str], array: str, alias: str = "common") -> DataFrame:
    """Intersect every array that shares a key; distinct elements, ascending.

    Rewritten as counting: an element is in every array of the group when
    the number of arrays holding it equals the number of arrays.  Only
    elements that pass are gathered; until then a group with huge arrays is
    spread over tasks.
    """
    n_arrays = written(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), "array-counts")
    members = (df.select(*keys, F.explode(F.array_distinct(F.array_compact(array))).alias("_e"))
               .groupBy(*keys, "_e").agg(F.count(F.lit(1)).alias("_hits")))
    shared = written(members.join(n_arrays, list(keys)).where(F.col("_hits") == F.col("_n")).select(*keys, "_e"), "shared-elements")
    common = shared.groupBy(*keys).agg(F.sort_array(F.collect_list("_e")).alias(alias))
    kind = df.select(array).schema[0].dataType
    return (n_arrays.join(common, list(keys), "left")
            .select(*keys, F.coalesce(alias, F.array().cast(kind)).alias(alias)))


def orient_by_degree(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Add ``s`` (the end with the smaller (degree, id)) and ``t`` (the other end).

    ``pairs`` has ``user1, user2``; ``degrees`` has ``user_id, degree``.
    """
    d1 = degrees.select(F.col("user_id").alias("user1"), F.col("degree").alias("_d1"))
    d2 = degrees.select(F.col("user_id").alias("user2"), F.col("degree").alias("_d2"))
    p = pairs.join(d1, "user1", "left").join(d2, "user2", "left")
    first_small = F.struct(F.coalesce("_d1", F.lit(0)), "user1") <= F.struct(F.coalesce("_d2", F.lit(0)), "user2")
    return p.select(
        "user1", "user2",
        F.when(first_small, F.col("user1")).otherwise(F.col("user2")).alias("s"),
        F.when(first_small, F.col("user2")).otherwise(F.col("user1")).alias("t"))


def oriented_mutual_pairs(relation_with_degree: DataFrame) -> DataFrame:
    """Pairs related in both directions, each with its smaller end ``s`` and other end ``t``.

    ``relation_with_degree(user_id, friend_id, degree)`` holds distinct
    related pairs, each row carrying its own user's degree.  One
    aggregation on the unordered pair finds the pairs present from both
    ends and picks up both ends' degrees on the way, so no separate join of
    the pairs with a degree table is needed.  -> ``user1, user2, s, t``
    """
    lo = F.least("user_id", "friend_id")
    hi = F.greatest("user_id", "friend_id")
    g = (relation_with_degree.groupBy(lo.alias("user1"), hi.alias("user2"))
         .agg(F.count(F.lit(1)).alias("_n"),
              F.max(F.when(F.col("user_id") == lo, F.col("degree"))).alias("_d1"),
              F.max(F.when(F.col("user_id") == hi, F.col("degree"))).alias("_d2"))
         .where(F.col("_n") == 2))
    first_small = F.struct("_d1", "user1") <= F.struct("_d2", "user2")
    return g.select("user1", "user2",
                    F.when(first_small, F.col("user1")).otherwise(F.col("user2")).alias("s"),
                    F.when(first_small, F.col("user2")).otherwise(F.col("user1")).alias("t"))


def common_friends(oriented: DataFrame, relation: DataFrame, degrees: DataFrame,
                   long: int = LONG_LIST) -> tuple[DataFrame, DataFrame]:
    """For oriented pairs whose ends relate to each other, the ids that both ends relate to.

    ``relation(user_id, friend_id)`` holds distinct related pairs without self
    pairs, ``degrees(user_id, degree)`` counts them per user.  Each pair is in one
    of the two results:

    * ``user1, user2, common``: one row per pair without a user of more than
      ``long`` ids.  The list of ``s`` travels to that of ``t`` in one row, which
      takes a fraction of the room of a row per id.
    * ``user1, user2, friend_id, hit``: the other pairs.  Each id of ``s`` is
      probed against ``t``, so a member who lists a large share of everyone is
      spread over many rows.  The row for ``t`` itself stays as a placeholder
      (``hit`` false), so pairs with nothing in common still have a row.
    """
    many = _long_lists(degrees, long)
    lists = written(relation.join(many, "user_id", "left_anti")
                    .groupBy("user_id").agg(F.collect_list("friend_id").alias("ids")), "short-lists")
    far_ends = many.withColumnRenamed("user_id", "t")
    ends = oriented.select("s", "t")
    # Lists are hashed, not sorted, where they meet: rows with lists are wide.
    near = (ends.join(far_ends, "t", "left_anti")
            .join(lists.toDF("s", "_s").hint("shuffle_hash"), "s")
            .join(lists.toDF("t", "_t").hint("shuffle_hash"), "t")
            .select(*_pair(), F.array_intersect("_s", "_t").alias("common")))
    return near, _probed(ends.join(far_ends, "t", "left_semi"), lists, relation.join(many, "user_id", "left_semi"))


def _pair() -> list[Column]:
    return [F.least("s", "t").alias("user1"), F.greatest("s", "t").alias("user2")]


def _long_lists(degrees: DataFrame, long: int) -> DataFrame:
    """Users of more than ``long`` ids, written: so few are sent to the other rows, which stay where they are."""
    return written(degrees.where(F.col("degree") > long).select("user_id", "degree"), "long-lists")


def _probed(ends: DataFrame, lists: DataFrame, rows: DataFrame) -> DataFrame:
    """Each id of ``s`` with whether ``t`` has it too; ``lists`` holds short lists, ``rows`` the ids of all others."""
    return (ends.join(lists.toDF("s", "_s").hint("shuffle_hash"), "s").select("s", "t", F.explode("_s").alias("friend_id"))
            .unionByName(ends.join(rows.toDF("s", "friend_id"), "s"))
            .join(rows.toDF("t", "friend_id").withColumn("_hit", F.lit(True)), ["t", "friend_id"], "left")
            .select(*_pair(), "friend_id", (F.coalesce("_hit", F.lit(False)) & (F.col("friend_id") != F.col("t"))).alias("hit")))


def id_type(relation: DataFrame) -> str:
    """``int`` where it holds every id of ``relation``: lists of such ids take half the room."""
    ends = relation.agg(F.min(F.least("user_id", "friend_id")).alias("least"), F.max(F.greatest("user_id", "friend_id")).alias("most")).first()
    return "int" if ends["least"] is None or (ends["least"] >= -2 ** 31 and ends["most"] < 2 ** 31) else "bigint"


def all_common_friends(relation: DataFrame, degrees: DataFrame, long: int = LONG_LIST) -> tuple[DataFrame, DataFrame]:
    """:func:`common_friends` for every pair whose ends relate to each other.

    The pairs needn't be known before.  A list goes to each of its ids that has a
    list at least as long, and where it arrives, that list tells whether it relates back.
    Lists travel in the smallest type that holds all ids.
    """
    kind = id_type(relation)
    relation = relation.select(F.col("user_id").cast(kind), F.col("friend_id").cast(kind))
    degrees = degrees.select(F.col("user_id").cast(kind), "degree")
    wide = lambda df, *rest: df.select(F.col("user1").cast("bigint"), F.col("user2").cast("bigint"), *rest)
    many = _long_lists(degrees, long)
    sized = relation.join(degrees.select(F.col("user_id").alias("friend_id"), F.col("degree").cast("int").alias("size")), "friend_id", "left")
    # Dealt out before the lists are made: parts of lists would take more room than their ids.
    lists = written(sized.join(many, "user_id", "left_anti").repartition("user_id")
                    .groupBy("user_id").agg(F.collect_list(F.struct("friend_id", "size")).alias("ids")), "short-lists")
    ids = lists.select("user_id", F.col("ids.friend_id").alias("ids"))
    near = (lists.select(F.col("user_id").alias("s"), F.col("ids.friend_id").alias("_s"), F.explode("ids").alias("_to"))
            .where((F.col("_to.size") <= long) & (F.struct(F.size("_s"), "s") < F.struct("_to.size", "_to.friend_id")))
            .select("s", "_s", F.col("_to.friend_id").alias("t"))
            .join(ids.toDF("t", "_t").hint("shuffle_hash"), "t").where(F.array_contains("_t", F.col("s")))
            .select(*_pair(), F.array_intersect("_s", "_t").alias("common")))
    to_many = (relation.join(many.select(F.col("user_id").alias("friend_id")), "friend_id", "left_semi")
               .join(degrees.where(F.col("degree") <= long), "user_id"))
    far = oriented_mutual_pairs(relation.join(many, "user_id").unionByName(to_many))
    probed = _probed(far.select("s", "t"), ids, relation.join(many, "user_id", "left_semi"))
    return (wide(near, F.col("common").cast("array<bigint>")), wide(probed, F.col("friend_id").cast("bigint"), "hit"))


def common_friend_counts(oriented: DataFrame, relation: DataFrame, degrees: DataFrame, alias: str,
                         long: int = LONG_LIST) -> DataFrame:
    """``user1, user2`` and how many ids both ends relate to, zeros included (see :func:`common_friends`)."""
    return counted(*common_friends(oriented, relation, degrees, long), alias)


def counted(near: DataFrame, far: DataFrame, alias: str) -> DataFrame:
    """``user1, user2`` and how many ids both ends relate to, from both results of :func:`common_friends`."""
    return near.select("user1", "user2", F.size("common").cast("long").alias(alias)).unionByName(
        far.groupBy("user1", "user2").agg(F.count_if("hit").cast("long").alias(alias)))
