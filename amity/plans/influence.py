"""How central each member is, and how far friendships reach.

Both jobs pass values along friendships round by round until they have settled.
The friendships are written once; a round is a join and an aggregation, and the
driver reads a few numbers that are observed while its table is written.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.bits import NO_BITS, bits_set, single_bit, word_names
from amity.operators.iteration import RoundTables, rounds
from amity.operators.relational import top_k
from amity.plans.graph import FriendGraph


def member_influence(friend_lists: DataFrame, damping: float = 0.85, tolerance: float = 1e-8,
                     max_rounds: int | None = None) -> DataFrame:
    """``user_id, friends, influence`` for every member with a friendship; influence adds up to 1.

    A member's influence is an equal share of ``1 - damping`` plus ``damping``
    times what friends pass on, each in equal parts to all of theirs.  A round
    replaces every value by what its friends' values imply.  Steps that also look
    back one round (Chebyshev's method) need about a third of the rounds.  The loop
    ends when no value can be off by more than ``tolerance`` times the member's
    share of all friendships.
    """
    tables = RoundTables(friend_lists.sparkSession, "influence")
    adj = tables.write(FriendGraph(friend_lists).adjacency, "friendships", {"ends": F.count(F.lit(1))})
    ends = max(tables.metrics["ends"], 1)
    # Values are influence per friendship, scaled so that they are near 1 from the start.
    state = tables.write(adj.groupBy("user_id").agg(F.count(F.lit(1)).alias("friends"))
                         .select("user_id", "friends", F.lit(1.0).alias("value"), F.lit(1.0).alias("before"), F.lit(1.0).alias("implied")),
                         "values", {"members": F.count(F.lit(1))})
    own = (1 - damping) * ends / max(tables.metrics["members"], 1)
    step = 1.0
    for done in rounds(max_rounds):
        received = (adj.join(state.select(F.col("user_id").alias("friend_id"), "value"), "friend_id")
                    .groupBy("user_id").agg(F.avg("value").alias("received")))
        implied = own / F.col("friends") + damping * F.col("received")
        state = tables.write(
            state.join(received, "user_id").select(
                "user_id", "friends", (F.col("before") + step * (implied - F.col("before"))).alias("value"),
                F.col("value").alias("before"), implied.alias("implied")),
            "values", {"gap": F.max(F.abs(F.col("implied") - F.col("before")))})
        # A round shrinks the largest error by ``damping`` at least, so the gap bounds what is left.
        if (tables.metrics["gap"] or 0) * damping / (1 - damping) <= tolerance:
            break
        step = 1 / (1 - damping ** 2 * step / (4 if done else 2))
    return state.select("user_id", "friends", (F.col("implied") * F.col("friends") / ends).alias("influence"))


def degrees_of_separation(friend_lists: DataFrame, sources: int = 4096, max_rounds: int | None = None) -> DataFrame:
    """``distance, pairs_within_estimate``: pairs of members linked by at most so many friendships.

    Up to ``sources`` members, chosen by a hash of their id, each own one bit.
    Every round members add the bits of their friends, so that after d rounds they
    hold a bit for each source within distance d; the set bits, scaled to all
    members, give the estimate.  With no more members than ``sources`` it is exact.
    Only members whose bits changed pass them on again.  Bits are wide but their files
    small while few are set, so they are shuffled, never broadcast.
    """
    spark = friend_lists.sparkSession
    tables = RoundTables(spark, "separation")
    adj = tables.write(FriendGraph(friend_lists).adjacency, "friendships", {"ends": F.count(F.lit(1))})
    direct = tables.metrics["ends"] // 2
    members = tables.write(adj.select("user_id").distinct(), "members", {"n": F.count(F.lit(1))})
    n = tables.metrics["n"]
    if not n:
        return spark.createDataFrame([], "distance int, pairs_within_estimate long")
    chosen = top_k(members, [F.xxhash64("user_id"), F.col("user_id")], sources, "place")
    words = word_names(min(n, sources))
    reached = F.sum(bits_set(words))
    # At most ``sources`` rows are sent to every task.
    state = tables.write(members.join(F.broadcast(chosen), "user_id", "left").select("user_id", F.col("place").isNotNull().alias("changed"), *single_bit("place", words)),
                         "bits", {"reached": reached})
    start, found = tables.metrics["reached"], []
    for _ in rounds(max_rounds):
        passed = (adj.join(state.where("changed").select(F.col("user_id").alias("friend_id"), *words).hint("merge"), "friend_id")
                  .groupBy("user_id").agg(*[F.bit_or(w).alias(f"new_{w}") for w in words]))
        both = [F.col(w).bitwiseOR(F.coalesce(f"new_{w}", F.expr(NO_BITS))) for w in words]
        changed = reduce(lambda a, b: a | b, [x != F.col(w) for x, w in zip(both, words)])
        state = tables.write(state.drop("changed").join(passed.hint("merge"), "user_id", "left")
                             .select("user_id", changed.alias("changed"), *[x.alias(w) for x, w in zip(both, words)]),
                             "bits", {"reached": reached, "changed": F.count_if("changed")})
        if not tables.metrics["changed"]:
            break
        pairs = round((tables.metrics["reached"] - start) * n / start / 2)
        found.append(max(pairs, found[-1]) if found else direct)  # friendships themselves are counted exactly
    return spark.createDataFrame(list(enumerate(found, 1)), "distance int, pairs_within_estimate long")


def second_degree_reach_estimate(friend_lists: DataFrame, lg_k: int = 11) -> DataFrame:
    """``user_id, friends, second_degree_estimate``: about how many friends of friends aren't friends yet.

    Each member's friends are counted into a sketch of at most ``2 ** lg_k`` bytes;
    a member's sketch merged with those of all friends counts everyone within two
    steps once.  The work follows the friendships, however many a member has: a hub
    hands its sketch, not its friends, to each friend.  The usual error is
    ``1.04 / sqrt(2 ** lg_k)`` of the number within two steps.
    """
    tables = RoundTables(friend_lists.sparkSession, "second-degree")
    adj = tables.write(FriendGraph(friend_lists).adjacency, "friendships")
    own = tables.write(adj.groupBy("user_id").agg(F.count(F.lit(1)).alias("friends"), F.hll_sketch_agg("friend_id", lg_k).alias("sketch")), "sketches")
    around = (adj.join(own.select(F.col("user_id").alias("friend_id"), "sketch"), "friend_id")
              .groupBy("user_id").agg(F.hll_union_agg("sketch").alias("around")))
    within = F.hll_sketch_estimate(F.hll_union("sketch", "around"))
    return own.join(around, "user_id").select(
        "user_id", "friends", F.greatest(within - F.col("friends") - 1, F.lit(0)).cast("long").alias("second_degree_estimate"))


def member_introductions(friend_lists: DataFrame, start: int | None = None) -> DataFrame:
    """``user_id, steps, first_friend`` for everyone whom ``start`` reaches over friendships.

    ``first_friend`` is the smallest id among the friends of ``start`` with whom a
    shortest chain begins.  The search goes outwards step by step.  Friends of the
    last step's members are at most one step nearer or farther, so only the last two
    steps have to be kept out of the next.  ``start`` is by default the largest id
    with a friendship.
    """
    tables = RoundTables(friend_lists.sparkSession, "introductions")
    adj = tables.write(FriendGraph(friend_lists).adjacency, "friendships", {"largest": F.max("user_id")})
    start = tables.metrics["largest"] if start is None else start
    found = lambda df, steps: tables.write(df.select("user_id", F.lit(steps).alias("steps"), "first_friend"), f"step-{steps:06d}",
                                           {"members": F.count(F.lit(1))})
    before = adj.where(F.col("user_id") == start).select("user_id").distinct()
    last = found(adj.where(F.col("user_id") == start).select(F.col("friend_id").alias("user_id"), F.col("friend_id").alias("first_friend")), 1)
    for steps in count(2):
        if not tables.metrics["members"]:
            break
        met = (last.select(F.col("user_id").alias("friend_id"), "first_friend").join(adj, "friend_id")
               .groupBy("user_id").agg(F.min("first_friend").alias("first_friend")))
        known = last.select("user_id").unionByName(before.select("user_id"))
        before, last = last, found(met.join(known, "user_id", "left_anti"), steps)
    return friend_lists.sparkSession.read.schema(last.schema).parquet(f"{tables.root}/step-*")
