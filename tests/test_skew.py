"""A member listing a third of everyone, with skew splitting forced on every join."""

import random

import pytest

from amity.plans import graph
from tests import brute
from tests.conftest import friend_lists_df


@pytest.fixture
def tiny_partitions(spark):
    keys = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _hub_graph(n=240, seed=3):
    """Made-up adjacency rows: circles of friends plus member 0 listing a third of all members."""
    rnd = random.Random(seed)
    lists = {u: set() for u in range(n)}
    for u in range(n):
        for _ in range(6):
            v = (u + rnd.randrange(1, 12)) % n
            lists[u].add(v)
            lists[v].add(u)
    for v in range(1, n, 3):
        lists[0].add(v)
        lists[v].add(0)
    rows = []
    for u, fs in lists.items():
        fs = sorted(fs)
        half = len(fs) // 2
        rows.append((u, ",".join(map(str, fs[:half]))))   # lists split over two rows
        rows.append((u, ",".join(map(str, fs[half:]))))
    return rows


@pytest.fixture
def kept_partitions(spark, tiny_partitions):
    """Small partitions aren't merged either, which would hide splits on so little data."""
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def split_joins(df):
    """How many joins of the plan that ran had a key shared out over several tasks."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().count("skew=true")


def test_mutual_counts_with_hub(spark, tiny_partitions):
    rows = _hub_graph()
    _, listed, edges = brute.clean_graph(rows)
    want = {e: len((listed[e[0]] & listed[e[1]]) - set(e)) for e in edges}
    got = {(r.user1, r.user2): r.mutual_count
           for r in graph.mutual_friend_counts(friend_lists_df(spark, rows)).collect()}
    assert got == want
