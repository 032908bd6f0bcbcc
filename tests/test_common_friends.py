"""Ids that both ends of a pair relate to."""

import pytest
from pyspark.sql import functions as F

from amity.operators import pairs
from amity.operators.pairs import all_common_friends, common_friend_counts, common_friends, counted, oriented_mutual_pairs


@pytest.fixture
def circles(spark):
    """Made up for the test: ten circles of twelve friends each, and member 0 who knows everyone."""
    pairs = [(10 * i + c, 10 * j + c) for c in range(1, 11) for i in range(12) for j in range(12) if i != j]
    everyone = sorted({a for a, _ in pairs})
    relation = spark.createDataFrame(pairs + [(0, a) for a in everyone] + [(a, 0) for a in everyone], "user_id long, friend_id long")
    return relation, relation.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


def test_short_lists_meet_in_one_row_per_pair(circles):
    relation, degrees = circles
    oriented = oriented_mutual_pairs(relation.join(degrees, "user_id"))
    near, far = common_friends(oriented, relation, degrees, long=50)
    rows = near.collect()
    assert len(rows) == len({(r.user1, r.user2) for r in rows}) == 10 * 66
    assert {len(r.common) for r in rows} == {11}
    assert {r.user1 for r in far.select("user1").distinct().collect()} == {0}


@pytest.mark.parametrize("long", [0, 50, 1000])
def test_counts_do_not_depend_on_what_counts_as_long(circles, long):
    relation, degrees = circles
    oriented = oriented_mutual_pairs(relation.join(degrees, "user_id"))
    counts = common_friend_counts(oriented, relation, degrees, "n", long).collect()
    assert len(counts) == 10 * 66 + 120
    assert {r.n for r in counts} == {11}


@pytest.mark.parametrize("long", [0, 1, 50, 1000])
def test_pairs_are_found_where_their_lists_meet(spark, circles, long):
    relation, _ = circles
    # Made up for the test: 0 and 11 also list ids that don't list them back, one of them without a list.
    relation = relation.unionByName(spark.createDataFrame([(0, 999), (11, 999), (11, 22)], relation.schema))
    degrees = relation.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))
    counts = {(r.user1, r.user2): r.n for r in counted(*all_common_friends(relation, degrees, long), "n").collect()}
    assert len(counts) == 10 * 66 + 120
    assert counts.pop((0, 11)) == 13
    assert set(counts.values()) == {11}


def test_the_listed_relation_is_not_shuffled_beside_the_lists(circles):
    relation, degrees = circles
    near, _ = all_common_friends(relation, degrees)
    plan = near._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "Aggregate" not in plan


@pytest.mark.parametrize("shift,kind", [(0, "int"), (2 ** 40, "bigint")])
def test_lists_travel_in_the_smallest_type_that_holds_their_ids(circles, monkeypatch, shift, kind):
    relation = circles[0].select((F.col("user_id") + shift).alias("user_id"), (F.col("friend_id") + shift).alias("friend_id"))
    degrees = circles[1].select((F.col("user_id") + shift).alias("user_id"), "degree")
    kinds, write = {}, pairs.written
    monkeypatch.setattr(pairs, "written", lambda df, name: kinds.update({name: dict(df.dtypes)}) or write(df, name))
    near, far = all_common_friends(relation, degrees, long=50)
    assert kinds["short-lists"]["user_id"] == kind
    assert near.dtypes == [("user1", "bigint"), ("user2", "bigint"), ("common", "array<bigint>")]
    counts = {(r.user1 - shift, r.user2 - shift): r.n for r in counted(near, far, "n").collect()}
    assert len(counts) == 10 * 66 + 120 and set(counts.values()) == {11}
