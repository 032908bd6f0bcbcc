"""Introductions, member vectors and the erasure of members."""

from collections import defaultdict

from amity import jobs
from amity.plans import erasure, influence
from amity.plans.graph import FriendGraph
from amity.session import work_path
from amity.sources.tables import MEMBERS_SCHEMA, load_table
from tests.conftest import friend_lists_df


def introductions(friends, start):
    """Steps and first friend of everyone reached, one step after the other."""
    found, last = {}, {f: f for f in friends[start]}
    steps = 1
    while last:
        found |= {user: (steps, first) for user, first in last.items()}
        reached = defaultdict(set)
        for user, first in last.items():
            for other in friends[user]:
                if other != start and other not in found:
                    reached[other].add(first)
        last, steps = {user: min(firsts) for user, firsts in reached.items()}, steps + 1
    return found


def test_introductions_match_a_plain_search(spark, data_dir):
    lists = load_table(spark, f"{data_dir}/sf0.001", "friend_lists")
    friends = defaultdict(set)
    for r in FriendGraph(lists).adjacency.collect():
        friends[r.user_id].add(r.friend_id)
    for start in (None, min(friends)):
        got = {r.user_id: (r.steps, r.first_friend) for r in influence.member_introductions(lists, start).collect()}
        assert got == introductions(friends, max(friends) if start is None else start)


def test_introductions_follow_long_chains_and_end_without_friends(spark):
    chain = friend_lists_df(spark, [(i, f"{i - 1},{i + 1}") for i in range(1, 9)] + [(20, "21"), (21, "20"), (30, None)])
    got = {r.user_id: (r.steps, r.first_friend) for r in influence.member_introductions(chain, 1).collect()}
    assert got == {i: (i - 1, 2) for i in range(2, 9)}
    assert influence.member_introductions(chain, 30).count() == 0
    assert influence.member_introductions(friend_lists_df(spark, [])).count() == 0


def test_erasure_keeps_all_other_tokens_as_written(spark):
    # Made-up lists with unreadable tokens.
    lists = friend_lists_df(spark, [(1, "2, 03,x,,4,"), (1, "2, 03,x,,4,"), (2, "1"), (4, "3,2"), (5, None), (6, ""), (7, ",2,"), (8, "2x,-2,2.0")])
    person = lambda user, country: (user, *[None] * 6, country, None, None)
    members = spark.createDataFrame([person(2, "DE"), person(3, "DE"), person(3, None), person(4, "de"), person(1, "DE "), person(5, None)], MEMBERS_SCHEMA)
    out = work_path(spark, "erased")
    rows = erasure.erase_country_members(lists, members, "DE", out).collect()
    key = lambda r: (r[0], r[1] or "")
    assert sorted(map(tuple, rows), key=key) == [(1, "x,,4,"), (1, "x,,4,"), (4, ""), (5, None), (6, ""), (7, ","), (8, "2x,-2,2.0")]
    assert {r.user_id for r in load_table(spark, out, "members").collect()} == {1, 4, 5}


def test_erasing_nobody_changes_nothing(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(jobs.erase_country_members(spark, base, "nowhere")) == rows(load_table(spark, base, "friend_lists"))
