"""Influence and reach against direct solutions of small graphs."""

import random

import numpy as np
import pytest

from amity import jobs
from amity.plans import influence
from tests import brute
from tests.conftest import friend_lists_df


def hub_graph(n, hubs=1, seed=7):
    """Made-up lists: circles of friends, some hubs linked to a third of everyone, and two members apart."""
    r = random.Random(seed)
    edges = {(u, (u + r.randrange(1, 12)) % n) for u in range(n) for _ in range(3)}
    edges |= {(h, v) for h in range(hubs) for v in range(h + 1, n, 3)} | {(n + 1, n + 2)}
    lists = brute.adjacency({(min(e), max(e)) for e in edges if e[0] != e[1]})
    return [(u, ",".join(map(str, sorted(f)))) for u, f in lists.items()] + [(n + 9, ""), (n + 10, None), (n + 11, "1")]


@pytest.mark.parametrize("damping", [0.85, 0.5])
def test_influence_is_the_solution(spark, damping):
    rows = hub_graph(150)
    adj = brute.adjacency(brute.clean_graph(rows)[2])
    ids = sorted(adj)
    a = np.array([[(v in adj[u]) / len(adj[v]) for v in ids] for u in ids])
    want = np.linalg.solve(np.eye(len(ids)) - damping * a, np.full(len(ids), (1 - damping) / len(ids)))
    got = {r.user_id: r for r in influence.member_influence(friend_lists_df(spark, rows), damping).collect()}
    assert sorted(got) == ids and all(got[u].friends == len(adj[u]) for u in ids)
    assert np.allclose([got[u].influence for u in ids], want, rtol=1e-7)
    assert sum(r.influence for r in got.values()) == pytest.approx(1, abs=1e-8)


def distances(adj):
    found = {}
    for u in adj:
        seen, edge, d = {u}, {u}, 0
        while edge := {w for v in edge for w in adj[v]} - seen:
            d += 1
            seen |= edge
            found[d] = found.get(d, 0) + len(edge)
    return np.cumsum([found[d] // 2 for d in sorted(found)]).tolist()


def test_separation(spark):
    rows = hub_graph(500, hubs=0)
    want = distances(brute.adjacency(brute.clean_graph(rows)[2]))
    exact = influence.degrees_of_separation(friend_lists_df(spark, rows)).collect()
    assert [tuple(r) for r in exact] == list(enumerate(want, 1))
    sampled = [r.pairs_within_estimate for r in influence.degrees_of_separation(friend_lists_df(spark, rows), sources=192).collect()]
    assert sampled == sorted(sampled) and len(sampled) <= len(want) and want[len(sampled) - 1] >= 0.99 * want[-1]
    assert all(abs(s / w - 1) < 0.1 for s, w in zip(sampled, want))


def test_reach_estimates(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    exact = {r.user_id: (r.friends, r.second_degree) for r in jobs.second_degree_reach(spark, base).collect()}
    got = {r.user_id: (r.friends, r.second_degree_estimate) for r in jobs.second_degree_reach_estimate(spark, base).collect()}
    assert {u: f for u, (f, _) in got.items()} == {u: f for u, (f, _) in exact.items()}
    off = [abs(got[u][1] - s) / (f + s) for u, (f, s) in exact.items()]
    assert min(s for _, s in got.values()) >= 0 and max(off) < 0.25 and np.mean(np.array(off) <= 0.1) >= 0.99


def test_nobody_has_friends(spark):
    lists = friend_lists_df(spark, [(1, "2"), (2, None), (3, "3")])
    assert influence.member_influence(lists).count() == 0
    assert influence.degrees_of_separation(lists).count() == 0
    assert influence.second_degree_reach_estimate(lists).count() == 0
