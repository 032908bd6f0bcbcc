"""Graph jobs against brute force on random graphs (hypothesis-generated)."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from amity.plans import graph, influence
from tests import brute
from tests.conftest import friend_lists_df

# Random adjacency tables: a few users, lists with repeats, self-listings,
# one-sided edges, junk tokens and users spread over several rows.
TOKENS = st.one_of(st.integers(0, 12).map(str), st.sampled_from(["", "x", " 3", "007", "-1", "1.0"]))
ROWS = st.lists(st.tuples(st.integers(0, 12), st.one_of(st.none(), st.lists(TOKENS, max_size=8).map(",".join))),
                min_size=1, max_size=25)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(ROWS)
def test_mutual_counts_match_brute_force(spark, rows):
    users, listed, edges = brute.clean_graph(rows)
    want = {e: len((listed[e[0]] & listed[e[1]]) - set(e)) for e in edges}
    got = {(r.user1, r.user2): r.mutual_count
           for r in graph.mutual_friend_counts(friend_lists_df(spark, rows)).collect()}
    assert got == want


@SETTINGS
@given(ROWS)
def test_triangle_statistics(spark, rows):
    users, listed, edges = brute.clean_graph(rows)
    fl = friend_lists_df(spark, rows)
    tri = brute.triangles(edges)
    s = graph.triangle_summary(fl).first()
    assert (s.friendships, s.triangles) == (len(edges), len(tri))
    adj = brute.adjacency(edges)
    want = {u: sum(1 for t in tri if u in t) for u in adj if len(adj[u]) >= 2}
    got = {r.user_id: r.triangles for r in graph.local_clustering_coefficients(fl).collect()}
    assert got == want
    assert graph.approx_triangle_count(fl).first()[0] == len(tri)


def test_repartitioning_changes_nothing(spark, data_dir):
    from amity.sources.tables import load_table
    fl = load_table(spark, f"{data_dir}/sf0.001", "friend_lists")
    a = sorted(tuple(r) for r in graph.mutual_friend_counts(fl).collect())
    b = sorted(tuple(r) for r in graph.mutual_friend_counts(fl.repartition(5, "friends")).collect())
    assert a == b


def test_sampled_triangle_estimate(spark):
    # A dense made-up graph, so a 90% edge sample still holds many triangles.
    n = 40
    rows = [(u, ",".join(str(v) for v in range(n) if v != u and (u + v) % 7 != 0)) for u in range(n)]
    fl = friend_lists_df(spark, rows)
    exact = graph.triangle_summary(fl).first().triangles
    est = graph.approx_triangle_count(fl, sample=0.9).first()[0]
    assert abs(est - exact) <= 0.15 * exact
    assert est == graph.approx_triangle_count(fl.repartition(3), sample=0.9).first()[0]
