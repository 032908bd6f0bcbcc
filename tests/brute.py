"""Brute-force answers on small graphs, computed in plain Python."""

from collections import defaultdict


def clean_graph(rows):
    """rows: (user_id, friends text) -> (users, listed dict, friendship set)."""
    listed = defaultdict(set)
    users = set()
    for u, text in rows:
        users.add(u)
        if text is None:
            continue
        for tok in text.split(","):
            t = tok.strip(" ")
            if t.isascii() and t.isdigit() and 1 <= len(t) <= 19 and int(t) < 2**63:
                if int(t) != u:
                    listed[u].add(int(t))
    edges = {(min(a, b), max(a, b)) for a in listed for b in listed[a] if a in listed.get(b, set())}
    return users, listed, edges


def adjacency(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    return adj


def components(users, edges):
    parent = {u: u for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for u in users:
        groups[find(u)].append(u)
    return {u: min(g) for g in groups.values() for u in g}


def core_numbers(users, edges):
    adj = adjacency(edges)
    deg = {u: len(adj[u]) for u in users}
    core, remaining, k = {}, set(users), 0
    while remaining:
        u = min(remaining, key=lambda x: (deg[x], x))
        k = max(k, deg[u])
        core[u] = k
        remaining.remove(u)
        for v in adj[u]:
            if v in remaining:
                deg[v] -= 1
    return core


def truss_numbers(edges):
    adj = adjacency(edges)
    sup = {e: len(adj[e[0]] & adj[e[1]]) for e in edges}
    alive, truss, k = set(edges), {}, 2
    while alive:
        e = min(alive, key=lambda x: (sup[x], x))
        k = max(k, sup[e] + 2)
        truss[e] = k
        alive.remove(e)
        a, b = e
        for c in adj[a] & adj[b]:
            f1, f2 = (min(a, c), max(a, c)), (min(b, c), max(b, c))
            if f1 in alive and f2 in alive:
                sup[f1] -= 1
                sup[f2] -= 1
        adj[a].discard(b)
        adj[b].discard(a)
    return truss


def triangles(edges):
    adj = adjacency(edges)
    return {tuple(sorted((a, b, c))) for a, b in edges for c in adj[a] & adj[b]}
