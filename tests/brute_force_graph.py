"""Small brute-force in-memory implementations used to check the distributed ones."""

from __future__ import annotations

from collections import defaultdict, deque

from tests.conftest import duck_for

EDGES_SQL = """
SELECT DISTINCT user_id, f FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
WHERE f IS NOT NULL AND f <> user_id
"""


def load_graph(path: str):
    con = duck_for(path)
    owners = [r[0] for r in con.execute("SELECT DISTINCT user_id FROM friend_lists").fetchall()]
    edges = con.execute(EDGES_SQL).fetchall()
    out = defaultdict(set)
    for u, f in edges:
        out[u].add(f)
    verts = set(owners) | {f for _, f in edges}
    return verts, out


def undirected(verts, out):
    nb = defaultdict(set)
    for u, fs in out.items():
        for f in fs:
            nb[u].add(f)
            nb[f].add(u)
    return nb


def components(verts, out):
    nb = undirected(verts, out)
    label = {}
    for v in sorted(verts):
        if v in label:
            continue
        seen, queue = {v}, deque([v])
        while queue:
            x = queue.popleft()
            for y in nb[x]:
                if y not in seen:
                    seen.add(y)
                    queue.append(y)
        m = min(seen)
        for x in seen:
            label[x] = m
    return label


def bfs(out, a, b):
    if a == b:
        return 0
    dist, queue = {a: 0}, deque([a])
    while queue:
        x = queue.popleft()
        for y in out.get(x, ()):
            if y not in dist:
                dist[y] = dist[x] + 1
                if y == b:
                    return dist[y]
                queue.append(y)
    return None


def core_numbers(verts, out):
    nb = undirected(verts, out)
    deg = {v: len(nb[v]) for v in verts}
    core, removed = {}, set()
    k = 0
    buckets = sorted(verts, key=lambda v: deg[v])
    remaining = set(verts)
    while remaining:
        v = min(remaining, key=lambda x: deg[x])
        k = max(k, deg[v])
        core[v] = k
        remaining.discard(v)
        removed.add(v)
        for y in nb[v]:
            if y in remaining:
                deg[y] -= 1
    del buckets
    return core


def pagerank(verts, out, d=0.85, rounds=300):
    import numpy as np
    ids = sorted(verts)
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        new = np.full(n, (1 - d) / n)
        dangling = 0.0
        for u in ids:
            fs = out.get(u)
            if fs:
                share = d * r[idx[u]] / len(fs)
                for f in fs:
                    new[idx[f]] += share
            else:
                dangling += r[idx[u]]
        new += d * dangling / n
        r = new
    return {v: r[idx[v]] for v in ids}
