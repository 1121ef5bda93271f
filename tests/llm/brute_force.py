"""Plain in-memory versions that the distributed groupings are compared with."""

from __future__ import annotations


def components(ids, links):
    """The smallest id that each id reaches."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {i: root(i) for i in ids}
