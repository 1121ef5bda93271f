"""Circles of mutual reach, compared with plain reachability."""

import random

import pytest

from amity import jobs
from tests.conftest import tables_dir


def plain_circles(links, ids):
    """Two searches from the smallest id left, along and against the links, meet in its circle."""
    ahead, back = {i: set() for i in ids}, {i: set() for i in ids}
    for a, b in links:
        ahead[a].add(b)
        back[b].add(a)

    def reach(start, step):
        seen, todo = {start}, [start]
        while todo:
            new = step[todo.pop()] - seen
            seen |= new
            todo += new
        return seen

    circles, left = {}, set(ids)
    while left:
        circle = reach(min(left), ahead) & reach(min(left), back)
        circles |= {i: (min(circle), len(circle)) for i in circle}
        left -= circle
    return circles


GRAPHS = {
    "chain": [(i, i + 1) for i in range(6)],
    "cycles in a row": [(5, 6), (6, 5), (6, 1), (1, 9), (9, 8), (8, 7), (7, 9), (7, 20), (20, 21), (21, 22), (22, 20)],
    "hub": [(0, i) for i in range(1, 30)] + [(i, 0) for i in range(1, 30, 2)] + [(2, 3)],
    "random": [(a, b) for a, b in ((random.Random(i).randrange(40), random.Random(i + 999).randrange(40)) for i in range(55)) if a != b],
    "none": [],
}


def test_stored_lists(spark):
    path = tables_dir("odd")
    rows = spark.read.parquet(f"{path}/friend_lists.parquet").collect()
    links = {(r.user_id, f) for r in rows for f in r.friends or [] if f is not None and f != r.user_id}
    ids = {i for link in links for i in link} | {r.user_id for r in rows}
    got = jobs.mutual_reach_circles(spark, path).collect()
    assert {r.user_id: (r.circle_id, r.member_count) for r in got} == plain_circles(links, ids) and len(got) == len(ids)
