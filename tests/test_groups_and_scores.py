"""Groups of mutual friends and fair movie scores, compared with plain computations."""

import random
from itertools import combinations

import numpy as np
import pytest

from amity import jobs
from amity.plans.fair_scores import fair_movie_scores
from amity.plans.groups import close_friend_groups
from tests.conftest import tables_dir


def plain_groups(links):
    """Groups grow one member at a time; those that cannot grow are whole."""
    near = {}
    for a, b in links:
        if (b, a) in links:
            near.setdefault(a, set()).add(b)
    level, whole = {frozenset([a]) for a in near}, set()
    while level:
        larger = set()
        for group in level:
            fit = set.intersection(*[near[a] for a in group])
            larger |= {group | {a} for a in fit}
            if not fit and len(group) > 2:
                whole.add(group)
        level = larger
    return {(",".join(map(str, sorted(g))), len(g)) for g in whole}


GRAPHS = {
    "none": set(), "pair": {(1, 2), (2, 1)}, "one way": {(1, 2), (2, 3), (3, 1)},
    "two that share a link": {p for g in ((1, 2, 3, 4), (3, 4, 10, 11)) for a, b in combinations(g, 2) for p in ((a, b), (b, a))},
} | {f"random {n}": {p for a, b in combinations(range(16), 2) if random.Random(f"{n} {a} {b}").random() < n / 10 for p in ((a, b), (b, a))}
     for n in (3, 6, 8)}


@pytest.mark.parametrize("name", GRAPHS)
def test_groups_equal_growing_them(spark, name):
    got = close_friend_groups(spark.createDataFrame(sorted(GRAPHS[name]), "user_id long, friend_id long")).collect()
    assert {tuple(r) for r in got} == plain_groups(GRAPHS[name]) and len({r.members for r in got}) == len(got)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_groups_of_the_stored_lists(spark, scale):
    path = tables_dir(scale)
    links = {(r.user_id, f) for r in spark.read.parquet(f"{path}/friend_lists.parquet").collect() for f in r.friends or [] if f not in (None, r.user_id)}
    got = jobs.close_friend_groups(spark, path).collect()
    assert {tuple(r) for r in got} == plain_groups(links) and len({r.members for r in got}) == len(got)


def plain_scores(rows, shrink=5.0):
    """All offsets and leanings at once, as one system of equations."""
    users, movies = ({k: i for i, k in enumerate(sorted({r[c] for r in rows}))} for c in (0, 1))
    mean = np.mean([r[2] for r in rows])
    system, right = np.eye(len(users) + len(movies)) * shrink, np.zeros(len(users) + len(movies))
    for user, movie, rating in rows:
        at = [users[user], len(users) + movies[movie]]
        system[np.ix_(at, at)] += 1
        right[at] += rating - mean
    found = np.linalg.solve(system, right)
    return {m: mean + found[len(users) + i] for m, i in movies.items()}, {u: found[i] for u, i in users.items()}


def assert_scores(scores, leanings, rows):
    fair, leaning = plain_scores(rows)
    assert {r.movie_id: r.fair_rating for r in scores.collect()} == pytest.approx(fair, abs=1e-4)
    assert {r.user_id: r.leaning for r in leanings.collect()} == pytest.approx(leaning, abs=1e-4)


def test_scores_solve_the_equations(spark):
    draw = random.Random(4)
    rows = [(u, m, float(draw.randint(1, 5))) for u in range(30) for m in range(12) if draw.random() < 0.4]
    rows += [(100 + i, 50, 5.0) for i in range(300)] + [(900, 900, 1.0)]  # a movie with most of the ratings, and a pair of its own
    assert_scores(*fair_movie_scores(spark.createDataFrame(rows, "user_id long, movie_id long, rating double")), rows)


def test_no_ratings_give_no_scores(spark):
    scores, leanings = fair_movie_scores(spark.createDataFrame([], "user_id long, movie_id long, rating double"))
    assert scores.count() == leanings.count() == 0


def test_scores_of_the_stored_ratings(spark):
    path = tables_dir("odd")
    rows = [(r.user_id, r.movie_id, r.rating) for r in jobs.upsert_latest_ratings(spark, path).collect()]
    got = {r.movie_id: r for r in jobs.fair_movie_scores(spark, path).collect()}
    assert {m: r.fair_rating for m, r in got.items()} == pytest.approx(plain_scores(rows)[0], abs=1e-4)
    assert {m: (r.rating_count, r.avg_rating) for m, r in got.items()} == {
        m: (len(own), pytest.approx(np.mean(own))) for m in got for own in [[x for _, movie, x in rows if movie == m]]}
