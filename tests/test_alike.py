"""Cosine neighbours against a plain computation, for any number of blocks."""

from collections import defaultdict
from math import sqrt
from random import Random

import pytest
from amity.plans import ratings


def _values(seed: int) -> dict[int, dict[int, float]]:
    draw = Random(seed)
    return {owner: {item: float(draw.randint(1, 5)) for item in draw.sample(range(40), draw.choice([1, 3, 30]))} for owner in range(25)}


def _plain(values: dict, k: int) -> list[tuple]:
    norms, dots = defaultdict(float), defaultdict(float)
    for own in values.values():
        for a, p in own.items():
            norms[a] += p * p
            for b, q in own.items():
                dots[a, b] += p * q
    ranked = defaultdict(list)
    for (a, b), dot in dots.items():
        if a != b:
            ranked[a].append((-dot / (sqrt(norms[a]) * sqrt(norms[b])), b))
    return [(a, rank, b, -s) for a in sorted(ranked) for rank, (s, b) in enumerate(sorted(ranked[a])[:k], 1)]


def test_pairs_of_movies_are_summed_before_they_are_sent(spark):
    rows = [(o, i, v, None, None) for o, own in _values(0).items() for i, v in own.items()]
    similar = ratings.similar_movies(spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at string, ingested_at timestamp"))
    assert sorted(map(tuple, similar.collect())) == [pytest.approx(row) for row in _plain(_values(0), 10)]
    plan = similar._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "_lo" in line]
