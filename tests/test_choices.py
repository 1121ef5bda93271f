"""Rules and seed members, compared with plain enumerations."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from amity import jobs
from amity.plans.coverage import campaign_seed_members
from amity.plans.rules import movie_association_rules
from tests.conftest import tables_dir


def plain_rules(rows, share=0.01):
    liked = defaultdict(set)
    for user, movie, rating in rows:
        if rating is not None and 4 <= rating <= 5:
            liked[user].add(movie)
    n, found, level = len(liked), {}, {()}
    fans = defaultdict(set)
    for user, movies in liked.items():
        for movie in movies:
            fans[movie].add(user)
    while level:
        larger = set()
        for items in level:
            for movie in fans:
                if not items or movie > items[-1]:
                    both = set.intersection(*[fans[m] for m in (*items, movie)])
                    if both and len(both) * 100 >= n * round(share * 100):
                        found[(*items, movie)] = len(both)
                        larger.add((*items, movie))
        level = larger
    rules = {}
    for items, count in found.items():
        for c in items if len(items) > 1 else ():
            rest = tuple(m for m in items if m != c)
            rules[",".join(map(str, rest)), c] = (count, count / found[rest], count / found[rest] / (found[(c,)] / n))
    return rules


def assert_rules(table, rows, share=0.01):
    got = {(r.antecedent, r.consequent): (r.viewer_count, r.confidence, r.lift) for r in table.collect()}
    want = plain_rules(rows, share)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


@pytest.mark.parametrize("viewers", [0, 7, 100, 300])
def test_rules_equal_an_enumeration(spark, viewers):
    draw = random.Random(viewers)
    rows = [(u, m, draw.choice([None, 0.0, 3.0, 4.0, 5.0])) for u in range(viewers) for m in (2, 9, 10, 11, 40) if draw.random() < 0.7] * 2
    table = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    assert_rules(movie_association_rules(table, 0.1), rows, 0.1)


def test_rules_of_the_stored_ratings(spark):
    path = tables_dir("sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/taste_ratings.parquet").select("user_id", "movie_id", "rating").collect()]
    assert_rules(jobs.movie_association_rules(spark, path), rows)


def plain_seeds(reached, ranks=20):
    covered, chosen = set(), []
    while len(chosen) < ranks and reached:
        user = min(reached, key=lambda u: (-len(reached[u] - covered), u))
        new = len(reached[user] - covered)
        if not new:
            break
        covered |= reached[user]
        chosen.append((len(chosen) + 1, user, new, len(covered)))
    return chosen


@pytest.mark.parametrize("pool", [1, 5, 1000])
def test_seeds_equal_counting_everybody(spark, pool):
    draw = random.Random(pool)
    reached = {u: {u, *draw.sample(range(60), draw.randrange(9))} for u in range(40)}
    links = spark.createDataFrame([(u, f) for u, own in reached.items() for f in own if f != u], "user_id long, friend_id long")
    owners = spark.createDataFrame([(u,) for u in reached], "user_id long")
    assert [tuple(r) for r in campaign_seed_members(links, owners, ranks=8, first_pool=pool).orderBy("rank").collect()] == plain_seeds(reached, 8)
    assert campaign_seed_members(links, owners, ranks=99, first_pool=pool).count() == len(plain_seeds(reached, 99)) < 40
    assert campaign_seed_members(links.where("false"), owners.where("false")).count() == 0


def test_seeds_of_the_stored_lists(spark):
    path, reached = tables_dir("sf0.01"), defaultdict(set)
    for r in spark.read.parquet(f"{path}/friend_lists.parquet").collect():
        reached[r.user_id] |= {r.user_id, *[f for f in r.friends or [] if f is not None]}
    assert [tuple(r) for r in jobs.campaign_seed_members(spark, path).orderBy("rank").collect()] == plain_seeds(reached)
