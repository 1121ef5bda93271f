import math

import pytest

from amity import jobs
from amity.plans import ratings
from tests.conftest import assert_matches_sql, duck_for, tables_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def path(request):
    return tables_dir(request.param)


def _positions_ok(values, got, q):
    n = len(values)
    slack = max(1, math.ceil(0.01 * n))
    exact = math.ceil(q * n)
    allowed = {values[i - 1] for i in range(max(1, exact - slack), min(n, exact + slack) + 1)}
    return got in allowed


def test_rating_quantiles_within_rank_tolerance(spark, path):
    rows = duck_for(path).execute(
        "SELECT movie_id, list(rating ORDER BY rating) FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY 1"
    ).fetchall()
    want = dict(rows)
    got = {r.movie_id: (r.p50, r.p90) for r in jobs.approx_rating_quantiles(spark, path).collect()}
    assert set(got) == set(want)
    for m, values in want.items():
        assert _positions_ok(values, got[m][0], 0.5) and _positions_ok(values, got[m][1], 0.9)


def test_two_hop_reach_within_five_percent(spark, path):
    from amity.plans import graph
    want = {r[0]: r[2] for r in duck_for(path).execute(graph.TWO_HOP_REACH_COUNTS_SQL).fetchall()}
    got = dict(jobs.approx_two_hop_reach(spark, path).collect())
    assert set(got) == set(want)
    for u, exact in want.items():
        assert (got[u] == 0) if exact == 0 else abs(got[u] - exact) <= 0.05 * exact


def test_friend_age_median_within_rank_tolerance(spark, path):
    from amity.plans import profiles
    from amity.plans.graph import FRIEND_EDGES_SQL
    sql = f"""WITH {FRIEND_EDGES_SQL}, ages AS ({profiles.MEMBER_AGES_SQL})
    SELECT e.user_id, list(a.age ORDER BY a.age) FROM edges e JOIN ages a ON a.user_id = e.friend_id
    WHERE a.age IS NOT NULL GROUP BY 1"""
    want = dict(duck_for(path).execute(sql).fetchall())
    got = dict(jobs.approx_friend_age_median(spark, path).collect())
    assert set(got) == set(want)
    assert all(_positions_ok(want[u], got[u], 0.5) for u in want)


def test_similar_movies_match_sql(spark, path):
    assert_matches_sql(jobs.similar_movies(spark, path), ratings.SIMILAR_MOVIES_SQL, path)
