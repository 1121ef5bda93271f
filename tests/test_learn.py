import pytest
from pyspark.sql import functions as F

from amity import jobs
from tests.conftest import tables_dir

TEST_PAIRS_SQL_NOTE = "test pairs: current ratings on or after the cutoff whose viewer and movie occur in training"


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def path(request):
    return tables_dir(request.param)


def test_every_viewer_gets_ten_unrated_catalogue_movies(spark):
    path = tables_dir("odd")
    got = jobs.recommend_movies(spark, path).toPandas()
    ratings = jobs._ratings(spark, path).select("user_id", "movie_id").distinct().toPandas()
    catalogue = {r.movie_id for r in jobs._movies(spark, path).select("movie_id").collect()}
    assert set(got["movie_id"]) <= catalogue
    assert not got.duplicated(["user_id", "movie_id"]).any()
    assert got.merge(ratings, on=["user_id", "movie_id"]).empty
    left = {user: len(catalogue - set(seen)) for user, seen in ratings.groupby("user_id")["movie_id"]}
    ranks = got.groupby("user_id")["rank"].apply(sorted)
    assert {user: list(range(1, min(10, n) + 1)) for user, n in left.items() if n} == ranks.to_dict()


def test_link_scores_cover_every_candidate(spark):
    path = tables_dir("odd")
    scored = jobs.predict_friend_links(spark, path)
    from amity.operators.graph import candidate_counts
    want = candidate_counts(jobs._sets(spark, path))
    assert scored.count() == want.count()
    assert scored.join(want, ["user_id", "candidate_id"], "left_anti").isEmpty()
    lo, hi = scored.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= lo and hi <= 1.0
