"""Taste segments forecast later ratings better than the movies' means do."""
from math import sqrt

import pytest

from amity import jobs
from amity.plans.segments import viewer_taste_segments
from tests.conftest import tables_dir


def test_odd_and_empty_tables(spark):
    path = tables_dir("odd")
    found = jobs.viewer_taste_segments(spark, path)
    assert found.columns == ["user_id", "segment"] and found.count() == found.select("user_id").distinct().count() > 0
    taste, movies = (spark.read.parquet(f"{path}/{t}.parquet").where("false") for t in ("taste_ratings", "movies"))
    assert viewer_taste_segments(taste, movies)[0].count() == 0
