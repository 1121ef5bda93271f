from datetime import timedelta

import pytest

from amity import jobs
from amity.plans import ratings
from amity.sources.changes import ChangeTable, summed
from amity.streaming import ratings as streams
from tests.conftest import assert_matches_sql, normalise, tables_dir

CASES = [
    (jobs.stream_rating_ingest, streams.STREAM_RATING_INGEST_SQL),
    (jobs.stream_dedup_ratings, streams.STREAM_DEDUP_RATINGS_SQL),
    (jobs.stream_movie_mean_ratings, ratings.MOVIE_MEAN_RATINGS_SQL),
    (jobs.stream_current_ratings, ratings.UPSERT_LATEST_RATINGS_SQL),
    (jobs.stream_hourly_rating_counts, streams.STREAM_HOURLY_RATING_COUNTS_SQL),
    (jobs.stream_rating_sessions, streams.STREAM_RATING_SESSIONS_SQL),
    (jobs.stream_rating_changes, streams.STREAM_RATING_CHANGES_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_table_matches_sql(spark, job, sql, scale):
    path = tables_dir(scale)
    assert_matches_sql(job(spark, path), sql, path)


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_stream_restart_changes_nothing(spark, job):
    path = tables_dir("odd")
    first = normalise(job(spark, path).collect())
    assert normalise(job(spark, path).collect()) == first


def test_ingest_keeps_every_row_once(spark):
    path = tables_dir("odd")
    valid = jobs.stream_rating_ingest(spark, path).count()
    folder = jobs.storage.job_folder(spark, "stream_rating_ingest", path)
    quarantined = spark.read.parquet(f"{folder}/quarantine").count()
    assert valid + quarantined == spark.read.parquet(f"{path}/ratings.parquet").count()


def closed_windows(spark, path):
    folder = jobs.storage.job_folder(spark, "stream_hourly_rating_counts", path)
    return {(r.movie_id, r.window_start): r.row_count for r in streams.HourlyCounts(spark, folder).closed.read().collect()}


def test_windows_close_two_hours_after_their_end(spark):
    path = tables_dir("sf0.01")
    everything = {(r.movie_id, r.window_start): r.row_count for r in jobs.stream_hourly_rating_counts(spark, path).collect()}
    newest = spark.read.parquet(f"{path}/ratings.parquet").agg({"ingested_at": "max"}).first()[0]
    assert closed_windows(spark, path) == {k: n for k, n in everything.items() if k[1] + timedelta(hours=3) < newest}


def test_streams_cut_into_batches_match_batch_results(spark, tmp_path):
    """Three files streamed one per micro-batch give the same final tables."""
    import os
    import time
    from pyspark.sql import Window, functions as F
    source = tables_dir("odd")
    local = tmp_path / "tables"
    rated = spark.read.parquet(f"{source}/ratings.parquet").withColumn(
        "_part", F.ntile(3).over(Window.orderBy("ingested_at")))
    for part in (1, 2, 3):
        rated.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(
            str(local / "ratings.parquet"))
        time.sleep(1.1)
    for name in ("movies", "viewers", "members", "friend_lists"):
        os.symlink(f"{source}/{name}.parquet", local / f"{name}.parquet")
    spark.conf.set("amity.stream.maxFilesPerTrigger", "1")
    try:
        for job, sql in CASES:
            # The oracle reads the same rows from the original single-file table.
            assert_matches_sql(job(spark, str(local)), sql, source)
        folder = jobs.storage.job_folder(spark, "stream_movie_mean_ratings", str(local))
        batches = spark.read.parquet(f"{folder}/table/_log").select("sequence").distinct().count()
        assert batches == 3
    finally:
        spark.conf.unset("amity.stream.maxFilesPerTrigger")


def test_streams_resume_after_new_files_arrive(spark, tmp_path):
    """A run over the first two files, then another once the third lands, equals one run over all."""
    import os
    import time
    from pyspark.sql import Window, functions as F
    source = tables_dir("odd")
    local = tmp_path / "tables"
    rated = spark.read.parquet(f"{source}/ratings.parquet").withColumn(
        "_part", F.ntile(3).over(Window.orderBy("ingested_at")))

    def land(part):
        rated.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(
            str(local / "ratings.parquet"))
        time.sleep(1.1)

    land(1)
    land(2)
    for name in ("movies", "viewers", "members", "friend_lists"):
        os.symlink(f"{source}/{name}.parquet", local / f"{name}.parquet")
    for job, _ in CASES:
        job(spark, str(local)).count()
    land(3)
    for job, sql in CASES:
        assert_matches_sql(job(spark, str(local)), sql, source)
    folder = jobs.storage.job_folder(spark, "stream_rating_ingest", str(local))
    written = spark.read.parquet(f"{folder}/valid").count() + spark.read.parquet(f"{folder}/quarantine").count()
    assert written == rated.count()


@pytest.mark.parametrize("job,sql", [CASES[1], CASES[4]], ids=["dedup", "hourly"])
def test_files_out_of_order_lose_nothing(spark, job, sql, tmp_path):
    """Each of three files, taken one by one, holds rows of all times; one is rated far in the future."""
    source = spark.read.parquet(f"{tables_dir('odd')}/ratings.parquet")
    # Made up for the test: a rating from the year 2100, and one in microseconds.
    odd = source.limit(2).selectExpr("user_id", "movie_id", "5.0D rating", "if(user_id is null, '1', '4102444800') rated_at", "ingested_at")
    huge = source.limit(1).selectExpr("user_id", "movie_id", "5.0D rating", "'1040000000000000' rated_at", "ingested_at")
    rows = odd.unionByName(source).repartition(3, "movie_id", "user_id")
    rows.unionByName(huge).write.parquet(f"{tmp_path}/ratings.parquet")
    for name in ("friend_lists", "members", "pair_requests", "movies", "viewers", "landing_lines", "occupations"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{tables_dir('odd')}/{name}.parquet")
    spark.conf.set("amity.stream.maxFilesPerTrigger", "1")
    try:
        result = job(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("amity.stream.maxFilesPerTrigger")
    spark.read.parquet(f"{tmp_path}/ratings.parquet").createOrReplaceTempView("ratings_out_of_order")
    if job is jobs.stream_dedup_ratings:
        assert len(result) == spark.table("ratings_out_of_order").distinct().count()
    else:
        counts = {(r.movie_id, r.window_start): r.row_count for r in streams.hourly_counts(spark.table("ratings_out_of_order"))[0].collect()}
        assert {(r.movie_id, r.window_start): r.row_count for r in result} == counts
        newest = spark.table("ratings_out_of_order").agg({"ingested_at": "max"}).first()[0]
        assert closed_windows(spark, str(tmp_path)) == {k: n for k, n in counts.items() if k[1] + timedelta(hours=3) < newest}


def test_changes_merge_into_a_base_and_count_once(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path / "table"), summed("k"), most_changes=3)
    assert table.read() is None
    for number in (0, 1, 1, 2, 3, 2, 4):  # repeated batches change nothing
        table.append(spark.createDataFrame([("a", 1), (f"b{number}", 10)], "k string, n long"), number)
    assert {r.k: r.n for r in table.read().collect()} == {"a": 5} | {f"b{i}": 10 for i in range(5)}
    assert [len(p) for p in table._parts()] == [1, 2]


def test_ratings_are_dealt_by_viewer_before_repeats_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(streams, "RATINGS_PER_TASK", 10)
    rows = streams._distinct_by_user(spark.range(100).selectExpr("id % 50 as user_id", "id % 25 as movie_id"))
    assert rows.count() == 50
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan[:plan.index("Exchange")].count("HashAggregate") == 2
    assert rows.rdd.getNumPartitions() == 10
