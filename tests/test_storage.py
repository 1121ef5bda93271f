from amity import jobs
from amity.sources import storage
from tests.conftest import normalise, tables_dir


def test_versions_are_published_through_the_log(spark, tmp_path):
    table = str(tmp_path / "table")
    assert storage.read_latest_version(spark, table) is None
    first = storage.publish_version(spark.createDataFrame([(1,)], "x int"), table, sequence=1)
    second = storage.publish_version(spark.createDataFrame([(2,)], "x int"), table, sequence=2)
    assert first != second
    assert [r.x for r in storage.read_latest_version(spark, table).collect()] == [2]
    assert storage.committed_path(spark, table, before_sequence=2) == first
    # A write stopped midway leaves files no log entry points to; readers never see them.
    spark.createDataFrame([(3,)], "x int").write.parquet(f"{table}/data/stopped")
    assert [r.x for r in storage.read_latest_version(spark, table).collect()] == [2]


def test_stage_records_are_kept_per_key(spark, tmp_path):
    log = str(tmp_path / "stages")
    storage.record(spark, log, "/somewhere/means", "means")
    assert storage.committed_path(spark, log, "means") == "/somewhere/means"
    assert storage.committed_path(spark, log, "top") is None


def test_a_second_call_leaves_the_first_result_readable(spark):
    path = tables_dir("odd")
    for job in (jobs.mutual_friend_lists, jobs.export_mutual_friend_text, jobs.load_profile_lines):
        first = job(spark, path)
        second = job(spark, path)
        assert normalise(first.collect()) == normalise(second.collect())


def test_routed_lines_are_found_only_through_a_complete_run(spark):
    path = tables_dir("odd")
    jobs.route_landing_lines(spark, path)
    kept = sum(jobs.routed_lines(spark, path, f"parsed/{source}").count() for source in jobs.ROUTED_PARSERS)
    rejected = jobs.routed_lines(spark, path, "quarantine")
    assert kept > 0 and rejected.count() > 0
    assert rejected.where("reject_reason is null").isEmpty()
