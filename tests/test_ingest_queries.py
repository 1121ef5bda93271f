import pytest
from pyspark.sql import functions as F

from amity import jobs
from amity.plans import ingest, profiles
from tests.conftest import assert_matches_sql, normalise, tables_dir

CASES = [
    (jobs.load_adjacency_lines, ingest.LOAD_ADJACENCY_LINES_SQL),
    (jobs.load_profile_lines, ingest.LOAD_PROFILE_LINES_SQL),
    (jobs.load_movie_lines, ingest.LOAD_MOVIE_LINES_SQL),
    (jobs.load_rating_lines, ingest.LOAD_RATING_LINES_SQL),
    (jobs.load_viewer_lines, ingest.LOAD_VIEWER_LINES_SQL),
    (jobs.route_landing_lines, ingest.ROUTE_LANDING_LINES_SQL),
    (jobs.merge_profile_updates, ingest.MERGE_PROFILE_UPDATES_SQL),
    (jobs.merge_adjacency_updates, ingest.MERGE_ADJACENCY_UPDATES_SQL),
    (jobs.refresh_recommendations_after_updates, ingest.REFRESH_RECOMMENDATIONS_SQL),
    (jobs.profile_quality_report, profiles.PROFILE_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingest_query_matches_sql(spark, job, sql, scale):
    path = tables_dir(scale)
    assert_matches_sql(job(spark, path), sql, path)


def test_merges_are_idempotent(spark):
    path = tables_dir("odd")
    first = normalise(jobs.merge_profile_updates(spark, path).collect())
    again = normalise(jobs.merge_profile_updates(spark, path).collect())
    assert first == again
    first = normalise(jobs.merge_adjacency_updates(spark, path).collect())
    assert first == normalise(jobs.merge_adjacency_updates(spark, path).collect())


def test_recommendation_text_round_trips(spark):
    path = tables_dir("odd")
    lines = jobs.export_recommendation_text(spark, path)
    assert lines.columns == ["line"]
    back = jobs.read_recommendation_text(spark, lines.inputFiles()[0].rpartition("/")[0])
    assert normalise(back.collect()) == normalise(jobs.recommend_friends(spark, path).collect())
    assert lines.count() == back.count()


def test_mutual_friend_text_has_one_line_per_pair(spark):
    path = tables_dir("odd")
    lines = jobs.export_mutual_friend_text(spark, path)
    lists = jobs.mutual_friend_lists(spark, path)
    expected = lists.select(F.concat_ws("\t", "pair_key", F.array_join("mutual_friends", ",")).alias("line"))
    assert normalise(lines.collect()) == normalise(expected.collect())


def test_friend_age_chain_resumes_to_the_same_answer(spark, tmp_path):
    path = tables_dir("odd")
    previous = spark.conf.get("amity.output.dir")
    try:
        spark.conf.set("amity.output.dir", str(tmp_path))
        folder = jobs.storage.job_folder(spark, "friend_age_chain_resume", path)
        # A stage stopped midway by another run: files that no log entry points to.
        spark.createDataFrame([("999\t1.0",)], "value string").write.text(f"{folder}/runs/stopped/means")
        want = normalise(jobs.top_by_friend_age(spark, path).collect())
        assert normalise(jobs.friend_age_chain_resume(spark, path).collect()) == want
        done = jobs.storage.committed_path(spark, f"{folder}/stages", "means")
        assert done is not None and "stopped" not in done
        # A later run finds every stage in the log and resumes from it.
        assert normalise(jobs.friend_age_chain_resume(spark, path).collect()) == want
        assert jobs.storage.committed_path(spark, f"{folder}/stages", "means") == done
    finally:
        spark.conf.set("amity.output.dir", previous)
