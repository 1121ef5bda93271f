"""Stored results that are brought up to date from what is new."""

import pytest
from pyspark.sql import functions as F

from amity import jobs, upkeep
from amity.plans import catalogue, history
from amity.sources import storage
from tests.conftest import assert_matches_sql, normalise, tables_dir

CASES = [(upkeep.nightly_answer_release, upkeep.NIGHTLY_ANSWER_RELEASE_SQL), (upkeep.member_profile_history, history.MEMBER_PROFILE_HISTORY_SQL),
         (upkeep.refresh_movie_means_after_updates, catalogue.REFRESH_MOVIE_MEANS_SQL), (upkeep.daily_table_load, upkeep.DAILY_TABLE_LOAD_SQL)]


@pytest.mark.parametrize("job,sql", CASES[1:3], ids=[c[0].__name__ for c in CASES[1:3]])
@pytest.mark.parametrize("order", [(0, 1, 2), (1, 0, 2)], ids=["in order", "late"])
def test_lines_landing_in_parts_equal_all_at_once(spark, tmp_path, job, sql, order):
    source = tables_dir("sf0.01")
    for name in ("members", "movies", "ratings"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    lines = spark.read.parquet(f"{source}/landing_lines.parquet")
    times = [r[0] for r in lines.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    closed = set()
    for part in order:
        own = times[part * len(times) // 3:(part + 1) * len(times) // 3]
        lines.where(F.col("loaded_at").isin(own)).write.mode("append").parquet(f"{tmp_path}/landing_lines.parquet")
        result = job(spark, str(tmp_path))
        if job is upkeep.member_profile_history:
            files = set(result.inputFiles())
            assert order != (0, 1, 2) or closed <= files  # closed versions are never written again
            closed = {f for f in files if not spark.read.parquet(f).where("valid_to is not null").isEmpty()}
    assert_matches_sql(result, sql, source)


def test_open_versions_are_the_merged_profiles(spark):
    path = tables_dir("sf0.01")
    still = upkeep.member_profile_history(spark, path).where("valid_to is null").drop("version", "valid_from", "valid_to")
    assert normalise(still.collect()) == normalise(jobs.merge_profile_updates(spark, path).collect())


def test_a_stopped_release_leaves_the_old_one(spark, tmp_path, monkeypatch):
    source = tables_dir("odd")
    for name in upkeep.ANSWER_TABLES[1:]:
        (tmp_path / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    lists = spark.read.parquet(f"{source}/friend_lists.parquet")
    lists.write.parquet(f"{tmp_path}/friend_lists.parquet")
    path, made = str(tmp_path), []
    names = ["friends_of_friends", "mutual_friends", "top_by_friend_age"]

    def counted(name, stop=False):
        def answer(session, folder):
            if stop:
                raise RuntimeError("stopped for the test")
            made.append(name)
            return getattr(jobs, name)(session, folder)
        return answer

    monkeypatch.setattr(upkeep, "ANSWERS", {n: counted(n) for n in names})
    upkeep.nightly_answer_release(spark, path)
    before = {n: normalise(t.collect()) for n, t in upkeep.released_answers(spark, path).items()}
    lists.limit(50).write.mode("append").parquet(f"{tmp_path}/friend_lists.parquet")
    spark.createDataFrame([(1, [7, 8, 9, 10])], "user_id long, friends array<long>").write.mode("append").parquet(f"{tmp_path}/friend_lists.parquet")
    monkeypatch.setattr(upkeep, "ANSWERS", {n: counted(n, stop=n == names[2]) for n in names})
    with pytest.raises(RuntimeError):
        upkeep.nightly_answer_release(spark, path)
    assert {n: normalise(t.collect()) for n, t in upkeep.released_answers(spark, path).items()} == before
    made.clear()
    monkeypatch.setattr(upkeep, "ANSWERS", {n: counted(n) for n in names})
    upkeep.nightly_answer_release(spark, path)
    assert made == names[2:]  # the finished answers are taken over
    assert normalise(upkeep.released_answers(spark, path)[names[0]].collect()) == normalise(jobs.friends_of_friends(spark, path).collect())
    folder = storage.job_folder(spark, "nightly_answer_release", path)
    assert len({e.sequence for e in storage.log_entries(spark, f"{folder}/releases")}) == 2


def test_lines_loaded_again_add_and_change_nothing(spark):
    path = tables_dir("sf0.01")
    assert_matches_sql(upkeep.daily_table_load(spark, path), upkeep.DAILY_TABLE_LOAD_SQL, path)
    loaded = upkeep.loaded_tables(spark, path)
    assert loaded.pop("quarantine").count() == sum(r.rejected for r in jobs.route_landing_lines(spark, path).collect())
    text = loaded["ratings"].withColumn("rated_at", F.unix_timestamp("rated_at").cast("string"))
    again = upkeep.updated_tables(loaded | {"ratings": text}, spark.read.parquet(f"{path}/landing_lines.parquet"))
    for name, table in loaded.items():
        assert tuple(upkeep.load_counts(name, table, again[name]).first()) == (name, table.count(), 0, 0)


def test_a_stopped_load_leaves_the_old_tables(spark, tmp_path, monkeypatch):
    source = tables_dir("odd")
    for name in upkeep.LOADED_KEYS:
        (tmp_path / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    lines = spark.read.parquet(f"{source}/landing_lines.parquet")
    lines.where("line_id % 2 = 0").write.parquet(f"{tmp_path}/landing_lines.parquet")
    path = str(tmp_path)
    assert upkeep.loaded_tables(spark, path) == {}
    upkeep.daily_table_load(spark, path)
    before = {n: t.inputFiles() for n, t in upkeep.loaded_tables(spark, path).items()}
    lines.where("line_id % 2 = 1").write.mode("append").parquet(f"{tmp_path}/landing_lines.parquet")

    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setattr(upkeep, "load_counts", stop)
        upkeep.daily_table_load(spark, path)
    assert {n: t.inputFiles() for n, t in upkeep.loaded_tables(spark, path).items()} == before
    assert_matches_sql(upkeep.daily_table_load(spark, path), upkeep.DAILY_TABLE_LOAD_SQL, source)
