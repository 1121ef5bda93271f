"""Jobs that keep stored results in step with the tables and landed lines they come from.

Each publishes its tables together through one log entry, after all of them
are written.  A stopped run therefore leaves the last release as it was, and
files that nothing refers to.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from amity import jobs
from amity.plans import graph, history, ingest, profiles, ratings
from amity.plans.catalogue import MERGED_MOVIES_SQL, affected_movies, merge_movie_lines, movie_means, rating_updates
from amity.sources import storage
from amity.sources.landing import parse_rating_lines, validate_lines
from amity.sources.tables import read_table, table_path
from amity.streaming.ratings import current_rating_table, valid_rating_versions

ANSWERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    f.__name__: f for f in (
        jobs.recommend_friends, jobs.friends_of_friends, jobs.mutual_friend_lists, jobs.mutual_friends, jobs.mutual_friend_labels,
        jobs.mutual_friend_profiles, jobs.top_by_friend_age, jobs.top_by_whole_friend_age, jobs.lowest_rated_audience, jobs.ratings_with_movies)
}
ANSWER_TABLES = ("friend_lists", "members", "pair_requests", "movies", "ratings", "viewers")

NIGHTLY_ANSWER_RELEASE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS answer, count(*) AS row_count FROM ({sql})" for name, sql in {
        "recommend_friends": graph.RECOMMEND_FRIENDS_SQL, "friends_of_friends": graph.FRIENDS_OF_FRIENDS_SQL,
        
        
        "top_by_friend_age": profiles.TOP_BY_FRIEND_AGE_SQL, "top_by_whole_friend_age": profiles.TOP_BY_WHOLE_FRIEND_AGE_SQL,
        "lowest_rated_audience": ratings.LOWEST_RATED_AUDIENCE_SQL, "ratings_with_movies": ratings.RATINGS_WITH_MOVIES_SQL}.items())


def _digest(spark: SparkSession, tables_dir: str, *tables: str) -> str:
    return storage.files_digest(spark, *[table_path(tables_dir, t) for t in tables])


def released_answers(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The tables of the current release by answer; empty before the first one."""
    folder = storage.job_folder(spark, "nightly_answer_release", tables_dir)
    return {name: spark.read.parquet(path) for name, path in storage.newest_release(spark, f"{folder}/releases").items()}


def nightly_answer_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computes the ten answers from one state of the tables and publishes them as one release.

    Every finished answer is logged with the state of the tables it was made
    from, so a run after a stop computes only what is missing.  When the
    tables change during a run, the answers are made again.  If the current
    release belongs to today's tables, it stays.  Returns each answer's
    ``row_count``.
    """
    folder = storage.job_folder(spark, "nightly_answer_release", tables_dir)
    while True:
        state, made = _digest(spark, tables_dir, *ANSWER_TABLES), {}
        for name, answer in ANSWERS.items():
            made[name] = storage.committed_path(spark, f"{folder}/answers", f"{name}/{state}")
            if made[name] is None:
                made[name] = f"{folder}/answers/data/{state}/{name}-{uuid.uuid4().hex}"
                answer(spark, tables_dir).write.parquet(made[name])
                storage.record(spark, f"{folder}/answers", made[name], f"{name}/{state}")
        if state == _digest(spark, tables_dir, *ANSWER_TABLES):
            break
    if storage.newest_release(spark, f"{folder}/releases") != made:
        storage.record_all(spark, f"{folder}/releases", made)
    counts = None
    for name, path in made.items():
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("answer"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def _news(spark: SparkSession, state_path: str | None, landing: DataFrame) -> tuple[DataFrame | None, dict]:
    """Lines landed since a stored state, or None when lines came late and all must be read; and the new state."""
    old = spark.read.parquet(state_path).first() if state_path else None
    since = F.lit(old["loaded_until"] if old else None).cast("timestamp")
    new = landing.agg(F.max("loaded_at").alias("loaded_until"), F.count(F.lit(1)).alias("lines"),
                      F.count(F.when(F.col("loaded_at") <= since, 1)).alias("old_lines")).first()
    state = {"loaded_until": new["loaded_until"], "lines": new["lines"]}
    if old is None or new["old_lines"] != old["lines"]:
        return None, state
    return (landing.where(F.col("loaded_at") > since) if old["loaded_until"] else landing), state


def _write(df: DataFrame, folder: str) -> str:
    path = f"{folder}/data/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def _write_state(spark: SparkSession, state: dict, folder: str) -> str:
    return _write(spark.createDataFrame([tuple(state.values())], "loaded_until timestamp, lines bigint"), folder)


def member_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each member's profile, with the time span in which it was valid.

    Closed versions are appended and never written again; each load replaces
    the open ones only, reading only the lines that have landed since the
    last load.  A history starts anew when the member table has changed or
    lines came later than others with a later time.
    """
    folder = f"{storage.job_folder(spark, 'member_profile_history', tables_dir)}/history"
    start = _digest(spark, tables_dir, "members")
    entries = storage.log_entries(spark, folder)
    last = storage.newest_release(spark, folder)
    landing = read_table(spark, tables_dir, "landing_lines").where(F.col("source") == "profiles")
    new, state = _news(spark, last["state"] if last.get("start") == start else None, landing)
    if new is None:
        current, new, last = history.first_versions(read_table(spark, tables_dir, "members")), landing, {"start": start, "begun": uuid.uuid4().hex}
    else:
        current = spark.read.parquet(last["open"]).drop("valid_to")
    closed = [e.path for e in entries if e.key == f"closed/{last['begun']}"]
    if "open" not in last or not new.isEmpty():
        updates = storage.write_round(history.profile_updates(new))
        changed = storage.write_round(history.extend_history(current, updates))
        unchanged = current.join(updates.select("user_id").distinct(), "user_id", "left_anti").withColumn("valid_to", F.lit(None).cast("timestamp"))
        closed.append(_write(changed.where("valid_to is not null"), folder))
        last = {**last, "open": _write(changed.where("valid_to is null").unionByName(unchanged), folder), "state": _write_state(spark, state, folder)}
        storage.record_all(spark, folder, {**{k: last[k] for k in ("start", "begun", "open", "state")}, f"closed/{last['begun']}": closed[-1]})
    return spark.read.schema(history.HISTORY_SCHEMA).parquet(last["open"], *closed)


def refresh_movie_means_after_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies landed movie and rating lines and brings the movies' mean ratings up to date.

    The current ratings grow by the landed ones, and are merged when read.
    Only movies that new lines name get a new mean; all others are taken over
    from the last release.  Applying lines again changes nothing, because the
    latest rating of a viewer wins however often it is added.
    """
    folder = storage.job_folder(spark, "refresh_movie_means_after_updates", tables_dir)
    start = _digest(spark, tables_dir, "movies", "ratings")
    current = current_rating_table(spark, f"{folder}/ratings/{start}")
    last = storage.newest_release(spark, f"{folder}/means")
    landing = read_table(spark, tables_dir, "landing_lines").where(F.col("source").isin("movies", "ratings"))
    new, state = _news(spark, last["state"] if last.get("start") == start else None, landing)
    if new is None:
        last, new = {}, landing
        current.append(current.merge(valid_rating_versions(read_table(spark, tables_dir, "ratings"))), 0)
    elif new.isEmpty():
        return spark.read.parquet(last["means"])
    catalogue = spark.read.parquet(last["catalogue"]) if last else read_table(spark, tables_dir, "movies")
    updates = storage.write_round(current.merge(rating_updates(new)))
    current.append(updates, current.next_number())
    catalogue_path = _write(merge_movie_lines(catalogue, new), f"{folder}/means")
    merged = spark.read.parquet(catalogue_path)
    if last:
        named = storage.write_round(affected_movies(new, updates))
        refreshed = movie_means(merged.join(named, "movie_id", "left_semi"), current.read().join(named, "movie_id", "left_semi"))
        means = spark.read.parquet(last["means"]).join(named, "movie_id", "left_anti").unionByName(refreshed)
    else:
        means = movie_means(merged, current.read())
    paths = {"start": start, "catalogue": catalogue_path, "means": _write(means, f"{folder}/means"), "state": _write_state(spark, state, f"{folder}/means")}
    storage.record_all(spark, f"{folder}/means", paths)
    return spark.read.parquet(paths["means"])


LOADED_KEYS = {"friend_lists": ["user_id"], "members": ["user_id"], "movies": ["movie_id"], "ratings": ["user_id", "movie_id"], "viewers": ["user_id"]}


def updated_tables(tables: dict[str, DataFrame], landing: DataFrame) -> dict[str, DataFrame]:
    """The five tables with one row per key, after the landed lines of each were applied."""
    rated = parse_rating_lines(landing.where(F.col("source") == "ratings")).where("user_id is not null and movie_id is not null")
    rated = rated.withColumn("ingested_at", F.col("loaded_at")).select(*tables["ratings"].columns)
    return {"friend_lists": ingest.merge_adjacency_updates(tables["friend_lists"], landing),
            "members": ingest.merge_profile_updates(tables["members"], landing),
            "movies": merge_movie_lines(tables["movies"], landing),
            "ratings": ratings.upsert_latest_ratings(tables["ratings"].unionByName(rated)),
            "viewers": ingest.merge_viewer_updates(tables["viewers"], landing)}


def load_counts(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """``table_name, row_count, added, changed`` of one table, comparing the rows of equal keys."""
    keys = LOADED_KEYS[name]
    rows = F.struct(*[c for c in after.columns if c not in keys])
    both = after.select(*keys, rows.alias("new")).join(before.select(*keys, rows.alias("old")), keys, "left")
    old = F.col("old")
    return both.agg(F.count(F.lit(1)).alias("row_count"), F.count(F.when(old.isNull(), 1)).alias("added"),
                    F.count(F.when(old.isNotNull() & ~old.eqNullSafe(F.col("new")), 1)).alias("changed")).select(F.lit(name).alias("table_name"), "*")


def loaded_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five tables, and the ``quarantine`` of rejected lines, of the last finished load; empty before the first one."""
    release = storage.newest_release(spark, f"{storage.job_folder(spark, 'daily_table_load', tables_dir)}/tables")
    return {name: spark.read.parquet(release[name]) for name in (*LOADED_KEYS, "quarantine") if release}


def daily_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all landed lines to the five tables they belong to, and reports what was added and changed.

    The new tables, the rejected lines and the report become current
    together.  A load of lines and tables that have been loaded already
    returns its report and writes nothing.
    """
    folder = f"{storage.job_folder(spark, 'daily_table_load', tables_dir)}/tables"
    state, last = _digest(spark, tables_dir, *LOADED_KEYS, "landing_lines"), storage.newest_release(spark, folder)
    if last.get("state") != state:
        tables, landing = {name: read_table(spark, tables_dir, name) for name in LOADED_KEYS}, read_table(spark, tables_dir, "landing_lines")
        before, report = updated_tables(tables, landing.where("false")), None
        last = {name: _write(table, folder) for name, table in updated_tables(tables, landing).items()}
        for name in LOADED_KEYS:
            counts = load_counts(name, before[name], spark.read.parquet(last[name]))
            report = counts if report is None else report.unionByName(counts)
        last |= {"state": state, "report": _write(report, folder),
                 "quarantine": _write(validate_lines(landing).where("reject_reason is not null"), folder)}
        storage.record_all(spark, folder, last)
    return spark.read.parquet(last["report"])


def _load_counts_sql(name: str, after: str, before: str) -> str:
    keys = ", ".join(LOADED_KEYS[name])
    return f"""
SELECT '{name}' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE b.old IS NULL) AS added,
       count(*) FILTER (WHERE b.old IS NOT NULL AND b.old <> a.new) AS changed
FROM (SELECT {keys}, to_json(t)::VARCHAR AS new FROM ({after}) t) a LEFT JOIN (SELECT {keys}, to_json(t)::VARCHAR AS old FROM ({before}) t) b USING ({keys})"""


_VIEWER_UPDATES_SQL = f"""
SELECT user_id, gender, age, occupation, zip FROM ({ingest.LOAD_VIEWER_LINES_SQL}) JOIN (SELECT line_id, loaded_at FROM landing_lines) USING (line_id)
WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY loaded_at DESC, line_id DESC) = 1"""
_LANDED_RATINGS_SQL = f"""(
SELECT user_id, movie_id, rating, rated_at, ingested_at FROM ratings UNION ALL
SELECT user_id, movie_id, rating, rated_at, loaded_at FROM ({ingest.LOAD_RATING_LINES_SQL}) JOIN (SELECT line_id, loaded_at FROM landing_lines) USING (line_id)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"""
_NO_LINES = "(SELECT * FROM landing_lines WHERE false)"

DAILY_TABLE_LOAD_SQL = "\nUNION ALL\n".join(_load_counts_sql(name, after, before) for name, after, before in [
    *[(name, sql, sql.replace("landing_lines", _NO_LINES)) for name, sql in (
        ("friend_lists", ingest.MERGE_ADJACENCY_UPDATES_SQL), ("members", ingest.MERGE_PROFILE_UPDATES_SQL),
        ("movies", MERGED_MOVIES_SQL))],
    ("ratings", ratings.UPSERT_LATEST_RATINGS_SQL.replace("FROM ratings", f"FROM {_LANDED_RATINGS_SQL}"), ratings.UPSERT_LATEST_RATINGS_SQL),
    ("viewers", f"SELECT * FROM ({_VIEWER_UPDATES_SQL}) UNION ALL SELECT user_id, gender, age, occupation, zip FROM viewers "
                f"WHERE user_id NOT IN (SELECT user_id FROM ({_VIEWER_UPDATES_SQL}))", "SELECT user_id, gender, age, occupation, zip FROM viewers")])
