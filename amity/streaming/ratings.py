"""Streaming ingestion, deduplication and aggregation of rating events.

Each job reads the ratings table as a file stream and keeps its progress and
state in a checkpoint folder.  Appended rows go through Spark's file sink,
whose own commit log makes every row land exactly once.  Keyed results are change
tables: each batch is reduced on its own and appended, and the batches are
merged when the table is read.  So no batch reads or rewrites what came
before, nothing has to stay in memory, and rows may arrive in any order.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import DataStreamWriter

from amity.functions.text import parse_unix_seconds
from amity.sources.changes import ChangeTable, latest, summed
from amity.sources.tables import RATINGS_SCHEMA

LATE_AFTER = "2 hours"
SESSION_GAP = 24 * 3600
# Ratings of one task when a viewer's sessions are found; they fit its memory.
RATINGS_PER_TASK = 500_000

# Final tables of the stream jobs, stated over the whole ratings table.
STREAM_RATING_INGEST_SQL = """
SELECT user_id, movie_id, rating, to_timestamp(CAST(trim(rated_at, ' ') AS BIGINT)) AS rated_at, ingested_at
FROM ratings WHERE rating BETWEEN 1 AND 5 AND regexp_full_match(trim(rated_at, ' '), '[+-]?[0-9]+')
"""

STREAM_DEDUP_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_at, ingested_at FROM ratings"

STREAM_HOURLY_RATING_COUNTS_SQL = """
WITH t AS (
  SELECT movie_id, ingested_at, to_timestamp(CAST(trim(rated_at, ' ') AS BIGINT)) AS ev FROM ratings
  WHERE regexp_full_match(trim(rated_at, ' '), '[+-]?[0-9]+')
    AND TRY_CAST(trim(rated_at, ' ') AS BIGINT) BETWEEN -62135596800 AND 253402300799)
SELECT movie_id, time_bucket(INTERVAL 1 HOUR, ev) AS window_start, count(*) AS row_count
FROM t WHERE ingested_at <= ev + INTERVAL 2 HOUR GROUP BY 1, 2
"""

STREAM_RATING_SESSIONS_SQL = f"""
WITH t AS (
  SELECT DISTINCT user_id, movie_id, TRY_CAST(trim(rated_at, ' ') AS BIGINT) AS ts FROM ratings
  WHERE regexp_full_match(trim(rated_at, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(rated_at, ' ') AS BIGINT) BETWEEN -62135596800 AND 253402300799),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > {SESSION_GAP}, true) AS opens FROM t),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts)) AS session_end, count(DISTINCT movie_id) AS movie_count
FROM n GROUP BY user_id, session
"""

STREAM_RATING_CHANGES_SQL = """
WITH v AS (
  SELECT user_id, movie_id, ingested_at, struct_pack(ts := CAST(trim(rated_at, ' ') AS BIGINT), at := ingested_at, stars := rating) AS version
  FROM ratings WHERE rating BETWEEN 1 AND 5 AND regexp_full_match(trim(rated_at, ' '), '[+-]?[0-9]+')),
t AS (SELECT DISTINCT user_id, movie_id, ingested_at FROM v),
c AS (
  SELECT t.user_id, t.movie_id, t.ingested_at, max(v.version).stars AS new_rating
  FROM t JOIN v ON v.user_id = t.user_id AND v.movie_id = t.movie_id AND v.ingested_at <= t.ingested_at GROUP BY 1, 2, 3),
b AS (SELECT *, lag(new_rating) OVER (PARTITION BY user_id, movie_id ORDER BY ingested_at) AS old_rating FROM c)
SELECT user_id, movie_id, ingested_at, old_rating, new_rating FROM b WHERE old_rating IS DISTINCT FROM new_rating
"""

FILES_PER_TRIGGER_CONF = "amity.stream.maxFilesPerTrigger"


def ratings_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ratings table as a stream of new files (one file or a folder of part files).

    ``max_files_per_trigger`` (or the ``amity.stream.maxFilesPerTrigger``
    setting) bounds how many files one micro-batch takes.
    """
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    max_files_per_trigger = max_files_per_trigger or spark.conf.get(FILES_PER_TRIGGER_CONF, None)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/ratings.parquet*")


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Adds ``reject_reason`` (null when valid) and typed ``rated_ts`` (Unix seconds)."""
    ts = parse_unix_seconds(F.col("rated_at"))
    reason = (F.when(F.col("rating").isNull(), F.lit("missing rating"))
               .when(~F.col("rating").between(1, 5), F.lit("rating out of range"))
               .when(ts.isNull(), F.lit("rated_at not an integer")))
    return ratings.withColumn("rated_ts", ts).withColumn("reject_reason", reason)


def typed_valid(validated: DataFrame) -> DataFrame:
    """Valid rows with ``rated_at`` as a timestamp, in the stored column order."""
    return (validated.where(F.col("reject_reason").isNull())
            .select("user_id", "movie_id", "rating", F.timestamp_seconds("rated_ts").alias("rated_at"),
                    "ingested_at"))


def hourly_counts(ratings: DataFrame, late_after: str = LATE_AFTER) -> tuple[DataFrame, DataFrame]:
    """``(counts, late)``: per movie and UTC hour of rating time, the rows that arrived in time, and the other rows.

    A row is late when its ``ingested_at`` is more than ``late_after`` past its
    rating time.
    """
    seconds = parse_unix_seconds(F.col("rated_at"))
    timed = ratings.withColumn("event_time", F.timestamp_seconds(seconds)).where("event_time is not null")
    is_late = F.col("ingested_at") > F.col("event_time") + F.expr(f"INTERVAL {late_after}")
    counts = (timed.where(~is_late).groupBy("movie_id", F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("row_count"))
              .select("movie_id", F.col("w.start").alias("window_start"), "row_count"))
    return counts, timed.where(is_late).drop("event_time")


class HourlyCounts:
    """Counts per movie and hour, with side tables of late rows and of closed windows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.counts = ChangeTable(spark, f"{folder}/table", summed("movie_id", "window_start"))
        self.late = ChangeTable(spark, f"{folder}/late", lambda rows: rows)
        self.clock = ChangeTable(spark, f"{folder}/clock", lambda rows: rows.agg(F.max("newest").alias("newest")))
        self.closed = ChangeTable(spark, f"{folder}/closed", latest("movie_id", "window_start", by=("batch",)))

    def add(self, batch: DataFrame, number: int) -> None:
        """Count a batch, then close the windows whose end ``ingested_at`` has passed by two hours.

        A window closes once and keeps its count, unless a file that comes out
        of order holds more of its rows; then its new count replaces the old.
        """
        counts, late = hourly_counts(batch)
        before = self.clock.read()
        before = before.first()["newest"] if before else None
        self.late.append(late, number)
        self.counts.append(counts, number)
        newest = max(filter(None, [before, batch.agg(F.max("ingested_at")).first()[0]]), default=None)
        ends = F.col("window_start") + F.expr(f"INTERVAL 1 hour {LATE_AFTER}")
        whole = self.counts.read().where(ends < F.lit(newest))
        if before is not None:
            touched = whole.join(counts.select("movie_id", "window_start"), ["movie_id", "window_start"], "left_semi")
            whole = whole.where(ends >= F.lit(before)).unionByName(touched.where(ends < F.lit(before)))
        self.closed.append(whole.withColumn("batch", F.lit(number)), number)
        self.clock.append(batch.sparkSession.createDataFrame([(newest,)], "newest timestamp"), number)


def movie_rating_state(ratings: DataFrame) -> DataFrame:
    """``movie_id, rating_count, rating_sum`` over non-null ratings."""
    return (ratings.where(F.col("rating").isNotNull()).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("rating_sum")))


def movie_rating_table(spark: SparkSession, folder: str) -> ChangeTable:
    return ChangeTable(spark, folder, summed("movie_id"))


def valid_rating_versions(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, rated_ts, ingested_at, rating`` of valid rows."""
    valid = validate_ratings(ratings).where(F.col("reject_reason").isNull())
    return valid.select("user_id", "movie_id", "rated_ts", "ingested_at", "rating")


def current_rating_table(spark: SparkSession, folder: str) -> ChangeTable:
    """One rating per viewer and movie: the latest by rating time, then arrival, then the larger one."""
    return ChangeTable(spark, folder, latest("user_id", "movie_id", by=("rated_ts", "ingested_at", "rating")))


def lasting_versions(versions: DataFrame) -> DataFrame:
    """The versions that were current at some time, given when each row arrived.

    The others never show: a row with a later rating time was there before
    them.  Applied to its own result and new rows, this gives what all rows
    together would.
    """
    arrived = versions.groupBy("user_id", "movie_id", "ingested_at").agg(F.max(F.struct("rated_ts", "ingested_at", "rating")).alias("version"))
    earlier = Window.partitionBy("user_id", "movie_id").orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    best = arrived.withColumn("before", F.max("version").over(earlier))
    return best.where("before is null or version > before").select("user_id", "movie_id", "version.*").select(*versions.columns)


def rating_version_table(spark: SparkSession, folder: str) -> ChangeTable:
    """All versions that were ever current; the newest of each viewer and movie is their rating today."""
    return ChangeTable(spark, folder, lasting_versions)


def rating_changes(versions: DataFrame) -> DataFrame:
    """``user_id, movie_id, ingested_at, old_rating, new_rating``: when the stars of a current rating changed."""
    before = F.lag("rating").over(Window.partitionBy("user_id", "movie_id").orderBy("ingested_at"))
    changed = versions.withColumn("old_rating", before).where("old_rating is null or old_rating <> rating")
    return changed.select("user_id", "movie_id", "ingested_at", "old_rating", F.col("rating").alias("new_rating"))


def sessions(events: DataFrame, longest_gap: int = SESSION_GAP) -> DataFrame:
    """``user_id, sessions``: each viewer's runs of ratings with at most ``longest_gap`` seconds between one and the next.

    ``events`` has ``user_id, second, movie_id``.  A session has its first and
    last second and the number of distinct movies.
    """
    order = Window.partitionBy("user_id").orderBy("second")
    opens = F.coalesce(F.col("second") - F.lag("second").over(order) > longest_gap, F.lit(True)).cast("int")
    numbered = events.withColumn("opens", opens).withColumn("session", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    found = numbered.groupBy("user_id", "session").agg(F.struct(
        F.min("second").alias("first"), F.max("second").alias("last"), F.count_distinct("movie_id").alias("movie_count")).alias("found"))
    return found.groupBy("user_id").agg(F.collect_list("found").alias("sessions"))


def _distinct_by_user(rows: DataFrame) -> DataFrame:
    """The distinct rows, all those of a user in one partition.

    Few rows repeat, so they are dealt before repeats are looked for; a task
    would otherwise hold all rows of the files that it reads.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, ceil(rows.count() / RATINGS_PER_TASK))
    return rows.repartition(tasks, "user_id").distinct()


class RatingSessions:
    """The sessions of all viewers so far, brought up to date for the viewers of each batch.

    Late rows can extend or join sessions, so a viewer's sessions are found
    anew from all their ratings and take the place of those before.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.events = ChangeTable(spark, f"{folder}/events", _distinct_by_user)
        self.found = ChangeTable(spark, f"{folder}/sessions", latest("user_id", by=("batch",)))

    def add(self, batch: DataFrame, number: int) -> None:
        rows = batch.select("user_id", parse_unix_seconds(F.col("rated_at")).alias("second"), "movie_id").where("second is not null")
        rows = _distinct_by_user(rows)
        self.events.append(rows, number)
        touched = self.events.read().join(rows.select("user_id").distinct(), "user_id", "left_semi")
        self.found.append(sessions(touched).select("user_id", F.lit(number).alias("batch"), "sessions"), number)

    def read(self) -> DataFrame | None:
        """``user_id, session_start, session_end, movie_count``, or None before the first batch."""
        found = self.found.read()
        return found and found.select("user_id", F.explode("sessions").alias("s")).select(
            "user_id", F.timestamp_seconds("s.first").alias("session_start"), F.timestamp_seconds("s.last").alias("session_end"), "s.movie_count")


def add_unseen(table: ChangeTable, batch: DataFrame, number: int) -> None:
    """Append the distinct rows of a batch that ``table`` does not hold yet.

    Equal rows have equal ``ingested_at``, so of the kept rows only those from
    the batch's span of time are read.
    """
    rows, kept = batch.distinct(), table.read()
    if kept is not None:
        first, last = batch.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        span = kept.where(F.col("ingested_at").between(F.lit(first), F.lit(last))) if first else kept.where("false")
        same = [rows[c].eqNullSafe(span[c]) for c in rows.columns]
        rows = rows.join(span, same, "left_anti")
    table.append(rows, number)


def run_batches(spark: SparkSession, tables_dir: str, checkpoint: str, add: Callable[[DataFrame, int], None]) -> None:
    """Hand every micro-batch of ratings that is available now to ``add``, with its number."""
    def apply(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            add(batch, number)
        finally:
            batch.unpersist()

    run_to_completion(ratings_stream(spark, tables_dir).writeStream.foreachBatch(apply), checkpoint)


def run_to_completion(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
