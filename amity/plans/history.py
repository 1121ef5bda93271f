"""Versions of member profiles with the time spans in which they were valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from amity.plans.ingest import MEMBER_COLUMNS, PROFILE_LINES_SQL
from amity.sources.landing import parse_profile_lines

VALUES = MEMBER_COLUMNS[1:]
HISTORY_SCHEMA = "user_id bigint, version int, " + "".join(f"{c} string, " for c in VALUES) + "valid_from timestamp, valid_to timestamp"

MEMBER_PROFILE_HISTORY_SQL = f"""
WITH {PROFILE_LINES_SQL},
versions AS (
  SELECT DISTINCT user_id, {', '.join(VALUES)}, CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM members
  UNION ALL
  SELECT user_id, {', '.join(VALUES)}, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, loaded_at ORDER BY line_id DESC) AS rn FROM prof_valid) WHERE rn = 1),
marked AS (
  SELECT *, lag(row({', '.join(VALUES)})) OVER w IS NOT DISTINCT FROM row({', '.join(VALUES)}) AND row_number() OVER w > 1 AS same
  FROM versions WINDOW w AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST))
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, {', '.join(VALUES)}, valid_from, lead(valid_from) OVER w AS valid_to
FROM marked WHERE NOT same WINDOW w AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
"""


def profile_updates(landing: DataFrame) -> DataFrame:
    """Valid profile lines, one per member and ``loaded_at``: that with the largest ``line_id``."""
    parsed = parse_profile_lines(landing.where(F.col("source") == "profiles")).where(F.col("reject_reason").isNull())
    newest = parsed.groupBy("user_id", F.col("loaded_at").alias("valid_from")).agg(F.max(F.struct("line_id", *VALUES)).alias("line"))
    return newest.select("user_id", *[F.col(f"line.{c}").alias(c) for c in VALUES], "valid_from")


def first_versions(members: DataFrame) -> DataFrame:
    """The member table as open versions; repeated rows are copies."""
    return members.select(*MEMBER_COLUMNS).dropDuplicates(["user_id"]).select(
        "user_id", F.lit(1).alias("version"), *VALUES, F.lit(None).cast("timestamp").alias("valid_from"))


def extend_history(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Versions of the updated members from their open one on, with ``valid_to``.

    ``current`` has every member's open version.  Members without an update
    are left out.  An update that changes nothing makes no version.
    """
    known = current.select("user_id", "version", *VALUES, "valid_from").join(updates.select("user_id").distinct(), "user_id", "left_semi")
    both = known.unionByName(updates.withColumn("version", F.lit(None).cast("int")))
    order = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("valid_from"))
    values = F.struct(*VALUES)
    changed = both.withColumn("place", F.row_number().over(order)).withColumn("before", F.lag(values).over(order)).where(
        (F.col("place") == 1) | ~F.col("before").eqNullSafe(values))
    earlier = F.coalesce(F.max("version").over(Window.partitionBy("user_id")) - 1, F.lit(0))
    return changed.select("user_id", (earlier + F.row_number().over(order)).cast("int").alias("version"), *VALUES, "valid_from",
                          F.lead("valid_from").over(order).alias("valid_to"))
