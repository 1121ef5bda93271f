"""Queries over member profiles: ages, labels, addresses and friend-age rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from amity.functions.dates import age_years, parse_birth_date
from amity.functions.profiles import profile_address, profile_label
from amity.operators.graph import as_edges
from amity.operators.relational import global_rank, top_k
from amity.plans.graph import FRIEND_EDGES_SQL

AS_OF = dt.date(2016, 3, 1)

# Age on 2016-03-01 of every distinct member, in DuckDB terms.
MEMBER_AGES_SQL = """
WITH m AS (SELECT DISTINCT user_id, trim(birth_text, ' ') AS t FROM members),
d AS (
  SELECT user_id,
         CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(t, '%m/%d/%Y')::DATE END AS birth_date
  FROM m)
SELECT user_id, birth_date,
       CASE WHEN birth_date <= DATE '2016-03-01' THEN CAST(
         2016 - year(birth_date) - CASE WHEN 301 < month(birth_date) * 100 + day(birth_date) THEN 1 ELSE 0 END
         AS INTEGER) END AS age
FROM d
"""

PROFILE_LABELS_SQL = """
SELECT DISTINCT user_id, coalesce(first_name, '') || ':' || coalesce(zip, '') AS label,
       coalesce(street, '') || ',' || coalesce(city, '') || ',' || coalesce(state, '') AS address
FROM members
"""

_FRIEND_AGES_SQL = f"""{FRIEND_EDGES_SQL},
ages AS ({MEMBER_AGES_SQL}),
fa AS (SELECT e.user_id, a.age FROM edges e JOIN ages a ON a.user_id = e.friend_id WHERE a.age IS NOT NULL),
means AS (
  SELECT user_id, count(*) AS friends_with_age, avg(age) AS avg_age,
         CAST(sum(age) // count(*) AS BIGINT) AS whole_avg_age
  FROM fa GROUP BY user_id),
addr AS (
  SELECT DISTINCT user_id, coalesce(street, '') || ',' || coalesce(city, '') || ',' || coalesce(state, '') AS address
  FROM members)"""

FRIEND_AGE_MEANS_SQL = f"WITH {_FRIEND_AGES_SQL} SELECT * FROM means"

TOP_BY_FRIEND_AGE_SQL = f"""
WITH {_FRIEND_AGES_SQL},
top AS (SELECT user_id, avg_age FROM means ORDER BY avg_age DESC, user_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY t.avg_age DESC, t.user_id) AS INTEGER) AS rank,
       t.user_id, a.address, t.avg_age
FROM top t LEFT JOIN addr a USING (user_id)
"""

TOP_BY_WHOLE_FRIEND_AGE_SQL = f"""
WITH {_FRIEND_AGES_SQL},
top AS (
  SELECT m.user_id, m.whole_avg_age FROM means m SEMI JOIN addr a USING (user_id)
  ORDER BY m.whole_avg_age DESC, m.user_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY t.whole_avg_age DESC, t.user_id) AS INTEGER) AS rank,
       t.user_id, a.address, t.whole_avg_age AS avg_age
FROM top t JOIN addr a USING (user_id)
"""

RANK_USERS_BY_FRIEND_AGE_SQL = f"""
WITH {_FRIEND_AGES_SQL}
SELECT row_number() OVER (ORDER BY avg_age DESC, user_id) AS rank, user_id, avg_age FROM means
"""

PROFILE_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM members),
b AS (
  SELECT *, CASE WHEN regexp_full_match(trim(birth_text, ' '), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                 THEN try_strptime(trim(birth_text, ' '), '%m/%d/%Y')::DATE END AS bd
  FROM d)
SELECT 'missing_first_name' AS "check", count(*) FILTER (WHERE first_name IS NULL OR trim(first_name, ' ') = '') AS failing FROM b
UNION ALL SELECT 'bad_birth_date', count(*) FILTER (WHERE bd IS NULL) FROM b
UNION ALL SELECT 'future_birth_date', count(*) FILTER (WHERE bd > DATE '2016-03-01') FROM b
UNION ALL SELECT 'bad_zip', count(*) FILTER (WHERE zip IS NULL OR NOT regexp_full_match(zip, '[0-9]{{5}}')) FROM b
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM members) - (SELECT count(*) FROM d)
"""


def distinct_members(members: DataFrame) -> DataFrame:
    """One row per member id; repeated rows of an id are copies of each other."""
    return members.dropDuplicates(["user_id"])


def member_ages(members: DataFrame, as_of=AS_OF) -> DataFrame:
    """``user_id, birth_date, age``: parsed birth date and completed years on ``as_of``."""
    m = distinct_members(members.select("user_id", "birth_text"))
    born = m.select("user_id", parse_birth_date("birth_text").alias("birth_date"))
    return born.select("user_id", "birth_date", age_years("birth_date", as_of).alias("age"))


def profile_labels(members: DataFrame) -> DataFrame:
    """``user_id, label, address``: ``name:zip`` and ``street,city,state`` per member."""
    return distinct_members(members).select("user_id", profile_label().alias("label"),
                                            profile_address().alias("address"))


def friend_ages(graph: DataFrame, members: DataFrame, as_of=AS_OF) -> DataFrame:
    """``user_id, friend_id, age``: each link whose friend has a known age.

    ``graph`` is a link table or a friend-set table; the friend-age queries
    below accept either, since they only need the links.  All rows of a user
    are in one partition, so what is worked out per user is kept in one task
    and not in every task that has some of the links.
    """
    ages = (member_ages(members, as_of).where(F.col("age").isNotNull())
            .select(F.col("user_id").alias("friend_id"), "age"))
    return as_edges(graph).join(ages, "friend_id").repartition("user_id")


def friend_age_means(sets: DataFrame, members: DataFrame, as_of=AS_OF) -> DataFrame:
    """``user_id, friends_with_age, avg_age, whole_avg_age`` per owner with a friend of known age."""
    return friend_ages(sets, members, as_of).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("friends_with_age"),
        F.avg("age").alias("avg_age"),
        (F.sum("age").cast("long") / F.count(F.lit(1))).cast("long").alias("whole_avg_age"))


def attach_address(top: DataFrame, members: DataFrame) -> DataFrame:
    """Left-join a bounded ranked list to member addresses.

    ``top`` holds a fixed number of rows, so it is broadcast and the member
    table is scanned without a shuffle; its matches are deduplicated after.
    """
    ids = F.broadcast(top.select("user_id"))
    addresses = (members.join(ids, "user_id", "left_semi")
                        .select("user_id", profile_address().alias("address"))
                        .dropDuplicates(["user_id"]))
    return addresses.join(F.broadcast(top), "user_id", "right")


def rank_top(means: DataFrame, value: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``value``, ties by smaller user_id, ranked 1..k.

    The window runs over at most ``k`` rows left by the take-ordered step.
    """
    order = [F.desc(value), F.asc("user_id")]
    return top_k(means, order, k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_by_friend_age(sets: DataFrame, members: DataFrame, as_of=AS_OF, k: int = 20) -> DataFrame:
    """``rank, user_id, address, avg_age``: the ``k`` users whose friends are oldest on average.

    The cut to ``k`` happens before the address join; a user without a
    profile keeps a null address.
    """
    means = friend_age_means(sets, members, as_of).select("user_id", "avg_age")
    return attach_address(rank_top(means, "avg_age", k), members).select("rank", "user_id", "address", "avg_age")


def top_by_whole_friend_age(sets: DataFrame, members: DataFrame, as_of=AS_OF, k: int = 20) -> DataFrame:
    """``rank, user_id, address, avg_age``: top ``k`` by truncated mean, profiled users only."""
    means = (friend_age_means(sets, members, as_of)
             .join(members.select("user_id"), "user_id", "left_semi")
             .select("user_id", F.col("whole_avg_age").alias("avg_age")))
    return attach_address(rank_top(means, "avg_age", k), members).select("rank", "user_id", "address", "avg_age")


def rank_users_by_friend_age(sets: DataFrame, members: DataFrame, as_of=AS_OF) -> DataFrame:
    """``rank, user_id, avg_age``: the complete ranking, computed without a single-task sort."""
    means = friend_age_means(sets, members, as_of).select("user_id", "avg_age")
    ranked = global_rank(means, [F.desc("avg_age"), F.asc("user_id")])
    return ranked.select("rank", "user_id", "avg_age")


def approx_friend_age_median(sets: DataFrame, members: DataFrame, as_of=AS_OF,
                             accuracy: int = 10000) -> DataFrame:
    """``user_id, median_age``: approximate median friend age (a mergeable quantile sketch)."""
    return (friend_ages(sets, members, as_of).groupBy("user_id")
            .agg(F.percentile_approx("age", 0.5, accuracy).cast("int").alias("median_age")))


QUALITY_CHECKS = ["missing_first_name", "bad_birth_date", "future_birth_date", "bad_zip"]


def profile_failures(members: DataFrame, as_of=AS_OF) -> DataFrame:
    """``user_id, check``: one row per distinct member row failing a validation check."""
    d = members.distinct()
    birth = parse_birth_date("birth_text")
    as_of_lit = F.lit(as_of)
    failed = F.array_compact(F.array(
        F.when(F.col("first_name").isNull() | (F.trim("first_name") == ""), F.lit("missing_first_name")),
        F.when(birth.isNull(), F.lit("bad_birth_date")),
        F.when(birth > as_of_lit, F.lit("future_birth_date")),
        F.when(F.col("zip").isNull() | ~F.col("zip").rlike(r"\A[0-9]{5}\z"), F.lit("bad_zip")),
    ))
    return d.select("user_id", F.explode(failed).alias("check"))


def profile_quality_report(members: DataFrame, as_of=AS_OF) -> DataFrame:
    """``check, failing``: members failing each check, plus rows that repeat earlier rows."""
    spark = members.sparkSession
    counts = profile_failures(members, as_of).groupBy("check").agg(F.count(F.lit(1)).alias("failing"))
    names = spark.createDataFrame([(c,) for c in QUALITY_CHECKS], "check string")
    per_check = names.join(F.broadcast(counts), "check", "left").select(
        "check", F.coalesce("failing", F.lit(0)).cast("long").alias("failing"))
    repeated = (members.groupBy(*members.columns).agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("failing"))
                .select(F.lit("repeated_row").alias("check"), "failing"))
    return per_check.unionByName(repeated)
