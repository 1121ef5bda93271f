"""Loading landed raw lines and merging them into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from amity.operators.graph import friend_sets
from amity.operators.relational import empty_array, latest_per_key
from amity.sources.landing import (
    validate_lines, parse_adjacency_lines, parse_movie_lines, parse_profile_lines, parse_rating_lines,
    parse_viewer_lines,
)

_ADJ_SQL = """
adj AS (
  SELECT line_id, loaded_at, string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', ''), '\t') AS f
  FROM landing_lines WHERE source = 'adjacency'),
adj_parsed AS (
  SELECT line_id, loaded_at,
         CASE WHEN regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END
           AS user_id,
         CASE WHEN len(f) = 2 THEN list_filter(list_transform(
                list_filter(list_transform(string_split(f[2], ','), lambda t: trim(t, ' ')),
                            lambda t: regexp_full_match(t, '[+-]?[0-9]+')),
                lambda t: TRY_CAST(t AS BIGINT)), lambda x: x IS NOT NULL)
              ELSE []::BIGINT[] END AS friends,
         len(f) AS n
  FROM adj),
adj_valid AS (SELECT * FROM adj_parsed WHERE n <= 2 AND user_id IS NOT NULL)"""

PROFILE_LINES_SQL = """
prof AS (
  SELECT line_id, loaded_at, string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS f
  FROM landing_lines WHERE source = 'profiles'),
prof_valid AS (
  SELECT line_id, loaded_at, TRY_CAST(trim(f[1], ' ') AS BIGINT) AS user_id, f[2] AS first_name, f[4] AS street,
         f[5] AS city, f[6] AS state, f[7] AS zip, f[10] AS birth_text,
         CASE WHEN regexp_full_match(trim(f[10], ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(trim(f[10], ' '), '%m/%d/%Y')::DATE END AS birth_date
  FROM prof WHERE len(f) = 10 AND regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+')
    AND TRY_CAST(trim(f[1], ' ') AS BIGINT) IS NOT NULL)"""

LOAD_ADJACENCY_LINES_SQL = f"WITH {_ADJ_SQL} SELECT line_id, user_id, friends FROM adj_valid"

LOAD_PROFILE_LINES_SQL = f"""
WITH {PROFILE_LINES_SQL}
SELECT line_id, user_id, first_name, street, city, state, zip, birth_date FROM prof_valid
"""

_COLON_SQL = """
SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ':') AS f
FROM landing_lines WHERE source = '{source}' AND regexp_replace(line, '\r$', '') <> ''"""

_INT_SQL = "CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}, ' ') AS {t}) END"

LOAD_MOVIE_LINES_SQL = f"""
WITH m AS ({_COLON_SQL.format(source='movies')})
SELECT line_id, {_INT_SQL.format(x='f[1]', t='BIGINT')} AS movie_id, f[2] AS title, f[3] AS genres FROM m
"""

LOAD_RATING_LINES_SQL = f"""
WITH r AS ({_COLON_SQL.format(source='ratings')})
SELECT line_id, {_INT_SQL.format(x='f[1]', t='BIGINT')} AS user_id, {_INT_SQL.format(x='f[2]', t='BIGINT')} AS movie_id,
       CASE WHEN regexp_full_match(trim(f[3], ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN TRY_CAST(trim(f[3], ' ') AS DOUBLE) END AS rating,
       f[4] AS rated_at
FROM r
"""

LOAD_VIEWER_LINES_SQL = f"""
WITH v AS ({_COLON_SQL.format(source='viewers')})
SELECT line_id, {_INT_SQL.format(x='f[1]', t='BIGINT')} AS user_id, f[2] AS gender,
       {_INT_SQL.format(x='f[3]', t='INTEGER')} AS age, f[4] AS occupation, f[5] AS zip
FROM v
"""

ROUTE_LANDING_LINES_SQL = f"""
WITH {_ADJ_SQL}, {PROFILE_LINES_SQL},
ok AS (
  SELECT line_id FROM adj_valid UNION ALL SELECT line_id FROM prof_valid
  UNION ALL SELECT line_id FROM landing_lines
  WHERE source IN ('movies', 'ratings', 'viewers') AND regexp_replace(line, '\r$', '') <> ''
    AND regexp_full_match(trim(string_split(regexp_replace(line, '\r$', ''), ':')[1], ' '), '[+-]?[0-9]+'))
SELECT source, count(*) AS lines, count(ok.line_id) AS parsed, count(*) - count(ok.line_id) AS rejected
FROM landing_lines LEFT JOIN ok USING (line_id) GROUP BY source
"""

MERGE_PROFILE_UPDATES_SQL = f"""
WITH {PROFILE_LINES_SQL},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY loaded_at DESC, line_id DESC) AS rn
                 FROM prof_valid) WHERE rn = 1)
SELECT user_id, first_name, street, city, state, zip, birth_text FROM latest
UNION ALL
SELECT DISTINCT user_id, first_name, street, city, state, zip, birth_text FROM members
WHERE user_id NOT IN (SELECT user_id FROM latest)
"""

MERGED_SETS_SQL = f"""{_ADJ_SQL},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY loaded_at DESC, line_id DESC) AS rn
                 FROM adj_valid) WHERE rn = 1),
upd_edges AS (
  SELECT DISTINCT user_id, f AS friend_id FROM (SELECT user_id, unnest(friends) AS f FROM latest)
  WHERE f <> user_id),
old_edges AS (
  SELECT DISTINCT user_id, f AS friend_id FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id AND user_id NOT IN (SELECT user_id FROM latest)),
merged_owners AS (
  SELECT user_id FROM latest UNION SELECT DISTINCT user_id FROM friend_lists),
merged_edges AS (SELECT * FROM upd_edges UNION ALL SELECT * FROM old_edges),
merged_sets AS (
  SELECT o.user_id, coalesce(list(e.friend_id ORDER BY e.friend_id) FILTER (WHERE e.friend_id IS NOT NULL),
                             []::BIGINT[]) AS friends
  FROM merged_owners o LEFT JOIN merged_edges e USING (user_id) GROUP BY o.user_id)"""

MERGE_ADJACENCY_UPDATES_SQL = f"WITH {MERGED_SETS_SQL} SELECT user_id, friends FROM merged_sets"

MEMBER_COLUMNS = ["user_id", "first_name", "street", "city", "state", "zip", "birth_text"]


def _of(landing: DataFrame, source: str) -> DataFrame:
    return landing.where(F.col("source") == source)


def load_adjacency_lines(landing: DataFrame) -> DataFrame:
    """``line_id, user_id, friends, reject_reason`` for every adjacency line."""
    return parse_adjacency_lines(_of(landing, "adjacency")).select("line_id", "user_id", "friends", "reject_reason")


def load_profile_lines(landing: DataFrame) -> DataFrame:
    """Parsed profile lines with ``reject_reason`` (null for ten-field lines with an integer id)."""
    return parse_profile_lines(_of(landing, "profiles")).select(
        "line_id", "user_id", "first_name", "street", "city", "state", "zip", "birth_date", "birth_text",
        "reject_reason")


def load_movie_lines(landing: DataFrame) -> DataFrame:
    return parse_movie_lines(_of(landing, "movies")).select("line_id", "movie_id", "title", "genres")


def load_rating_lines(landing: DataFrame) -> DataFrame:
    return parse_rating_lines(_of(landing, "ratings")).select("line_id", "user_id", "movie_id", "rating", "rated_at")


def load_viewer_lines(landing: DataFrame) -> DataFrame:
    return parse_viewer_lines(_of(landing, "viewers")).select(
        "line_id", "user_id", "gender", "age", "occupation", "zip")


def route_counts(checked: DataFrame) -> DataFrame:
    """``source, lines, parsed, rejected`` from lines checked by ``validate_lines``."""
    ok = F.col("reject_reason").isNull()
    return checked.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, 1)).alias("parsed"),
        F.count(F.when(~ok, 1)).alias("rejected"))


def route_landing_lines(landing: DataFrame) -> DataFrame:
    """Per-source line counts, split into parsed and rejected lines."""
    return route_counts(validate_lines(landing))


def latest_updates(parsed: DataFrame, value_cols: list[str]) -> DataFrame:
    """Per user, the valid update with the latest ``loaded_at``, ties by larger ``line_id``."""
    valid = parsed.where(F.col("reject_reason").isNull())
    return latest_per_key(valid, "user_id", ["loaded_at", "line_id"], value_cols)


def merge_profile_updates(members: DataFrame, landing: DataFrame) -> DataFrame:
    """The member table after upserting landed profile lines (latest line per member wins)."""
    parsed = parse_profile_lines(_of(landing, "profiles"))
    updates = latest_updates(parsed, MEMBER_COLUMNS[1:]).select(*MEMBER_COLUMNS)
    current = members.select(*MEMBER_COLUMNS).dropDuplicates(["user_id"])
    kept = current.join(updates.select("user_id"), "user_id", "left_anti")
    return kept.unionByName(updates)


def merge_viewer_updates(viewers: DataFrame, landing: DataFrame) -> DataFrame:
    """The viewer table after each viewer's latest landed line with an id has replaced their row."""
    lines = parse_viewer_lines(_of(landing, "viewers")).where("user_id is not null")
    updates = latest_per_key(lines, "user_id", ["loaded_at", "line_id"], [c for c in viewers.columns if c != "user_id"]).select(*viewers.columns)
    return viewers.join(updates.select("user_id"), "user_id", "left_anti").select(*viewers.columns).unionByName(updates)


def merged_friend_sets(friend_lists: DataFrame, landing: DataFrame) -> DataFrame:
    """``user_id, friends``: friend sets after each user's latest adjacency update replaces theirs."""
    parsed = parse_adjacency_lines(_of(landing, "adjacency"))
    updates = latest_updates(parsed, ["friends"])
    clean = F.filter("friends", lambda x: x != F.col("user_id"))
    replaced = updates.select("user_id", F.array_sort(F.array_distinct(clean)).alias("friends"))
    current = friend_sets(friend_lists)
    kept = current.join(replaced.select("user_id"), "user_id", "left_anti")
    return kept.unionByName(replaced)


def merge_adjacency_updates(friend_lists: DataFrame, landing: DataFrame) -> DataFrame:
    """The friend-list table after upserting landed adjacency lines."""
    merged = merged_friend_sets(friend_lists, landing)
    return merged.select("user_id", F.coalesce("friends", empty_array("bigint")).alias("friends"))


def _refresh_sql() -> str:
    from amity.plans.graph import recommend_friends_sql
    inner = recommend_friends_sql("merged_sets").strip()
    assert inner.startswith("WITH ")
    return f"WITH {MERGED_SETS_SQL},\n{inner[len('WITH '):]}"


REFRESH_RECOMMENDATIONS_SQL = _refresh_sql()
