"""Each reusable building block run on its own over the stored tables.

These jobs exercise one operator or expression at a time on whole tables,
so each can be checked and timed in isolation.  Every job takes
``(spark, tables_dir)`` like those in ``amity.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from amity import functions as fx
from amity import operators as ops
from amity.jobs import _landing, _links, _members, _movies, _pairs, _ratings, _requested_sets, _sets, _viewers
from amity.plans import graph as graph_plans
from amity.plans import ingest as ingest_plans
from amity.plans import pairs as pair_plans
from amity.plans import profiles as profile_plans
from amity.plans import ratings as rating_plans
from amity.plans.graph import FRIEND_EDGES_SQL
from amity.sources import storage
from amity.sources import text as textio
from amity.sources.landing import parse_profile_lines

# --- DuckDB statements of the exact results ----------------------------------

FILTER_FIELD_COUNT_SQL = """
SELECT line_id, line FROM landing_lines
WHERE source = 'profiles' AND len(string_split(regexp_replace(regexp_replace(line, '\\r$', ''), ',+$', ''), ',')) = 10
"""

FILTER_USER_PAIR_SQL = """
SELECT * FROM friend_lists WHERE user_id IN (SELECT user_a FROM pair_requests UNION SELECT user_b FROM pair_requests)
"""

FILTER_DEMOGRAPHIC_SQL = "SELECT * FROM viewers WHERE gender = 'F' AND age BETWEEN 20 AND 35"

TO_EDGES_SQL = f"WITH {FRIEND_EDGES_SQL} SELECT friend_id AS user_id, user_id AS friend_id FROM edges"

PROJECT_COLUMNS_SQL = "SELECT movie_id, user_id, rating FROM ratings"

INNER_JOIN_SQL = "SELECT r.movie_id, r.user_id, r.rating, m.title FROM ratings r JOIN movies m USING (movie_id)"

RATINGS_OF_SQL = """
SELECT * FROM ratings WHERE movie_id IN
  (SELECT movie_id FROM movies WHERE regexp_full_match(genres, '.*Action.*\\|War.*'))
"""

MUTUAL_COUNTS_SQL = f"""
WITH {FRIEND_EDGES_SQL}
SELECT a.friend_id AS user_id, b.friend_id AS candidate_id, count(*) AS mutual_count
FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id GROUP BY 1, 2
"""

DISTINCT_PAIRS_SQL = f"""
WITH {FRIEND_EDGES_SQL}
SELECT DISTINCT a.friend_id AS user_id, b.friend_id AS candidate_id
FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id
"""

MEAN_BY_KEY_SQL = f"WITH {profile_plans._FRIEND_AGES_SQL} SELECT user_id, avg_age FROM means"

TRUNCATED_MEAN_SQL = f"WITH {profile_plans._FRIEND_AGES_SQL} SELECT user_id, whole_avg_age AS avg_age FROM means"

COLLECT_BY_KEY_SQL = f"WITH {FRIEND_EDGES_SQL} SELECT user_id, list(friend_id ORDER BY friend_id) AS friends FROM edges GROUP BY 1"

LIMIT_ROWS_SQL = """
SELECT movie_id FROM (SELECT movie_id FROM ratings UNION SELECT movie_id FROM movies) ORDER BY movie_id LIMIT 5
"""

INTERSECT_DISTINCT_SQL = f"""
WITH {FRIEND_EDGES_SQL}
SELECT DISTINCT p.request_id, a.friend_id FROM pair_requests p
JOIN edges a ON a.user_id = p.user_a JOIN edges b ON b.user_id = p.user_b AND b.friend_id = a.friend_id
"""

PAIR_KEY_SQL = """
SELECT request_id, CASE WHEN CAST(user_a AS VARCHAR) <= CAST(user_b AS VARCHAR)
  THEN CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR)
  ELSE CAST(user_b AS VARCHAR) || ',' || CAST(user_a AS VARCHAR) END AS pair_key
FROM pair_requests
"""

PARSE_NUMBER_SQL = """
SELECT user_id, movie_id, CASE WHEN regexp_full_match(trim(rated_at, ' '), '[+-]?[0-9]+')
  THEN TRY_CAST(trim(rated_at, ' ') AS BIGINT) END AS rated_seconds FROM ratings
"""

PARSE_DATE_SQL = "SELECT user_id, birth_date FROM (" + profile_plans.MEMBER_AGES_SQL + ")"

AGE_YEARS_SQL = f"""
WITH {ingest_plans.PROFILE_LINES_SQL},
b AS (SELECT line_id, user_id, birth_date, CAST(loaded_at AS DATE) AS landed FROM prof_valid)
SELECT line_id, user_id, birth_date, landed,
       CASE WHEN birth_date <= landed THEN CAST(year(landed) - year(birth_date)
         - CASE WHEN month(landed) * 100 + day(landed) < month(birth_date) * 100 + day(birth_date) THEN 1 ELSE 0 END AS INTEGER) END AS age
FROM b
"""


FULL_MATCH_SQL = f"""
SELECT line_id, movie_id, title, genres FROM ({ingest_plans.LOAD_MOVIE_LINES_SQL}) WHERE regexp_full_match(genres, '.*Action.*\\|War.*')
"""

EXCLUDE_FRIENDS_SQL = f"""
WITH {FRIEND_EDGES_SQL},
p AS (SELECT DISTINCT a.friend_id AS user_id, b.friend_id AS candidate_id
      FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id)
SELECT p.* FROM p ANTI JOIN edges e ON e.user_id = p.user_id AND e.friend_id = p.candidate_id
"""

ENRICH_FRIENDS_SQL = f"""
WITH {FRIEND_EDGES_SQL}, m AS (SELECT DISTINCT user_id, first_name, zip FROM members)
SELECT e.friend_id, e.user_id, m.first_name, m.zip FROM edges e JOIN m ON m.user_id = e.friend_id
"""

LOOKUP_WITH_DEFAULT_SQL = f"""
WITH {FRIEND_EDGES_SQL},
l AS (SELECT DISTINCT user_id, coalesce(first_name, '') || ':' || coalesce(zip, '') AS label FROM members)
SELECT e.friend_id, e.user_id, coalesce(l.label, '') AS label FROM edges e LEFT JOIN l ON l.user_id = e.friend_id
"""

SPLIT_TAG_SQL = f"""
WITH {profile_plans._FRIEND_AGES_SQL}
SELECT coalesce(m.user_id, a.user_id) AS user_id, m.avg_age, a.address
FROM means m FULL JOIN addr a USING (user_id)
"""


_MEANS_SQL = f"WITH {profile_plans._FRIEND_AGES_SQL} SELECT user_id, avg_age FROM means"

GLOBAL_SORT_SQL = _MEANS_SQL
SECONDARY_SORT_SQL = _MEANS_SQL
READ_KEYED_TEXT_SQL = _MEANS_SQL

TOP_K_SQL = _MEANS_SQL + " ORDER BY avg_age DESC, user_id LIMIT 20"

LOWEST_RATED_SQL = """
WITH aw AS (SELECT movie_id FROM movies WHERE regexp_full_match(genres, '.*Action.*\\|War.*'))
SELECT r.movie_id, avg(r.rating) AS avg_rating FROM ratings r SEMI JOIN aw USING (movie_id)
WHERE r.rating IS NOT NULL GROUP BY r.movie_id ORDER BY avg_rating, movie_id LIMIT 1
"""

TOP_K_PER_GROUP_SQL = f"""
WITH s AS ({graph_plans.CANDIDATE_SCORES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, candidate_id) AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, candidate_id, mutual_count FROM r WHERE rank <= 10
"""

KEEP_EMPTY_GROUPS_SQL = f"""
WITH s AS ({graph_plans.CANDIDATE_SCORES_SQL}), o AS (SELECT DISTINCT user_id FROM friend_lists)
SELECT o.user_id, s.candidate_id FROM o LEFT JOIN s USING (user_id)
"""

COGROUP_SQL = """
SELECT movie_id, 'movies' AS source, title, genres, NULL::BIGINT AS user_id, NULL::DOUBLE AS rating, NULL AS rated_at FROM movies
UNION ALL
SELECT movie_id, 'ratings', NULL, NULL, user_id, rating, rated_at FROM ratings
"""

SELECT_USERS_SQL = f"""
SELECT * FROM ({graph_plans.CANDIDATE_SCORES_SQL}) WHERE user_id IN (SELECT user_a FROM pair_requests)
"""

TAGGED_UNION_SQL = f"""
WITH {FRIEND_EDGES_SQL}
SELECT user_id, friend_id AS other_id, 'link' AS kind FROM edges
UNION ALL
SELECT user_id, candidate_id, 'candidate' FROM ({graph_plans.CANDIDATE_SCORES_SQL})
"""

ATTACH_ADDRESS_SQL = f"""
WITH {profile_plans._FRIEND_AGES_SQL}
SELECT row_number() OVER (ORDER BY m.avg_age DESC, m.user_id) AS rank, m.user_id, a.address, m.avg_age
FROM means m LEFT JOIN addr a USING (user_id)
"""

RETAIN_COMMON_SQL = pair_plans.MUTUAL_FRIEND_LABELS_SQL

FORMAT_LIST_SQL = f"""
WITH l AS ({pair_plans.MUTUAL_FRIEND_LISTS_SQL})
SELECT pair_key, array_to_string(mutual_friends, ',') AS plain,
       '[' || array_to_string(mutual_friends, ', ') || ']' AS bracketed
FROM l
"""


def _means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_plans.friend_age_means(_links(spark, tables_dir), _members(spark, tables_dir))


# --- scans, sources and sinks ------------------------------------------------

def write_keyed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every user's mean friend age as ``user<TAB>mean`` lines; returns the lines."""
    folder = storage.run_folder(spark, "write_keyed_text", tables_dir)
    textio.write_keyed_text(_means(spark, tables_dir), "user_id", "avg_age", f"{folder}/means", mode="overwrite")
    return spark.read.text(f"{folder}/means").withColumnRenamed("value", "line")


def read_keyed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the mean friend ages as keyed text, then reads them back as typed ``user_id, avg_age``."""
    folder = storage.run_folder(spark, "read_keyed_text", tables_dir)
    textio.write_keyed_text(_means(spark, tables_dir), "user_id", "avg_age", f"{folder}/means", mode="overwrite")
    back = textio.read_keyed_text(spark, f"{folder}/means", "bigint", "double")
    return back.select(F.col("key").alias("user_id"), F.col("value").alias("avg_age"))


def render_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest-rated movie's audience formatted as ``(user,gender,age,occupation,zip)`` lines."""
    audience = rating_plans.lowest_rated_audience(_movies(spark, tables_dir), _ratings(spark, tables_dir),
                                                  _viewers(spark, tables_dir))
    return textio.render_results(audience, "(%s,%s,%s,%s,%s)", "user_id", "gender", "age", "occupation", "zip")


# --- projections, filters and predicates -------------------------------------

def filter_field_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed profile lines with exactly ten comma fields (trailing empty fields ignored)."""
    lines = (_landing(spark, tables_dir).where(F.col("source") == "profiles")
             .select("line_id", "line", fx.drop_trailing_cr("line").alias("_body")))
    return ops.filter_field_count(lines, "_body", ",", 10).select("line_id", "line")


def filter_user_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend-list rows of every member named in a pair request."""
    p = _pairs(spark, tables_dir)
    ids = p.select(F.col("user_a").alias("user_id")).union(p.select(F.col("user_b").alias("user_id")))
    from amity.sources.tables import read_table
    return ops.select_users(read_table(spark, tables_dir, "friend_lists"), ids)


def select_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend-of-friend candidates of the members who asked for a pair comparison."""
    sample = _pairs(spark, tables_dir).select(F.col("user_a").alias("user_id"))
    sets = _sets(spark, tables_dir)
    counted = ops.mutual_counts(ops.select_users(ops.two_hop_pairs(sets), sample))
    return ops.exclude_friends(counted, ops.to_edges(sets))


def filter_demographic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers who are exactly 'F' and aged 20 to 35."""
    return ops.filter_demographic(_viewers(spark, tables_dir), "F", (20, 35))


def full_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed movie lines whose genres fully match the Action-before-War pattern."""
    return ingest_plans.load_movie_lines(_landing(spark, tables_dir)).where(fx.full_match("genres", fx.ACTION_WAR))


def to_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link reversed: one row per (friend, owner)."""
    return ops.to_edges(_sets(spark, tables_dir), reverse=True)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings re-keyed by movie: ``movie_id, user_id, rating``."""
    return _ratings(spark, tables_dir).select("movie_id", "user_id", "rating")


# --- joins ---------------------------------------------------------------------

def enrich_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link with the friend's first name and zip (friends without a profile drop out)."""
    edges = ops.friend_edges(_sets(spark, tables_dir))
    return ops.enrich_friends(edges, _members(spark, tables_dir), ["first_name", "zip"])


def lookup_with_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link with the friend's ``name:zip`` label, empty text when unprofiled."""
    edges = ops.friend_edges(_sets(spark, tables_dir))
    labels = pair_plans.member_labels(_members(spark, tables_dir))
    return ops.lookup_with_default(edges, labels, "friend_id", "label", "")


def attach_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete friend-age ranking with each user's address (null without a profile)."""
    ranked = profile_plans.rank_users_by_friend_age(_links(spark, tables_dir), _members(spark, tables_dir))
    addresses = (_members(spark, tables_dir).select("user_id", fx.profile_address().alias("address"))
                 .dropDuplicates(["user_id"]))
    return ranked.join(addresses, "user_id", "left").select("rank", "user_id", "address", "avg_age")


def inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings joined to catalogue titles; ratings of unknown movies drop out."""
    r = _ratings(spark, tables_dir).select("movie_id", "user_id", "rating")
    return r.join(_movies(spark, tables_dir).select("movie_id", "title"), "movie_id", "inner")


def exclude_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-hop pairs that are not already links."""
    sets = _sets(spark, tables_dir)
    pairs = ops.two_hop_pairs_by_user(sets).select("user_id", "candidate_id").distinct()
    return ops.exclude_friends(pairs, ops.friend_edges(sets).repartition(ops.pair_partitions(sets), "user_id"))


def ratings_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings rows of the Action-before-War movies."""
    chosen = rating_plans.genre_pattern_movies(_movies(spark, tables_dir))
    return ops.ratings_of(_ratings(spark, tables_dir), chosen)


def cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's catalogue row followed by its ratings, for every movie id of either table.

    The groups stay rows, sorted by movie over ranges, so the ratings of one
    movie can fill several tasks.
    """
    rows = ops.tagged_union(movies=_movies(spark, tables_dir), ratings=_ratings(spark, tables_dir).drop("ingested_at"))
    order = ["movie_id", "source", "user_id", "rated_at"]
    return rows.select("movie_id", "source", "title", "genres", "user_id", "rating", "rated_at").repartitionByRange(*order).sortWithinPartitions(*order)


# --- aggregations ----------------------------------------------------------------

def mutual_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-hop path counts per (user, candidate), friends included."""
    return ops.mutual_counts(ops.two_hop_pairs_by_user(_sets(spark, tables_dir)))


def mean_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean known friend age per user."""
    return _means(spark, tables_dir).select("user_id", "avg_age")


def truncated_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean known friend age per user."""
    ages = profile_plans.friend_ages(_links(spark, tables_dir), _members(spark, tables_dir))
    return ages.groupBy("user_id").agg(fx.truncated_mean("age").alias("avg_age"))


def collect_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's links gathered back into an ordered list."""
    edges = ops.friend_edges(_sets(spark, tables_dir))
    return ops.collect_ordered(edges, "user_id", "friend_id", ["friend_id"], "friends")


def distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (user, candidate) pairs of the two-hop expansion."""
    return ops.two_hop_pairs_by_user(_sets(spark, tables_dir)).select("user_id", "candidate_id").distinct()


def keep_empty_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row per owner and friend-of-friend candidate; owners without candidates keep one, with a null."""
    sets = _sets(spark, tables_dir)
    return sets.select("user_id").join(ops.candidate_counts(sets).select("user_id", "candidate_id"), "user_id", "left")


# --- windows, sorts and limits -------------------------------------------------

def top_k_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best candidates per user, one row each with its rank."""
    scores = ops.candidate_counts(_sets(spark, tables_dir))
    ranked = ops.top_k_per_group(scores, "user_id", [F.desc("mutual_count"), F.asc("candidate_id")], 10)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "candidate_id", "mutual_count")


def global_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users ordered by mean friend age, highest first, ties by id (a range-partitioned sort)."""
    return _means(spark, tables_dir).select("user_id", "avg_age").orderBy(F.desc("avg_age"), F.asc("user_id"))


def secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean friend ages hash-partitioned by user and sorted within each partition."""
    means = _means(spark, tables_dir).select("user_id", "avg_age")
    return ops.secondary_sort(means, "user_id", [F.desc("avg_age")])


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty users with the highest mean friend age."""
    means = _means(spark, tables_dir).select("user_id", "avg_age")
    return ops.top_k(means, [F.desc("avg_age"), F.asc("user_id")], 20)


def lowest_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Action-before-War movie with the lowest mean rating."""
    return rating_plans.lowest_rated(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five smallest movie ids found in ratings or the catalogue."""
    ids = _ratings(spark, tables_dir).select("movie_id").union(_movies(spark, tables_dir).select("movie_id"))
    return ops.top_k(ids.distinct(), "movie_id", 5)


# --- set operations ----------------------------------------------------------------

def tagged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and friend-of-friend candidates in one table, each row tagged with its kind."""
    sets = _sets(spark, tables_dir)
    links = ops.friend_edges(sets).withColumnRenamed("friend_id", "other_id")
    candidates = ops.candidate_counts(sets).select("user_id", F.col("candidate_id").alias("other_id"))
    return ops.tagged_union("kind", link=links, candidate=candidates)


def intersect_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the friends listed by both members (a distinct intersection of two row sets)."""
    p = _pairs(spark, tables_dir)
    edges = ops.friend_edges(_requested_sets(spark, tables_dir))
    side_a = p.join(edges.withColumnRenamed("user_id", "user_a"), "user_a").select("request_id", "friend_id")
    side_b = p.join(edges.withColumnRenamed("user_id", "user_b"), "user_b").select("request_id", "friend_id")
    return side_a.intersect(side_b)


def retain_common(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair key, the first member's friend labels that occur among the second's, with repeats."""
    p = pair_plans.keyed_pairs(_pairs(spark, tables_dir))
    edges = ops.friend_edges(_requested_sets(spark, tables_dir))
    labelled = edges.join(pair_plans.member_labels(_members(spark, tables_dir), only=edges), "friend_id")
    lists = ops.collect_ordered(labelled, "user_id", "label", ["friend_id"], "labels")
    a = lists.select(F.col("user_id").alias("first_id"), F.col("labels").alias("_la"))
    b = lists.select(F.col("user_id").alias("second_id"), F.col("labels").alias("_lb"))
    joined = p.join(a, "first_id", "left").join(b, "second_id", "left")
    empty = F.array().cast("array<string>")
    return joined.select("pair_key", fx.retain_common(F.coalesce("_la", empty), F.coalesce("_lb", empty)).alias("labels"))


# --- scalar functions ------------------------------------------------------------

def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line split at its source's separator, trailing empty fields dropped."""
    lines = _landing(spark, tables_dir)
    body = fx.drop_trailing_cr("line")
    sep = (F.when(F.col("source") == "adjacency", fx.split_fields(body, "\t"))
            .when(F.col("source") == "profiles", fx.split_fields(body, ","))
            .otherwise(fx.split_fields(body, ":")))
    return lines.select("line_id", "source", sep.alias("fields"))


def parse_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating's ``rated_at`` text as whole Unix seconds (null when not an integer)."""
    r = _ratings(spark, tables_dir)
    return r.select("user_id", "movie_id", fx.parse_number("rated_at", "long").alias("rated_seconds"))


def format_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's shared friends as comma text and as a bracketed list."""
    lists = pair_plans.mutual_friend_lists(_pairs(spark, tables_dir), _requested_sets(spark, tables_dir))
    return lists.select("pair_key", fx.format_list("mutual_friends").alias("plain"),
                        fx.format_list("mutual_friends", ", ", brackets=True).alias("bracketed"))


def pair_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-independent text key of every request."""
    return _pairs(spark, tables_dir).select("request_id", fx.pair_key("user_a", "user_b").alias("pair_key"))


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's birth date parsed from month/day/year text."""
    return profile_plans.member_ages(_members(spark, tables_dir)).select("user_id", "birth_date")


def age_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed profile's birth date and completed years on the day it landed."""
    valid = parse_profile_lines(_landing(spark, tables_dir).where("source = 'profiles'")).where("reject_reason is null")
    landed = valid.select("line_id", "user_id", "birth_date", F.to_date("loaded_at").alias("landed"))
    return landed.withColumn("age", fx.age_years("birth_date", F.col("landed")))


def split_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ages and addresses sent as tagged text values, then split back by their tag.

    Values carry a three-letter tag (``AGE`` or ``ADR``) in front; cutting it
    off and branching on it rebuilds one row per user with both parts.
    """
    ages = _means(spark, tables_dir).select("user_id", F.concat(F.lit("AGE"), F.col("avg_age").cast("string")).alias("v"))
    addresses = (_members(spark, tables_dir).select("user_id", F.concat(F.lit("ADR"), fx.profile_address()).alias("v"))
                 .dropDuplicates(["user_id"]))
    tagged = ages.unionByName(addresses).select("user_id", F.substring("v", 1, 3).alias("tag"),
                                                F.expr("substring(v, 4)").alias("body"))
    return tagged.groupBy("user_id").agg(
        F.max(F.when(F.col("tag") == "AGE", F.col("body").cast("double"))).alias("avg_age"),
        F.max(F.when(F.col("tag") == "ADR", F.col("body"))).alias("address"))
