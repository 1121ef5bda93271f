"""Queries over the movie catalogue, ratings and viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from amity.functions.patterns import ACTION_WAR, full_match
from amity.functions.text import parse_long, parse_unix_seconds
from amity.operators.alike import nearest_by_cosine
from amity.operators.relational import cogroup, latest_per_key, top_k, top_k_per_group
from amity.sources.storage import write_round

# Genre text must hold Action before a later "|War"; zip must be a 1 then at least one character.
ZIP_STARTS_WITH_ONE = "1.+"

RATING_STRUCT = "struct<user_id:bigint,movie_id:bigint,rating:double,rated_at:string,ingested_at:timestamp>"

MOVIE_MEAN_RATINGS_SQL = """
SELECT movie_id, count(rating) AS rating_count, avg(rating) AS avg_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

MOVIE_GENDER_MEANS_SQL = """
SELECT r.movie_id, upper(trim(v.gender, ' ')) AS gender, count(*) AS rating_count, avg(r.rating) AS avg_rating
FROM ratings r JOIN viewers v USING (user_id)
WHERE r.rating IS NOT NULL AND upper(trim(v.gender, ' ')) IN ('F', 'M')
GROUP BY 1, 2
"""

RATING_HISTOGRAM_SQL = """
SELECT movie_id, rating, count(*) AS row_count FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_RATINGS_SQL = """
SELECT user_id, movie_id, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings r2
                                         WHERE r2.user_id = r.user_id AND r2.movie_id = r.movie_id)) AS exact_repeats,
       count(DISTINCT rating) AS distinct_ratings
FROM ratings r GROUP BY user_id, movie_id HAVING count(*) > 1
"""

ORPHAN_RATINGS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, r.ingested_at,
       r.movie_id NOT IN (SELECT movie_id FROM movies) AS missing_movie,
       r.user_id NOT IN (SELECT user_id FROM viewers) AS missing_viewer
FROM ratings r
WHERE r.movie_id NOT IN (SELECT movie_id FROM movies) OR r.user_id NOT IN (SELECT user_id FROM viewers)
"""

UNRATED_MOVIES_SQL = """
SELECT movie_id, title, genres FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM ratings)
"""

OCCUPATION_RATING_MEANS_SQL = """
WITH r AS (
  SELECT trim(v.occupation, ' ') AS occupation, r.rating
  FROM ratings r JOIN viewers v USING (user_id) WHERE r.rating IS NOT NULL)
SELECT o.occupation, o.title, count(r.rating) AS rating_count, avg(r.rating) AS avg_rating
FROM occupations o LEFT JOIN r USING (occupation) GROUP BY o.occupation, o.title
"""

_MOVIE_GENRES_SQL = """
mg AS (
  SELECT DISTINCT movie_id, g AS genre
  FROM (SELECT movie_id, lower(trim(unnest(string_split(genres, '|')), ' ')) AS g FROM movies)
  WHERE g <> ''),
mm AS (
  SELECT movie_id, count(rating) AS n, sum(rating) AS s, avg(rating) AS avg_rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)"""

LOWEST_RATED_PER_GENRE_SQL = f"""
WITH {_MOVIE_GENRES_SQL},
ranked AS (
  SELECT mg.genre, mm.movie_id, mm.avg_rating,
         row_number() OVER (PARTITION BY mg.genre ORDER BY mm.avg_rating, mm.movie_id) AS rn
  FROM mg JOIN mm USING (movie_id))
SELECT genre, movie_id, avg_rating FROM ranked WHERE rn = 1
"""

GENRE_MEAN_RATINGS_SQL = f"""
WITH {_MOVIE_GENRES_SQL}
SELECT mg.genre, count(*) AS movie_count, CAST(coalesce(sum(mm.n), 0) AS BIGINT) AS rating_count,
       sum(mm.s) / sum(mm.n) AS avg_rating
FROM mg LEFT JOIN mm USING (movie_id) GROUP BY mg.genre
"""

TOP_RATED_MOVIES_SQL = """
WITH v AS (
  SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating
  FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id HAVING count(*) >= 20),
t AS (
  SELECT *, row_number() OVER (ORDER BY avg_rating DESC, rating_count DESC, movie_id) AS rn FROM v)
SELECT CAST(t.rn AS INTEGER) AS rank, t.movie_id, m.title, t.rating_count, t.avg_rating
FROM t LEFT JOIN movies m USING (movie_id) WHERE t.rn <= 20
"""

VIEWER_RATING_SUMMARY_SQL = """
SELECT user_id, count(*) AS row_count, count(rating) AS rated_count, count(DISTINCT movie_id) AS movie_count,
       avg(rating) AS avg_rating
FROM ratings GROUP BY user_id
"""

GENRE_PATTERN_MOVIES_SQL = """
SELECT movie_id, title, genres FROM movies WHERE regexp_full_match(genres, '.*Action.*\\|War.*')
"""

DEMOGRAPHIC_VIEWERS_SQL = """
SELECT * FROM viewers WHERE gender = 'F' AND age BETWEEN 20 AND 35 AND regexp_full_match(zip, '1.+')
"""

LOWEST_RATED_AUDIENCE_SQL = """
WITH aw AS (SELECT movie_id FROM movies WHERE regexp_full_match(genres, '.*Action.*\\|War.*')),
means AS (
  SELECT r.movie_id, avg(r.rating) AS a FROM ratings r SEMI JOIN aw USING (movie_id)
  WHERE r.rating IS NOT NULL GROUP BY r.movie_id),
worst AS (SELECT movie_id FROM means ORDER BY a, movie_id LIMIT 1)
SELECT v.user_id, v.gender, v.age, v.occupation, v.zip
FROM ratings r JOIN worst USING (movie_id) JOIN viewers v ON v.user_id = r.user_id
WHERE v.gender = 'F' AND v.age BETWEEN 20 AND 35 AND regexp_full_match(v.zip, '1.+')
"""

_BAGS_SQL = """
rb AS (
  SELECT movie_id, list({'user_id': user_id, 'movie_id': movie_id, 'rating': rating, 'rated_at': rated_at,
                         'ingested_at': ingested_at}
                        ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, rating NULLS FIRST,
                                 rated_at NULLS FIRST, ingested_at NULLS FIRST) AS ratings
  FROM ratings WHERE movie_id IN (SELECT movie_id FROM keys) GROUP BY movie_id),
mb AS (
  SELECT movie_id, list({'movie_id': movie_id, 'title': title, 'genres': genres}
                        ORDER BY movie_id NULLS FIRST, title NULLS FIRST, genres NULLS FIRST) AS movies
  FROM movies WHERE movie_id IN (SELECT movie_id FROM keys) GROUP BY movie_id)
SELECT k.movie_id, coalesce(rb.ratings, []) AS ratings, coalesce(mb.movies, []) AS movies
FROM keys k LEFT JOIN rb USING (movie_id) LEFT JOIN mb USING (movie_id)
"""

COGROUP_RATINGS_MOVIES_SQL = f"""
WITH keys AS (SELECT movie_id FROM ratings UNION SELECT movie_id FROM movies), {_BAGS_SQL}
"""

RATINGS_WITH_MOVIES_SQL = f"""
WITH keys AS (SELECT movie_id FROM (SELECT movie_id FROM ratings UNION SELECT movie_id FROM movies)
              ORDER BY movie_id LIMIT 5), {_BAGS_SQL}
"""

UPSERT_LATEST_RATINGS_SQL = """
WITH v AS (
  SELECT *, CAST(trim(rated_at, ' ') AS BIGINT) AS ts FROM ratings
  WHERE rating BETWEEN 1 AND 5 AND regexp_full_match(trim(rated_at, ' '), '[+-]?[0-9]+')),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, ingested_at DESC, rating DESC) AS rn
  FROM v)
SELECT user_id, movie_id, rating, to_timestamp(ts) AS rated_at, ingested_at FROM r WHERE rn = 1
"""


SIMILAR_MOVIES_SQL = """
WITH p AS (
  SELECT user_id, movie_id, avg(rating) AS p FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY 1, 2),
norm AS (SELECT movie_id, sqrt(sum(p * p)) AS nrm FROM p GROUP BY 1),
dots AS (
  SELECT a.movie_id AS a, b.movie_id AS b, sum(a.p * b.p) AS dot
  FROM p a JOIN p b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
sims AS (
  SELECT d.a, d.b, d.dot / (na.nrm * nb.nrm) AS similarity
  FROM dots d JOIN norm na ON na.movie_id = d.a JOIN norm nb ON nb.movie_id = d.b),
ranked AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rank FROM sims)
SELECT a AS movie_id, CAST(rank AS INTEGER) AS rank, b AS similar_movie_id, similarity FROM ranked WHERE rank <= 10
"""


def valid_rating(col: str = "rating"):
    """A rating counts as valid from 1 to 5 stars inclusive."""
    return F.col(col).between(1, 5)


def movie_mean_ratings(ratings: DataFrame) -> DataFrame:
    """``movie_id, rating_count, avg_rating`` over non-null ratings (partial aggregation)."""
    return (ratings.where(F.col("rating").isNotNull()).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating")))


def movie_gender_means(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """``movie_id, gender, rating_count, avg_rating`` by normalised viewer gender F or M."""
    g = F.upper(F.trim("gender"))
    v = viewers.select("user_id", g.alias("gender")).where(F.col("gender").isin("F", "M"))
    r = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")
    return (r.join(v, "user_id").groupBy("movie_id", "gender")
            .agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating")))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """``movie_id, rating, row_count`` for every non-null rating value."""
    return (ratings.where(F.col("rating").isNotNull()).groupBy("movie_id", "rating")
            .agg(F.count(F.lit(1)).alias("row_count")))


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, row_count, exact_repeats, distinct_ratings`` for pairs rated twice or more.

    Three stacked aggregations -- whole rows, then rating values, then pairs --
    replace distinct aggregates, so every stage is combined before its
    shuffle and a hot pair stays cheap.
    """
    per_row = ratings.groupBy(*ratings.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_value = per_row.groupBy("user_id", "movie_id", "rating").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_distinct_rows"))
    per_pair = per_value.groupBy("user_id", "movie_id").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.sum("_distinct_rows").cast("long").alias("_distinct_rows"),
        F.count("rating").alias("distinct_ratings"))
    return (per_pair.where(F.col("row_count") > 1)
            .select("user_id", "movie_id", "row_count",
                    (F.col("row_count") - F.col("_distinct_rows")).alias("exact_repeats"),
                    "distinct_ratings"))


def orphan_ratings(ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """Ratings rows naming an unknown movie or viewer, flagged by which is missing."""
    known_movies = movies.select("movie_id", F.lit(True).alias("_movie"))
    known_viewers = viewers.select("user_id", F.lit(True).alias("_viewer"))
    flagged = (ratings.join(known_movies, "movie_id", "left").join(known_viewers, "user_id", "left")
               .withColumn("missing_movie", F.col("_movie").isNull())
               .withColumn("missing_viewer", F.col("_viewer").isNull()))
    return (flagged.where(F.col("missing_movie") | F.col("missing_viewer"))
            .select(*ratings.columns, "missing_movie", "missing_viewer"))


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue rows that no ratings row mentions."""
    rated = ratings.select("movie_id").distinct()
    return movies.join(rated, "movie_id", "left_anti").select("movie_id", "title", "genres")


def occupation_rating_means(ratings: DataFrame, viewers: DataFrame, occupations: DataFrame) -> DataFrame:
    """``occupation, title, rating_count, avg_rating`` per occupation code.

    Ratings are first reduced to one row per viewer (count and sum), so the
    join to viewers handles one row per viewer rather than one per rating.
    """
    per_viewer = (ratings.where(F.col("rating").isNotNull()).groupBy("user_id")
                  .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")))
    coded = viewers.select("user_id", F.trim("occupation").alias("occupation"))
    per_code = (per_viewer.join(coded, "user_id").groupBy("occupation")
                .agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s")))
    return (occupations.join(per_code, "occupation", "left")
            .select("occupation", "title", F.coalesce("_n", F.lit(0)).cast("long").alias("rating_count"),
                    F.try_divide("_s", "_n").alias("avg_rating")))


def movie_genres(movies: DataFrame) -> DataFrame:
    """``movie_id, genre``: each distinct genre of a movie, trimmed and lower-cased."""
    parts = F.transform(F.split(F.coalesce("genres", F.lit("")), r"\|"), lambda g: F.lower(F.trim(g)))
    genres = F.array_distinct(F.filter(parts, lambda g: g != ""))
    return movies.select("movie_id", F.explode(genres).alias("genre"))


def _movie_sums(ratings: DataFrame) -> DataFrame:
    return (ratings.where(F.col("rating").isNotNull()).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"), F.avg("rating").alias("avg_rating")))


def lowest_rated_per_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``genre, movie_id, avg_rating``: per genre the rated movie with the smallest mean."""
    means = _movie_sums(ratings).select("movie_id", "avg_rating")
    worst = (movie_genres(movies).join(means, "movie_id").groupBy("genre")
             .agg(F.min(F.struct("avg_rating", "movie_id")).alias("_w")))
    return worst.select("genre", F.col("_w.movie_id").alias("movie_id"), F.col("_w.avg_rating").alias("avg_rating"))


def genre_mean_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``genre, movie_count, rating_count, avg_rating`` per genre (ratings of unknown movies ignored)."""
    sums = _movie_sums(ratings).select("movie_id", "_n", "_s")
    per_genre = (movie_genres(movies).join(sums, "movie_id", "left").groupBy("genre")
                 .agg(F.count(F.lit(1)).alias("movie_count"), F.sum("_n").alias("_n"), F.sum("_s").alias("_s")))
    return per_genre.select("genre", "movie_count", F.coalesce("_n", F.lit(0)).cast("long").alias("rating_count"),
                            F.try_divide("_s", "_n").alias("avg_rating"))


def top_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 20, min_ratings: int = 20) -> DataFrame:
    """``rank, movie_id, title, rating_count, avg_rating``: best means among well-rated movies."""
    stats = (ratings.where(valid_rating()).groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating"))
             .where(F.col("rating_count") >= min_ratings))
    order = [F.desc("avg_rating"), F.desc("rating_count"), F.asc("movie_id")]
    top = top_k(stats, order, k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    titles = movies.join(F.broadcast(top.select("movie_id")), "movie_id", "left_semi").select("movie_id", "title")
    return (titles.join(F.broadcast(top), "movie_id", "right")
            .select("rank", "movie_id", "title", "rating_count", "avg_rating"))


def viewer_rating_summary(ratings: DataFrame) -> DataFrame:
    """``user_id, row_count, rated_count, movie_count, avg_rating`` per viewer id in ratings."""
    per_movie = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("rating").alias("_rated"), F.sum("rating").alias("_s"))
    out = per_movie.groupBy("user_id").agg(
        F.sum("_rows").cast("long").alias("row_count"), F.sum("_rated").cast("long").alias("rated_count"),
        F.count(F.lit(1)).alias("movie_count"), F.sum("_s").alias("_s"))
    return out.select("user_id", "row_count", "rated_count", "movie_count",
                      F.try_divide("_s", "rated_count").alias("avg_rating"))


def genre_pattern_movies(movies: DataFrame, pattern: str = ACTION_WAR) -> DataFrame:
    """Movies whose genre text, exactly as stored, fully matches ``pattern``."""
    return movies.where(full_match("genres", pattern)).select("movie_id", "title", "genres")


def demographic_viewers(viewers: DataFrame, gender: str = "F", ages: tuple[int, int] = (20, 35),
                        zip_pattern: str = ZIP_STARTS_WITH_ONE) -> DataFrame:
    """Viewers of exactly ``gender``, aged within ``ages`` inclusive, zip fully matching ``zip_pattern``."""
    lo, hi = ages
    cond = (F.col("gender") == gender) & F.col("age").between(lo, hi) & full_match("zip", zip_pattern)
    # Kept as plain conjuncts (a null test counts as false in a filter) so the
    # equality and range tests reach the Parquet scan.
    return viewers.where(cond).select("user_id", "gender", "age", "occupation", "zip")


def lowest_rated(movies: DataFrame, ratings: DataFrame, genre_pattern: str = ACTION_WAR, k: int = 1) -> DataFrame:
    """``movie_id, avg_rating``: the ``k`` matching movies with the smallest mean rating."""
    chosen = genre_pattern_movies(movies, genre_pattern).select("movie_id")
    means = (ratings.where(F.col("rating").isNotNull()).join(chosen, "movie_id", "left_semi")
             .groupBy("movie_id").agg(F.avg("rating").alias("avg_rating")))
    return top_k(means, [F.asc("avg_rating"), F.asc("movie_id")], k)


def lowest_rated_audience(movies: DataFrame, ratings: DataFrame, viewers: DataFrame,
                          genre_pattern: str = ACTION_WAR, gender: str = "F",
                          ages: tuple[int, int] = (20, 35), zip_pattern: str = ZIP_STARTS_WITH_ONE) -> DataFrame:
    """Viewers in a demographic who rated the lowest-rated movie of a genre pattern.

    One row per ratings row of that movie by such a viewer.  The chosen movie
    is a single row, so it is broadcast against the ratings scan.
    """
    worst = lowest_rated(movies, ratings, genre_pattern, 1).select("movie_id")
    its_ratings = ratings.join(F.broadcast(worst), "movie_id", "left_semi").select("user_id")
    audience = demographic_viewers(viewers, gender, ages, zip_pattern)
    return its_ratings.join(audience, "user_id").select("user_id", "gender", "age", "occupation", "zip")


def cogroup_ratings_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``movie_id, ratings, movies``: both tables grouped by every movie id found in either."""
    return cogroup(ratings.select("user_id", "movie_id", "rating", "rated_at", "ingested_at"),
                   movies.select("movie_id", "title", "genres"), "movie_id", "ratings", "movies")


def ratings_with_movies(ratings: DataFrame, movies: DataFrame, n: int = 5) -> DataFrame:
    """Cogroup restricted to the ``n`` smallest movie ids of either table.

    The keys are chosen first (distinct ids, then a take-ordered of ``n``)
    and both inputs are semi-joined to them before any bag is built.
    """
    ids = ratings.select("movie_id").union(movies.select("movie_id")).distinct()
    keys = F.broadcast(top_k(ids, "movie_id", n))
    return cogroup_ratings_movies(ratings.join(keys, "movie_id", "left_semi"),
                                  movies.join(keys, "movie_id", "left_semi"))


def valid_rated_rows(ratings: DataFrame) -> DataFrame:
    """Rows with a 1-5 rating and an integer ``rated_at``, with ``rated_ts`` in Unix seconds."""
    t = F.trim("rated_at")
    return (ratings.where(valid_rating() & parse_unix_seconds(F.col("rated_at")).isNotNull())
            .withColumn("rated_ts", t.try_cast("long"))
            .where(F.col("rated_ts").isNotNull()))


def upsert_latest_ratings(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, rated_at, ingested_at``: the current rating per viewer and movie.

    Latest ``rated_at`` wins, then later ``ingested_at``, then larger rating.
    """
    latest = latest_per_key(valid_rated_rows(ratings), ["user_id", "movie_id"],
                            ["rated_ts", "ingested_at", "rating"], [])
    return latest.select("user_id", "movie_id", "rating", F.timestamp_seconds("rated_ts").alias("rated_at"),
                         "ingested_at")


def merge_current_ratings(current: DataFrame | None, ratings: DataFrame) -> DataFrame:
    """Fold new ratings rows into a current-ratings table by the latest-wins rule."""
    incoming = upsert_latest_ratings(ratings)
    if current is None:
        return incoming
    both = current.select(*incoming.columns).unionByName(incoming)
    latest = latest_per_key(both.withColumn("rated_ts", F.unix_seconds("rated_at")), ["user_id", "movie_id"],
                            ["rated_ts", "ingested_at", "rating"], [])
    return latest.select("user_id", "movie_id", "rating", F.timestamp_seconds("rated_ts").alias("rated_at"),
                         "ingested_at")


def similar_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """``movie_id, rank, similar_movie_id, similarity``: the ``k`` most cosine-similar movies.

    Preferences are each viewer's mean valid rating per movie.  Movies are
    compared block by block, and only the best of each block are ranked.
    """
    prefs = write_round(ratings.where(valid_rating()).groupBy(F.col("user_id").alias("owner"), F.col("movie_id").alias("item"))
                        .agg(F.avg("rating").alias("value")))
    near = nearest_by_cosine(prefs, k).select(F.col("item").alias("movie_id"), F.col("other").alias("similar_movie_id"), "similarity")
    ranked = top_k_per_group(near, "movie_id", [F.desc("similarity"), F.asc("similar_movie_id")], k)
    return ranked.select("movie_id", F.col("rank").cast("int").alias("rank"), "similar_movie_id", "similarity")


MOVIE_MEAN_BEFORE_RATING_SQL = """
WITH v AS (
  SELECT user_id, movie_id, TRY_CAST(trim(rated_at, ' ') AS BIGINT) AS rated_at, rating, ingested_at FROM ratings
  WHERE rating BETWEEN 1 AND 5 AND regexp_full_match(trim(rated_at, ' '), '[+-]?[0-9]+')),
r AS (
  SELECT user_id, movie_id, rated_at, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, rated_at ORDER BY ingested_at DESC, rating DESC) AS rn
    FROM v WHERE rated_at IS NOT NULL) WHERE rn = 1),
moments AS (SELECT DISTINCT movie_id, rated_at FROM r),
last AS (
  SELECT m.movie_id, m.rated_at, p.user_id, arg_max(p.rating, p.rated_at) AS rating
  FROM moments m JOIN r p ON p.movie_id = m.movie_id AND p.rated_at < m.rated_at GROUP BY 1, 2, 3),
prior AS (SELECT movie_id, rated_at, count(*) AS prior_viewers, avg(rating) AS prior_mean FROM last GROUP BY 1, 2)
SELECT user_id, movie_id, rated_at, rating, coalesce(prior_viewers, 0) AS prior_viewers, prior_mean
FROM r LEFT JOIN prior USING (movie_id, rated_at)
"""


def movie_mean_before_rating(ratings: DataFrame, span: int = 86_400) -> DataFrame:
    """``user_id, movie_id, rated_at, rating, prior_viewers, prior_mean``: the movie's mean just before each rating.

    Each viewer counts with their last rating from before that second.  So a
    rating adds its difference to the viewer's one before, and the mean is a
    running sum.  It is taken within spans of ``span`` seconds and carried from
    one to the next by their totals, so a movie that everybody rates is not
    the work of one task.
    """
    timed = ratings.where(valid_rating()).withColumn("second", parse_long("rated_at")).where("second is not null")
    kept = latest_per_key(timed, ["user_id", "movie_id", "second"], ["ingested_at", "rating"], [])
    before = F.lag("rating").over(Window.partitionBy("user_id", "movie_id").orderBy("second"))
    steps = kept.withColumn("before", before).select(
        "user_id", "movie_id", "second", "rating", F.floor(F.col("second") / span).alias("span"),
        F.when(F.col("before").isNull(), 1).otherwise(0).alias("viewers"), (F.col("rating") - F.coalesce("before", F.lit(0.0))).alias("change"))
    earlier_spans = Window.partitionBy("movie_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    totals = steps.groupBy("movie_id", "span").agg(F.sum("viewers").alias("viewers"), F.sum("change").alias("change")).select(
        "movie_id", "span", *[F.coalesce(F.sum(c).over(earlier_spans), F.lit(0)).alias(f"{c}_carried") for c in ("viewers", "change")])
    earlier = Window.partitionBy("movie_id", "span").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    placed = steps.select("*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_within") for c in ("viewers", "change")])
    viewers = F.col("viewers_within") + F.col("viewers_carried")
    return placed.join(totals, ["movie_id", "span"]).select(
        "user_id", "movie_id", F.col("second").alias("rated_at"), "rating", viewers.alias("prior_viewers"),
        F.when(viewers > 0, (F.col("change_within") + F.col("change_carried")) / viewers).alias("prior_mean"))
