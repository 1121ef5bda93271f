"""The movie catalogue and its mean ratings after landed lines were applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from amity.plans.ingest import LOAD_MOVIE_LINES_SQL, LOAD_RATING_LINES_SQL
from amity.sources.landing import parse_movie_lines, parse_rating_lines
from amity.streaming.ratings import valid_rating_versions

MERGED_MOVIES_SQL = f"""
WITH landed AS (
  SELECT movie_id, title, genres FROM ({LOAD_MOVIE_LINES_SQL}) JOIN (SELECT line_id, loaded_at FROM landing_lines) USING (line_id)
  WHERE movie_id IS NOT NULL AND title IS NOT NULL QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY loaded_at DESC, line_id DESC) = 1)
SELECT * FROM landed UNION ALL SELECT movie_id, title, genres FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM landed)
"""

REFRESH_MOVIE_MEANS_SQL = f"""
WITH ml AS (SELECT * FROM ({LOAD_MOVIE_LINES_SQL}) JOIN (SELECT line_id, loaded_at FROM landing_lines) USING (line_id)),
rl AS (SELECT * FROM ({LOAD_RATING_LINES_SQL}) JOIN (SELECT line_id, loaded_at FROM landing_lines) USING (line_id)),
landed AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY loaded_at DESC, line_id DESC) AS rn FROM ml
    WHERE movie_id IS NOT NULL AND title IS NOT NULL) WHERE rn = 1),
catalogue AS (
  SELECT * FROM landed UNION ALL SELECT movie_id, title, genres FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM landed)),
rows_ AS (
  SELECT user_id, movie_id, rating, rated_at, ingested_at FROM ratings
  UNION ALL SELECT user_id, movie_id, rating, rated_at, loaded_at FROM rl WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
current_ AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY TRY_CAST(trim(rated_at, ' ') AS BIGINT) DESC, ingested_at DESC, rating DESC) AS rn
    FROM rows_ WHERE rating BETWEEN 1 AND 5 AND regexp_full_match(trim(rated_at, ' '), '[+-]?[0-9]+')) WHERE rn = 1),
means AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM current_ GROUP BY 1)
SELECT movie_id, title, genres, coalesce(rating_count, 0) AS rating_count, avg_rating FROM catalogue FULL JOIN means USING (movie_id)
"""


def _movie_lines(landing: DataFrame) -> DataFrame:
    return parse_movie_lines(landing.where(F.col("source") == "movies")).where("movie_id is not null and title is not null")


def merge_movie_lines(movies: DataFrame, landing: DataFrame) -> DataFrame:
    """The catalogue after each movie's latest landed line has replaced its row."""
    newest = _movie_lines(landing).groupBy("movie_id").agg(F.max(F.struct("loaded_at", "line_id", "title", "genres")).alias("line"))
    landed = newest.select("movie_id", "line.title", "line.genres")
    return movies.select("movie_id", "title", "genres").join(landed.select("movie_id"), "movie_id", "left_anti").unionByName(landed)


def rating_updates(landing: DataFrame) -> DataFrame:
    """Valid landed ratings with both ids, as versions of current ratings."""
    lines = parse_rating_lines(landing.where(F.col("source") == "ratings")).where("user_id is not null and movie_id is not null")
    return valid_rating_versions(lines.withColumn("ingested_at", F.col("loaded_at")))


def affected_movies(landing: DataFrame, updates: DataFrame) -> DataFrame:
    """Ids of movies whose catalogue row or ratings the lines may have changed."""
    return _movie_lines(landing).select("movie_id").union(updates.select("movie_id")).distinct()


def movie_means(catalogue: DataFrame, current: DataFrame) -> DataFrame:
    """``movie_id, title, genres, rating_count, avg_rating`` of all movies in the catalogue or with a rating."""
    means = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating"))
    return catalogue.join(means, "movie_id", "full").select(
        "movie_id", "title", "genres", F.coalesce("rating_count", F.lit(0)).alias("rating_count"), "avg_rating")
