"""Segments of viewers with like tastes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from amity.operators.relational import top_k_per_group
from amity.plans.learn import TRAIN_CUTOFF, current_ratings
from amity.sources.storage import write_round

LEAST_SHARE = 0.02
MOST_GENRES = 50


def movie_genres(movies: DataFrame) -> DataFrame:
    """``movie_id, genre``: each genre of a movie once, in lower case."""
    genres = movies.select("movie_id", F.explode(F.split(F.lower("genres"), r"\|")).alias("genre"))
    return genres.select("movie_id", F.trim("genre").alias("genre")).where("genre <> ''").distinct()


def genre_likings(train: DataFrame, genres: DataFrame, most_genres: int = MOST_GENRES) -> DataFrame:
    """``user_id, taste``: for each of the ``most_genres`` largest genres how far a viewer rates it from three stars.

    Few ratings count for less, and a genre without any is neutral.
    """
    names = [r["genre"] for r in genres.groupBy("genre").count().orderBy(F.desc("count"), "genre").limit(most_genres).collect()]
    liked = train.join(genres, "movie_id").groupBy("user_id", "genre").agg(
        (F.sum(F.col("rating") - 3) / (F.count(F.lit(1)) + 2)).alias("liking"))
    by_genre = liked.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("genre", "liking"))).alias("likings"))
    tastes = F.array(*[F.coalesce(F.try_element_at("likings", F.lit(name)), F.lit(0.0)) for name in names or [""]])
    return train.select("user_id").distinct().join(by_genre, "user_id", "left").select("user_id", array_to_vector(tastes).alias("taste"))


def viewer_taste_segments(ratings: DataFrame, movies: DataFrame, segments: int = 4, cutoff: int = TRAIN_CUTOFF) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``user_id, segment`` of every viewer who rated before ``cutoff``, and two reports.

    Viewers are clustered by how they like each genre.  While a segment has
    less than two percent of the viewers, one segment less is tried.  More
    segments fit tastes better but leave fewer ratings to forecast from.

    The first report has the root mean squared errors of forecasts for later
    ratings (see ``forecast_errors``), the second each segment's number of
    viewers and the three genres that it rates highest.
    """
    current = write_round(current_ratings(ratings))
    train, later = (current.where(F.col("rated_ts") < cutoff), current.where(F.col("rated_ts") >= cutoff))
    genres = write_round(movie_genres(movies))
    tastes = write_round(genre_likings(train, genres))
    found = tastes.select("user_id", F.lit(0).alias("segment"))
    for k in range(segments if not tastes.isEmpty() else 0, 1, -1):
        model = KMeans(k=k, seed=1, maxIter=30, featuresCol="taste", predictionCol="segment").fit(tastes)
        found = write_round(model.transform(tastes).select("user_id", "segment"))
        sizes = [r["count"] for r in found.groupBy("segment").count().collect()]
        if min(sizes) >= LEAST_SHARE * sum(sizes):
            break
    rated = write_round(train.join(found, "user_id"))
    best = top_k_per_group(rated.join(genres, "movie_id").groupBy("segment", "genre").agg(F.avg("rating").alias("mean")),
                           "segment", [F.desc("mean"), F.asc("genre")], 3, "place")
    best = best.groupBy("segment").agg(F.sort_array(F.collect_list(F.struct("place", "genre")))["genre"].alias("best_genres"))
    described = found.groupBy("segment").agg(F.count(F.lit(1)).alias("viewer_count")).join(best, "segment", "left")
    return found, forecast_errors(rated, later.join(found, "user_id")), described


def forecast_errors(rated: DataFrame, later: DataFrame, weight: float = 5.0) -> DataFrame:
    """``rating_count, segment_error, movie_error`` over later ratings of movies that were rated before.

    A forecast is the mean of the segment's earlier ratings of the movie,
    drawn to the movie's mean as if by ``weight`` more ratings.
    """
    means = rated.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
    own = rated.groupBy("segment", "movie_id").agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"))
    known = later.join(means, "movie_id").join(own, ["segment", "movie_id"], "left")
    forecast = (F.coalesce("total", F.lit(0.0)) + weight * F.col("mean")) / (F.coalesce("n", F.lit(0)) + weight)
    return known.agg(F.count(F.lit(1)).alias("rating_count"), F.sqrt(F.avg((F.col("rating") - forecast) ** 2)).alias("segment_error"),
                     F.sqrt(F.avg((F.col("rating") - F.col("mean")) ** 2)).alias("movie_error"))
