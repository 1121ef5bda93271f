"""Movie scores that allow for harsh and generous raters."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame, functions as F

from amity.sources.storage import write_round


def _leanings(values: DataFrame, shrink: float) -> DataFrame:
    """``user_id, leaning``: each viewer's shrunken mean of ``value``."""
    return values.groupBy("user_id").agg((F.sum("value") / (F.count(F.lit(1)) + shrink)).alias("leaning"))


def fair_movie_scores(current: DataFrame, shrink: float = 5.0, tolerance: float = 1e-5) -> tuple[DataFrame, DataFrame]:
    """Scores of all movies, and the leanings of all viewers (``user_id, leaning``).

    ``current`` has one ``rating`` per ``user_id`` and ``movie_id``.  A rating
    is explained as the mean of all, plus the viewer's leaning, plus the
    movie's offset.  Leanings and offsets are those with the smallest squared
    error, where ``shrink`` times their own squares counts as error too.

    Given the offsets, the best leanings are shrunken means.  That leaves one
    linear equation per movie, solved by conjugate gradients: each round is
    two grouped sums over the ratings.  What the equations are still off by,
    divided by ``shrink``, bounds the error of every offset; the search ends
    when this is at most ``tolerance``.
    """
    mean = F.lit(current.agg(F.avg("rating")).first()[0]).cast("double")
    rows = write_round(current.select("user_id", "movie_id", "rating", (F.col("rating") - mean).alias("value")))

    def echo(values: DataFrame) -> DataFrame:
        return (rows.select("user_id", "movie_id").join(_leanings(values, shrink), "user_id")
                .groupBy("movie_id").agg(F.sum("leaning").alias("echo")))

    weight = F.col("rating_count") + shrink
    movies = rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating"), F.sum("value").alias("value"))
    state = movies.join(echo(rows), "movie_id").select(
        "movie_id", "rating_count", "avg_rating", F.lit(0.0).alias("offset"), (F.col("value") - F.col("echo")).alias("off"))
    state = write_round(state.withColumn("step", F.col("off") / weight))
    while True:
        steps = rows.select("user_id", "movie_id").join(state.select("movie_id", F.col("step").alias("value")), "movie_id")
        state = write_round(state.join(echo(steps), "movie_id").withColumn("change", weight * F.col("step") - F.col("echo")).drop("echo"))
        off, step, change = F.col("off"), F.col("step"), F.col("change")
        sums = state.agg(F.sum(off * off).alias("error"), F.sum(off * off / weight).alias("off"), F.sum(step * change).alias("bend"),
                         F.sum(off * change / weight).alias("mixed"), F.sum(change * change / weight).alias("change")).first()
        if sqrt(sums["error"] or 0) <= shrink * tolerance:
            break
        length = sums["off"] / sums["bend"]
        kept = max(0.0, 1 - 2 * length * sums["mixed"] / sums["off"] + length ** 2 * sums["change"] / sums["off"])
        state = state.select("movie_id", "rating_count", "avg_rating", (F.col("offset") + length * step).alias("offset"),
                             (off - length * change).alias("off"), "step").withColumn("step", F.col("off") / weight + kept * step)
    left = rows.join(state.select("movie_id", "offset"), "movie_id").select("user_id", (F.col("value") - F.col("offset")).alias("value"))
    return state.select("movie_id", "rating_count", "avg_rating", (mean + F.col("offset")).alias("fair_rating")), _leanings(left, shrink)
