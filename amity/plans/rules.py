"""Association rules between movies that the same viewers like."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, functions as F

from amity.sources.storage import write_round

RULES_SCHEMA = "antecedent string, consequent bigint, viewer_count bigint, confidence double, lift double"


def movie_association_rules(ratings: DataFrame, least_share: float = 0.01) -> DataFrame:
    """``antecedent, consequent, viewer_count, confidence, lift`` for every frequent set of movies and each movie in it.

    A viewer likes a movie with a rating of 4 or more in any of their rows.
    Sets are frequent when at least ``least_share`` of the viewers who like
    something like all of it.  They are found by growing patterns in parallel,
    each task with the viewers of some movies.
    """
    liked = ratings.where(F.col("rating").between(4, 5)).select("user_id", "movie_id")
    baskets = write_round(liked.groupBy("user_id").agg(F.collect_set("movie_id").alias("items")))
    viewers = baskets.count()
    if not viewers:
        return ratings.sparkSession.createDataFrame([], RULES_SCHEMA)
    least = max(1, math.ceil(viewers * least_share - 1e-9))
    # Half a viewer less, so that rounding cannot ask for one more than the least.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / viewers).fit(baskets)
    sets = write_round(model.freqItemsets.select(F.array_sort("items").alias("items"), "freq"))

    split = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("viewer_count"), F.explode("items").alias("consequent"))
    rules = split.withColumn("rest", F.array_remove("items", F.col("consequent")))
    antecedents = sets.select(F.col("items").alias("rest"), F.col("freq").alias("with_rest"))
    alone = sets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("consequent"), F.col("freq").alias("with_consequent"))
    confidence = F.col("viewer_count") / F.col("with_rest")
    return rules.join(antecedents, "rest").join(alone, "consequent").select(
        F.array_join(F.col("rest").cast("array<string>"), ",").alias("antecedent"), "consequent", "viewer_count",
        confidence.alias("confidence"), (confidence / (F.col("with_consequent") / F.lit(viewers))).alias("lift"))
