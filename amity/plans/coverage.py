"""The members who together reach the most people."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from amity.sources.storage import write_round

SEEDS_SCHEMA = "rank int, user_id bigint, new_reached bigint, total_reached bigint"


def campaign_seed_members(links: DataFrame, owners: DataFrame, ranks: int = 20, first_pool: int = 2_000) -> DataFrame:
    """``rank, user_id, new_reached, total_reached``: each rank reaches the most ids that no earlier rank reaches.

    ``links`` has distinct links (``user_id, friend_id``) without self-links,
    ``owners`` the distinct ids that own a list; an owner also reaches itself.
    Ties go to the smaller id, and the choice ends when nobody adds an id.

    What a member adds never grows from one rank to the next, so the length of
    their list bounds it for good.  Only the ``first_pool`` longest lists are
    counted anew for each rank, without the ids reached so far.  When the best
    of them adds no more than a list outside the pool might, the pool grows
    fourfold.  The choice is therefore that of counting everybody each time.
    """
    reached = write_round(links.select("user_id", F.col("friend_id").alias("id")).unionByName(
        owners.select("user_id", F.col("user_id").alias("id"))))
    sizes = write_round(reached.groupBy("user_id").agg(F.count(F.lit(1)).alias("most")))
    total, pool_size, pool, chosen = sizes.count(), first_pool, None, []
    spark = links.sparkSession
    while len(chosen) < ranks and total:
        if pool is None:
            members = write_round(sizes.orderBy(F.desc("most"), "user_id").limit(pool_size))
            outside = members.agg(F.min("most")).first()[0] if pool_size < total else 0
            taken = reached.join(F.broadcast(spark.createDataFrame([(c[1],) for c in chosen], "user_id bigint")), "user_id", "left_semi")
            pool = write_round(reached.join(members.select("user_id"), "user_id", "left_semi").join(taken.select("id").distinct(), "id", "left_anti"))
        best = pool.groupBy("user_id").agg(F.count(F.lit(1)).alias("new")).orderBy(F.desc("new"), "user_id").first()
        if outside and (best is None or best["new"] <= outside):
            pool, pool_size = None, pool_size * 4
            continue
        if best is None:
            break
        chosen.append((len(chosen) + 1, best["user_id"], best["new"], best["new"] + (chosen[-1][3] if chosen else 0)))
        pool = write_round(pool.join(pool.where(F.col("user_id") == best["user_id"]).select("id"), "id", "left_anti"))
    return spark.createDataFrame(chosen, SEEDS_SCHEMA)
