"""A uniform shuffle of documents into training shards of exact size."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.window import Window

from amity.llm.columns import restore, set_aside
from amity.sources.storage import write_round

PLACE_BITS = 33  # monotonically_increasing_id: the task above these bits, the row within the task below


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` picks without replacement from ``good`` + ``bad`` items are good.

    Inverts the distribution over 40 standard deviations around its mean,
    outside of which the probability is below what a double can hold.
    """
    low, high = max(0, draws - bad), min(draws, good)
    total = good + bad
    if low == high:
        return low
    mean = draws * good / total
    spread = 40 * math.sqrt(mean * bad / total * (total - draws) / max(1, total - 1)) + 40
    low, high = max(low, math.floor(mean - spread)), min(high, math.ceil(mean + spread))
    k = np.arange(low, high, dtype=np.float64)
    ratio = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(ratio)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard in a uniform shuffle with shard sizes at most one apart."""
    rng, total = np.random.default_rng(seed), sum(block_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in block_rows:
        sent, left = [], sum(room)
        for s in range(shards):
            left -= room[s]
            sent.append(draw_hypergeometric(rng, room[s], left, rows - sum(sent)))
        room = [r - x for r, x in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 0, cell_rows: int = 100_000) -> DataFrame:
    """Put every row into one of ``shards`` shards, in uniformly random order and with sizes at most one apart.

    1. Each task permutes its own rows and writes them with their place.
    2. From the rows per task, a matrix with a row for each task is drawn: how
       many rows it sends to each shard.  This is all that the driver sees.
    3. A task's first rows go to shard 0, the next to shard 1, and so on.
    4. Each shard is permuted again in cells of about ``cell_rows`` rows, so a
       shard may be larger than any task.

    Returns the rows with ``shard`` and ``slot``, the gapless position within
    the shard from 0.  Neither depends on a row's values, so nulls, repeated
    rows and hot keys need no care.
    """
    spark = docs.sparkSession
    permuted = set_aside(docs).withColumn("chance", F.rand(seed)).sortWithinPartitions("chance")
    staged = write_round(permuted.select("others", F.monotonically_increasing_id().alias("place")))
    block = F.shiftright("place", PLACE_BITS).alias("block")
    sizes = sorted(map(tuple, staged.groupBy(block).count().collect()))
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    ends = [(b, [int(x) for x in np.cumsum(sent)]) for (b, _), sent in zip(sizes, matrix)]
    ends_table = spark.createDataFrame(ends, "block long, ends array<long>")

    rank = F.col("place").bitwiseAND(F.lit(2**PLACE_BITS - 1))
    cells = max(1, sum(n for _, n in sizes) // shards // cell_rows)
    sent = (staged.withColumn("block", block).join(F.broadcast(ends_table), "block")  # one row for each task
            .withColumn("rank", rank)
            .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("rank"))))
            .withColumn("cell", F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(cells)).cast("int")))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "cell").agg(F.count("*").alias("rows")).select(
        "shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "cell").orderBy(F.xxhash64(F.lit(seed + 1), "place"), "place")
    placed = sent.join(starts, ["shard", "cell"]).withColumn(
        "slot", (F.col("start") + F.row_number().over(order) - 1).cast(T.LongType()))
    return restore(placed.select("others", F.col("shard").alias("shard"), "slot"), docs, "shard", "slot")
