"""Groups of linked rows, and grouped work on sorted partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from amity.sources.storage import write_round


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node.

    With ``both_ways`` only larger neighbours move, else only smaller ones.
    The minimum is found by partial aggregates, and the join can be split by
    adaptive execution, so a node with very many links is no single task.
    """
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = near.join(least, "a")
    if both_ways:
        return moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    down = moved.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return down.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``id``, ``component`` (for all but the smallest itself).

    ``links`` has id columns ``a`` and ``b``, in either order.  Alternating
    stars turn every component into one star around its smallest id, in a
    number of rounds that grows with the logarithm of its size.  Each round is
    written, so a lost executor costs at most one.
    """
    links = write_round(links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        links = write_round(_star(_star(links, both_ways=True), both_ways=False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = state


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links the smallest index that each row reaches."""
    roots = np.arange(len(linked))
    while True:
        nearest = np.where(linked, roots, len(linked)).min(axis=1, initial=len(linked))
        new = np.minimum(roots, nearest)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def by_group(key: str, work: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For ``mapInPandas`` over partitions sorted by ``key``: ``work(rows, starts)`` sees whole groups only.

    ``starts`` has the first row of each group.  Many small groups are handled
    in one call, which costs far less than a call for each.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            keys = frame[key].to_numpy()
            if not len(keys):
                continue
            if held and held[-1][key].iat[-1] != keys[0]:
                yield _whole(held)
                held = []
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield _whole([*held, frame.iloc[:last]])
                held = []
            held.append(frame.iloc[last:])
        if held:
            yield _whole(held)

    def _whole(parts: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(parts, ignore_index=True)
        keys = rows[key].to_numpy()
        return work(rows, np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])))

    return run


def in_blocks(rows: DataFrame, keys: list[str], block_rows: int) -> DataFrame:
    """Split groups too large for one task into pairs of blocks, so that every pair of rows meets in one task.

    ``rows`` has the size of its group as ``group_rows``.  Adds ``task``, the
    key to group by, and ``side``: 0 or 1 for the two blocks of a pair, where
    pairs within one side belong to another task, and 2 for a block that
    meets itself.
    """
    blocks = F.ceil(F.col("group_rows") / block_rows).cast("int")
    mine = F.pmod(F.xxhash64(F.lit(7), "id"), blocks).cast("int")
    split = rows.withColumn("blocks", blocks).withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("mine") == F.col("other"), 2).when(F.col("mine") < F.col("other"), 0).otherwise(1)
    task = F.xxhash64(*keys, F.least("mine", "other"), F.greatest("mine", "other"))
    return split.withColumn("side", side).withColumn("task", task).drop("blocks", "mine", "other", "group_rows")
