"""Near-duplicate vectors, found through the reference points nearest to them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from amity.llm.components import by_group, connected_components, in_blocks, local_roots
from amity.sources.storage import write_round


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def directions(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Unit rows as seen from ``centre``; what lies there has no direction."""
    apart = rows - centre
    return apart / np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-12)


def spread_out(rows: np.ndarray, most_alike: float) -> np.ndarray:
    """The unit rows, in order, whose cosine to each one taken before is below ``most_alike``."""
    taken = rows[:0]
    for begin in range(0, len(rows), 512):
        part = rows[begin:begin + 512]
        part = part[(part @ taken.T < most_alike).all(axis=1)]
        alike, free = part @ part.T >= most_alike, np.ones(len(part), bool)
        for i in range(len(part)):
            if free[i]:
                free[i + 1:] &= ~alike[i, i + 1:]
        taken = np.concatenate([taken, part[free]])
    return taken


def found_share(rows: np.ndarray, pivots: np.ndarray, centre: np.ndarray, threshold: float, nearest: int, least_shared: int) -> float:
    """The share of links among a few unit rows whose ends have enough of their nearest pivots in common."""
    held = np.zeros((len(rows), len(pivots)), np.float32)
    order = np.argsort(-(directions(rows, centre) @ pivots.T), axis=1, kind="stable")[:, :nearest]
    held[np.arange(len(rows))[:, None], order] = 1
    linked = np.triu(rows @ rows.T >= threshold, 1)
    return float((held @ held.T >= min(least_shared, len(pivots)))[linked].mean()) if linked.any() else 1.0


def choose_pivots(rows: np.ndarray, threshold: float, nearest: int, least_shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pivots from a sample of unit rows, and the point that they are seen from.

    The vectors of many models point roughly one way.  Seen from their mean
    they spread, and their lists are short.  Where vectors differ no more than
    linked ones do, links would be lost that way; the sample shows it, and
    they are seen from zero.
    """
    for centre in (rows.mean(axis=0), np.zeros(rows.shape[1])):
        pivots = spread_out(directions(rows, centre), 0.8)
        if found_share(rows[:2000], pivots, centre, threshold, nearest, least_shared) >= 0.97:
            break
    return pivots, centre


def _nearest_pivots(frames: Iterator[pd.DataFrame], pivots: np.ndarray, centre: np.ndarray, nearest: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for part in (frame.iloc[i:i + 2000] for i in range(0, len(frame), 2000)):
            order = np.argsort(-(directions(unit_rows(part["embedding"]), centre) @ pivots.T), axis=1, kind="stable")
            yield part.assign(pivots=list(order[:, :nearest].astype(np.int32)))


def _compare(rows: pd.DataFrame, starts: np.ndarray, threshold: float, least_shared: int) -> pd.DataFrame:
    """Counts links within each list and keeps together what is linked.

    A pair is handled only in the list of the first pivot that it shares, so
    it counts once.
    """
    vectors, ids, copies, sides = unit_rows(rows["embedding"]), rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["side"].to_numpy()
    known, columns = np.stack(rows["pivots"].to_numpy()), rows["pivot"].to_numpy()
    found = []
    for begin, end in zip(starts, np.append(starts[1:], len(rows))):
        own, side = slice(begin, end), sides[begin:end]
        pivots, places = np.unique(known[own], return_inverse=True)
        held = np.zeros((end - begin, len(pivots)), np.float32)
        held[np.arange(end - begin)[:, None], places.reshape(end - begin, -1)] = 1
        earlier = held[:, pivots < columns[begin]]
        linked = (held @ held.T >= least_shared) & (earlier @ earlier.T == 0) & (vectors[own] @ vectors[own].T >= threshold)
        linked &= (side[:, None] != side) | (side == 2)
        np.fill_diagonal(linked, False)
        some = linked.any(axis=1)
        found.append(pd.DataFrame({"id": ids[own][some], "links": (linked @ copies[own])[some], "root": ids[own][local_roots(linked)][some]}))
    return pd.concat(found, ignore_index=True)


def link_vectors(vectors: DataFrame, threshold: float = 0.93, nearest: int = 12, least_shared: int = 2, most_pivots: int = 16_384,
                 block_rows: int = 1000) -> DataFrame:
    """Link vectors with equal ``label`` whose cosine is at least ``threshold``.

    A sample of the vectors serves as pivots: four times the square root of
    their number, at most ``most_pivots``, without those that resemble another.
    So a large group of near copies has few pivots of its own, and its members
    agree on which are nearest.  Each vector is described by its
    ``nearest`` pivots in order and entered in their lists.  Vectors that share
    at least ``least_shared`` pivots are compared exactly.  So every link is
    right, and few are missed (the tests measure at least 95% found).

    Equal vectors count as one until the end, and a list of more than
    ``block_rows`` vectors is compared in blocks by many tasks.

    Returns ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id that links reach) and ``kept`` (whether that
    is the vector itself), one row per row.  A vector that is null, empty or
    zero, holds null or non-finite components, or has no label has no links.
    One whose length is not the most common has only its equals.
    Rows that repeat a ``vec_id`` with another vector share their links.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    unique = write_round(rows.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    length = unique.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    compared = unique.where(F.size("embedding") == (length["size"] if length else 0))
    wanted = min(most_pivots, math.ceil(4 * math.sqrt(length["count"] if length else 0)))
    sample = compared.orderBy(F.xxhash64("id")).select("embedding").limit(wanted).toPandas()
    pivots = centre = np.zeros((0, 0))
    if len(sample):
        pivots, centre = choose_pivots(unit_rows(sample["embedding"]), threshold, nearest, least_shared)
    least_shared = min(least_shared, len(pivots))

    described = compared.mapInPandas(lambda frames: _nearest_pivots(frames, pivots, centre, nearest),
                                   "label int, embedding array<float>, id long, copies long, pivots array<int>")
    lists = described.withColumn("pivot", F.explode("pivots"))
    sizes = lists.groupBy("label", "pivot").agg(F.count("*").alias("group_rows")).where("group_rows > 1")
    split = in_blocks(lists.join(sizes, ["label", "pivot"]), ["label", "pivot"], block_rows)
    found = write_round(split.repartition("task").sortWithinPartitions("task").mapInPandas(
        by_group("task", lambda frame, starts: _compare(frame, starts, threshold, least_shared)), "id long, links long, root long"))

    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = unique.join(links, "id", "left").join(components, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = rows.where(sound).join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
