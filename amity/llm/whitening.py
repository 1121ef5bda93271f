"""Whitening of vectors: uncorrelated components of unit variance, from orthogonalised rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from amity.sources.storage import write_round

BATCH_ROWS = 4096
WHITENED = "vec_id long, component int, deviation long, whitened double"


@dataclass(frozen=True)
class Whitening:
    """Projects centred vectors to components with a variance of one, the widest spread first."""

    count: int  # vectors that it was fitted on
    sums: np.ndarray  # their sums for each dimension, exact but for multiples of 2**64
    centre: np.ndarray  # their mean
    weights: np.ndarray  # a column per component
    explained: np.ndarray  # each component's share of the total variance
    identity_error: float  # how far the fitted vectors' covariance is from the identity


def sound(vector: str, size: int | None = None) -> F.Column:
    """Whether a vector has numbers only, and ``size`` of them if given."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    return F.coalesce(finite if size is None else finite & (F.size(vector) == size), F.lit(False))


def whole_steps(vector: str, steps: int) -> F.Column:
    """Each number of a vector in whole steps of ``1 / steps``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long"))


def _rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of a few thousand rows with their vectors as a matrix."""
    for batch in batches:
        for begin in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(begin, BATCH_ROWS)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _totals(rows: DataFrame, size: int) -> tuple[int, list[int]]:
    """How many rows there are, and their exact sums for each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, high, low = 0, np.zeros(size, np.int64), np.zeros(size, np.int64)
        for _, x in _rows(batches, size):
            count, high, low = count + len(x), high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"column": pa.array(range(size), pa.int32()), "n": [count] * size, "high": high, "low": low})

    found = rows.select("x").mapInArrow(add, "column int, n long, high long, low long").groupBy("column").agg(
        F.sum("n").alias("n"), *[F.sum(F.col(part).cast("decimal(19,0)")).alias(part) for part in ("high", "low")]).orderBy("column").collect()
    return (found[0]["n"], [(int(r["high"]) << 32) + int(r["low"]) for r in found]) if found else (0, [0] * size)


def _summed(rows: DataFrame, size: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of all prepared rows: one matrix per task, added up by Spark."""
    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for _, x in _rows(batches, size):
            part = prepare(x)
            total = total + part.T @ part
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "gram": pa.array(list(total), pa.list_(pa.float64()))})

    parts = rows.select("x").mapInArrow(gram, "row int, gram array<double>").select("row", F.posexplode("gram").alias("column", "value"))
    found = parts.groupBy("row", "column").agg(F.sum("value").alias("value")).toPandas()
    width = int(found["row"].max()) + 1 if len(found) else 0
    result = np.zeros((width, width))
    result[found["row"], found["column"]] = found["value"]
    return result


def orthogonal_factor(gram: Callable[[np.ndarray], np.ndarray], size: int, most_passes: int = 8) -> np.ndarray:
    """The triangular factor ``R`` of rows ``Q R`` with orthogonal columns ``Q``, from Gram matrices alone.

    ``gram(r)`` gives the Gram matrix of the rows solved against ``r``.  Each
    pass factorises it by Cholesky and multiplies the factor to what the
    passes before have found.  A shift of some rounding errors keeps the
    factorisation possible where columns depend on each other; what the shift
    distorts, the next pass sees and mends.  When the Gram matrix is a
    projection, the columns are orthogonal or empty.
    """
    r = np.eye(size)
    for _ in range(most_passes):
        g = gram(r)
        scale = np.linalg.norm(g, 2)
        if scale == 0:
            return np.zeros((size, size))
        shift = 10 * size * np.finfo(float).eps * scale
        r = np.linalg.cholesky(g + shift * np.eye(size)).T @ r
        if np.abs(g @ g - g).max() < 1e-12:
            break
    return r


def fit_whitening(vectors: DataFrame, size: int, components: int) -> Whitening:
    """Fit on the distinct vectors ``x`` (``array<long>`` of ``size`` numbers each).

    Every pass reads the vectors once; the driver holds matrices of ``size``
    by ``size`` only.  Directions without any spread get no component.
    """
    count, totals = _totals(vectors, size)
    centre = np.array([total / max(1, count) for total in totals])
    r = orthogonal_factor(lambda r: _summed(vectors, size, lambda x: np.linalg.solve(r.T, (x - centre).T).T), size) if count else np.zeros((size, size))
    _, spread, directions = np.linalg.svd(r)
    used = np.flatnonzero(spread > 1e-9 * max(spread.max(initial=0), 1e-300))[:components]
    weights = directions[used].T * (np.sqrt(count) / spread[used])
    error = 0.0
    if len(used):
        error = float(np.abs(_summed(vectors, size, lambda x: (x - centre) @ weights) / count - np.eye(len(used))).max())
    sums = np.array([total % 2**64 for total in totals], np.uint64).view(np.int64)
    return Whitening(count, sums, centre, weights, spread[used] ** 2 / max((spread**2).sum(), 1e-300), error)


def _whiten(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    components = model.weights.shape[1]
    for part, x in _rows(batches, len(model.sums)):
        apart = x * np.int64(model.count) - model.sums  # exact, up to the range of 64 bits
        deviation = (apart * apart).sum(axis=1)
        fits = (((x - model.centre) * model.count) ** 2).sum(axis=1) < 2.0**63
        ids = part.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), components)))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), len(x))),
             pa.array(np.repeat(deviation, components), mask=np.repeat(~fits, components)), pa.array(((x - model.centre) @ model.weights).ravel())],
            ["vec_id", "component", "deviation", "whitened"])


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Whiten ``embedding`` and return the ``components`` widest components of each vector.

    The numbers are first rounded down to whole steps of ``1 / steps``.  Each
    distinct vector counts once for the fit, so copies have no weight.

    Returns a row per vector and component: ``vec_id``, ``component`` (from 1,
    by falling variance), ``n`` (fitted vectors), ``deviation`` (the squared
    distance from their sum, of the vector times ``n``; null beyond the range
    of a long), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (largest error of the fitted components' covariance).

    Vectors that are null or empty, or hold null or non-finite numbers, are
    left out, and so are those whose length is not the most common one (the
    larger of two equally common).  Rows that repeat a ``vec_id`` are kept.
    There are fewer components where the vectors spread in fewer directions,
    and no rows where they do not spread at all.
    """
    rows = vectors.select("vec_id", "embedding").where(sound("embedding"))
    length = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = length["size"] if length else 1
    rows = rows.where(sound("embedding", size)).select(F.col("vec_id").cast("long").alias("vec_id"), whole_steps("embedding", steps).alias("x"))
    model = fit_whitening(write_round(rows.select("x").distinct()), size, components)
    shares = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return rows.mapInArrow(lambda batches: _whiten(batches, model), WHITENED).select(
        "vec_id", "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
