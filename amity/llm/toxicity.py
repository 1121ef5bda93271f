"""Toxicity scores for documents, learned from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 20
REMEMBERED = 300_000


def _parts(word: str) -> bytes:
    """Hashed features of a word: itself and its first 4, 5 and 6 letters."""
    parts = {word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) >= n)}
    return np.array([xxhash.xxh3_64_intdigest(p) % BUCKETS for p in parts], np.int32).tobytes()


def features(text: str | None, known: dict[str, bytes] | None = None) -> np.ndarray:
    """Sorted distinct features of all words of a text, without regard to case.

    ``known`` remembers the features of words from one text to the next.
    """
    known = {} if known is None else known
    words = set(WORD.findall((text or "").lower()))
    if len(known) > REMEMBERED:
        known.clear()
    for word in words.difference(known):
        known[word] = _parts(word)
    return np.unique(np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32))


def _per_text(value: Callable[[np.ndarray], object], kind: str) -> Callable[[Column], Column]:
    """A function that gives ``value`` of each text's features; words are remembered for one task and then let go."""
    def values(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, bytes] = {}
        for texts in batches:
            yield pd.Series([value(features(text, known)) for text in texts], dtype="float64" if kind == "double" else "object")

    return F.pandas_udf(values, kind)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear score over the features that tell toxic from unlabelled text, as a probability."""

    used: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray) -> float:
        return float(_sigmoid(self.bias + self.weights[np.isin(self.used, found, assume_unique=True)].sum()))


def _matrix(rows: Sequence[np.ndarray], used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each used feature that occurs."""
    columns = [np.flatnonzero(np.isin(used, row, assume_unique=True)) for row in rows]
    return np.repeat(np.arange(len(rows)), [len(c) for c in columns]), np.concatenate([*columns, np.empty(0, np.int64)])


def _count(rows: Sequence[np.ndarray]) -> np.ndarray:
    """In how many rows each feature occurs."""
    total = np.zeros(BUCKETS, np.int32)
    for row in rows:
        total[row] += 1
    return total


def fit_positive_unlabelled(positive: Sequence[np.ndarray], unlabelled: Sequence[np.ndarray], prior: float, least_z: float = 3.0,
                            steps: int = 1000, rate: float = 0.05, decay: float = 3e-4) -> ToxicityModel:
    """Non-negative positive-unlabelled learning of a linear classifier.

    Unlabelled text holds the share ``prior`` of toxic examples.  The risk of
    calling clean text toxic is therefore estimated as that of the unlabelled
    examples less ``prior`` times that of the toxic ones, and is not allowed
    below zero; where it would be, the step goes back up.

    Features are those more frequent in toxic than in unlabelled examples by
    ``least_z`` standard errors and seen in three toxic examples.
    """
    in_positive, in_unlabelled = _count(positive), _count(unlabelled)
    n, m = max(1, len(positive)), max(1, len(unlabelled))
    share = (in_positive + in_unlabelled + 1) / (n + m + 2)
    z = (in_positive / n - in_unlabelled / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m))
    used = np.flatnonzero((z >= least_z) & (in_positive >= 3)).astype(np.int32)
    (p_row, p_column), (u_row, u_column) = _matrix(positive, used), _matrix(unlabelled, used)
    weights, bias = np.zeros(len(used) + 1), 0.0
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)

    def scores(rows, columns, size):
        return np.bincount(rows, weights[columns], minlength=size) + weights[-1]

    def gradient(slopes, rows, columns):
        return np.append(np.bincount(columns, slopes[rows], minlength=len(used)), slopes.sum()) / max(1, len(slopes))

    for step in range(1, steps + 1):
        p, u = scores(p_row, p_column, len(positive)), scores(u_row, u_column, len(unlabelled))
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean() if len(u) and len(p) else 0.0
        toxic_side = prior * gradient(_sigmoid(p) - 1, p_row, p_column)
        clean_side = gradient(_sigmoid(u), u_row, u_column) - prior * gradient(_sigmoid(p), p_row, p_column)
        slope = toxic_side + clean_side if clean_risk >= 0 else -clean_side
        slope[:-1] += decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(used, weights[:-1], float(weights[-1]))


def estimate_prior(positive: Sequence[np.ndarray], unlabelled: Sequence[np.ndarray], first_guess: float = 0.05) -> float:
    """The share of toxic examples in unlabelled text.

    A model fitted with a guess ranks well, whatever its probabilities are
    worth.  Nine tenths of the toxic examples score above some value, and so
    do nine tenths of those among the unlabelled ones.
    """
    if not len(positive) or not len(unlabelled):
        return first_guess
    model = fit_positive_unlabelled(positive, unlabelled, first_guess)
    least = np.quantile([model.score(row) for row in positive], 0.1)
    return min(0.5, float(np.mean([model.score(row) >= least for row in unlabelled])) / 0.9)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 4_000, most_unlabelled: int = 8_000,
                 prior: float | None = None) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic``) confirm as toxic, and from a sample of ``docs``.

    The driver fits the model on at most ``most_toxic`` and
    ``most_unlabelled`` documents, chosen by a hash of their id.  ``prior`` is
    the share of toxic documents.  If it is not given, it is taken from all
    labels, or estimated where they only confirm toxic ones.  Without toxic
    examples every score is low; null labels are ignored.
    """
    labels = labels.where(F.col("toxic").isNotNull())
    if prior is None:
        prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
        prior = None if prior == 1 else prior

    def sample(ids: DataFrame, most: int, toxic: bool) -> DataFrame:
        ids = ids.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
        return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("toxic", F.lit(toxic))

    chosen = sample(labels.where("toxic = 1"), most_toxic, True).unionByName(sample(docs, most_unlabelled, False))
    described = _per_text(lambda found: found.tobytes(), "binary")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", described("text").alias("found")).collect()
    found = {toxic: [np.frombuffer(r["found"], np.int32) for r in rows if r["toxic"] == toxic] for toxic in (True, False)}
    return fit_positive_unlabelled(found[True], found[False], estimate_prior(found[True], found[False]) if prior is None else prior)


def toxicity_score(model: ToxicityModel) -> Callable[[Column], Column]:
    """A function that gives the probability of each text of a column to be toxic; null counts as empty."""
    return _per_text(model.score, "double")
