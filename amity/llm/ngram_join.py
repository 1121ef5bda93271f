"""Groups of documents whose word n-grams overlap almost entirely."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from amity.llm.components import by_group, connected_components, in_blocks, local_roots
from amity.sources.storage import write_round

LOWER = bytes(b + 32 if 65 <= b < 91 else b for b in range(256))
SETS = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, sketch binary"
SKETCH_BITS = 1024
MOST_BLOCKS = 64
LEVEL_GROWTH = 1.4


def mix(x: np.ndarray | int) -> np.ndarray:
    """Spreads 64-bit integers evenly over their range."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; a text with fewer words is one run, without words none."""
    words = (text or "").encode().translate(LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = min(width, len(words))
    run = np.full(max(0, len(words) - count + 1) if words else 0, count, np.uint64)
    for i in range(count if words else 0):
        run = mix(run + hashes[i:i + len(run)])
    return np.unique(run)


def chance_all_empty(blocks: int, differing: int, common: int) -> float:
    """The chance that no block without any of the ``differing`` elements holds one of the ``common`` ones."""
    hit = [1.0] + [0.0] * blocks
    for _ in range(differing):
        hit = [(hit[k] * k + (hit[k - 1] * (blocks - k + 1) if k else 0)) / blocks for k in range(blocks + 1)]
    return sum(p * (k / blocks) ** common for k, p in enumerate(hit))


class Signatures:
    """Keys such that two sets with at least the Jaccard similarity ``threshold`` share one.

    Small sets list all their subsets of the sizes that an overlap can have.
    Large sets are cut by hash into one block more than the elements in which
    two such sets can differ, so at least one block is equal; a key stands for
    the whole content of a block, which keeps a common passage from making
    long lists.  Sets with more than ``MOST_BLOCKS`` blocks use only so many:
    the chance that all of them differ is below 1e-12.  Since an empty block
    gives no key, small numbers of blocks are drawn several times, until the
    chance that two such sets share no key is below 1e-12 too.

    Which sets are small follows from the cost: subsets are used up to the
    size where they are more than twice the keys that blocks would need.
    """

    def __init__(self, threshold: float):
        self.threshold = threshold
        self.most_small = 0
        while self._subsets(self.most_small + 1) <= 2 * math.prod(self._blocks(self.most_small + 1)):
            self.most_small += 1
        self.levels = [self.most_small + 1]
        self.cuts: list[tuple[int, int]] = []

    def _removed(self, size: int) -> int:
        """How many elements a set of this size can have that a similar one lacks."""
        t = self.threshold
        return max(size - math.ceil(t / (1 + t) * (size + m) - 1e-9) for m in range(math.ceil(t * size - 1e-9), int(size / t + 1e-9) + 1))

    def _subsets(self, size: int) -> int:
        return sum(math.comb(size, r) for r in range(self._removed(size) + 1))

    def _blocks(self, size: int) -> tuple[int, int]:
        """Blocks for sets up to this size, and how often to draw them at least."""
        blocks = int(2 * size * (1 - self.threshold) / (1 + self.threshold) + 1e-9) + 1
        return blocks, max(1, min(4, 16 // blocks))

    def _cut(self, low: int, high: int) -> tuple[int, int]:
        """Blocks and draws for pairs whose larger set has from ``low`` to below ``high`` elements."""
        blocks, draws = self._blocks(high - 1)
        if blocks > MOST_BLOCKS:
            return blocks, draws
        least_common = self.threshold / (1 - self.threshold) if self.threshold < 1 else 0
        missed = max(chance_all_empty(blocks, n, max(math.ceil(least_common * n - 1e-9), low - n)) for n in range(blocks))
        return blocks, max(draws, math.ceil(math.log(1e-12) / math.log(missed))) if missed > 0 else draws

    def _levels_of(self, size: int) -> list[int]:
        """Levels at which a set of this size can meet a similar one; the larger of the two decides."""
        while self.levels[-1] <= size / self.threshold + 1:
            self.levels.append(int(self.levels[-1] * LEVEL_GROWTH) + 1)
            self.cuts.append(self._cut(*self.levels[-2:]))
        return [i for i, (low, high) in enumerate(zip(self.levels, self.levels[1:])) if size < high and size >= self.threshold * low - 1e-9]

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        keys = []
        if 0 < size <= self.most_small:
            values = [int(v) for v in mix(shingles + np.uint64(1))]
            sums = [(sum(values) - sum(gone)) % 2**64 ^ (size - r) for r in range(self._removed(size) + 1) for gone in combinations(values, r)]
            keys.append(mix(np.array(sums, np.uint64)))
        for level in self._levels_of(size) if size else []:
            blocks, draws = self.cuts[level]
            for draw in range(draws):
                values = mix(shingles + np.uint64(draw + 2))
                place = ((values >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
                used = place < MOST_BLOCKS
                order = np.argsort(place[used], kind="stable")
                place, content = place[used][order], mix(values[used][order])
                if len(place):
                    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
                    tag = np.uint64((level * 64 + draw + 1) << 32)
                    keys.append(mix(np.add.reduceat(content, starts) ^ mix(place[starts] + tag)))
        return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit per hash value that tells whether an odd number of elements have it.

    Two sketches differ in at most as many bits as their sets in elements.
    """
    bits = (mix(shingles + np.uint64(9)) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=SKETCH_BITS) & 1).tobytes()


def _describe(batches: Iterator[pa.RecordBatch], width: int, signatures: Signatures) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = (shingle_set(text.as_py(), width) for text in batch.column("text"))
        rows = []
        for shingles in sets:
            whole = np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64)
            rows.append((len(shingles), int(whole[0]), int(whole[1]), signatures.keys(shingles), parity_sketch(shingles)))
        sizes, set_a, set_b, keys, sketches = zip(*rows) if rows else ((),) * 5
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32),
                                         pa.array(np.concatenate([*keys, np.empty(0, np.int64)])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(set_a, pa.int64()), pa.array(set_b, pa.int64()),
             lists, pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "set_a", "set_b", "keys", "sketch"])


def _links(ids: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """As few links as keep together what is linked."""
    roots = local_roots(linked)
    joined = roots != np.arange(len(roots))
    return pd.DataFrame({"a": ids[joined], "b": ids[roots[joined]]})


def _compare_sketches(rows: pd.DataFrame, starts: np.ndarray, threshold: float) -> pd.DataFrame:
    """Links between members of a list whose sketches do not rule out their similarity."""
    ids, sizes = rows["id"].to_numpy(), rows["n_shingles"].to_numpy()
    sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
    share = (1 - threshold) / (1 + threshold) + 1e-9
    near = np.bitwise_count(sketches[1:] ^ sketches[:-1]).sum(axis=1, dtype=np.int64) <= (sizes[1:] + sizes[:-1]) * share
    near[starts[1:] - 1] = True  # from one list to the next
    ends = np.append(starts[1:], len(rows))
    broken = np.concatenate([[0], np.cumsum(~near)])
    chained = broken[ends - 1] == broken[starts]  # each member is near the one before
    follows = np.repeat(chained, ends - starts)[1:]
    follows[starts[1:] - 1] = False
    found = [pd.DataFrame({"a": ids[1:][follows], "b": ids[:-1][follows]})]
    for begin, end in zip(starts[~chained], ends[~chained]):
        if end - begin > 2:
            own, n = sketches[begin:end], sizes[begin:end]
            apart = np.zeros((end - begin, end - begin), np.int64)
            for word in own.T:
                apart += np.bitwise_count(word[:, None] ^ word)
            found.append(_links(ids[begin:end], apart <= (n[:, None] + n) * share))
    return pd.concat(found, ignore_index=True)


def _compare_sets(rows: pd.DataFrame, starts: np.ndarray, width: int, threshold: float) -> pd.DataFrame:
    """Links between members of a group that are as similar as asked for, from their whole texts."""
    found, ids = [pd.DataFrame({"a": [], "b": []}, dtype=np.int64)], rows["id"].to_numpy()
    for begin, end in zip(starts, np.append(starts[1:], len(rows))):
        sets = [shingle_set(text, width) for text in rows["text"].iloc[begin:end]]
        sizes = np.array([len(s) for s in sets])
        _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owners = np.repeat(np.arange(len(sets)), sizes)
        shared = counts[columns] > 1
        numbers = np.cumsum(counts > 1) - 1
        columns, owners = numbers[columns[shared]], owners[shared]
        order = np.argsort(columns, kind="stable")
        columns, owners = columns[order], owners[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int((counts > 1).sum()), 4096):
            part = slice(*np.searchsorted(columns, [first, first + 4096]))
            held = np.zeros((len(sets), 4096), np.float32)
            held[owners[part], columns[part] - first] = 1
            common += held @ held.T
        union = sizes[:, None] + sizes - common
        found.append(_links(ids[begin:end], common * 1_000_000.0 >= round(threshold * 1_000_000) * union.astype(np.float64)))
    return pd.concat(found, ignore_index=True)


def group_similar(docs: DataFrame, width: int = 5, threshold: float = 0.8, block_rows: int = 500) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``threshold`` of their ``width``-word shingles.

    1. Equal sets count as one from here on.
    2. Sets that share a key (see ``Signatures``) are compared by sketches,
       which rule out most pairs and never a similar one.
    3. What remains linked is compared by whole texts.

    All three put out groups rather than pairs, and lists or groups of more
    than ``block_rows`` rows are compared in blocks by many tasks.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that links reach, one row per row.  Texts without words have no shingles
    and no links.  A document without an id gets the component of its equals,
    if any.  Rows that repeat an id with another text count as one document.
    """
    signatures = Signatures(threshold)
    texts = docs.select("doc_id", "text")
    sets = write_round(texts.mapInArrow(lambda batches: _describe(batches, width, signatures), SETS))
    unique = write_round(sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch")))

    keys = unique.select("id", F.explode("keys").alias("key"))
    lists = keys.join(keys.groupBy("key").agg(F.count("*").alias("group_rows")).where("group_rows > 1"), "key")
    listed = in_blocks(lists.join(unique.select("id", "n_shingles", "sketch"), "id"), ["key"], block_rows)
    maybe = listed.repartition("task").sortWithinPartitions("task").mapInPandas(
        by_group("task", lambda rows, starts: _compare_sketches(rows, starts, threshold)), "a long, b long")
    groups = connected_components(maybe)

    members = groups.unionByName(groups.select(F.col("component").alias("id"), "component").distinct())
    sized = members.join(members.groupBy("component").agg(F.count("*").alias("group_rows")), "component")
    compared = in_blocks(sized.join(texts.withColumnRenamed("doc_id", "id"), "id"), ["component"], block_rows)
    links = compared.repartition("task").sortWithinPartitions("task").mapInPandas(
        by_group("task", lambda rows, starts: _compare_sets(rows, starts, width, threshold)), "a long, b long")
    components = connected_components(links)

    named = unique.select("set_a", "set_b", "id").join(components, "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
