"""Benchmark passages in training documents: where they are, and texts without them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, functions as F

from amity.llm.columns import restore, set_aside
from amity.llm.fm_index import FmIndex

# Word characters are a-z, 0-9 and all bytes of characters beyond ASCII; A-Z count as a-z.
WORDS = bytes(b if b >= 128 or 48 <= b < 58 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
SPANS = "array<struct<start: long, end: long>>"


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(WORDS).split()


class Phrases:
    """Windows of ``width`` consecutive words of the items; an item with fewer words is one window.

    Windows of one length form a group with a vocabulary of its own.  So a
    short item with common words does not widen the search for the others.
    """

    def __init__(self, items: list[tuple[int, str]], width: int):
        self.item_ids = [item_id for item_id, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, (_, text) in enumerate(items):
            words = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in split_words(text or "")], np.int32)
            if len(words):
                length = min(width, len(words))
                windows.setdefault(length, []).append((item, sliding_window_view(words, length)))
        self.groups = []
        for length, own in sorted(windows.items()):
            rows, pattern = np.unique(np.concatenate([w for _, w in own]), axis=0, return_inverse=True)
            words, patterns = np.unique(rows, return_inverse=True)
            symbols = np.zeros(len(self.vocabulary) + 1, np.int32)
            symbols[words] = np.arange(1, len(words) + 1)
            owners = np.repeat(np.array([item for item, _ in own], np.int32), [len(w) for _, w in own])[np.argsort(pattern.ravel(), kind="stable")]
            bounds = np.concatenate([[0], np.cumsum(np.bincount(pattern.ravel()))])
            self.groups.append((length, symbols, patterns.reshape(rows.shape).astype(np.int32) + 1, owners, bounds))


def _long_runs(symbols: np.ndarray, least: int) -> np.ndarray:
    """Positions in runs of at least ``least`` symbols other than 0, each run with the 0 after it."""
    breaks = np.flatnonzero(symbols == 0)
    lengths = np.diff(breaks, prepend=-1)
    keep = np.repeat(lengths > least, lengths)
    return np.flatnonzero(keep)


def find_in_shard(texts: list[list[bytes]], phrases: Phrases) -> tuple[list[np.ndarray], list[set[int]]]:
    """For each text the mask of words inside a phrase, and the items whose phrases occur.

    The texts are indexed together.  Words that no phrase of a group holds
    break the text, and stretches too short for a phrase are left out.
    """
    ends = np.cumsum([len(words) + 1 for words in texts])
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    change = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int64)
    items: list[set[int]] = [set() for _ in texts]
    known = np.zeros(len(change) - 1, np.int32)
    word_places = np.delete(np.arange(len(known)), ends - 1)
    known[word_places] = np.fromiter(map(phrases.vocabulary.get, chain.from_iterable(texts), repeat(0)), np.int32, len(word_places))
    for length, group_symbols, patterns, owners, bounds in phrases.groups:
        symbols = group_symbols[known]
        places = _long_runs(symbols, length)
        if not len(places):
            continue
        index = FmIndex(symbols[places], top=int(patterns.max()))
        low, high = index.search(patterns)
        count = high - low
        which = np.repeat(np.arange(len(patterns)), count)
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which]
        found = places[index.locate(rows)]
        np.add.at(change, found, 1)
        np.add.at(change, found + length, -1)
        texts_hit = np.searchsorted(starts, found, side="right") - 1
        for text, pattern in set(zip(texts_hit.tolist(), which.tolist())):
            items[text].update(phrases.item_ids[i] for i in owners[bounds[pattern]:bounds[pattern + 1]])
    hit = np.cumsum(change) > 0
    return [hit[s:s + len(words)] for s, words in zip(starts, texts)], items


def _runs(mask: np.ndarray) -> list[tuple[int, int]]:
    edges = np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))
    return list(zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()))


def character_spans(text: str, word_runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character spans from the first to the last word of each run of words, ends exclusive."""
    if not word_runs:
        return []
    raw = np.frombuffer(text.encode(), np.uint8)
    inside = np.concatenate([[False], np.frombuffer(WORDS, np.uint8)[raw] != 32, [False]])
    first, last = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return [(int(characters[first[a]]), int(characters[last[b - 1]])) for a, b in word_runs]


def _search(batches: Iterator[pa.RecordBatch], phrases: Phrases, shard_words: int) -> Iterator[pa.RecordBatch]:
    """Add this search's finds to those that the rows already carry."""
    for batch in batches:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        begin = 0
        while begin < len(texts):
            words, total = [], 0
            while begin + len(words) < len(texts) and total < shard_words:
                words.append(split_words(texts[begin + len(words)]))
                total += len(words[-1])
            rows = batch.slice(begin, len(words))
            masks, items = find_in_shard(words, phrases)
            for mask, own, runs, ids in zip(masks, items, rows.column("word_hits").to_pylist(), rows.column("item_ids").to_pylist()):
                own.update(ids)
                for run in runs:
                    mask[run["start"]:run["end"]] = True
            runs = [_runs(mask) for mask in masks]
            found = {"n_words": [len(w) for w in words], "n_hit": [int(mask.sum()) for mask in masks], "word_hits": runs,
                     "hits": [character_spans(t, r) for t, r in zip(texts[begin:], runs)],
                     "item_ids": [sorted(own - {None}) for own in items]}
            yield pa.RecordBatch.from_arrays([_spans(found[f.name], f.type) if f.name in found else rows.column(f.name)
                                              for f in batch.schema], schema=batch.schema)
            begin += len(words)


def _spans(values: list, kind: pa.DataType) -> pa.Array:
    if pa.types.is_list(kind) and pa.types.is_struct(kind.value_type):
        values = [[{"start": a, "end": b} for a, b in spans] for spans in values]
    return pa.array(values, kind)


def find_phrases(docs: DataFrame, items: DataFrame, width: int = 10, shard_words: int = 400_000,
                 slice_chars: int = 5_000_000) -> DataFrame:
    """Find ``width``-word windows of ``items`` (``item_id``, ``text``) in every document.

    Each task indexes its documents in shards of about ``shard_words`` words
    and searches all windows in them, so documents are never shuffled.  The
    items go to the tasks in slices of about ``slice_chars`` characters, each
    a search of its own that adds to the finds of the one before.  Most
    benchmarks fit in one slice; larger ones take more searches, not memory.

    Returns the rows of ``docs`` with ``n_words``, ``n_hit`` (words inside a
    window), ``hits`` (merged character spans, ``end`` exclusive) and
    ``item_ids``, sorted.  A null text has no words, a null item text no
    windows, and the null id of an item is not listed.
    """
    items = items.select("item_id", "text").where(F.col("text").isNotNull())
    slices = (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // slice_chars + 1
    rows = set_aside(docs, "doc_id", "text").select(
        "*", *[F.lit(0).cast("long").alias(c) for c in ("n_words", "n_hit")],
        *[F.array().cast(SPANS).alias(c) for c in ("word_hits", "hits")], F.array().cast("array<long>").alias("item_ids"))
    for k in range(slices):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).collect()
        phrases = Phrases([tuple(r) for r in own], width)
        rows = rows.mapInArrow(lambda batches, phrases=phrases: _search(batches, phrases, shard_words), rows.schema)
    return restore(rows, docs, "n_words", "n_hit", "hits", "item_ids")


def cut_spans(text: Column, spans: Column) -> Column:
    """``text`` without the given character spans, which are sorted and apart."""
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length(text).cast("long")))
    return F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int"))), "")
