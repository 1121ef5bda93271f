"""Packing of tokenised documents into training sequences of fixed size."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from amity.llm.tokens import ID, shared_encoder
from amity.sources.storage import write_round

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, left_over boolean"
BATCH_CHARS = 3_000_000


class OpenWindows:
    """At most ``count`` sequences being filled, each with its pieces; nothing else is held."""

    def __init__(self, size: int, count: int, first_id: int):
        self.size, self.count, self.next_id = size, count, first_id
        self.room: list[tuple[int, int]] = []  # free places and sequence id, ascending
        self.pieces: dict[int, list[tuple]] = {}

    def place(self, piece: tuple, length: int) -> list[tuple]:
        """Put a piece into the window that it fills best; returns the pieces of a window that had to close."""
        closed: list[tuple] = []
        at = bisect_left(self.room, (length, -1))
        if at < len(self.room):
            free, window = self.room.pop(at)
        else:
            if len(self.room) == self.count:
                closed = self.pieces.pop(self.room.pop(0)[1])
            free, window = self.size, self.next_id
            self.next_id, self.pieces[window] = window + 1, []
        self.pieces[window].append((*piece, window, self.size - free))
        if free == length:
            return closed + self.pieces.pop(window)
        insort(self.room, (free - length, window))
        return closed


def _pack(batches: Iterator[pa.RecordBatch], vocabulary: str, separator: str, end_id: int, size: int, count: int) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(vocabulary, separator)
    windows = OpenWindows(size, count, TaskContext.get().partitionId() << 33)
    end = np.array([end_id], ID).tobytes()

    def rows(pieces: list[tuple], left_over: bool) -> pa.RecordBatch:
        doc_ids, starts, ids, totals, sequences, offsets = map(list, zip(*pieces)) if pieces else ([],) * 6
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()),
             pa.array(ids, pa.binary()), pa.array(totals, pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64()),
             pa.array([left_over] * len(ids), pa.bool_())],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "left_over"])

    for batch in batches:
        doc_ids, texts = batch.column("doc_id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()]
        begin = 0
        while begin < len(texts):
            stop, chars = begin, 0
            while stop < len(texts) and chars < BATCH_CHARS:
                stop, chars = stop + 1, chars + len(texts[stop])
            closed: list[tuple] = []
            for doc_id, ids in zip(doc_ids[begin:stop], encoder.encode(texts[begin:stop])):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start:4 * (start + size)]
                    closed += windows.place((doc_id, start, piece, total), len(piece) // 4)
            yield rows(closed, False)
            begin = stop
    encoder.forget_rare()  # a Python worker lives on after the task, and may have other work next
    yield rows([piece for own in windows.pieces.values() for piece in own], True)


def _merge(pieces: pd.DataFrame, size: int) -> pd.DataFrame:
    """Packs the pieces of unfinished sequences anew, largest first, each where it fits best."""
    ids, room, placed = sorted(set(pieces["sequence_id"])), [], []
    pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=False)
    for length in pieces["length"]:
        at = bisect_left(room, (length, -1))
        free, window = room.pop(at) if at < len(room) else (size, len(room))
        placed.append((window, size - free))
        insort(room, (free - length, window))
    if len(room) > len(ids):
        return pieces
    return pieces.assign(sequence_id=[ids[w] for w, _ in placed], offset=[offset for _, offset in placed])


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, open_windows: int = 64, end_id: int = 1,
                   separator: str = "<|endoftext|>", group_windows: int = 4_000) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Each task encodes its documents, adds ``end_id`` to each and cuts those
    longer than ``size``.  It keeps ``open_windows`` sequences open and puts
    each piece where it leaves the least room; when none has room, the fullest
    is closed.  The pieces still open at the end of each task are packed anew
    together, in groups of about ``group_windows`` sequences.

    Returns one row per piece: ``doc_id``, ``start`` (its document's tokens
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence).  A
    null or empty text has the end token only.  Rows are packed one by one,
    whatever their ``doc_id``.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    pieces = write_round(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pack(batches, vocabulary.value, separator, end_id, size, open_windows), PIECES))
    left, packed = pieces.where("left_over").drop("left_over"), pieces.where("not left_over").drop("left_over")
    groups = left.select("sequence_id").distinct().count() // group_windows + 1
    merged = left.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups))).applyInPandas(lambda own: _merge(own, size), left.schema)
    return packed.unionByName(merged)
