"""Alignment of two tokenizers over the same texts, with corpus-wide counts of which tokens meet."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from amity.llm.sparse import Rows, incidence, row_products, starts_of
from amity.sources.storage import write_round

# Neither tokenizer has a token with a space after another character, so both cut texts here.
UNIT = re.compile(r"(?<=\S)(?= )")
CHUNK_CHARS = 16_000_000
SLICE = 20_000
ALIGNED = ("chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, units binary, "
           "token_a array<int>, token_b array<int>, times array<long>, unit_links binary")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and its byte.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _flat(ids: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum())), sizes


class ByteLevel:
    """A byte-level tokenizer; strings of special tokens are plain text to it."""

    def __init__(self, vocabulary: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        self.tokenizer, letters = Tokenizer.from_str(vocabulary.decode()), byte_letters()
        self.tokenizer.encode_special_tokens = True
        names = {i: name for name, i in self.tokenizer.get_vocab().items()}
        self.sizes = np.array([len(names.get(i, "")) if letters.keys() >= {*names.get(i, "")} else 0 for i in range(max(names) + 1)])

    def encode(self, units: Sequence[str], ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units one after another, and how many each has.

        Many units are encoded as one text and told apart by where their bytes
        ``ends``, since every byte has a token and no token spans two units.
        """
        found = self.tokenizer.encode_batch_fast(["".join(units[i:i + 200]) for i in range(0, len(units), 200)], add_special_tokens=False)
        ids = _flat([e.ids for e in found])[0]
        return ids, np.diff(np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1, prepend=0)


class Pieces:
    """A piece tokenizer, which puts a space before each text by itself."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        names = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        self.content = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.sizes = np.array([*map(len, self.content)])
        self.space = self.model.piece_to_id("▁")

    def encode(self, units: Sequence[str], ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units one after another, and how many each has: none where they do not spell it."""
        found = [ids or [self.space] for ids in self.model.encode([u[1:] for u in units], num_threads=1)]
        ids, counts = _flat(found)
        spelled = np.cumsum(self.sizes[ids])[np.cumsum(counts) - 1] if len(ids) else ends
        if (spelled == ends).all() and b"".join(map(self.content.__getitem__, ids.tolist())) == "".join(units).encode():
            return ids, counts
        return _flat([own if b"".join(map(self.content.__getitem__, own)) == unit.encode() else [] for own, unit in zip(found, units)])


@lru_cache(maxsize=1)
def shared_tokenizers(byte_level: bytes, pieces: bytes) -> tuple[ByteLevel, Pieces]:
    """The tokenizers for all tasks that a Python worker runs."""
    return ByteLevel(byte_level), Pieces(pieces)


@dataclass(frozen=True)
class Alignment:
    """How the tokens of two cuts of the same bytes meet, both numbered from 0."""

    links: Rows  # overlaps: a row per first token, a column per second one, the shared bytes as values
    first: Rows  # a row per group: its tokens of the first cut
    second: Rows  # likewise of the second cut


def align(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Alignment:
    """Align two cuts of the same bytes, each given by the lengths of its tokens.

    The matrices of tokens by bytes multiply to the overlaps.  Groups end
    where tokens of both cuts end.  All tokens of one cut in a group are linked
    with the same tokens of the other, so the product of the matrices of
    tokens by groups is formed for the first token of each group only.
    """
    ends_a, ends_b = np.cumsum(lengths_a, dtype=np.int64), np.cumsum(lengths_b, dtype=np.int64)
    size = int(ends_a[-1]) if len(ends_a) else 0
    bytes_a, bytes_b = (Rows(starts_of(n), np.arange(size), np.ones(size, np.int64), size) for n in (lengths_a, lengths_b))
    ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
    groups_a, groups_b = (incidence(np.searchsorted(ends, e), len(ends)) for e in (ends_a, ends_b))
    leads = groups_a.take(np.searchsorted(groups_a.columns, np.arange(len(ends))))
    return Alignment(row_products(bytes_a, bytes_b.transposed()), row_products(leads, groups_a.transposed()), row_products(leads, groups_b.transposed()))


def _spell(groups: Rows, ids: np.ndarray) -> list[str]:
    """The token ids of each group, joined by commas."""
    names = list(map(str, ids[groups.columns].tolist()))
    starts = groups.starts.tolist()
    return [names[a] if b - a == 1 else ",".join(names[a:b]) for a, b in zip(starts, starts[1:])]


@dataclass(frozen=True)
class Units:
    """What is known of distinct pieces of text; links lie one after another, as many as ``n_links`` says."""

    sound: np.ndarray  # whether the tokens spell the piece
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    link_a: np.ndarray
    link_b: np.ndarray


def align_units(units: Sequence[str], first: ByteLevel, second: Pieces) -> Units:
    """Encode pieces of text, each starting with a space, with both tokenizers and align the tokens."""
    ends = np.cumsum([len(u.encode()) for u in units], dtype=np.int64)
    (a, n_a), (b, n_b) = first.encode(units, ends), second.encode(units, ends)
    sound = n_b > 0
    a, n_a = a[np.repeat(sound, n_a)], n_a * sound
    found = align(first.sizes[a], second.sizes[b])
    unit_of_a = np.repeat(np.arange(len(units)), n_a)
    link_rows = found.links.owners()
    n_groups = np.bincount(unit_of_a[found.first.columns[found.first.starts[:-1]]], minlength=len(units))
    spelled = [f"{x}|{y}" for x, y in zip(_spell(found.first, a), _spell(found.second, b))]
    ends = starts_of(n_groups).tolist()
    return Units(sound, n_a, n_b, n_groups, np.bincount(unit_of_a[link_rows], minlength=len(units)),
                 [";".join(spelled[i:j]) for i, j in zip(ends, ends[1:])], a[link_rows], b[found.links.columns])


def _joined(parts: list[Units]) -> Units:
    arrays = {name: np.concatenate([getattr(p, name) for p in parts]) for name in Units.__annotations__ if name != "groups"}
    return Units(groups=[g for p in parts for g in p.groups], **arrays)


def _align_chunk(chunk: int, doc_ids: list, texts: list[str], first: ByteLevel, second: Pieces, whole_groups: bool) -> pa.RecordBatch:
    """A row per document, and one for the chunk with its distinct pairs of tokens and the links of each distinct piece of text."""
    numbers: dict[str, int] = defaultdict(count().__next__)
    split = [UNIT.split(" " + text) if text else [] for text in texts]
    used = [np.fromiter(map(numbers.__getitem__, own), np.int32, len(own)) for own in split]
    distinct = list(numbers)
    known = _joined([align_units(distinct[i:i + SLICE], first, second) for i in range(0, max(1, len(distinct)), SLICE)])

    used = [own if known.sound[own].all() else own[:0] for own in used]
    times = np.bincount(np.concatenate([*used, np.empty(0, np.int32)]), minlength=len(distinct))
    rows = []
    for doc_id, own in zip(doc_ids, used):
        groups = ";".join(map(known.groups.__getitem__, own.tolist()))
        if not whole_groups and groups:
            groups = hashlib.sha256(groups.encode()).hexdigest()
        sums = (int(n[own].sum()) for n in (known.n_a, known.n_b, known.n_groups, known.n_links))
        rows.append((chunk, doc_id, *sums, groups, own.tobytes(), None, None, None, None))

    pairs, places = np.unique(known.link_a << 32 | known.link_b, return_inverse=True)
    links = np.bincount(places, np.repeat(times, known.n_links), minlength=len(pairs)).astype(np.int64)
    unit_links = np.concatenate([[len(distinct)], known.n_links, places]).astype(np.int32).tobytes()
    rows.append((chunk, None, None, None, None, None, None, None, (pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32), links, unit_links))
    types = [pa.int64()] * 6 + [pa.string(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
    names = [field.split()[0] for field in ALIGNED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)


def _align_batches(batches: Iterator[pa.RecordBatch], files: tuple[bytes, bytes], chunk_chars: int, whole_groups: bool) -> Iterator[pa.RecordBatch]:
    first, second = shared_tokenizers(*files)
    numbers = count(TaskContext.get().partitionId() << 33)
    doc_ids, texts, held = [], [], 0
    for doc_id, text in ((i, t.as_py() or "") for batch in batches for i, t in zip(batch.column("doc_id").to_pylist(), batch.column("text"))):
        doc_ids.append(doc_id)
        texts.append(text)
        held += len(text)
        if held >= chunk_chars:
            yield _align_chunk(next(numbers), doc_ids, texts, first, second, whole_groups)
            doc_ids, texts, held = [], [], 0
    if texts:
        yield _align_chunk(next(numbers), doc_ids, texts, first, second, whole_groups)


def _add_counts(rows: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sums what the corpus-wide counts of a chunk's pairs say of each of its documents."""
    docs, chunk = rows.filter(rows["units"].is_valid()), rows.filter(rows["unit_links"].is_valid())
    packed = np.frombuffer(chunk["unit_links"][0].as_py(), np.int32)
    n_links, places = packed[1:packed[0] + 1], packed[packed[0] + 1:]
    owners = np.repeat(np.arange(len(n_links)), n_links)
    used = [np.frombuffer(own.as_py(), np.int32) for own in docs["units"]]
    docs = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"])
    for source, name in (("best", "n_best"), ("total", "count_sum")):
        values, by_unit = np.zeros(int(places.max(initial=-1)) + 1, np.int64), np.zeros(len(n_links), np.int64)
        values[pairs["place"].to_numpy()] = pairs[source].to_numpy()
        np.add.at(by_unit, owners, values[places])
        docs = docs.append_column(name, pa.array([int(by_unit[own].sum()) for own in used], pa.int64()))
    return docs


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, whole_groups: bool = False, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Align the tokens that two tokenizers cut each text into, and rate the links by how common they are.

    The first tokenizer is byte-level and reads the text after a space, the
    second is a piece model that adds the space itself.  Two tokens are linked
    where their bytes overlap.  Groups are the shortest runs of tokens of both
    that cover the same bytes.

    1. Each task takes documents of about ``chunk_chars`` characters together,
       so each distinct word is encoded and aligned once.
    2. The links of each pair of ids are counted per chunk, then over all.
    3. The totals return to the chunks that hold the pair, once for each, and
       are summed for each document there.

    Returns one row per document: ``doc_id``, the numbers of tokens ``n_a``
    and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the
    most common one of its second id), ``count_sum`` (the pairs' counts summed
    over the links) and ``groups``: ``a1,a2|b1;a3|b2`` with ``whole_groups``,
    else the SHA-256 of that in hexadecimal digits.

    Texts that are null or empty, or that the tokens do not spell exactly, have
    no tokens: their numbers are 0 and ``groups`` is empty.  Rows that repeat a
    ``doc_id`` count each; other columns are left out.
    """
    context = docs.sparkSession.sparkContext
    files = context.broadcast((Path(byte_level_file).read_bytes(), Path(piece_file).read_bytes()))
    aligned = write_round(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _align_batches(batches, files.value, chunk_chars, whole_groups), ALIGNED))
    pairs = aligned.where("unit_links is not null").select(
        F.col("chunk").alias("held_by"), F.posexplode(F.arrays_zip("token_a", "token_b", "times")).alias("place", "pair")).select("held_by", "place", "pair.*")
    totals = write_round(pairs.groupBy("token_a", "token_b").agg(F.sum("times").alias("total")))
    most = totals.groupBy("token_b").agg(F.max("total").alias("most"))
    rated = totals.join(most, "token_b").select("token_a", "token_b", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    known = pairs.join(rated, ["token_a", "token_b"]).select("held_by", "place", "total", "best")
    return aligned.select("chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "units", "unit_links").groupBy("chunk").cogroup(
        known.groupBy("held_by")).applyInArrow(
        _add_counts, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long")
