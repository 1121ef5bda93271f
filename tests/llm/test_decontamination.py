"""Benchmark passages found by the index equal those found by comparing all windows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from amity.llm import queries
from amity.llm.decontamination import cut_spans, find_phrases
from amity.llm.fm_index import FmIndex, suffix_order
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs, items, width=10):
    """doc_id, words, hit words and item ids for (doc_id, text) and (item_id, text) pairs."""
    words_of = lambda text: WORD.findall((text or "").translate(LOWER))
    windows = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + width]), set()).add(item_id)
    lengths, out = {len(w) for w in windows}, []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= own
        out.append((doc_id, len(words), len(hit), sorted(found - {None})))
    return out


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(4)
    text = np.concatenate([np.tile(rng.integers(0, 4, 60), 5), rng.integers(0, 4, 300), [0]])
    assert [tuple(text[i:]) for i in suffix_order(text)] == sorted(tuple(text[i:]) for i in range(len(text)))
    index, patterns = FmIndex(text, top=9), rng.integers(1, 10, (400, 3)) // rng.integers(1, 4, (400, 1))
    for pattern, low, high in zip(patterns, *index.search(patterns)):
        want = [i for i in range(len(text) - 2) if (text[i:i + 3] == pattern).all()]
        assert sorted(index.locate(np.arange(low, high))) == want


def test_odd_rows_and_slices(spark):
    rng = random.Random(2)
    draw = lambda n: " ".join(rng.choice("alpha Beta gamma, délta 7 eps-ilon zeta".split()) for _ in range(n))
    items = [(i, draw(rng.choice([0, 2, 4, 10, 14]))) for i in range(60)] + [(99, None), (None, "alpha alpha alpha"), (98, "!!"), (1, "zeta zeta")]
    docs = [(i, draw(rng.randrange(400))) for i in range(40)] + [(50, None), (51, ""), (None, items[3][1]), (52, "word " * 100_000), (1, draw(50))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("hits", F.lit(5)).withColumn("start", F.lit("x"))
    table = spark.createDataFrame(items, "item_id long, text string")
    for slices in (10**6, 400):
        found = find_phrases(frame, table, shard_words=3000, slice_chars=slices)
        assert found.columns == ["doc_id", "text", "hits", "start", "n_words", "n_hit", "hits_", "item_ids"]
        got = sorted([(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()], key=str)
        assert got == sorted(expected(docs, items), key=str)


def test_spans_cover_the_passage_and_can_be_cut(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Été, before {item.upper().replace(' ', ', ')}! after"), (2, "clean text")]
    found = find_phrases(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    texts = {r.doc_id: r.t for r in found.select("doc_id", cut_spans(F.col("text"), F.col("hits")).alias("t")).collect()}
    assert texts == {1: "Été, before ! after", 2: "clean text"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert find_phrases(none, one.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert find_phrases(one, none.withColumnRenamed("doc_id", "item_id")).first().n_hit == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_stored_documents(spark, scale):
    path = tables_dir(scale)
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{path}/{name}.parquet").select(
        "doc_id" if name == "documents" else "item_id", "text").collect()]
    digest = lambda ids: hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
    want = sorted([(i, n, h, len(ids), digest(ids), h > 0) for i, n, h, ids in expected(read("documents"), read("benchmark"))], key=str)
    assert sorted(map(tuple, queries.benchmark_overlap(spark, path).collect()), key=str) == want
