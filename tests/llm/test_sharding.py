"""Shards have exact sizes, gapless slots and a uniformly random order."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from amity.llm import queries
from amity.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards
from tests.conftest import tables_dir


def check_places(rows, shards, total):
    slots = {}
    for shard, slot in rows:
        slots.setdefault(shard, []).append(slot)
    sizes = [len(slots.get(s, [])) for s in range(shards)]
    assert sum(sizes) == total and max(sizes) - min(sizes) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_drawn_counts_follow_the_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    drawn = np.array([draw_hypergeometric(rng, 30, 70, 20) for _ in range(20_000)])
    want = np.random.default_rng(2).hypergeometric(30, 70, 20, 200_000)
    assert np.abs(np.bincount(drawn, minlength=21) / 20_000 - np.bincount(want, minlength=21) / 200_000).max() < 0.012
    assert draw_hypergeometric(rng, 0, 5, 3) == 0 and draw_hypergeometric(rng, 5, 0, 3) == 3
    big = draw_hypergeometric(rng, 3 * 10**9, 45 * 10**9, 10**6)
    assert abs(big - 62_500) < 6 * 250


def test_matrix_keeps_both_margins():
    matrix = np.array(communication_matrix([5, 0, 120, 33], 7, seed=3))
    assert matrix.sum(axis=1).tolist() == [5, 0, 120, 33]
    assert set(matrix.sum(axis=0)) <= {158 // 7, 158 // 7 + 1}


def test_order_is_random_and_complete(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"), F.lit(9).alias("block"))
    placed = shuffle_into_shards(docs, shards=8, cell_rows=300)
    assert placed.columns == ["doc_id", "text", "block", "shard", "slot"]
    rows = placed.collect()
    check_places([(r.shard, r.slot) for r in rows], 8, 20_000)
    assert sorted(r.doc_id for r in rows) == list(range(20_000))
    ids, order = np.array([r.doc_id for r in rows]), np.array([r.shard * 2500 + r.slot for r in rows])
    assert abs(np.corrcoef(ids, order)[0, 1]) < 0.04
    together = sum(r.doc_id % 2 == r.shard % 2 for r in rows)
    assert abs(together - 10_000) < 400


@pytest.mark.parametrize("rows", [[], [(1, "one")], [(None, None), (None, None), (2, "")]])
def test_few_and_odd_rows(spark, rows):
    placed = shuffle_into_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect()
    check_places([(r.shard, r.slot) for r in placed], 4, len(rows))


def test_stored_documents(spark):
    path = tables_dir("odd")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    rows = queries.training_shards(spark, path).collect()
    check_places([(r.shard, r.slot) for r in rows], 16, docs.count())
    assert sum(r["size"] for r in rows) == sum(len((r.text or "").encode()) + 1 for r in docs.collect())
