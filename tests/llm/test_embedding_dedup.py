"""Linked vectors against a comparison of all pairs."""

import numpy as np
import pandas as pd
import pytest

from amity.llm import queries
from amity.llm.embedding_dedup import choose_pivots, link_vectors, unit_rows
from tests.conftest import tables_dir
from tests.llm.brute_force import components

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, threshold):
    """vec_id -> links and component; rows with distinct ids."""
    sound = [(i, np.array(v, np.float64), label) for i, v, label in rows
             if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = []
    for label in {x[2] for x in sound}:
        own = [(i, v / np.linalg.norm(v)) for i, v, at in sound if at == label]
        close = np.triu(np.stack([v for _, v in own]) @ np.stack([v for _, v in own]).T >= threshold, 1)
        links += [(own[a][0], own[b][0]) for a, b in zip(*np.nonzero(close))]
    return links, components([r[0] for r in rows], links)


def check(got, rows, threshold, recall):
    links, groups = expected(rows, threshold)
    counts = {r[0]: 0 for r in rows}
    for link in links:
        for i in link:
            counts[i] += 1
    assert sorted(r.vec_id for r in got) == sorted(counts)
    assert all(r.n_links <= counts[r.vec_id] for r in got)
    assert sum(r.n_links for r in got) >= recall * sum(counts.values())
    assert sum(r.component_id == groups[r.vec_id] for r in got) >= recall * len(got)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_groups_and_odd_vectors(spark):
    rng = np.random.default_rng(6)
    rows, next_id = [], 0
    for size in [1] * 300 + [2] * 60 + [5] * 20 + [90]:
        centre = rng.normal(size=32)
        for _ in range(size):
            vector = centre if rng.random() < 0.3 else centre + rng.normal(size=32) * 0.22
            rows.append((next_id, [float(np.float32(x)) for x in vector], int(rng.integers(2)) if size < 5 else 1))
            next_id += 1
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32]
    rows += [(next_id + i, v, 1) for i, v in enumerate(odd)] + [(next_id + 10, rows[-1][1], None), (next_id + 11, rows[-1][1], None)]
    got = link_vectors(spark.createDataFrame(rows, SCHEMA), block_rows=40).collect()
    check(got, rows, 0.93, 0.95)


@pytest.mark.parametrize("others", [4000, 0])
def test_large_group_of_near_copies(spark, others):
    rng = np.random.default_rng(3)
    group = rng.normal(size=64) + rng.normal(size=(2000, 64)) * 0.22
    vectors = np.concatenate([group, rng.normal(size=(others, 64))]).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    got = link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    unit = vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    links = int((unit @ unit.T >= 0.93).sum()) - len(rows)
    assert 0.95 * links <= sum(r.n_links for r in got) <= links


def test_vectors_that_point_one_way(spark):
    """Random vectors with a mean cosine of 0.9, some of them with a near copy."""
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(2400, 768)) + 3 * rng.normal(size=768)
    vectors[2000:] = vectors[:400] + rng.normal(size=(400, 768)) * 0.2
    vectors = vectors.astype(np.float32)
    pivots, _ = choose_pivots(unit_rows(pd.Series(list(vectors[:200]))), 0.93, 12, 2)
    assert len(pivots) > 190  # so each list holds few of the vectors
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    check(link_vectors(spark.createDataFrame(rows, SCHEMA)).collect(), rows, 0.93, 0.95)


def test_vectors_of_several_lengths(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (3, [1.0], 1), (4, [1.0], 1), (5, [1.0, 0.0, 0.0], 1), (6, [0.0, 1.0], 1)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6)}


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_stored_vectors(spark, scale):
    path = tables_dir(scale)
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    check(queries.vector_links(spark, path).collect(), rows, 0.93, 0.95)
