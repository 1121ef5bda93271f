"""Groups of similar documents against a comparison of all pairs that share a shingle."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from amity.llm import queries
from amity.llm.components import connected_components
from amity.llm.ngram_join import Signatures, group_similar, shingle_set
from tests.conftest import tables_dir
from tests.llm.brute_force import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(docs, width, percent):
    sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    holders, links = defaultdict(list), []
    for doc_id, own in sets.items():
        common = Counter(other for s in own for other in holders[s])
        links += [(doc_id, other) for other, n in common.items() if 100 * n >= percent * (len(own) + len(sets[other]) - n)]
        for s in own:
            holders[s].append(doc_id)
    found = components(sets, links)
    return sorted((i, len(own), found[i]) for i, own in sets.items())


def edited_copies(seed):
    """Made-up documents of many lengths with chains of edited copies."""
    rng = random.Random(seed)
    docs, words = [], [f"w{i}" for i in range(400)]
    for _ in range(120):
        text = [rng.choice(words) for _ in range(rng.choice([1, 2, 3, 5, 9, 12, 15, 21, 24, 30, 60, 200, 900, 2500]))]
        for _ in range(rng.choice([1, 2, 6])):
            docs.append(" ".join(text))
            for _ in range(rng.choice([0, 1, 1, 2, len(text) // 60])):
                at = rng.randrange(len(text))
                text = text[:at] + [rng.choice(words)][:rng.randrange(2)] + text[at + rng.randrange(2):] or ["x"]
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 60)])
def test_edited_copies(spark, width, percent):
    docs = edited_copies(width)
    got = group_similar(spark.createDataFrame(docs, "doc_id long, text string"), width, percent / 100, block_rows=5)
    assert sorted(map(tuple, got.collect())) == expected(docs, width, percent)


def test_boundary_follows_cost():
    assert Signatures(0.9).most_small == 15
    assert Signatures(0.8).most_small == 9


@pytest.mark.parametrize("threshold, common, differing", [(0.6, 12, 8), (0.8, 12, 3), (0.8, 38, 9), (0.9, 36, 4)])
def test_similar_sets_share_a_key(threshold, common, differing):
    rng, signatures = np.random.default_rng(4), Signatures(threshold)
    for _ in range(1500):
        values = rng.integers(0, 2**63, common + differing, np.uint64)
        a, b = values[:common + differing // 2], np.concatenate([values[:common], values[common + differing // 2:]])
        assert np.intersect1d(signatures.keys(a), signatures.keys(b)).size


def test_odd_rows(spark):
    docs = [(5, None), (4, ""), (3, " \t"), (9, "One two"), (8, "one  TWO"), (7, "one two three"), (2, "É a b"), (1, "é a b"), (None, "one two"), (6, "x " * 50_000)]
    got = group_similar(spark.createDataFrame(docs, "doc_id long, text string"), 3, 0.9).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        5: (0, 5), 4: (0, 4), 3: (0, 3), 9: (1, 8), 8: (1, 8), 7: (1, 7), 2: (1, 2), 1: (1, 1), None: (1, 8), 6: (1, 6)}
    assert group_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, i) for i in range(1001, 1300)] + [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)]
    rng.shuffle(links)
    want = {i: c for i, c in components({i for link in links for i in link}, links).items() if i != c}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == want and len(got) == len(want)


def test_stored_documents(spark):
    path = tables_dir("sf0.01")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    assert sorted(map(tuple, queries.similar_documents(spark, path).collect())) == expected(docs, 3, 90)
    assert len(shingle_set(docs[0][1], 3)) == len(shingles(docs[0][1], 3))
