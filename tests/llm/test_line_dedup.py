"""Line removal against a plain in-memory version."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from amity.llm import queries
from amity.llm.line_dedup import LAST_ID, dedup_lines
from tests.conftest import tables_dir

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs, min_docs=2):
    """docs: (doc_id, text) pairs; returns doc_id, lines, dropped lines and the text left."""
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    place = lambda doc_id: LAST_ID if doc_id is None else doc_id
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(place(doc_id))
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or min(holders[key(x)]) == place(doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


ODD = [(1, "Shared line one\nown words here\n\nShared line one"), (2, " shared LINE one\t\nshort\nshort\n"), (3, None), (4, ""),
       (5, "short"), (None, "Shared line one\nonly here, with no id"), (2, "a second text of two\nshared line one"),
       (6, "ÉTÉ à la plage\n"), (7, "été à la plage"), (8, "ÉTÉ à la plage\r\n"), (9, "many\n" * 30_000 + "shared line one"),
       (1, "Shared line one\nown words here\n\nShared line one")]


@pytest.mark.parametrize("min_docs", [2, 3])
def test_odd_rows(spark, min_docs):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("position", F.lit("kept")).withColumn("n_chars", F.lit(1))
    kept = dedup_lines(docs, min_docs=min_docs)
    assert kept.columns == ["doc_id", "text", "position", "n_chars", "n_lines", "n_dropped"]
    assert kept.where("position = 'kept'").count() == len(ODD)
    got = sorted([(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in kept.collect()], key=str)
    assert got == sorted(expected(ODD, min_docs), key=str)


def test_empty_table(spark):
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_stored_documents(spark, scale):
    path = tables_dir(scale)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    want = sorted([(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in expected(docs)], key=str)
    got = sorted(map(tuple, queries.deduplicated_lines(spark, path).collect()), key=str)
    assert got == want
