"""Archives give back what was written, and other readers of gzip can read them."""

import base64
import gzip
import hashlib

import pytest

from amity.llm import queries
from amity.llm.warc import read_archives, store_uri, write_archives
from tests.conftest import tables_dir

PAGES = [(3, "http://a.example/", "<p>same</p>"), (1, "http://b.example/\r\nX: y", "<p>same</p>"), (2, None, "WARC/1.1\r\n\r\nnot a record\r\n\r\n"),
         (4, "u", None), (5, "u", ""), (6, "u", "é🙂" * 2000), (None, "u", "<p>same</p>"), (1, "u", "<p>same</p>"), (7, "u", "\r\n"), (8, "u", "x" * 64)]


def expected(pages):
    first, out = {}, []
    for page_id, html in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    for page_id, html in pages:
        data = (html or "").encode()
        again = page_id is not None and first[html or ""] < page_id
        out.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response",
                    first[html or ""] if again else None))
    return sorted(out, key=str)


def test_round_trip_in_small_chunks(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    archives = write_archives(pages, f"file://{tmp_path}", chunk_bytes=64)
    rows = read_archives(archives, chunk_bytes=100).collect()
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows if r.last], key=str) == \
        expected([(i, html) for i, _, html in PAGES])
    parts = sorted((r for r in rows if r.page_id == 6), key=lambda r: r.chunk)
    assert b"".join(r.data for r in parts).decode() == "é🙂" * 2000 and max(len(r.data) for r in rows) <= 100
    so_far = hashlib.sha1(b"".join(r.data for r in parts[:3])).digest()
    assert parts[2].payload_digest == base64.b32encode(so_far).decode() and not parts[2].last
    whole = b"".join(gzip.open(r.archive.removeprefix("file://")).read() for r in archives.collect())
    assert whole.count(b"WARC-Record-ID: ") == len(PAGES) and b"\r\nX: y" not in whole


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(none, f"file://{tmp_path}")).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_stored_pages(spark, scale):
    path = tables_dir(scale)
    pages = [tuple(r) for r in spark.read.parquet(f"{path}/pages.parquet").select("page_id", "html").collect()]
    assert sorted(map(tuple, queries.archived_pages(spark, path).collect()), key=str) == expected(pages)


def test_names_of_stores():
    uris = ["s3a://bucket/a b/c", "dbfs:/pages/x", "dbfs:///pages/x", "file:///pages/x", "/pages/x", "hdfs://host:1/x"]
    assert [store_uri(u) for u in uris] == ["s3://bucket/a b/c", "/dbfs/pages/x", "/dbfs/pages/x", *uris[3:]]
