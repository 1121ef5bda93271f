"""Web pages in WARC archives: written without repeated payloads, read as a table of chunks."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from amity.sources.storage import write_round

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
# Spark's names for stores that pyarrow knows by another one, or as a mounted folder.
STORES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "/dbfs/"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "archive string, records long"
CHUNKS = ("archive string, page_id long, url string, record_type string, refers_to long, chunk int, data binary, "
          "payload_bytes long, payload_digest string, last boolean")


def find_revisits(pages: DataFrame) -> DataFrame:
    """Pages whose payload a page with a smaller id has too: ``page_id``, ``sha1`` and the smallest such id."""
    payloads = pages.select("page_id", "sha1", "payload_bytes")
    first = payloads.groupBy("sha1", "payload_bytes").agg(F.min("page_id").alias("refers_to"))
    return (payloads.join(first, ["sha1", "payload_bytes"]).where(F.col("refers_to") < F.col("page_id"))
            .select("page_id", "sha1", "refers_to").distinct())


def store_uri(uri: str) -> str:
    """The URI by which pyarrow finds a file that Spark calls ``uri``."""
    return next((own + uri.removeprefix(name).lstrip("/") for name, own in STORES.items() if uri.startswith(name)), uri)


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _record_head(row: dict) -> bytes:
    """The WARC header and the HTTP header of a page's record, up to where the payload starts."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(row["page_id"]),
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": row["payload_bytes"],
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + (0 if revisit else row["payload_bytes"])}
    if row["url"] is not None:
        fields["WARC-Target-URI"] = row["url"].replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        fields |= {"WARC-Refers-To": _record_id(row["refers_to"]), "WARC-Profile": PROFILE}
    return "".join(["WARC/1.1\r\n", *[f"{k}: {v}\r\n" for k, v in fields.items()], "\r\n", http]).encode()


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write this task's pages to one archive, each record a gzip member, chunk by chunk."""
    store, path = fs.FileSystem.from_uri(store_uri(folder))
    store.create_dir(path)
    name, records = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk"] == 0:
                    member, records = zlib.compressobj(3, wbits=31), records + 1
                    out.write(member.compress(_record_head(row)))
                out.write(member.compress(row["data"]))
                if row["chunk"] == row["chunks"] - 1:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records]})


def write_archives(pages: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) and return the list of archives.

    Of pages with equal payloads the one with the smallest ``page_id`` is a
    response, and the others are revisits that refer to it.  Pages without an
    id are always responses, and a null ``html`` is an empty payload.

    ``folder`` is a URI that all executors reach.  Each attempt of a task
    writes a file of its own, and only files of finished tasks are listed, so
    lost executors leave no half-written archive in the result.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"), F.octet_length(html).cast("long").alias("payload_bytes"))
    marked = pages.join(find_revisits(pages), ["page_id", "sha1"], "left")
    stored = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(stored - 1, F.lit(0)), F.lit(chunk_bytes).cast("long"))
    body = F.when(F.col("refers_to").isNull(), F.col("html")).otherwise(F.lit(b""))
    chunks = marked.withColumn("body", body).withColumn("chunks", F.size(starts)).select(
        "page_id", "url", "sha1", "payload_bytes", "refers_to", "chunks",
        F.posexplode(F.transform(starts, lambda at: F.substring("body", (at + 1).cast("int"), F.lit(chunk_bytes)))).alias("chunk", "data"))
    return write_round(chunks.mapInArrow(lambda batches: _write(batches, folder), MANIFEST))


def _records(archive: str, chunk_bytes: int) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` for all records of one archive, never holding more than a chunk."""
    store, path = fs.FileSystem.from_uri(store_uri(archive))
    with store.open_input_stream(path, compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16) as file:
        while (line := file.readline()):
            if not line.strip():
                continue
            fields = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            left = int(fields["content-length"])
            while (line := file.readline()):  # the HTTP header
                left -= len(line)
                if line == b"\r\n":
                    break
            kind, refers_to = fields["warc-type"], _page_id(fields.get("warc-refers-to"))
            head = (archive, _page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, refers_to)
            if kind == "revisit":
                yield *head, 0, b"", int(fields["warc-payload-length"]), fields["warc-payload-digest"].removeprefix("sha1:"), True
                continue
            digest, size, chunk = hashlib.sha1(), 0, 0
            while chunk == 0 or left:
                data = file.read(min(left, chunk_bytes))
                if left and not data:
                    raise EOFError(f"{archive} ends inside the record of page {head[1]}")
                digest.update(data)
                left, size = left - len(data), size + len(data)
                yield *head, chunk, data, size, base64.b32encode(digest.digest()).decode(), not left
                chunk += 1


def _read(batches: Iterator[pa.RecordBatch], chunk_bytes: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for archive in (a for batch in batches for a in batch.column("archive").to_pylist()):
        for row in _records(archive, chunk_bytes):
            rows.append(row)
            held += len(row[6]) + 200
            if held >= BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """All records of the listed archives (``archive``) as rows of at most ``chunk_bytes`` of payload.

    Each row has its record's page, type and reference, the chunk's number and
    bytes, and the payload's length and SHA-1 up to and including the chunk;
    the row marked ``last`` has those of the whole.  A revisit is one row
    without bytes that gives length and digest of the payload it repeats.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(archives.sparkSession.createDataFrame([], CHUNKS).schema)
    spread = archives.select("archive").repartition(max(1, archives.count()))
    return spread.mapInArrow(lambda batches: _read(batches, chunk_bytes, schema), CHUNKS)
