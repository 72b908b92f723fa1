"""WARC archives of crawled pages with an index that makes single records cheap to fetch.

Writing gives one compressed archive per task and an index row per record: file, offset, length,
URL and payload digest. Reading takes index rows, so a selection is an ordinary filter on the
index; the byte ranges of what is left are sorted and read together where they lie close.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import stored
from paddock.session import new_run_dir

INDEX_SCHEMA = ("page_id long, url string, record_type string, refers_to long, digest string, "
                "payload_bytes long, file string, offset long, length long")
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, digest string, "
                 "payload_bytes long, payload binary")


def _member(row: dict, date: str) -> bytes:
    """One record as a gzip member of its own, so that it can be read without its neighbours.

    Pages may share an id or have none, so each record gets an id of its own, and page ids stand in
    fields beside it.
    """
    # Spaces, line breaks and other characters that would break a header line are escaped.
    escaped = lambda url: quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    head = [b"WARC/1.1", f"WARC-Type: {row['record_type']}".encode(),
            f"WARC-Record-ID: <{uuid.uuid4().urn}>".encode(), f"WARC-Date: {date}".encode()]
    if row["page_id"] is not None:
        head.append(f"X-Page-ID: {row['page_id']}".encode())
    if row["url"] is not None:
        head.append(f"WARC-Target-URI: {escaped(row['url'])}".encode())
    head += [f"WARC-Payload-Digest: sha256:{row['digest']}".encode(),
             f"X-Payload-Length: {row['payload_bytes']}".encode()]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if row["record_type"] == "revisit":
        head += [f"X-Refers-To-Page: {row['refers_to']}".encode(),
                 f"WARC-Refers-To-Date: {date}".encode(), b"WARC-Profile: "
                 b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        if row["refers_to_url"] is not None:
            head.append(f"WARC-Refers-To-Target-URI: {escaped(row['refers_to_url'])}".encode())
    else:
        block += row["payload"].encode()
    head += [b"Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}".encode()]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, smallest_revisit: int = 100,
                   archive_bytes: int = 1 << 30) -> DataFrame:
    """Archive every row of ``pages(page_id, url, html)`` and return the archives' index.

    Null html counts as empty. Of the pages with equal payloads of at least ``smallest_revisit``
    bytes, the one with the smallest page_id is stored as a response and the others as revisits
    that refer to it; rows that repeat that page_id are responses too. Rows without a page_id are
    archived, and are revisits where their payload has a response with a page_id. Archives go to
    the shared folder; each task starts a new one at ``archive_bytes``. What a lost task had
    written is never indexed. All records carry the time of this call as their date.
    """
    folder = new_run_dir(pages.sparkSession, "warc")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"),
                        F.sha2(payload.cast("binary"), 256).alias("digest"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"))
    first = (rows.where(F.col("payload_bytes") >= smallest_revisit).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.min_by("url", "page_id").alias("first_url"),
                  F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    typed = rows.join(first, "digest", "left").select(
        "page_id", "url", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first")).alias("refers_to"),
        F.when(revisit, F.col("first_url")).alias("refers_to_url"), "digest", "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None or at >= archive_bytes:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                record = _member(row, date)
                out.write(record)
                del row["payload"], row["refers_to_url"]
                index.append(row | {"file": f"{folder}/{name}", "offset": at,
                                    "length": len(record)})
                at += len(record)
            yield pa.RecordBatch.from_pylist(index, schema=_arrow(INDEX_SCHEMA))
        if out is not None:
            out.close()

    return stored(typed.mapInArrow(write, INDEX_SCHEMA), "warc-index")


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in schema.split(", "))])


def _ranges(rows: Iterator[dict], gap: int, most: int) -> Iterator[list[dict]]:
    """Runs of index rows, sorted by place, that one read should fetch."""
    run: list[dict] = []
    for row in rows:
        end = run[-1]["offset"] + run[-1]["length"] if run else 0
        if run and (row["file"] != run[0]["file"] or row["offset"] - end > gap
                    or row["offset"] + row["length"] - run[0]["offset"] > most):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def _record(data: bytes) -> dict:
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(fields[name]) if name in fields else None
    block = block[:int(fields["Content-Length"])]
    kind = fields["WARC-Type"]
    return {"page_id": page("X-Page-ID"), "record_type": kind,
            "refers_to": page("X-Refers-To-Page"),
            "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_bytes": int(fields["X-Payload-Length"]),
            "payload": block.partition(b"\r\n\r\n")[2] if kind == "response" else None}


def read_records(index: DataFrame, gap: int = 1 << 16, most: int = 8 << 20) -> DataFrame:
    """The records that the rows of ``index`` point at; a revisit has no payload of its own.

    Neighbouring records are fetched in one read unless more than ``gap`` bytes lie between them
    or the read would pass ``most`` bytes.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for run in _ranges(rows, gap, most):
            store, path = fs.FileSystem.from_uri(run[0]["file"])
            start = run[0]["offset"]
            with store.open_input_file(path) as file:
                data = file.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
            found = [_record(data[r["offset"] - start:r["offset"] - start + r["length"]])
                     | {"url": r["url"]} for r in run]
            yield pa.RecordBatch.from_pylist(found, schema=_arrow(RECORD_SCHEMA))

    placed = index.select("url", "file", "offset", "length")
    return (placed.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, RECORD_SCHEMA))
