"""Web archives with a two-level index of their captures.

Pages are written as WARC records, each its own gzip member, into one archive file
a task. The index sorts all captures by reversed-host URL key and stores them in
compressed blocks; a sparse directory holds the first key of each block. A lookup
binary-searches the directory, reads one block, and then exactly the byte ranges of
the records it wants.

Archives and blocks are written and read with pyarrow's file systems, so the folder
can be on a local disk, HDFS or an object store that all executors reach. A file
counts only through the index rows of the task that wrote it; what a lost task left
behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_path

BLOCK_CAPTURES = 2000
REVISIT_BYTES = 1000
_CAPTURE = "key string, file string, offset bigint, length bigint"


@dataclass
class Archive:
    """Where the archives, the index blocks and their directory are."""

    folder: str

    @property
    def directory(self) -> str:
        return f"{self.folder}/directory"


def url_key(url: str | None, page_id: int) -> str:
    """The sort key of a capture: host labels in reverse, then port, path and query, then the page's number.

    ``https://www.example.org/a?b`` becomes ``org,example,www)/a?b``. A URL without a
    host is kept as it is, a missing one is empty.
    """
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname, parts.port
    except ValueError:
        parts = host = port = None
    if host:
        key = ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/")
        key += f"?{parts.query}" if parts.query else ""
    else:
        key = url or ""
    return f"{key} {page_id + (1 << 63):020d}"


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the response's headers but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"urn:page:{page_id}"
    head = [
        "WARC/1.0",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head.insert(2, "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")
        head.insert(2, f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    """The fields of one record; ``payload`` is None for a revisit."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(re.search(r"-?\d+", fields[name])[0]) if name in fields else None
    return {
        "page_id": number("WARC-Record-ID"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "stated_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "stated_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def _gzip(data: bytes) -> bytes:
    coder = zlib.compressobj(6, zlib.DEFLATED, 31)
    return coder.compress(data) + coder.flush()


def _write_records(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for row in batch.select(["page_id", "refers_to", "url"]).to_pylist():
                payload = (batch.column("html")[len(rows)].as_py() or "").encode()
                data = _gzip(_record(row["page_id"], row["url"], payload, row["refers_to"], date))
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(data)
                rows.append((url_key(row["url"], row["page_id"]), name, at, len(data)))
                at += len(data)
            types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "file", "offset", "length"])
        if out:
            out.close()

    return run


def _write_blocks(folder: str, captures: int):
    """Sorted captures into compressed blocks of one file; a row of the directory for each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, out, at, held = f"{uuid.uuid4().hex}.index", None, 0, []
        found = []

        def write(rows: list[list]) -> None:
            nonlocal out, at
            data = zlib.compress("\n".join(json.dumps(r) for r in rows).encode())
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            out.write(data)
            found.append({"first": rows[0][0], "last": rows[-1][0], "block_file": name, "start": at, "size": len(data)})
            at += len(data)

        for batch in batches:
            held += [list(r.values()) for r in batch.to_pylist()]
            while len(held) > captures:
                write(held[:captures])
                held = held[captures:]
        if held:
            write(held)
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist(found)

    return run


def payload_digest() -> Column:
    """The SHA-1 of a page's payload in hex."""
    return F.sha1(F.coalesce("html", F.lit("")).cast("binary"))


def find_revisits(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """(page_id, digest, refers_to) for pages whose payload another page has too; the largest page_id keeps the payload."""
    digests = pages.select("page_id", payload_digest().alias("digest"), F.octet_length("html").alias("bytes"))
    digests = cut_lineage(digests.where(F.col("bytes") >= least_bytes))
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return digests.join(kept, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archive(pages: DataFrame, folder: str) -> Archive:
    """Write ``pages(page_id, url, html)`` as archives with their index into the new folder ``folder``.

    A null html is an empty payload. Equal payloads of at least REVISIT_BYTES are stored
    once, but for those that share the largest page_id with their original, which are stored
    again. Every other row has a record of its own as well, also where several rows have the
    same page_id. Rows without a page_id are left out, other columns are ignored.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", "html").where("page_id is not null")
    marked = pages.withColumn("digest", payload_digest()).join(cut_lineage(find_revisits(pages)), ["page_id", "digest"], "left")
    captures = cut_lineage(marked.mapInArrow(_write_records(folder, date), _CAPTURE))
    blocks = captures.repartitionByRange("key").sortWithinPartitions("key")
    archive = Archive(folder)
    directory = "first string, last string, block_file string, start bigint, size bigint"
    blocks.mapInArrow(_write_blocks(folder, BLOCK_CAPTURES), directory).write.parquet(archive.directory)
    return archive


def _read_records(folder: str, directory: str):
    """The records of the wanted keys, which come sorted."""

    def captures(keys: list[str], store: fs.FileSystem, root: str, blocks: ds.Dataset) -> Iterator[tuple]:
        near = (ds.field("first") <= keys[-1]) & (ds.field("last") >= keys[0])
        for block in blocks.to_table(filter=near).to_pylist():
            wanted = set(keys[bisect_left(keys, block["first"]) : bisect_right(keys, block["last"])])
            if not wanted:
                continue
            with store.open_input_file(f"{root}/{block['block_file']}") as file:
                data = file.read_at(block["size"], block["start"])
            for key, *where in map(json.loads, zlib.decompress(data).decode().split("\n")):
                if key in wanted:
                    yield tuple(where)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        # listed once a task; each of its files is opened only if its keys are near
        blocks = ds.dataset(fs.FileSystem.from_uri(directory)[1], filesystem=store, format="parquet")
        schema = pa.schema(
            [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("stated_bytes", pa.int64()),
             ("stated_digest", pa.string()), ("payload", pa.binary())]
        )
        for batch in batches:
            if not batch.num_rows:
                continue
            found = sorted(captures(batch.column("key").to_pylist(), store, root, blocks))
            for name, own in groupby(found, key=lambda x: x[0]):
                with store.open_input_file(f"{root}/{name}") as file:
                    rows = []
                    for _, offset, length in own:
                        rows.append(_parse(zlib.decompress(file.read_at(length, offset), 31)))
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_captures(archive: Archive, wanted: DataFrame) -> DataFrame:
    """The archived records of ``wanted(page_id, url)``, found through the index.

    (page_id, record_type, refers_to, stated_bytes, stated_digest, payload); a revisit's
    payload is null, its stated size and digest are those of the page it refers to.
    Pages that the archive does not hold give no row.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("url").to_pylist(), batch.column("page_id").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([url_key(*r) for r in rows], pa.string())], names=["key"])

    wanted = wanted.select("page_id", "url").where("page_id is not null").mapInArrow(keys, "key string").distinct()
    ordered = wanted.repartitionByRange("key").sortWithinPartitions("key")
    out = "page_id bigint, record_type string, refers_to bigint, stated_bytes bigint, stated_digest string, payload binary"
    return ordered.mapInArrow(_read_records(archive.folder, archive.directory), out)


def archive_round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``pages`` table written as archives and read back through the index."""
    pages = spark.read.parquet(os.path.join(base_dir, "pages.parquet"))
    read = read_captures(write_archive(pages, scratch_path(spark, "archive")), pages)
    return read.select(
        "page_id",
        F.coalesce(F.octet_length("payload"), "stated_bytes").cast("bigint").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "stated_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
