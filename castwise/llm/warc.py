"""Web archives: WARC files whose records can be read one by one.

``write_archives`` dumps pages as a crawler does, each file one gzip stream from end to end.
``normalise`` inflates such a stream once, rewrites every record as a gzip member of its own and
writes a sidecar index with each member's offset and length. Payloads that repeat are kept once:
later records become revisits of the first. ``read_archives`` reads members back by the index.

Files are written by the tasks into the shared folder, under names that no other attempt uses; only
the names that successful tasks return are read.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.functions import join_frequent
from castwise.llm.tables import read, staged
from castwise.session import new_run_dir

# An archive file is closed when it holds this many payload bytes or records.
ARCHIVE_BYTES = 64 << 20
ARCHIVE_RECORDS = 20_000
# Shorter payloads are stored again rather than revisited.
REVISIT_BYTES = 100

_PAGE = "urn:page:"


def _record(kind: str, page_id: int | None, url: str | None, date: str, digest: str, size: int,
            payload: bytes, refers_to: int | None = None) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {size}\r\n\r\n").encode()
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{_PAGE}{'' if page_id is None else page_id}>",
            "WARC-Date": date, "WARC-Target-URI": " ".join((url or "").split()),
            "WARC-Payload-Digest": f"sha256:{digest}"}
    if kind == "revisit":
        head |= {"WARC-Refers-To": f"<{_PAGE}{'' if refers_to is None else refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head |= {"Content-Type": "application/http; msgtype=response",
             "Content-Length": str(len(http) + len(payload))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", http, payload, b"\r\n\r\n"])


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes] | None:
    """The next record's headers and block, or None at the end of the stream."""
    if not (line := stream.readline()):
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("not at the start of a WARC record")
    head = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        head[name] = value
    block = stream.read(int(head["Content-Length"]))
    stream.read(4)
    return head, block


def _page_id(uri: str) -> int | None:
    text = uri.strip("<>").removeprefix(_PAGE)
    return int(text) if text else None


def write_archives(pages: DataFrame, folder: str, date: str | None = None, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page as a response record; return where each went.

    Columns: archive, place (its number in the file), page_id, payload_bytes, payload_digest. The
    payload is the page in UTF-8; a null page is empty.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        rows, name, out, raw, size = [], "", None, None, 0

        def finish() -> pa.RecordBatch:
            out.close()
            raw.close()
            return pa.RecordBatch.from_pylist(rows, schema=schema)

        schema = pa.schema([("archive", pa.string()), ("place", pa.int64()), ("page_id", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
        for batch in batches:
            for page_id, url, html in zip(*(batch.column(c) for c in range(3)), strict=True):
                payload = (html.as_py() or "").encode()
                if out is None:
                    name, size, rows = f"crawl-{uuid.uuid4().hex}.warc.gz", 0, []
                    raw = files.open_output_stream(f"{base}/{name}", compression=None)
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1)
                digest = hashlib.sha256(payload).hexdigest()
                out.write(_record("response", page_id.as_py(), url.as_py(), date, digest,
                                  len(payload), payload))
                rows.append({"archive": name, "place": len(rows), "page_id": page_id.as_py(),
                             "payload_bytes": len(payload), "payload_digest": digest})
                size += len(payload)
                if size >= ARCHIVE_BYTES or len(rows) >= ARCHIVE_RECORDS:
                    yield finish()
                    out = None
        if out is not None:
            yield finish()

    source = pages.select(F.col(id_col).cast("long"), F.col(url_col), F.col(html_col))
    return source.mapInArrow(write, "archive string, place bigint, page_id bigint, "
                                    "payload_bytes bigint, payload_digest string")


def find_revisits(records: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """archive, place and refers_to (a struct with the page_id) of records that repeat a payload.

    Of equal payloads of at least ``least`` bytes the record with the smallest page_id stays; null
    ids come last, and of repeated ids the record that comes first in the archives stays.
    """
    large = records.where(F.col("payload_bytes") >= least)
    order = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "archive", "place")
    first = (large.groupBy("payload_digest").agg(F.min(order).alias("first"), F.count("*").alias("copies"))
             .where("copies > 1"))
    return (join_frequent(large, first, ["payload_digest"], records.count())
            .where("archive != first.archive OR place != first.place")
            .select("archive", "place", F.struct(F.col("first.page_id").alias("page_id")).alias("refers_to")))


def _spread(archives: DataFrame, count: int) -> DataFrame:
    """About one archive per task: these rows are small, but what they stand for is not."""
    return archives.repartition(max(count, 1), "archive")


def normalise(records: DataFrame, revisits: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with one gzip member per record and a sidecar index.

    Returns archive, index (file names in ``folder``) and records. The index has one line per
    record: offset, length, and page_id as JSON. The crawler's files are left in place.
    """
    # One row per archive; its revisits are no more than the records a file may hold.
    archives = (records.select("archive", "place").join(revisits, ["archive", "place"], "left")
                .groupBy("archive").agg(F.collect_list(F.when(
                    F.col("refers_to").isNotNull(), F.struct("place", "refers_to"))).alias("revisits")))
    archives = _spread(archives, records.select("archive").distinct().count())

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            repeats = {r["place"]: r["refers_to"]["page_id"] for r in row["revisits"]}
            name = f"pages-{uuid.uuid4().hex}.warc.gz"
            index, at, place = [], 0, 0
            with (files.open_input_stream(f"{base}/{row['archive']}", compression=None) as raw,
                  gzip.GzipFile(fileobj=raw, mode="rb") as stream,
                  files.open_output_stream(f"{base}/{name}", compression=None) as out):
                while found := read_record(stream):
                    head, block = found
                    http, _, payload = block.partition(b"\r\n\r\n")
                    page_id, repeat = _page_id(head["WARC-Record-ID"]), place in repeats
                    record = _record("revisit" if repeat else "response", page_id,
                                     head["WARC-Target-URI"], head["WARC-Date"],
                                     head["WARC-Payload-Digest"].partition(":")[2], len(payload),
                                     b"" if repeat else payload, repeats.get(place))
                    member = gzip.compress(record, 6, mtime=0)
                    out.write(member)
                    index.append(json.dumps([at, len(member), page_id]))
                    at, place = at + len(member), place + 1
            with files.open_output_stream(f"{base}/{name}.idx", compression=None) as out:
                out.write("\n".join(index).encode())
            yield pa.RecordBatch.from_pylist([{"archive": name, "index": f"{name}.idx", "records": place}])

    return archives.mapInArrow(rewrite, "archive string, index string, records bigint")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record, read by the sidecar index.

    Columns: page_id, url, payload_bytes, payload_digest, record_type, refers_to, and ``html``,
    which is null for revisits. A payload that doesn't match its digest fails the job.
    """
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("html", pa.string())])
        for row in (r for batch in batches for r in batch.to_pylist()):
            with files.open_input_stream(f"{base}/{row['index']}", compression=None) as file:
                index = [json.loads(line) for line in file.read().splitlines()]
            rows = []
            with files.open_input_file(f"{base}/{row['archive']}") as file:
                for offset, length, page_id in index:
                    file.seek(offset)
                    head, block = read_record(io.BytesIO(zlib.decompress(file.read(length), wbits=31)))
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest = head["WARC-Payload-Digest"].partition(":")[2]
                    kind = head["WARC-Type"]
                    if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"payload of page {page_id} in {row['archive']} is damaged")
                    rows.append({"page_id": page_id, "url": head["WARC-Target-URI"],
                                 "payload_bytes": size, "payload_digest": digest, "record_type": kind,
                                 "refers_to": _page_id(head["WARC-Refers-To"]) if kind == "revisit" else None,
                                 "html": payload.decode() if kind == "response" else None})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return _spread(archives, archives.count()).mapInArrow(load, "page_id bigint, url string, payload_bytes bigint, "
                                     "payload_digest string, record_type string, refers_to bigint, html string")


def pages_archived(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of a folder and return what the archives hold."""
    target = new_run_dir(spark, "warc")
    records = staged(write_archives(read(spark, folder, "pages", "page_id", "url", "html"), target),
                     "warc_records")
    archives = staged(normalise(records, find_revisits(records), target), "warc_archives")
    return read_archives(archives, target).drop("url", "html")
