"""Web archives (WARC): writing crawls, normalising whole-file gzip, reading records.

A crawl arrives as archives that were compressed as one gzip stream, in which no record
can be reached without inflating all before it. The normaliser inflates such a file once,
as a stream, writes every record as a gzip member of its own and lists the members'
offsets in a sidecar index; a reader then seeks to the records it wants. On the way,
records whose payload another record holds too become ``revisit`` records.

Archives are files in a shared folder, written by tasks through the folder's file system.
A task writes under a name of its own attempt and reports it, and only reported files are
read, so files of failed or repeated attempts do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import time
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import scratch_folder, stored

ARCHIVE_BYTES = 256 << 20  # payload bytes after which a writer starts the next archive
CHUNK = 1 << 20
GZIP = 16 + zlib.MAX_WBITS


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def _attempt() -> str:
    task = TaskContext.get()
    return f"{task.partitionId():06d}-{task.taskAttemptId()}"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, page: int | None, url: str | None, payload: bytes, more: dict[str, object] | None = None) -> bytes:
    """A WARC/1.1 record; header values are kept on one line."""
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url or ""),
        **(more or {}),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + payload + b"\r\n\r\n"


def read_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record in a stream of inflated bytes."""
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(1):
        end = held.find(b"\r\n\r\n")
        while end < 0:
            if not fill(len(held) + 1):
                raise ValueError("archive ends inside a record header")
            end = held.find(b"\r\n\r\n")
        lines = held[:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
        size = int(headers["Content-Length"])
        if not fill(end + 4 + size + 4):
            raise ValueError("archive ends inside a record")
        yield headers, bytes(held[end + 4 : end + 4 + size])
        del held[: end + 4 + size + 4]


def inflate(stream: pa.NativeFile) -> Iterator[bytes]:
    """Inflated bytes of a gzip file of one or many members, in bounded pieces."""
    engine = zlib.decompressobj(GZIP)
    while data := stream.read(CHUNK):
        while data:
            yield engine.decompress(data, CHUNK)
            if engine.eof:
                data, engine = engine.unused_data, zlib.decompressobj(GZIP)
            else:
                data = engine.unconsumed_tail


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write every page as a response record into archives of one gzip stream each.

    Returns ``(archive, place, page, digest, size)`` per record. A null payload is empty.
    All records bear the time at which the run began.
    """
    now = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    source = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        out, name, count, number = None, "", 0, 0
        written = 0
        for batch in batches:
            rows = []
            for page, url, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                payload = (text.as_py() or "").encode()
                if out is None:
                    name, count, written = f"{_attempt()}-{number}.warc.gz", 0, 0
                    out, engine = system.open_output_stream(f"{root}/{name}", compression=None), zlib.compressobj(6, zlib.DEFLATED, GZIP)
                digest = digest_of(payload)
                out.write(engine.compress(record("response", page.as_py(), url.as_py(), payload, {"WARC-Date": now, "WARC-Payload-Digest": f"sha1:{digest}"})))
                rows.append((name, count, page.as_py(), digest, len(payload)))
                count, written = count + 1, written + len(payload)
                if written >= ARCHIVE_BYTES:
                    out.write(engine.flush())
                    out.close()
                    out, number = None, number + 1
            yield _batch(rows, RECORDS)
        if out is not None:
            out.write(engine.flush())
            out.close()

    return source.mapInArrow(write, "archive string, place long, page long, digest string, size long")


RECORDS = pa.schema([("archive", pa.string()), ("place", pa.int64()), ("page", pa.int64()), ("digest", pa.string()), ("size", pa.int64())])
NORMAL = pa.schema([("archive", pa.string()), ("index", pa.string()), ("records", pa.int64())])
READ = pa.schema([("page", pa.int64()), ("url", pa.string()), ("kind", pa.string()), ("refers_to", pa.int64()), ("digest", pa.string()), ("size", pa.int64()), ("payload", pa.binary())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def find_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Per archive, the places of records to turn into revisits and the pages they refer to.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest page id stays a response; among equal ids the last in archive order does.
    """
    kept = records.filter(F.col("size") >= least_bytes)
    holder = kept.groupBy("digest").agg(F.max(F.struct("page", "archive", "place")).alias("holder"), F.count("*").alias("n")).filter("n > 1")
    again = kept.join(holder, "digest").filter("archive <> holder.archive or place <> holder.place")
    places = again.groupBy("archive").agg(F.collect_list(F.struct("place", F.col("holder.page").alias("page"))).alias("revisits"))
    return records.select("archive").distinct().join(places, "archive", "left")


def normalise_archives(archives: DataFrame, folder: str, target: str) -> DataFrame:
    """Rewrite one-stream archives as one gzip member per record, with offset indexes.

    ``archives`` has ``archive``, a file name in ``folder``, and ``revisits`` as given by
    ``find_revisits`` (or null). The index has one JSON line per record: offset and length
    of its member, type, id and payload size. Returns ``(archive, index, records)``.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, source_root = _open(folder)
        system, root = _open(target)
        system.create_dir(root, recursive=True)
        for batch in batches:
            for row in batch.to_pylist():
                refers = {r["place"]: r["page"] for r in row["revisits"] or []}
                name = f"{row['archive'].removesuffix('.warc.gz')}-{_attempt()}"
                offset = place = 0
                with (
                    source.open_input_stream(f"{source_root}/{row['archive']}", compression=None) as stream,
                    system.open_output_stream(f"{root}/{name}.warc.gz", compression=None) as out,
                    system.open_output_stream(f"{root}/{name}.index", compression=None) as index,
                ):
                    for headers, payload in read_records(inflate(stream)):
                        kind, page = headers["WARC-Type"], headers["WARC-Record-ID"][len("<urn:page:") : -1]
                        more = {"WARC-Date": headers["WARC-Date"], "WARC-Payload-Digest": headers["WARC-Payload-Digest"], "X-Payload-Length": len(payload)}
                        if place in refers:
                            kind = "revisit"
                            more["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                            more["WARC-Refers-To"] = f"<urn:page:{refers[place]}>"
                        engine = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                        body = b"" if kind == "revisit" else payload
                        member = engine.compress(record(kind, int(page) if page else None, headers["WARC-Target-URI"], body, more)) + engine.flush()
                        out.write(member)
                        entry = {"offset": offset, "length": len(member), "type": kind, "page": int(page) if page else None, "payload": len(payload)}
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset, place = offset + len(member), place + 1
                yield _batch([(f"{name}.warc.gz", f"{name}.index", place)], NORMAL)

    return archives.mapInArrow(rewrite, "archive string, index string, records long")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Records of normalised archives, reached through their indexes.

    ``(page, url, kind, refers_to, digest, size, payload)``; the digest of a response is
    computed from the payload read and checked against its header. ``payload`` is null
    for revisits, and for all records when ``payloads`` is off.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{root}/{row['index']}", compression=None) as stream:
                    entries = stream.read().splitlines()
                with system.open_input_file(f"{root}/{row['archive']}") as archive:
                    for entry in map(json.loads, entries):
                        archive.seek(entry["offset"])
                        member = zlib.decompress(archive.read(entry["length"]), GZIP)
                        headers, payload = next(read_records(iter([member])))
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        kind, refers = headers["WARC-Type"], headers.get("WARC-Refers-To", "")[len("<urn:page:") : -1]
                        if kind == "response" and digest_of(payload) != digest:
                            raise ValueError(f"payload of page {entry['page']} does not match its digest")
                        body = payload if payloads and kind == "response" else None
                        rows.append((entry["page"], headers["WARC-Target-URI"], kind, int(refers) if refers else None, digest, int(headers["X-Payload-Length"]), body))
                        held += len(body or b"")
                        if held > 16 * CHUNK or len(rows) >= 10_000:
                            yield _batch(rows, READ)
                            rows, held = [], 0
                yield _batch(rows, READ)

    shape = "page long, url string, kind string, refers_to long, digest string, size long, payload binary"
    return archives.mapInArrow(read, shape)


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0) -> tuple[DataFrame, str]:
    """Write ``pages`` to archives and normalise them; returns the archives and their folder.

    Every row becomes a record, rows with null or repeated ids too; null payloads are
    empty and null addresses blank; other columns are ignored.
    """
    spark = pages.sparkSession
    crawl, target = scratch_folder(spark, "crawl"), scratch_folder(spark, "archives")
    records = stored(write_archives(pages, crawl, id_col, url_col, payload_col), "records")
    listed = stored(find_revisits(records, least_bytes), "revisits")
    tasks = max(1, min(listed.count(), 10_000))
    return stored(normalise_archives(listed.repartition(tasks), crawl, target), "normalised"), target
