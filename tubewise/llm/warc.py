"""WARC archives as chunked record tables.

Pages become records whose payloads travel as rows of (record, chunk number,
bytes), cut by Spark before a Python worker sees them and cut again when an
archive is read. No worker ever holds a whole record, however large. Every chunk
row read back carries the payload's SHA-1 up to its end, so the last one has the
digest of the whole, which is compared with the one in the record's header.

A payload that was stored before is not stored again: its record is a ``revisit``
that names the first one and keeps the response's headers, with the full length.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewise.session import stored, work_dir

CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
CHUNK_COLUMNS = "record_id bigint, chunk int, data binary, last boolean, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string"


def _base32(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def with_record_types(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """``page_id, url, html`` with ``sha1``, ``n_bytes`` and ``refers_to``: the smallest page_id with the same payload, null for itself.

    Payloads of fewer than ``smallest`` bytes never refer to others. Rows without
    a page_id are stored in full, as are all rows that share the smallest page_id.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    digests = stored(pages.select("page_id", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("n_bytes")), "page_digests")
    firsts = digests.filter(F.col("n_bytes") >= smallest).groupBy("sha1", "n_bytes").agg(
        F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    repeats = stored(digests.join(firsts, ["sha1", "n_bytes"]).filter("page_id > refers_to").select("page_id", "sha1", "refers_to").distinct(), "page_repeats")
    return pages.withColumns({"sha1": F.sha1("payload"), "n_bytes": F.octet_length("payload").cast("long")}).join(repeats, ["page_id", "sha1"], "left")


def _record_head(page_id: int | None, url: str | None, sha1: str, n_bytes: int, refers_to: int | None, date: str) -> bytes:
    """WARC and HTTP headers of a record; its payload and an empty line follow."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    target = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode("utf-8", "surrogatepass")) for c in url or "about:blank")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{_base32(sha1)}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (n_bytes if refers_to is None else 0)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", smallest: int = 0, file_bytes: int = 256 << 20) -> DataFrame:
    """Write one WARC record per row of ``pages`` (page_id, url, html) and return the files: path, records.

    Files are gzipped record by record and hold about ``file_bytes`` of payload
    each. ``folder`` is a path or URI that pyarrow can write to from every
    executor. A task that runs again writes files of its own; only those of the
    successful run are returned. A null html is an empty payload.
    """
    typed = with_record_types(pages, smallest)
    body = F.when(F.col("refers_to").isNull(), F.col("n_bytes")).otherwise(0)
    last = F.greatest(F.ceil(body / CHUNK) - 1, F.lit(0)).cast("int")
    rows = typed.select(
        "page_id", "url", "sha1", "n_bytes", "refers_to", "payload", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("chunk"),
    ).select("page_id", "url", "sha1", "n_bytes", "refers_to", "last", "chunk",
             F.when(F.col("refers_to").isNull(), F.expr(f"substring(payload, chunk * {CHUNK} + 1, {CHUNK})")).alias("data"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (pyarrow.fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)
        done, raw, member, written, records = [], None, None, 0, 0
        for batch in batches:
            for page_id, url, sha1, n_bytes, refers_to, last, chunk, data in zip(*(column.to_pylist() for column in batch.columns)):
                if chunk == 0:
                    if raw is None:
                        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                        raw, written, records = store.open_output_stream(path, compression=None), 0, 0
                    member = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1, mtime=0)
                    member.write(_record_head(page_id, url, sha1, n_bytes, refers_to, date))
                member.write(data or b"")
                written += len(data or b"")
                if chunk == last:
                    member.write(b"\r\n\r\n")
                    member.close()
                    records += 1
                    if written >= file_bytes:
                        raw.close()
                        done.append((path, records))
                        raw = None
        if raw is not None:
            raw.close()
            done.append((path, records))
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], ["path", "records"])

    return stored(rows.mapInArrow(write, "path string, records bigint"), "warc_files")


def _headers(stream: gzip.GzipFile) -> dict[str, str]:
    """The first line, under an empty name, and the named lines up to an empty one; empty at the end of the file."""
    first = stream.readline()
    if not first:
        return {}
    found = {"": first.decode().strip()}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def record_chunks(stream: gzip.GzipFile, size: int = CHUNK) -> Iterator[tuple]:
    """Rows of ``CHUNK_COLUMNS`` for each record of an archive, at least one per record.

    ``payload_digest`` (base32 SHA-1) and ``payload_bytes`` cover the payload up to
    the end of the chunk; those of the ``last`` one are the record's. A revisit
    has one chunk without data, with the length and digest that its headers give.
    A stored payload that doesn't match its header's digest raises an error.
    """
    while head := _headers(stream):
        page, refers_to = _page(head["warc-record-id"]), _page(head.get("warc-refers-to"))
        url, digest = head.get("warc-target-uri"), head["warc-payload-digest"].removeprefix("sha1:")
        start = stream.tell()
        http = _headers(stream)
        left = int(head["content-length"]) - (stream.tell() - start)
        if head["warc-type"] == "revisit":
            yield page, 0, None, True, int(http["content-length"]), digest, "revisit", refers_to, url
        else:
            running, total, chunk = hashlib.sha1(), 0, 0
            while left or not chunk:
                data = stream.read(min(size, left))
                if len(data) < min(size, left):
                    raise ValueError(f"the archive ends within the record of page {page}")
                running.update(data)
                total, left = total + len(data), left - len(data)
                reached = _base32(running.hexdigest())
                yield page, chunk, data, not left, total, reached, "response", None, url
                chunk += 1
            if reached != digest:
                raise ValueError(f"the payload of page {page} doesn't match its digest")
        stream.readline(), stream.readline()


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """The chunk table (``CHUNK_COLUMNS``) of the archives in ``files`` (path), which lie in the store of ``folder``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = pyarrow.fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else pyarrow.fs.LocalFileSystem()
        types = [pa.int64(), pa.int32(), pa.binary(), pa.bool_(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        names = [column.split()[0] for column in CHUNK_COLUMNS.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=io.BufferedReader(raw, 1 << 20)) as stream:
                rows, held = [], 0
                for row in record_chunks(stream):
                    rows.append(row)
                    held += len(row[2] or b"")
                    if held >= 8 * CHUNK or len(rows) >= 5000:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    count = files.count()
    return files.select("path").repartition(max(1, count)).mapInArrow(read, CHUNK_COLUMNS)


def archived_pages(spark, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload size, digest and which record repeats which."""
    target = work_dir(spark, "warc")
    files = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_archives(files, target).filter("last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
