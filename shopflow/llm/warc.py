"""Write web pages as WARC archives and read archives back as a table of payload chunks.

A payload is never held whole while an archive is written or read: it passes
through compression and digest in chunks, and the reader returns it as rows of
record and chunk number.  Every chunk row carries the size and SHA-1 of the
payload up to its end, so the last one has those of the whole.

Pages with equal payloads are stored once: the page with the largest id is a
``response`` record, others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import stored

CHUNK = 1 << 20
READ = 1 << 16
_PAGE = re.compile(r"<urn:page:(-?\d*)>")
CHUNKS = ("page_id long, url string, record_type string, refers_to long, chunk int, last boolean, data binary,"
          " payload_bytes long, payload_digest string")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _head(page, url: str | None, kind: str, refers_to, size: int, digest: str, date: str) -> bytes:
    """Everything before the payload: the record's header, then the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
             f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (size if kind == 'response' else 0)}",
             "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if kind == "revisit":
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        path = f"{folder}/pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        system, name = _open(path)
        records, out = 0, None
        for batch in batches:
            html = batch.column("html")
            for row, one in enumerate(batch.drop_columns(["html"]).to_pylist()):
                out = out or system.open_output_stream(name, compression=None)
                packer = zlib.compressobj(3, zlib.DEFLATED, 31)  # a gzip member for each record
                out.write(packer.compress(_head(one["id"], one["url"], one["kind"], one["refers_to"],
                                                one["size"], one["digest"], date)))
                if one["kind"] == "response" and one["size"]:
                    payload = memoryview(html[row].as_buffer())
                    for at in range(0, len(payload), CHUNK):
                        out.write(packer.compress(payload[at:at + CHUNK]))
                out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                records += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([records], pa.int64())})
    return write


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", id_column: str = "page_id",
                   url_column: str = "url", payload_column: str = "html", least: int = 1000) -> DataFrame:
    """Write one record per page into ``folder`` and return the archives: ``path``, ``records``.

    Payloads are UTF-8; null is an empty one.  Only payloads of ``least`` bytes
    or more are replaced by revisits.  Pages without an id are always responses.
    The returned table names the files that count: a task that ran twice leaves
    a second file that is not listed.  Executors write through pyarrow, so
    ``folder`` must be a shared folder that it can open.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(payload_column, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html")).withColumn("size", F.octet_length("html").cast("long"))
    latest = rows.where((F.col("size") >= least) & F.col("id").isNotNull()).groupBy("digest", "size").agg(
        F.max("id").alias("latest"), F.min("id").alias("earliest")).where("earliest < latest").drop("earliest")
    rows = rows.join(latest, ["digest", "size"], "left")
    again = F.coalesce(F.col("id") < F.col("latest"), F.lit(False))
    rows = rows.select("id", "url", F.when(~again, F.col("html")).cast("binary").alias("html"), "size", "digest",
                       F.when(again, "revisit").otherwise("response").alias("kind"),
                       F.when(again, F.col("latest")).alias("refers_to"))
    _make_folder(folder)
    return stored(rows.mapInArrow(_write(folder, date), "path string, records long"), "archives")


def _make_folder(folder: str) -> None:
    system, name = _open(folder)
    system.create_dir(name, recursive=True)


class _Members:
    """The bytes of a gzip file of many members, read and unpacked a chunk at a time."""

    def __init__(self, stream) -> None:
        self.stream, self.unpacker, self.raw, self.ready = stream, zlib.decompressobj(31), b"", b""

    def _more(self) -> bool:
        while True:
            if self.unpacker.eof:
                self.raw, self.unpacker = self.unpacker.unused_data, zlib.decompressobj(31)
            if not self.raw:
                self.raw = self.stream.read(READ)
                if not self.raw:
                    return False
            new = self.unpacker.decompress(self.raw, CHUNK)
            self.raw = self.unpacker.unconsumed_tail
            if new:
                self.ready += new
                return True

    def until(self, mark: bytes) -> bytes | None:
        """Up to ``mark`` and over it; nothing at the end of the file."""
        while (at := self.ready.find(mark)) < 0:
            if not self._more():
                return None
        found, self.ready = self.ready[:at], self.ready[at + len(mark):]
        return found

    def take(self, size: int) -> bytes:
        """At most ``size`` bytes, at least one."""
        if not self.ready and not self._more():
            raise EOFError("an archive ends within a record")
        found, self.ready = self.ready[:size], self.ready[size:]
        return found


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}


def _page_id(text: str | None) -> int | None:
    found = _PAGE.fullmatch(text or "")
    return int(found[1]) if found and found[1] else None


def _chunks(path: str) -> Iterator[dict]:
    system, name = _open(path)
    with system.open_input_stream(name, compression=None) as stream:
        source = _Members(stream)
        while (head := source.until(b"\r\n\r\n")) is not None:
            record = _fields(head)
            http = source.until(b"\r\n\r\n")
            row = {"page_id": _page_id(record["warc-record-id"]), "url": record.get("warc-target-uri"),
                   "record_type": record["warc-type"], "refers_to": _page_id(record.get("warc-refers-to"))}
            if row["record_type"] == "revisit":
                digest = base64.b32decode(record["warc-payload-digest"].removeprefix("sha1:")).hex()
                yield row | {"chunk": 0, "last": True, "data": b"", "payload_digest": digest,
                             "payload_bytes": int(_fields(http)["content-length"])}
            else:
                left = int(record["content-length"]) - len(http) - 4
                digest, size, chunk = hashlib.sha1(), 0, 0
                while left or not chunk:
                    data = source.take(min(left, CHUNK)) if left else b""
                    digest.update(data)
                    left, size = left - len(data), size + len(data)
                    yield row | {"chunk": chunk, "last": not left, "data": data, "payload_bytes": size,
                                 "payload_digest": digest.hexdigest()}
                    chunk += 1
            source.until(b"\r\n\r\n")


_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("chunk", pa.int32()), ("last", pa.bool_()), ("data", pa.binary()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows, size = [], 0
            for row in _chunks(path):
                rows.append(row)
                size += len(row["data"]) + 200
                if size > 4 * CHUNK:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def read_archives(archives: DataFrame) -> DataFrame:
    """The payloads of all records in the archives named by column ``path``, as rows of at most ``CHUNK`` bytes.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with
    the row's chunk; the row with ``last`` has those of the whole.  A revisit is
    one row without data, with size and digest of the payload it refers to.
    """
    files = archives.select("path")
    return files.repartition(max(1, files.count()), "path").mapInArrow(_read, CHUNKS)
