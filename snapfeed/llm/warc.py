"""Web archives: write pages as records, and make whole-file gzip streams seekable.

An archive compressed as one gzip stream can only be read from its beginning.
``normalise_archives`` inflates each such file once, writes every record as a
gzip member of its own, and puts an index of offsets beside the new file, so
that any record can be fetched with one read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm.common import stored
from snapfeed.llm.files import locate, one_task_each

CHUNK = 1 << 20
GZIP = 31  # zlib's window setting for gzip streams
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_revisits(pages: DataFrame, id_col: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Mark pages whose payload an earlier page already has.

    Adds ``sha1`` (hex) and ``refers_to``: the smallest id with an equal payload
    of at least ``least_bytes`` bytes, null for that page itself. Only digests
    that occur more than once are joined back, and that small table is stored
    first, so that Spark can split a payload shared by many pages over tasks.
    """
    keyed = pages.withColumn("sha1", F.sha1(payload))
    firsts = stored(
        keyed.where(F.length(payload) >= least_bytes).groupBy("sha1")
        .agg(F.min(id_col).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "digests")
    return keyed.join(firsts, "sha1", "left").withColumn(
        "refers_to", F.when(F.col("first") != F.col(id_col), F.col("first"))).drop("first")


def record(page_id: int | None, url: str | None, payload: bytes, sha1: str,
           refers_to: int | None, date: str) -> Iterator[bytes]:
    """The bytes of one record, in parts. A revisit keeps the HTTP header only."""
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    target = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    more = f"WARC-Refers-To: {name(refers_to)}\r\nWARC-Profile: {PROFILE}\r\n" if revisit else ""
    yield (f"WARC/1.1\r\nWARC-Type: {'revisit' if revisit else 'response'}\r\nWARC-Record-ID: {name(page_id)}\r\n"
           f"WARC-Date: {date}\r\nWARC-Target-URI: {target}\r\nWARC-Payload-Digest: sha1:{digest}\r\n{more}"
           f"Content-Type: application/http; msgtype=response\r\n"
           f"Content-Length: {len(http) + (0 if revisit else len(payload))}\r\n\r\n").encode()
    yield http
    if not revisit:
        yield payload
    yield b"\r\n\r\n"


def write_stream_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> list[str]:
    """Write pages (id, url, payload, sha1, refers_to) as archives of one gzip stream each.

    Each task writes one file; the files of tasks that succeeded are returned.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = path = pack = None
        for batch in batches:
            for page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    path = f"{folder}/crawl-{uuid.uuid4().hex}.warc.gz"
                    files, at = locate(path)
                    out, pack = files.open_output_stream(at, compression=None), zlib.compressobj(1, wbits=GZIP)
                for part in record(*page, date):
                    out.write(pack.compress(part))
        if out is not None:
            out.write(pack.flush())
            out.close()
            yield pa.record_batch({"path": [path]})

    files, at = locate(folder)
    files.create_dir(at, recursive=True)
    rows = pages.select("id", "url", "payload", "sha1", "refers_to").mapInArrow(write, "path string").collect()
    return [r.path for r in rows]


class Inflated:
    """A gzip file's content as a stream, whatever number of members it has."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.unpack, self.held = source, zlib.decompressobj(GZIP), bytearray()

    def _more(self) -> bool:
        raw = self.unpack.unconsumed_tail or self.unpack.unused_data or self.source.read(CHUNK)
        if not raw:
            return False
        if self.unpack.eof:
            self.unpack = zlib.decompressobj(GZIP)
        self.held += self.unpack.decompress(raw, CHUNK)
        return True

    def until(self, end: bytes) -> bytes:
        """The bytes up to and with ``end``; all that is left if it doesn't come."""
        looked = 0
        while (at := self.held.find(end, looked)) < 0:
            looked = max(0, len(self.held) - len(end))
            if not self._more():
                at = len(self.held)
                break
        return self._take(at + len(end))

    def parts(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, a bounded part at a time."""
        while size:
            if not self.held and not self._more():
                raise EOFError("the archive ends within a record")
            if part := self._take(min(size, len(self.held))):
                size -= len(part)
                yield part

    def _take(self, size: int) -> bytes:
        out = bytes(self.held[:size])
        del self.held[:size]
        return out


def header_value(header: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + name.encode() + rb":[ \t]*(.*?)\r?$", header)
    return found[1].decode() if found else None


def normalise_archives(spark: SparkSession, paths: list[str], folder: str, level: int = 6) -> list[str]:
    """Rewrite each archive with a gzip member per record; returns the new paths.

    Beside each new file lies ``<file>.index``: one line for each record with
    its offset, its compressed length and its record id. A record is copied in
    bounded parts, however long it is.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x for b in batches for x in b.column(0).to_pylist()):
            new = f"{folder}/records-{uuid.uuid4().hex}.warc.gz"
            files, at = locate(path)
            place, to = locate(new)
            with (files.open_input_stream(at, compression=None) as source,
                  place.open_output_stream(to, compression=None) as out,
                  place.open_output_stream(f"{to}.index", compression=None) as index):
                stream, offset = Inflated(source), 0
                while header := stream.until(b"\r\n\r\n"):
                    pack, size = zlib.compressobj(level, wbits=GZIP), 0
                    size += out.write(pack.compress(header))
                    for part in stream.parts(int(header_value(header, "Content-Length")) + 4):
                        size += out.write(pack.compress(part))
                    size += out.write(pack.flush())
                    index.write(f"{offset}\t{size}\t{header_value(header, 'WARC-Record-ID')}\n".encode())
                    offset += size
            yield pa.record_batch({"path": [new]})

    files, at = locate(folder)
    files.create_dir(at, recursive=True)
    todo = one_task_each(spark, [(p,) for p in paths], "path string")
    return [r.path for r in todo.mapInArrow(rewrite, "path string").collect()]


def read_record(member: bytes) -> dict:
    """Id, type, reference, payload size and digest of one compressed record.

    The digest of a response is taken from its payload anew, and must match.
    """
    header, _, block = zlib.decompress(member, GZIP).partition(b"\r\n\r\n")
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    kind, digest = header_value(header, "WARC-Type"), header_value(header, "WARC-Payload-Digest")
    if kind == "response" and digest != "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"payload of {header_value(header, 'WARC-Record-ID')} doesn't match its digest")
    number = lambda name: int(m[1]) if (m := re.search(r"(-?\d+)>$", header_value(header, name) or "")) else None
    return {"id": number("WARC-Record-ID"), "payload_bytes": int(header_value(http + b"\r\n", "Content-Length")),
            "payload_digest": digest.removeprefix("sha1:"), "record_type": kind,
            "refers_to": number("WARC-Refers-To")}


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row for each record, fetched through the index beside each archive."""
    schema = "id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    types = pa.schema([("id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x for b in batches for x in b.column(0).to_pylist()):
            files, at = locate(path)
            with files.open_input_stream(f"{at}.index", compression=None) as f:
                spans = [tuple(map(int, line.split(b"\t")[:2])) for line in f.read().splitlines()]
            with files.open_input_file(at) as archive:
                for i in range(0, len(spans), 1000):
                    yield pa.RecordBatch.from_pylist(
                        [read_record(archive.read_at(size, offset)) for offset, size in spans[i:i + 1000]], types)

    return one_task_each(spark, [(p,) for p in paths], "path string").mapInArrow(read, schema)


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", least_bytes: int = 0) -> list[str]:
    """Archive all pages under ``folder`` and return the normalised archives.

    A null page is an empty payload, a null address becomes ``about:blank``.
    Pages that share both id and payload are all responses. A page without an
    id is archived without one, and is never what another page refers to.
    Other columns are ignored. An empty table gives no archives.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"))
    streams = write_stream_archives(with_revisits(rows, "id", "payload", least_bytes), f"{folder}/streams")
    return normalise_archives(pages.sparkSession, streams, f"{folder}/records")
