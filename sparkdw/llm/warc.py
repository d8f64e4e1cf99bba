"""Web archives: writing pages as WARC records and reading them back.

A record is a gzip member of its own, so a reader needs no more than the bytes
from one record's start.  The reader goes through a file in order: it inflates
piece by piece, takes a record's length from its header, and checks the
payload against its digest.  Files are listed in a table, and Spark reads them
in parallel, one file after the other per task.

Pages with equal payloads of at least ``REVISIT_BYTES`` are written once: the
one with the largest page_id is the response, the others are revisits that
refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdw.llm.tables import landed, read_table
from sparkdw.session import scratch_path

REVISIT_BYTES = 1000
#: A new file begins once the last one has this many compressed bytes.
FILE_BYTES = 64 << 20
_PIECE = 1 << 16
_ID = "urn:x-page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcError(ValueError):
    """A file that isn't framed as WARC records, or a payload unlike its digest."""


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to``, a revisit without payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_ID}{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    out = zlib.compressobj(1, zlib.DEFLATED, 31)
    return out.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + out.flush()


def _fields(head: bytes, first: bytes) -> dict[str, str]:
    start, *lines = head.split(b"\r\n")
    if not start.startswith(first):
        raise WarcError(f"expected {first!r}, found {start[:40]!r}")
    pairs = (x.decode().partition(":") for x in lines if x)
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


class _Member:
    """The inflated bytes of the gzip member at the front of a stream."""

    def __init__(self, stream, rest: bytes):
        self.stream, self.raw, self.ready = stream, rest, bytearray()
        self.inflate = zlib.decompressobj(31)

    def more(self) -> bool:
        """Inflate another piece, of bounded size; false at the member's end."""
        if self.inflate.eof:
            return False
        self.raw = self.raw or self.stream.read(_PIECE)
        if not self.raw:
            raise WarcError("the file ends within a record")
        self.ready += self.inflate.decompress(self.raw, _PIECE)
        self.raw = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        while (at := self.ready.find(mark)) < 0:
            if not self.more():
                raise WarcError("a record has no end of header")
        out = bytes(self.ready[:at])
        del self.ready[: at + len(mark)]
        return out

    def pieces(self, length: int) -> Iterator[bytes]:
        while length:
            if not self.ready and not self.more():
                raise WarcError("a record is shorter than its content length")
            piece = bytes(self.ready[:length])
            del self.ready[: len(piece)]
            length -= len(piece)
            yield piece


def read_records(stream, with_payload: bool = False) -> Iterator[dict]:
    """The records of a file in order: the ``fields`` of the header, the
    ``length`` and ``sha1`` (hex) of the full payload and, if asked for, the
    ``payload`` (none for revisits).  Payloads that aren't kept are only ever
    held in pieces."""
    rest = stream.read(_PIECE)
    while rest:
        member = _Member(stream, rest)
        fields = _fields(member.until(b"\r\n\r\n"), b"WARC/")
        block = int(fields["content-length"])
        http = member.until(b"\r\n\r\n")
        length = int(_fields(http, b"HTTP/")["content-length"])
        digest = base64.b32decode(fields["warc-payload-digest"].partition(":")[2])
        sha1, kept = hashlib.sha1(), bytearray()
        for piece in member.pieces(block - len(http) - 4):
            sha1.update(piece)
            if with_payload:
                kept += piece
        if fields["warc-type"] != "revisit" and sha1.digest() != digest:
            raise WarcError(f"{fields['warc-record-id']}: the payload isn't that of its digest")
        if b"".join(member.pieces(4)) != b"\r\n\r\n":
            raise WarcError("a record doesn't end where its content length says")
        while member.more():
            pass
        if member.ready:
            raise WarcError("a gzip member holds more than one record")
        yield {"fields": fields, "length": length, "sha1": digest.hex(), "payload": bytes(kept) if with_payload else None}
        rest = member.raw or stream.read(_PIECE)


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: for a page whose
    payload another page's response holds, that page's id, else null."""
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    large = F.octet_length("html") >= REVISIT_BYTES
    keyed = pages.withColumn("_digest", F.when(large, digest))
    # Only payloads that occur again are looked up.
    shared = (
        keyed.filter("_digest is not null").groupBy("_digest")
        .agg(F.max("page_id").alias("_response"), F.count("*").alias("_n"))
        .filter("_n > 1").select(F.col("_digest").alias("_d"), "_response")
    )
    other = F.when(F.col("_response") != F.col("page_id"), F.col("_response"))
    return keyed.join(shared, F.col("_digest") == F.col("_d"), "left").select(*pages.columns, other.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (with ``refers_to``) as WARC files below ``folder``, any
    address that pyarrow can write to; return the table of files (path, records).

    Each attempt of a task writes files of its own; those listed are complete.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pafs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        out, n = None, 0

        def listed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([n])], ["path", "records"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, n = fs.open_output_stream(f"{root}/{name}", compression=None), 0
                page_id, url, html, refers_to = row
                out.write(record_bytes(page_id, url, html or b"", refers_to, date))
                n += 1
                if out.tell() >= FILE_BYTES:
                    yield listed()
                    out = None
        if out is not None:
            yield listed()

    rows = pages.select("page_id", "url", F.col("html").cast("binary").alias("html"), "refers_to")
    return landed(rows.mapInArrow(write, "path string, records long"), "warc-files")


def read_archives(files: DataFrame) -> DataFrame:
    """The records of the WARC files in ``files`` (path): page_id,
    payload_bytes and payload_digest (hex SHA-1) of the full payload,
    record_type and refers_to."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def number(field: str | None) -> int | None:
        return None if field is None else int(field.removeprefix(f"<{_ID}").removesuffix(">"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, at = pafs.FileSystem.from_uri(path)
                with fs.open_input_stream(at, compression=None) as stream:
                    rows = [
                        (number(r["fields"]["warc-record-id"]), r["length"], r["sha1"],
                         r["fields"]["warc-type"], number(r["fields"].get("warc-refers-to")))
                        for r in read_records(stream)
                    ]
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    n = max(1, files.count())
    return files.select("path").repartition(n).mapInArrow(read, schema)


def archive_pages(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write all pages to archives in the shared work folder and read them back."""
    pages = read_table(spark, feed_dir, "pages").select("page_id", "url", "html")
    folder = scratch_path(spark, "warc")
    return read_archives(write_archives(with_revisits(pages), folder))
