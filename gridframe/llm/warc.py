"""Legacy ARC archives converted to WARC files, and WARC files read back.

An ARC file opens with a version block that names the fields of the header
lines after it.  Each header line declares its record's length, which is the
only way to find the next one.  The WARC records get identifiers, timestamps,
types and digests that ARC lacks.  A payload stored before becomes a revisit
record that points to its first copy.
"""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Field names of the header lines, by the version that the file's first block gives.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
# Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 100
# The HTTP header that carries the number by which a page is known.
KEY_HEADER = "X-Page-Id"

_RECORDS = ("page_id long, url string, ip string, date string, status_line string, content_type string, "
            "payload binary, payload_bytes long, payload_digest string")
_READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


@dataclass
class ArcRecord:
    """One captured page: the fields of its header line and its content."""

    fields: dict[str, str]
    content: bytes


def parse_arc(data: bytes) -> Iterator[ArcRecord]:
    """The records of one ARC file, version 1 or 2.

    Reading ends at a header line that is cut short, has another number of
    fields or declares no length: nothing after it can be located.
    """
    at, fields = 0, ARC_FIELDS[1]
    while at < len(data):
        end = data.find(b"\n", at)
        if end < 0:
            return
        line = data[at:end].decode("utf-8", "replace").strip()
        at = end + 1
        if not line:
            continue
        if line.startswith("filedesc://"):
            values = line.split(" ")
            if not values[-1].isdigit():
                return
            version = data[at:at + int(values[-1])].split(b" ", 1)[0]
            fields = ARC_FIELDS[2 if version.strip() == b"2" else 1]
            at += int(values[-1])
            continue
        values = line.rsplit(" ", len(fields) - 1)
        if len(values) != len(fields) or not values[-1].isdigit():
            return
        length = int(values[-1])
        yield ArcRecord(dict(zip(fields, values, strict=True)), data[at:at + length])
        at += length


def http_parts(content: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers by lower-cased name, and body of an HTTP response."""
    head, found, body = content.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"HTTP/"):
        return "", {}, content
    first, *rest = head.decode("latin-1").split("\r\n")
    pairs = (line.partition(":") for line in rest)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}, body


def _number(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?\d{1,19}", text) else None


def arc_records(archives: DataFrame) -> DataFrame:
    """One row for each page captured in ARC files given as ``path`` and ``content``."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in _RECORDS.split(", ")]
        types = [pa.int64(), *[pa.string()] * 5, pa.binary(), pa.int64(), pa.string()]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            rows, held = [], 0
            for content in batch.column(0):
                for record in parse_arc(content.as_py() or b""):
                    status, headers, body = http_parts(record.content)
                    rows.append((_number(headers.get(KEY_HEADER.lower())), record.fields["url"], record.fields["ip"],
                                 record.fields["date"], status or "HTTP/1.1 200 OK",
                                 headers.get("content-type", record.fields["content_type"]), body, len(body),
                                 hashlib.sha256(body).hexdigest()))
                    held += len(body)
                    if held > 8_000_000:
                        yield packed(rows)
                        rows, held = [], 0
            if rows:
                yield packed(rows)

    return archives.select("content").mapInArrow(convert, _RECORDS)


def write_warc(records: DataFrame, folder: str) -> None:
    """Write compressed WARC files, one record a row of :func:`arc_records`.

    Of equal payloads of ``REVISIT_BYTES`` or more, the page with the smallest
    ``page_id`` holds the payload and the others revisit it.  The text writer
    puts the blank lines that end a WARC record after every row.  Files are
    committed by Spark, so a lost task leaves no partial archive.
    """
    copies = records.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest").agg(
        F.min("page_id").alias("first_page"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    joined = records.join(copies, "payload_digest", "left")
    revisit = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    end = "\r\n"

    def line(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(end)), F.lit(""))

    http = F.concat(F.col("status_line"), F.lit(end), line("Content-Type", F.col("content_type")),
                    line(KEY_HEADER, F.col("page_id").cast("string")),
                    line("Content-Length", F.col("payload_bytes").cast("string")), F.lit(end))
    date = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    unnamed = F.concat(F.lit("arc:"), F.sha1(F.concat_ws(" ", "url", "date", "payload_digest")))
    name = F.coalesce(F.concat(F.lit("page:"), F.col("page_id").cast("string")), unnamed)
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string")))
    head = F.concat(
        F.lit(f"WARC/1.1{end}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:"), name, F.lit(">"))), line("WARC-Date", date),
        line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first_page").cast("string"), F.lit(">")))),
        line("Content-Type", F.lit("application/http; msgtype=response")))
    rows = joined.select(head.alias("head"), block.alias("block"))
    length = line("Content-Length", F.octet_length("block").cast("string"))
    rows.select(F.concat("head", length, F.lit(end), "block").alias("value")).write.option(
        "lineSep", end * 2).option("compression", "gzip").text(folder)


def _unzipped(data: bytes) -> io.BufferedIOBase:
    """A stream over one archive, compressed or not, that never holds all of its content."""
    if not data.startswith(b"\x1f\x8b"):
        return io.BytesIO(data)

    class Stream(io.RawIOBase):
        left, unzip = memoryview(data), zlib.decompressobj(31)

        def readable(self) -> bool:
            return True

        def readinto(self, into) -> int:
            while True:
                if self.unzip.eof:
                    self.left = memoryview(self.unzip.unused_data + bytes(self.left))
                    self.unzip = zlib.decompressobj(31)
                out = self.unzip.decompress(self.unzip.unconsumed_tail or self.left[:1 << 16], len(into))
                if not self.unzip.unconsumed_tail:
                    self.left = self.left[1 << 16:]
                if out or not (self.left or self.unzip.unconsumed_tail):
                    into[:len(out)] = out
                    return len(out)

    return io.BufferedReader(Stream(), 1 << 18)


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-cased names) and block of every record in one WARC file."""
    stream = _unzipped(data)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """What the WARC files of a folder hold, one row a record.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload,
    also for a revisit; a response's are computed from the bytes read.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in parse_warc(content.as_py()):
                    _, http, body = http_parts(block)
                    stored = headers.get("warc-type") == "response"
                    rows.append({
                        "page_id": _number(http.get(KEY_HEADER.lower())),
                        "payload_bytes": len(body) if stored else _number(http.get("content-length")),
                        "payload_digest": hashlib.sha256(body).hexdigest() if stored
                        else headers.get("warc-payload-digest", "").removeprefix("sha256:"),
                        "record_type": headers.get("warc-type"),
                        "refers_to": _number(headers.get("warc-refers-to", "").removeprefix("<urn:page:").rstrip(">")),
                    })
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64())]))

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, _READ)


def convert_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Convert ARC files (``path``, ``content``) to WARC files in ``folder`` and return what those hold."""
    write_warc(arc_records(archives), folder)
    return read_warc(archives.sparkSession, folder)
