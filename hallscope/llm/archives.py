"""Converter from legacy ARC web archives to WARC, and a reader of the result.

An ARC file opens with a version record; its number says how the header line
of every record is laid out.  Each line ends with the length of the content
that follows.  The converter reads these records and makes WARC records of
them, with the identifiers, timestamps, types and digests that ARC lacks.  A
payload captured again becomes a revisit of its earliest capture.

Archives are rows of a name and a content, as Spark's ``binaryFile`` source
reads them, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a header line by archive version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "file", "length"),
}
#: Bytes of records put into one row group of Arrow data at a time.
_STEP = 8 << 20

_RECORD = pa.schema([
    ("record_id", pa.string()), ("uri", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("type", pa.string()),
    ("content_type", pa.string()), ("head", pa.binary()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("digest", pa.string())])
_RECORD_DDL = ("record_id string, uri string, ip string, date string, type string, content_type string, head binary, "
               "payload binary, payload_bytes bigint, digest string")


def _unpacked(content: bytes) -> io.BufferedIOBase:
    plain = io.BytesIO(content)
    return gzip.GzipFile(fileobj=plain) if content[:2] == b"\x1f\x8b" else plain


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Header lines (with the blank line) and body of an HTTP response; no header for other content."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [end + len(gap) for gap in (b"\r\n\r\n", b"\n\n") if (end := block.find(gap)) >= 0]
    end = min(ends, default=len(block))
    return block[:end], block[end:]


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(header fields, content)`` of each record of an ARC file, the version record first.

    Lengths are taken as declared.  A file that ends early gives its last
    record as far as it goes; one that is no ARC file gives nothing.
    """
    stream, fields = _unpacked(content), ARC_FIELDS[1]
    while line := stream.readline():
        if not line.strip():
            continue
        text = line.decode("utf-8", "replace").strip()
        first = text.startswith("filedesc://")
        if first:  # its own header has the layout that its content declares
            parts = text.split(" ")
            fields = ARC_FIELDS[2] if len(parts) >= len(ARC_FIELDS[2]) else ARC_FIELDS[1]
        parts = text.rsplit(" ", len(fields) - 1)
        if len(parts) != len(fields) or not parts[-1].isdigit():
            return
        header = dict(zip(fields, parts))
        block = stream.read(int(header["length"]))
        if first:
            version = block.split(b" ", 1)[0]
            fields = ARC_FIELDS.get(int(version) if version.isdigit() else 1, ARC_FIELDS[1])
        yield header, block


def _warc_date(stamp: str) -> str | None:
    try:
        return datetime.strptime(stamp[:14].ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def _as_warc(name: str, number: int, header: dict[str, str], block: bytes) -> tuple:
    """One ARC record in WARC terms; the same archive always gives the same identifiers."""
    identity = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}"
    head, payload = split_http(block)
    if header["url"].startswith("filedesc://"):
        kind, content_type = "warcinfo", "text/plain"
    elif head:
        kind, content_type = "response", "application/http; msgtype=response"
    else:
        kind, content_type = "resource", header["type"]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return identity, header["url"], header["ip"], _warc_date(header["date"]), kind, content_type, head, payload, len(payload), digest


def _batches(rows: Iterator[tuple], schema: pa.Schema, weight: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about :data:`_STEP` bytes in the column ``weight``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[weight] or b"")
        if size >= _STEP:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def parse_arc(archives: DataFrame, name: str = "path", content: str = "content") -> DataFrame:
    """The records of ARC archives in WARC terms, payloads included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column(0), batch.column(1)):
                records = enumerate(arc_records(data.as_py() or b""))
                yield from _batches((_as_warc(file.as_py(), k, *r) for k, r in records), _RECORD, 7)

    return archives.select(F.col(name), F.col(content)).mapInArrow(run, _RECORD_DDL)


def convert_arc(archives: DataFrame, name: str = "path", content: str = "content", min_revisit_bytes: int = 1000,
                order: Column | None = None) -> DataFrame:
    """``(record)``: the WARC records of ARC archives, each as its bytes.

    Of responses with equal payloads of at least ``min_revisit_bytes`` bytes,
    the earliest is written in full and the others as revisits that refer to
    it.  ``order``, an expression over the columns of :func:`parse_arc`, puts
    another one first: that with the smallest value, then the earliest.  Which one that is, is decided from digests; a payload travels once.
    """
    records = parse_arc(archives, name, content)
    large = (F.col("type") == "response") & (F.col("payload_bytes") >= min_revisit_bytes)
    first = (records.where(large).groupBy("digest")
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct((F.lit(0) if order is None else order).alias("order"), "date", "record_id", "uri")).alias("first"))
             .where("n > 1").select(F.col("digest").alias("_digest"), "first"))
    joined = records.join(first, large & (F.col("digest") == F.col("_digest")), "left")
    again = F.col("first").isNotNull() & (F.col("first.record_id") != F.col("record_id"))

    def line(field: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(field + ": "), value, F.lit("\r\n")), F.lit(""))

    def of_first(value: Column) -> Column:
        return F.when(again, value)

    block = F.concat("head", F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise(F.col("type"))),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), line("WARC-Target-URI", F.col("uri")),
        line("WARC-Date", F.col("date")), line("WARC-IP-Address", F.col("ip")), line("WARC-Payload-Digest", F.col("digest")),
        line("WARC-Profile", of_first(F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("WARC-Refers-To", of_first(F.concat(F.lit("<"), "first.record_id", F.lit(">")))),
        line("WARC-Refers-To-Target-URI", of_first(F.col("first.uri"))), line("WARC-Refers-To-Date", of_first(F.col("first.date"))),
        line("Content-Type", F.col("content_type")), line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    return joined.select(F.concat(header.cast("binary"), block).alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC records to a new folder of compressed archives."""
    # Spark's text writer puts the bytes of a string as they are; a WARC record ends with two line breaks.
    (records.select(F.col("record").cast("string")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(header fields, block)`` of each record of a WARC file; field names are lower-cased."""
    stream = _unpacked(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while (line := stream.readline()).strip():
            field, _, value = line.decode("utf-8", "replace").partition(":")
            header[field.strip().lower()] = value.strip()
        yield header, stream.read(int(header.get("content-length", 0)))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Each record of the archives in a folder, without its payload.

    ``payload_digest`` (SHA-1 in lower-case hex) and ``payload_bytes`` are of
    the payload as stored; for a revisit they are those of the response it
    refers to, whose HTTP header is in ``refers_to_head``.
    """
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("date", pa.string()),
                        ("refers_to", pa.string()), ("head", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def rows(content: bytes) -> Iterator[tuple]:
        for header, block in warc_records(content):
            head, payload = split_http(block)
            stored = header.get("warc-type") != "revisit"
            yield (header.get("warc-record-id"), header.get("warc-type"), header.get("warc-target-uri"), header.get("warc-date"),
                   header.get("warc-refers-to"), head.decode("utf-8", "replace"), len(payload) if stored else None,
                   hashlib.sha1(payload).hexdigest() if stored else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield from _batches(rows(content.as_py()), schema, 5)

    records = (spark.read.format("binaryFile").load(path).select("content")
               .mapInArrow(run, "record_id string, type string, uri string, date string, refers_to string, head string, "
                                "payload_bytes bigint, payload_digest string").checkpoint())
    of = records.where("type != 'revisit'").alias("o")
    return (records.alias("r").join(of, F.expr("r.refers_to = o.record_id"), "left")
            .select("r.record_id", "r.type", "r.uri", "r.date", "r.refers_to", "r.head",
                    F.coalesce("r.payload_bytes", "o.payload_bytes").alias("payload_bytes"),
                    F.coalesce("r.payload_digest", "o.payload_digest").alias("payload_digest"), F.col("o.head").alias("refers_to_head")))
