"""Web archives: legacy ARC files converted to WARC, and WARC files read back.

An ARC file opens with a version block that names the fields of its record lines, so each line is
parsed by what its own file declares.  Every record's declared length says where the next one
begins.  Identifiers, timestamps, record types and digests that ARC lacks are made for WARC.

Files are gzipped, so Spark gives each whole to one task, which reads it as a stream and holds one
record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import checkpoint_root

CAPTURE_SCHEMA = ("record_id string, uri string, ip string, date string, content_type string, "
                  "http binary, payload binary, payload_digest string")
RECORD_SCHEMA = ("record_id string, record_type string, uri string, date string, refers_to string, "
                 "http binary, payload binary, payload_digest string")

HTTP_END = b"\r\n\r\n"

# Records are handed to Spark when they hold this many bytes together.
BATCH_BYTES = 8_000_000


class ByteStream:
    """Lines of a file, from which declared lengths can be taken as well."""

    def __init__(self, lines: Iterator[bytes]):
        self._lines, self._rest = lines, b""

    def line(self) -> bytes | None:
        """The next line without its end, or None after the last."""
        if self._rest:
            line, _, self._rest = self._rest.partition(b"\n")
            return line
        return next(self._lines, None)

    def filled_line(self) -> bytes | None:
        """The next line that isn't empty."""
        while (line := self.line()) is not None and not line.strip():
            pass
        return line

    def take(self, length: int) -> bytes:
        """The next ``length`` bytes; fewer where the file is cut off."""
        parts: list[bytes] = []
        while length > 0:
            part, self._rest = self._rest or next(self._lines, None), b""
            if part is None:
                break
            part += b"" if part.endswith(b"\n") else b"\n"
            parts.append(part[:length])
            self._rest, length = part[length:], length - len(part)
        return b"".join(parts)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its empty line, and payload; a block that isn't HTTP is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header, end, payload = block.partition(HTTP_END)
    return header + end, payload


def read_arc_records(name: str, stream: ByteStream) -> Iterator[tuple]:
    """Captures of one ARC file, as in ``CAPTURE_SCHEMA``."""
    fields: list[bytes] = []
    number = 0
    while (line := stream.filled_line()) is not None:
        if line.startswith(b"filedesc://"):
            block = ByteStream(iter(stream.take(int(line.rsplit(b" ", 1)[1])).split(b"\n")))
            block.line()
            fields = (block.line() or b"").lower().split()
            continue
        # Only the address can hold spaces, and it comes first.
        values = dict(zip(fields, line.rsplit(b" ", len(fields) - 1)))
        block = stream.take(int(values[b"archive-length"]))
        http, payload = split_http(block)
        when = values[b"archive-date"].decode().ljust(14, "0")
        number += 1
        yield (f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}').urn}>", values[b"url"].decode(errors="replace"),
               values[b"ip-address"].decode(), f"{when[:4]}-{when[4:6]}-{when[6:8]}T{when[8:10]}:{when[10:12]}:{when[12:14]}Z",
               values[b"content-type"].decode(), http, payload, payload_digest(payload))


def read_warc_records(name: str, stream: ByteStream) -> Iterator[tuple]:
    """Records of one WARC file, as in ``RECORD_SCHEMA``."""
    while stream.filled_line() is not None:
        fields = {}
        while line := (stream.line() or b"").strip():
            key, _, value = line.partition(b":")
            fields[key.lower()] = value.strip().decode(errors="replace")
        http, payload = split_http(stream.take(int(fields[b"content-length"])))
        yield (fields[b"warc-record-id"], fields[b"warc-type"], fields.get(b"warc-target-uri"), fields[b"warc-date"],
               fields.get(b"warc-refers-to"), http, payload, fields.get(b"warc-payload-digest", "").removeprefix("sha1:"))


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    """Records of all gzipped files in ``path``."""
    names = [f.split(" ")[0] for f in schema.split(", ")]
    types = [pa.binary() if f.endswith("binary") else pa.string() for f in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((name, line) for batch in batches for name, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        records, held = [], 0
        for name, lines in groupby(rows, key=lambda row: row[0]):
            for record in parse(name, ByteStream(line for _, line in lines)):
                records.append(record)
                held += len(record[-2])
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records), types)], names=names)
                    records, held = [], 0
        if records:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records), types)], names=names)

    lines = spark.read.option("lineSep", "\n").schema("value string").text(f"{path}/*.gz")
    return lines.select(F.col("_metadata.file_name"), F.col("value").cast("binary")).mapInArrow(read, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Captures of the gzipped ARC files in the folder ``path``, of version 1 or 2."""
    return _read(spark, path, read_arc_records, CAPTURE_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the gzipped WARC files in the folder ``path``; digests come without their scheme."""
    return _read(spark, path, read_warc_records, RECORD_SCHEMA)


def mark_revisits(captures: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the record of the capture that comes first by ``order`` among those with
    the same payload; null for that one, and for payloads under ``least_bytes``."""
    firsts = (captures.where(F.length("payload") >= least_bytes).groupBy("payload_digest")
              .agg(F.min(F.struct(order.alias("order"), "record_id"))["record_id"].alias("first")))
    return (captures.join(firsts, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("first") != F.col("record_id"), F.col("first"))).drop("first"))


def write_warc(captures: DataFrame, path: str) -> None:
    """Write ``captures`` with ``refers_to`` as gzipped WARC files into the new folder ``path``.

    A revisit holds the HTTP header but not the payload of the record that it refers to.  Captures
    without an HTTP header become resources.
    """

    def record(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for c in batch.to_pylist():
                kind = "revisit" if c["refers_to"] else "response" if c["http"] else "resource"
                block = c["http"] + (b"" if c["refers_to"] else c["payload"])
                fields = {
                    "WARC-Type": kind, "WARC-Record-ID": c["record_id"], "WARC-Date": c["date"], "WARC-Target-URI": c["uri"],
                    "WARC-IP-Address": c["ip"], "WARC-Payload-Digest": f"sha1:{c['payload_digest']}",
                    "WARC-Block-Digest": f"sha1:{payload_digest(block)}", "WARC-Refers-To": c["refers_to"],
                    "WARC-Profile": c["refers_to"] and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "Content-Type": "application/http; msgtype=response" if c["http"] else c["content_type"],
                    "Content-Length": str(len(block))}
                head = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v)])
                records.append(head.encode() + HTTP_END + block)
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    (captures.mapInArrow(record, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None, least_bytes: int = 0) -> None:
    """Convert the ARC files in ``arc_path`` into WARC files in the new folder ``warc_path``.

    Equal payloads are stored once, in the record that comes first by ``order`` (an expression over
    the captures; the date if not given).
    """
    write_warc(mark_revisits(read_arc(spark, arc_path), F.col("date") if order is None else order, least_bytes), warc_path)


def whole_payloads(records: DataFrame) -> DataFrame:
    """``records`` with ``payload_bytes`` of the full payload in place of the payload itself; for
    revisits that of the record they refer to.  The archives are read once."""
    checkpoint_root(records.sparkSession)
    own = records.withColumn("payload_bytes", F.length("payload").cast("long")).drop("payload").checkpoint()
    stored = (own.where("record_type <> 'revisit'")
              .select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("_stored")))
    return (own.join(stored, "refers_to", "left")
            .withColumn("payload_bytes", F.coalesce("_stored", "payload_bytes")).drop("_stored"))
