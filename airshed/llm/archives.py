"""Converting legacy ARC web archives to WARC.

An ARC file starts with a version block that names its own fields.  Each record
is a header line (url, address, date, type and length in version 1; version 2
adds result code, checksum, location, offset and file name) and exactly as many
bytes as the line declares.  The converter gives every record what WARC asks
for: an identifier, an ISO timestamp, a type and SHA-1 digests.  Of records with
equal payloads one becomes the response and the others revisits of it, which
keep their headers but not the payload.

Records carry a whole-number key in an HTTP header, if the crawler wrote one.  It
becomes part of the identifier, and the response is the record with the largest
key.  Equal keys are decided by place in the archives; records without a key
come last and get identifiers from their content.  Archives without records
give an empty table.

What can't be read is set aside as a row with its file, its position and a
``problem``: a line that is no header, a record that is cut off, a damaged
compressed file.  Reading goes on at the next header line, and the converter
takes only the rows without a problem.

Files are written and read by Spark, so they can lie in any store it knows.  One
file is one row while it is read, so it may hold 2 GB at most; archives are
usually closed at 1 GB.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.llm.batches import BATCH_BYTES, arrow_type

KEY_HEADER = "X-Record-Key"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_RECORD = ("file string, position long, key long, url string, address string, date string, kind string, "
              "headers binary, payload binary, payload_bytes long, payload_digest string, problem string")
WARC_RECORD = ("record_id string, key long, record_type string, date string, target_uri string, "
               "refers_to string, refers_to_key long, payload binary, payload_bytes long, payload_digest string, "
               "file string, position long, problem string")

#: Header fields before the url's own blanks could confuse them, counted from the right.
FIELDS_AFTER_URL = {b"1": 4, b"2": 9}


def digest(payload: bytes) -> str:
    """Base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header_value(headers: bytes, name: str) -> str | None:
    """The value of an HTTP or WARC header field."""
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*(.*?)[ \t]*\r?$", headers)
    return found[1].decode("utf-8", "replace") if found else None


def whole_number(text: str | None) -> int | None:
    """The text as a 64-bit number, if it is one."""
    found = re.fullmatch(r"[+-]?[0-9]{1,19}", text or "")
    return int(text) if found and -(1 << 63) <= int(text) < 1 << 63 else None


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Headers, with their closing blank line, and payload of a recorded HTTP response."""
    end = block.find(b"\r\n\r\n") + 4
    return (block[:end], block[end:]) if block.startswith(b"HTTP/") and end > 3 else (b"", block)


def arc_records(stream: io.BufferedIOBase) -> Iterator[tuple[list[str], bytes, str | None]]:
    """(url, address, date, content type), block and problem of each record after the version blocks."""
    after_url, lost = FIELDS_AFTER_URL[b"1"], False
    while line := stream.readline():
        if not line.strip():
            continue
        version = line.startswith(b"filedesc:")
        fields = line.rstrip(b"\r\n").rsplit(b" ", 4 if version else after_url)
        readable = fields[-1].isdigit() and (version or len(fields) > after_url and fields[2].isdigit())
        # Inside a lost record a line needs a whole date to count as a header.
        if not readable or lost and not version and not 8 <= len(fields[2]) <= 14:
            if not lost:
                yield [], b"", "not a header line"
            lost = True
            continue
        lost, length = False, int(fields[-1])
        block = stream.read(length)
        cut = "cut off" if len(block) < length else None
        if not version:
            yield [field.decode("utf-8", "replace") for field in fields[:4]], block, cut
        elif cut or (named := block.split(b" ", 1)[0].strip()) not in FIELDS_AFTER_URL:
            yield [], b"", cut or "unknown version"
        else:
            after_url = FIELDS_AFTER_URL[named]


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[bytes, bytes, str | None]]:
    """Headers, block and problem of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = line
        while (line := stream.readline()).strip():
            headers += line
        length = whole_number(header_value(headers, "Content-Length"))
        if length is None or length < 0:
            yield headers, b"", "no length"
            continue
        block = stream.read(length)
        yield headers, block, "cut off" if len(block) < length else None


def until_damaged(records: Iterator[tuple], nothing: tuple) -> Iterator[tuple]:
    """``records`` up to where their compressed file is damaged, then ``nothing`` with the problem."""
    try:
        yield from records
    except (EOFError, gzip.BadGzipFile, zlib.error) as fault:
        yield *nothing, f"damaged file: {fault}"


def in_batches(rows: Iterator[tuple], schema: StructType, weight: int) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches that end when field ``weight`` has gathered ``BATCH_BYTES``."""
    kinds, held, size = [arrow_type(field.dataType) for field in schema], [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held), kinds)],
                                          names=schema.names)

    for row in rows:
        held.append(row)
        size += len(row[weight] or b"")
        if size > BATCH_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def read_files(spark: SparkSession, folder: str, schema: str, rows, weight: int) -> DataFrame:
    """Every record of the gzipped or plain files in ``folder``; ``rows(file, stream)`` parses one."""
    kinds = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parsed() -> Iterator[tuple]:
            for batch in batches:
                for file, content in zip(batch.column(0), batch.column(1)):
                    raw = io.BytesIO(content.as_buffer())
                    packed = raw.getbuffer()[:2] == b"\x1f\x8b"
                    yield from rows(file.as_py(), gzip.GzipFile(fileobj=raw) if packed else raw)
        yield from in_batches(parsed(), kinds, weight)

    files = spark.read.format("binaryFile").load(folder)
    return files.select("path", "content").mapInArrow(run, kinds)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all ARC files in ``folder``, with payload lengths and digests.

    A key that is no whole number counts as none.
    """
    def rows(file: str, stream) -> Iterator[tuple]:
        for position, (fields, block, problem) in enumerate(until_damaged(arc_records(stream), ([], b""))):
            if problem:
                yield file, position, None, *(fields or [None] * 4), None, None, None, None, problem
                continue
            headers, payload = split_http(block)
            yield (file, position, whole_number(header_value(headers, KEY_HEADER)), *fields, headers, payload,
                   len(payload), digest(payload), None)

    return read_files(spark, folder, ARC_RECORD, rows, 8)


def record_id(key: int | None, *content: str) -> str:
    """An identifier that holds the key, or comes from the content where there is none."""
    if key is None:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, content)))}>"
    digits = f"{key % (1 << 64):016x}"
    return f"<urn:uuid:{digits[:8]}-{digits[8:12]}-8{digits[12:15]}-8{digits[15]}00-000000000000>"


def record_key(identifier: str | None) -> int | None:
    """The key in an identifier made by ``record_id``, if it holds one."""
    parts = (identifier or "").removeprefix("<urn:uuid:").split("-")
    if len(parts) != 5 or parts[2][0] != "8":
        return None
    key = int(parts[0] + parts[1] + parts[2][1:] + parts[3][1], 16)
    return key - (1 << 64) if key >> 63 else key


def iso_date(date: str) -> str:
    """A 14-digit ARC date, or the start of one, as an ISO timestamp."""
    date = date + "00000101000000"[len(date):]
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def warc_record(row: dict) -> bytes:
    """One WARC record, without the last line feed."""
    identity = record_id(row["key"], row["file"], row["position"])
    first, http = row["first"], bool(row["headers"])
    kind = "revisit" if first else "response" if http else "resource"
    block = row["headers"] if first else row["headers"] + row["payload"]
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": identity, "WARC-Date": iso_date(row["date"]),
        "WARC-Target-URI": row["url"], "WARC-IP-Address": row["address"],
        "WARC-Payload-Digest": "sha1:" + row["payload_digest"], "WARC-Block-Digest": "sha1:" + digest(block),
        "Content-Type": "application/http; msgtype=response" if http else row["kind"],
        "Content-Length": len(block)}
    if first:
        fields |= {"WARC-Refers-To": record_id(first["key"], first["file"], first["position"]),
                   "WARC-Profile": REVISIT_PROFILE, "WARC-Payload-Length": row["payload_bytes"]}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r"


def convert(records: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write the ARC ``records`` as WARC files to ``folder``.

    Payloads shorter than ``least_bytes`` are never revisits.  Digests decide
    which records are equal; only one short row for each distinct payload is
    joined back, so a payload with very many copies is not gathered.
    """
    records = records.where("problem IS NULL")
    place = F.struct("key", "file", "position")
    firsts = (records.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
              .agg(F.max(place).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    linked = records.join(firsts, ["payload_digest", "payload_bytes"], "left")
    linked = linked.withColumn("first", F.when(F.col("first") != place, F.col("first"))).withColumn(
        "payload", F.when(F.col("first").isNull(), F.col("payload")))

    record = StructType.fromDDL("record binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches(((warc_record(row),) for batch in batches for row in batch.to_pylist()), record, 0)

    write_records(linked.mapInArrow(run, record), folder)


def write_records(records: DataFrame, folder: str) -> None:
    """Write finished records, each without its last line feed, as gzipped files."""
    (records.select(F.col("record").cast("string")).write
     .option("zlib.compress.level", "THREE").text(folder, compression="gzip", lineSep="\n"))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in ``folder``.

    Length and digest of a response are those of the payload as read; a revisit
    has them in its headers.
    """
    def rows(file: str, stream) -> Iterator[tuple]:
        for position, (headers, block, problem) in enumerate(until_damaged(warc_records(stream), (b"", b""))):
            identity, kind = header_value(headers, "WARC-Record-ID"), header_value(headers, "WARC-Type")
            target = header_value(headers, "WARC-Refers-To")
            payload = None if problem or kind == "revisit" else split_http(block)[1]
            if payload is None:
                length = whole_number(header_value(headers, "WARC-Payload-Length"))
                stated = (header_value(headers, "WARC-Payload-Digest") or "").removeprefix("sha1:") or None
            else:
                length, stated = len(payload), digest(payload)
            yield (identity, record_key(identity), kind, header_value(headers, "WARC-Date"),
                   header_value(headers, "WARC-Target-URI"), target, record_key(target), payload, length, stated,
                   file, position, problem)

    return read_files(spark, folder, WARC_RECORD, rows, 7)
