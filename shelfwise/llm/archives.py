"""Convert legacy ARC web archives to WARC files, and read WARC files back.

An ARC file is a series of version blocks and records. A version block says which fields the
header lines after it have (version 1: address, IP, date, type, length; version 2 adds result
code, checksum, location, offset and file name), and every header line declares how many
bytes follow. The converter reads records by these lengths alone and writes each as a WARC
record with an identifier, timestamp, type and digests derived from its content, so running
it again gives the same archive. Later copies of a payload refer to one stored response. What
is no HTTP response, such as the answer to a name lookup, becomes a resource of its own type.

Files are read and written by Spark, so they may lie in any store that Spark reaches. Text
output keeps bytes as they are; a WARC record ends with a line feed, as a text line does.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import stage

REVISIT_MIN_BYTES = 1000
#: The header of an archived response that numbers the capture; the highest is kept.
CAPTURE_HEADER = "X-Capture-Number"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

HTTP_RESPONSE = "application/http; msgtype=response"
#: How Spark compresses archives: most of the gain in size for the least time.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_ARC = ("record_id string, capture long, uri string, ip string, date string, content_type string, "
        "head binary, payload binary")
_WARC = ("record_id string, record_type string, capture long, uri string, date string, "
         "refers_to_id string, payload_digest string, payload_bytes long, payload binary")


def _opened(content: bytes):
    stream = io.BufferedReader(io.BytesIO(content))
    return io.BufferedReader(gzip.GzipFile(fileobj=stream)) if stream.peek(2)[:2] == b"\x1f\x8b" else stream


def _split_http(block: bytes) -> tuple[bytes, bytes, int | None]:
    """The header block, the payload and the capture number of an archived HTTP response."""
    head, mark, payload = block.partition(b"\r\n\r\n")
    if not mark or not head.startswith(b"HTTP/"):
        return b"", block, None
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        if name.strip().lower() == CAPTURE_HEADER.lower().encode() and value.strip().isdigit():
            return head + mark, payload, int(value)
    return head + mark, payload, None


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of one ARC file: its version's named fields, and ``block``.

    Raises ValueError where a header line or a declared length does not fit the file.
    """
    stream, fields = _opened(content), None
    while line := stream.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "surrogateescape").rstrip("\r\n").split(" ")
        length = int(values[-1])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError(f"record of {values[0]} is cut short: {len(block)} of {length} bytes")
        if values[0].startswith("filedesc:"):
            fields = block.decode("utf-8", "replace").split("\n")[1].strip().split(" ")
            continue
        if fields is None or len(values) != len(fields):
            raise ValueError(f"header line of {values[0]} does not fit its version block")
        yield dict(zip(fields, values)) | {"block": block}


def _labelled(digest) -> str:
    return f"sha1:{base64.b32encode(digest.digest()).decode()}"


def _arc_rows(batches: Iterator[pa.RecordBatch], payload: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows: list[dict] = []
            size = 0
            for r in arc_records(content.as_py()):
                head, body, capture = _split_http(r["block"])
                d = r["Archive-date"]
                date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
                sha1 = hashlib.sha1(body)
                name = f"{r['URL']} {d} {capture} {sha1.hexdigest()}"
                rows.append({"record_id": f"urn:uuid:{uuid.UUID(bytes=hashlib.sha256(name.encode('utf-8', 'surrogateescape')).digest()[:16], version=5)}",
                             "capture": capture, "uri": r["URL"], "ip": r["IP-address"], "date": date,
                             "content_type": HTTP_RESPONSE if head else r["Content-type"],
                             "head": head, "payload": body if payload else None,
                             "sha1": _labelled(sha1), "block_sha1": _labelled(hashlib.sha1(r["block"])),
                             "payload_bytes": len(body)})
                size += len(body)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, _arc_schema())
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _arc_schema())


def _arc_schema() -> pa.Schema:
    text, data = pa.string(), pa.binary()
    return pa.schema([("record_id", text), ("capture", pa.int64()), ("uri", text), ("ip", text), ("date", text),
                      ("content_type", text), ("head", data), ("payload", data), ("sha1", text), ("block_sha1", text),
                      ("payload_bytes", pa.int64())])


def read_arc(spark: SparkSession, source: str, payload: bool = True) -> DataFrame:
    """One row per record of the ARC files in ``source``, optionally without payloads."""
    files = spark.read.format("binaryFile").load(source).select("content")
    return files.mapInArrow(lambda batches: _arc_rows(batches, payload),
                            f"{_ARC}, sha1 string, block_sha1 string, payload_bytes long")


def convert_arc(spark: SparkSession, source: str, target: str,
                revisit_min_bytes: int = REVISIT_MIN_BYTES) -> None:
    """Write the ARC files of ``source`` as gzipped WARC files to the new folder ``target``.

    Of records with equal payloads of at least ``revisit_min_bytes``, the one with the
    highest capture number is stored as a response; the others become revisits of it.
    Records without a capture number, and smaller ones, are always stored whole. A record that
    occurs twice with the same number is stored twice. No records give an empty archive.
    """
    captures = stage(read_arc(spark, source, payload=False).where(
        (F.col("payload_bytes") >= revisit_min_bytes) & F.col("capture").isNotNull())
        .select("record_id", "capture", "sha1", "payload_bytes"), "captures")
    kept = (captures.groupBy("sha1", "payload_bytes").agg(
        F.max(F.struct("capture", "record_id")).alias("kept"), F.count("*").alias("n")).where("n > 1"))
    revisits = stage(captures.join(kept, ["sha1", "payload_bytes"]).where("capture < kept.capture")
                     .select("record_id", F.col("kept.record_id").alias("refers_to_id")).distinct(), "revisits")

    records = read_arc(spark, source).join(revisits, "record_id", "left")
    revisit = F.col("refers_to_id").isNotNull()
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    fields = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit"))
                 .when(F.col("content_type") == HTTP_RESPONSE, F.lit("response")).otherwise(F.lit("resource"))),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), "date"), F.concat(F.lit("WARC-Target-URI: "), "uri"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Refers-To: <"), "refers_to_id", F.lit(">")),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.concat(F.lit("WARC-Payload-Digest: "), "sha1"),
        F.when(~revisit, F.concat(F.lit("WARC-Block-Digest: "), "block_sha1")),
        F.concat(F.lit("Content-Type: "), "content_type"),
        F.concat(F.lit("Content-Length: "), F.length(block).cast("string")), F.lit("\r\n"))
    records.select(F.concat(F.encode(fields, "UTF-8"), block, F.encode(F.lit("\r\n\r"), "UTF-8"))
                   .cast("string").alias("value")).write.options(**GZIP).text(target)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The named fields (in lower case) and the block of each record of one WARC file."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "surrogateescape").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, source: str, payload: bool = True) -> DataFrame:
    """One row per WARC record in ``source``: identity, type, digest (hexadecimal), payload.

    A response's digest and length are computed from the payload read. A revisit has no
    payload: its digest is the recorded one and its length is null.
    """
    def rows(batches):
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("capture", pa.int64()),
                            ("uri", pa.string()), ("date", pa.string()), ("refers_to_id", pa.string()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column("content"):
                out, size = [], 0
                for fields, block in warc_records(content.as_py()):
                    _, body, capture = _split_http(block)
                    revisit = fields["warc-type"] == "revisit"
                    digest = (base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                              if revisit else hashlib.sha1(body).hexdigest())
                    out.append({"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
                                "capture": capture, "uri": fields.get("warc-target-uri"), "date": fields["warc-date"],
                                "refers_to_id": fields.get("warc-refers-to", "").strip("<>") or None,
                                "payload_digest": digest, "payload_bytes": None if revisit else len(body),
                                "payload": body if payload and not revisit else None})
                    size += len(body) if payload else 400
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out, size = [], 0
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema)

    files = spark.read.format("binaryFile").load(source).select("content")
    return files.mapInArrow(rows, _WARC)


def archive_index(spark: SparkSession, source: str) -> DataFrame:
    """Per record of the WARC files in ``source``: capture, full payload size and digest,
    type, and for a revisit the capture that holds the payload."""
    records = read_warc(spark, source, payload=False).drop("payload")
    revisits = records.where("record_type = 'revisit'").select("capture", "payload_digest", "record_type", "refers_to_id")
    responses = records.where("record_type != 'revisit'")
    held = responses.select(F.col("record_id").alias("refers_to_id"), "payload_bytes",
                            F.col("capture").alias("refers_to")).dropDuplicates(["refers_to_id"])
    columns = ["capture", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.withColumn("refers_to", F.lit(None).cast("long")).select(*columns).union(
        revisits.join(held, "refers_to_id").select(*columns))
