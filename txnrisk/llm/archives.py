"""WARC archives written and read by Spark: segmented records, revisits, chunked payloads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.session import run_folder

#: Bytes of a record's block beyond which it continues in a further record.
SEGMENT_BYTES = 32 * 1024
#: Records in one file; with the segment size this bounds a file at about 128 MB.
RECORDS_PER_FILE = 4096
CHUNK_BYTES = 8 * 1024
#: Rows and bytes of blocks that a reading task hands over at once.
BATCH_ROWS = 256
BATCH_BYTES = 4 * 1024 * 1024
#: Ends every record, and so serves as line separator of the text files written.
RECORD_END = "\r\n\r\n"
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_FIELDS = ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")
_RECORD = ", ".join(f"{x} string" for x in _FIELDS) + ", payload binary, intact boolean"
#: A whole record, or one segment of a record with its block as payload.
_PART = _RECORD + ", origin string, segment int, total_length long"
_TYPES = [pa.string()] * 5 + [pa.binary(), pa.bool_(), pa.string(), pa.int32(), pa.int64()]


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in HTTP's chunked transfer coding."""
    parts = (payload[i : i + size] for i in range(0, len(payload), size))
    return b"".join([*(b"%x\r\n%b\r\n" % (len(x), x) for x in parts), b"0\r\n\r\n"])


def dechunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; null when its framing is broken."""
    at, parts = 0, []
    while True:
        end = body.find(b"\r\n", at)
        size = re.fullmatch(rb"([0-9A-Fa-f]+)[ \t]*(;.*)?", body[at:end]) if end >= 0 else None
        if not size:
            return None
        n, at = int(size[1], 16), end + 2
        if n == 0:
            return b"".join(parts)
        if body[at + n : at + n + 2] != b"\r\n":
            return None
        parts.append(body[at : at + n])
        at += n + 2


def payload_of(block: bytes) -> bytes | None:
    """The payload of an HTTP response, without its head and transfer coding."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return None
    coded = re.search(rb"\r\ntransfer-encoding:[ \t]*chunked[ \t]*(\r\n|$)", head, re.I)
    return dechunked(body) if coded else body


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """One record up to its closing line breaks; fields without a value are left out."""
    fields = fields | {"Content-Length": len(block)}
    lines = [f"{k}: {re.sub(r'[\x00-\x20\x7f]', _percent, str(v))}" for k, v in fields.items() if v is not None]
    return "\r\n".join([VERSION, *lines, "", ""]).encode() + block


def _percent(found: re.Match) -> str:
    return f"%{ord(found[0]):02X}"


def _writer(date: str, segment_bytes: int):
    def records(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                payload = row["payload"] or b""
                label = digest(payload)
                name = lambda key, label=label: f"<urn:record:{'' if key is None else key}:{label}>"
                record_id, revisit = name(row["key"]), row["same_as"] is not None
                fields = {
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": record_id,
                    "WARC-Date": date,
                    "WARC-Target-URI": row["uri"],
                    "WARC-Payload-Digest": f"sha1:{label}",
                    "Content-Type": "application/http;msgtype=response",
                }
                if revisit:
                    fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": name(row["same_as"])}
                    out = [_record(fields, HTTP_HEAD)]
                else:
                    block = HTTP_HEAD + chunked(payload)
                    cuts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
                    if len(cuts) > 1:
                        fields["WARC-Segment-Number"] = 1
                    out = [_record(fields, cuts[0])]
                    for number, cut in enumerate(cuts[1:], 2):
                        more = {
                            "WARC-Type": "continuation",
                            "WARC-Record-ID": f"{record_id[:-1]}:{number}>",
                            "WARC-Date": date,
                            "WARC-Segment-Origin-ID": record_id,
                            "WARC-Segment-Number": number,
                            "WARC-Segment-Total-Length": len(block) if number == len(cuts) else None,
                        }
                        out.append(_record(more, cut))
                yield pa.record_batch([pa.array(out, pa.binary())], ["record"])

    return records


def write_archives(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    uri: str = "url",
    payload: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
) -> None:
    """Write one HTTP response record per row as gzipped WARC files in ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest key is a response and the others are revisits that refer to
    it. A null payload is empty; a null address leaves its field out; other
    columns are ignored.
    """
    rows = pages.select(
        F.col(key).alias("key"),
        F.col(uri).cast("string").alias("uri"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("sha", F.unhex(F.sha2("payload", 256)))
    # Only keys and hashes move to find copies. They are stored, so that Spark
    # knows their size and leaves the payloads where they are if it is small.
    prints = rows.filter(F.octet_length("payload") >= min_revisit_bytes).select("key", "sha")
    shared = prints.groupBy("sha").agg(F.max("key").alias("same_as"), F.count("*").alias("n")).filter("n > 1")
    revisits = (
        prints.join(shared.drop("n"), "sha")
        .filter(~F.col("same_as").eqNullSafe(F.col("key")))
        .select(F.col("key").alias("copy"), F.col("sha").alias("copied"), "same_as")
        .distinct()
    )
    spark, stored = pages.sparkSession, run_folder(pages.sparkSession, "revisits")
    revisits.write.parquet(stored)
    revisits = spark.read.schema(revisits.schema).parquet(stored)
    is_copy = F.col("key").eqNullSafe(F.col("copy")) & (F.col("sha") == F.col("copied"))
    rows = rows.join(revisits, is_copy, "left").select("key", "uri", "payload", "same_as")
    (
        rows.mapInArrow(_writer(date, segment_bytes), "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", RECORD_END)
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("compression", "gzip")
        .text(path)
    )


def parse_records(data: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, lower-cased, and block of each record of one file, one record in memory at a time."""
    while first := data.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should start: {first[:40]!r}")
        lines = iter(lambda: data.readline().decode().rstrip("\r\n"), "")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        yield fields, data.read(int(fields["content-length"]))
        data.read(len(RECORD_END))


def _whole(own: tuple, block: bytes | None) -> tuple:
    """A record's fields with its payload and whether it is intact, from its whole block or null."""
    payload = None if block is None or own[1] == "revisit" else payload_of(block)
    intact = block is not None if own[1] == "revisit" else payload is not None and own[4] in (None, digest(payload))
    return (*own, payload, intact)


def _part(fields: dict[str, str], block: bytes) -> tuple:
    number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
    label = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    own = (fields.get("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-refers-to"), label)
    if number is None:
        return (*_whole(own, block), None, None, None)
    return (*own, block, None, fields.get("warc-segment-origin-id") or own[0], int(number), total and int(total))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [x.split()[0] for x in _PART.split(", ")]
    return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], names)


def _parts(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records and segments of the files, unzipped as they are read, a bounded number at a time."""
    for batch in files:
        for content in batch.column(0):
            packed = content.as_buffer()
            data = io.BufferedReader(pa.BufferReader(packed))
            rows, size = [], 0
            for fields, block in parse_records(gzip.open(data) if data.peek(2)[:2] == b"\x1f\x8b" else data):
                rows.append(_part(fields, block))
                size += len(block)
                if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)


def _reassembled(segments: pa.Table) -> pa.Table:
    """One record from its segments.

    Rows written more than once give as many copies of every segment, and come
    back as often. A missing segment or a wrong total length gives a record
    without payload that is not intact.
    """
    rows = sorted(segments.to_pylist(), key=lambda x: x["segment"])
    first = [x for x in rows if x["segment"] == 1]
    parts = {x["segment"]: x["payload"] for x in rows}
    total = next((x["total_length"] for x in rows if x["total_length"] is not None), None)
    block = b"".join(parts.values())
    whole = max(parts) == len(parts) and len(block) == total
    head = first or [dict.fromkeys(_FIELDS) | {"record_id": rows[0]["origin"], "record_type": "response"}]
    out = [_whole(tuple(x[k] for k in _FIELDS), block if whole and first else None) for x in head]
    names = [x.split()[0] for x in _RECORD.split(", ")]
    return pa.table([pa.array(x, t) for x, t in zip(zip(*out, strict=True), _TYPES, strict=False)], names=names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files in ``path``, whole again.

    Columns: ``record_id``, ``record_type``, ``target_uri``, ``refers_to``,
    ``payload_digest`` (as labelled), ``payload`` (null for revisits and broken
    records) and ``intact``: all segments are there, their total length, the
    transfer framing and the digest are right. A revisit has no payload to
    check. Files are parsed once, into a table in the shared folder; only
    segments then move to be put together.
    """
    parsed = run_folder(spark, "records")
    files = spark.read.format("binaryFile").load(path).select("content")
    segmented = F.col("segment").isNotNull().alias("segmented")
    files.mapInArrow(_parts, _PART).select("*", segmented).write.option("compression", "zstd").partitionBy("segmented").parquet(parsed)
    parts = spark.read.schema(_PART + ", segmented boolean").parquet(parsed)
    single = parts.filter("not segmented").select(*[x.split()[0] for x in _RECORD.split(", ")])
    return single.union(parts.filter("segmented").drop("segmented").groupBy("origin").applyInArrow(_reassembled, _RECORD))
