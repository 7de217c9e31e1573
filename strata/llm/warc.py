"""WARC archives: a writer with revisit records and a reader that salvages damaged files.

Every record is a gzip member of its own, so damage to one leaves the others
readable.  When a record fails its checks, the reader searches for the next
member or version line that starts a valid one, goes on from there, and logs
the bytes in between as a quarantined gap.  Of a damaged member with many
records, those before the damage are read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored

#: Payloads from this size on are stored once; equal ones are written as revisits.
REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
STARTS = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
PADDING = re.compile(rb"[\x00\r\n]*")
STEP = 1 << 16
#: Payload bytes and rows of one output batch of the reader.
BATCH_BYTES, BATCH_ROWS = 16_000_000, 5000
FIELDS = [("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("problem", pa.string()),
          ("record_type", pa.string()), ("record_id", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
          ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
SCHEMA = ("file string, start long, end long, problem string, record_type string, record_id string, uri string, "
          "refers_to string, payload_bytes long, payload_digest string, payload binary")


def record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def build_record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: str | None,
                 date: str) -> bytes:
    """One response record, or a revisit record without the payload it refers to."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to else head + payload
    target = re.sub(r"\s", "%20", url) if url else record_id(page)[1:-1]
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: {record_id(page)}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
             f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}"]
    if refers_to:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {refers_to}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _members(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                for r in batch.slice(at, 200).to_pylist():
                    refers = None if r["original"] is None else record_id(r["original"])
                    member = gzip.compress(build_record(r["page"], r["url"], r["html"].encode("utf-8", "surrogatepass"),
                                                        r["digest"], refers, date), 6, mtime=0)
                    # A member ends with the top byte of its length: 0 below 16 MiB.  A longer one gets an
                    # empty member after it, so that every row ends with the separator of the text writer.
                    rows.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["member"])
    return run


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per row into gzipped WARC files under ``path``.

    Of rows with equal payloads of at least 1000 bytes, the one with the
    largest id becomes the response and the others revisit it; a null id is
    smaller than any other.  A null page has an empty payload.  Repeated rows
    each get a record.  Files are written by Spark, so any store will do.
    """
    content = F.coalesce(F.col(f"`{html}`").cast("string"), F.lit(""))
    named = pages.select(F.col(f"`{key}`").cast("long").alias("page"), F.col(f"`{url}`").cast("string").alias("url"),
                         content.alias("html"), F.sha1(F.encode(content, "UTF-8")).alias("digest"))
    copies = stored(named.filter(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
                    .agg(F.max("page").alias("original"), F.count(F.lit(1)).alias("copies"))
                    .filter(F.col("copies") > 1).select("digest", "original"), "page-copies")
    rows = named.join(copies, "digest", "left").withColumn(
        "original", F.when(~F.col("original").eqNullSafe(F.col("page")), F.col("original")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (rows.mapInArrow(_members(date), "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").text(path))


class Damaged(ValueError):
    """A record that fails a check."""


def _before_damage(data: memoryview, start: int, at: int) -> bytes:
    """What the step at ``at`` of the member at ``start`` gives before it fails."""
    member, found = zlib.decompressobj(31), bytearray()
    for earlier in range(start, at, STEP):
        member.decompress(data[earlier:earlier + STEP])
    with suppress(zlib.error):
        for i in range(at, min(at + STEP, len(data))):
            found += member.decompress(data[i:i + 1])
    return bytes(found)


def _position(data: memoryview, start: int, size: int) -> int:
    """How far the member at ``start`` has to be read for ``size`` bytes of content."""
    member, at = zlib.decompressobj(31), start
    while size > 0:
        piece = data[at:at + STEP]
        size -= len(member.decompress(piece, size))
        at += len(piece) - len(member.unconsumed_tail)
    return at


def _inflate(data: memoryview, start: int) -> tuple[bytes, int, str | None]:
    """The content and end of the gzip member at ``start``, and its problem if the content stops at damage."""
    member, parts, at = zlib.decompressobj(31), [], start
    try:
        while not member.eof and at < len(data):
            parts.append(member.decompress(data[at:at + STEP]))
            at += STEP
    except zlib.error as error:
        return b"".join([*parts, _before_damage(data, start, at)]), at, f"gzip: {error}"
    problem = None if member.eof else "gzip: member ends early"
    return b"".join(parts), min(at, len(data)) - len(member.unused_data), problem


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _digest(value: str) -> bytes | None:
    """A SHA-1 digest written in hexadecimal or base32; None if it is neither."""
    algorithm, _, text = value.partition(":")
    if algorithm.lower() == "sha1" and re.fullmatch("[0-9A-Fa-f]{40}", text):
        return bytes.fromhex(text)
    if algorithm.lower() == "sha1" and re.fullmatch("[A-Za-z2-7]{32}", text):
        return base64.b32decode(text.upper())
    return None


def _parse(data: bytes, start: int, payloads: bool) -> tuple[dict, int]:
    """The record at ``start`` and where it ends."""
    if not VERSION.match(data, start):
        raise Damaged("no version line")
    head_end = data.find(b"\r\n\r\n", start)
    headers = _headers(data[start:head_end]) if head_end >= 0 else {}
    if not headers.get("content-length", "").isdecimal():
        raise Damaged("no header end or length")
    block_start = head_end + 4
    end = block_start + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("record doesn't end where its length says")
    block = data[block_start:end]
    wanted = _digest(headers.get("warc-block-digest", ""))
    if wanted and wanted != hashlib.sha1(block).digest():
        raise Damaged("block digest differs")
    kind, payload, size = headers.get("warc-type"), block, len(block)
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit" and (length := _headers(http).get("content-length", "")).isdecimal():
            size = int(length)
    if kind == "response":
        digest = hashlib.sha1(payload).hexdigest()
    return {"record_type": kind, "record_id": headers.get("warc-record-id"), "uri": headers.get("warc-target-uri"),
            "refers_to": headers.get("warc-refers-to"), "payload_bytes": size, "payload_digest": digest,
            "payload": payload if payloads else None}, end + 4


def _read_at(data: bytes, start: int, payloads: bool) -> tuple[list[dict], int, str | None]:
    """The records of the member, or the single plain record, at ``start``, where they end, and what damage follows."""
    if data[start:start + 2] != b"\x1f\x8b":
        record, end = _parse(data, start, payloads)
        return [record], end, None
    content, end, damage = _inflate(memoryview(data), start)
    rows = list(salvage(content, payloads))
    if damage:
        while rows and "problem" in rows[-1]:
            rows.pop()
        if not rows:
            raise Damaged(damage)
        # One byte less, as the decoder looks ahead once it has them all and may meet the damage.
        end = _position(memoryview(data), start, rows[-1]["end"] - 1)
    return rows, end, damage


def salvage(data: bytes, payloads: bool = True) -> Iterator[dict]:
    """All valid records of a file, and a row with ``problem`` for each gap between them.

    ``start`` and ``end`` are byte positions in the file, those of the whole
    member for what lies within one, or of its readable part if it is damaged.
    """
    at, gap, problem = PADDING.match(data).end(), None, None
    while at < len(data):
        try:
            records, end, damage = _read_at(data, at, payloads)
        except Damaged as error:
            if gap is None:
                gap, problem = at, str(error)
            following = STARTS.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"start": gap, "end": at, "problem": problem}
            gap = None
        for record in records:
            yield {**record, "start": at, "end": end}
        if damage:
            gap, problem = end, damage
            following = STARTS.search(data, end)
            at = following.start() if following else len(data)
        else:
            at = PADDING.match(data, end).end()
    if gap is not None:
        yield {"start": gap, "end": len(data), "problem": problem}


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record and per quarantined gap of all WARC files under ``path``.

    Gaps have a ``problem`` and byte positions ``start`` and ``end``; records
    have none.  Files may be plain or gzipped, by record or as a whole.  An
    empty file has no rows.  ``payloads=False`` leaves the payloads out.
    """
    schema = pa.schema(FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for row in salvage(content.as_py(), payloads):
                    rows.append({"file": name.as_py(), **row})
                    size += len(row.get("payload") or b"")
                    if size >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, SCHEMA)
