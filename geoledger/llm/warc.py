"""Web archives: writing pages as WARC records, and reading them back with all segments put together."""

from __future__ import annotations

import base64
import hashlib
import re
import sys
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.llm import batches as arrow
from geoledger.session import ship_with_tasks

VERSION = "WARC/1.1\r\n"
CHUNK = 16_384
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, intact boolean, payload binary"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing of ``payload``.

    A chunk also ends inside each ``WARC/1.1`` in the payload, so that this text only
    ever begins a record and archives can be split there.
    """
    pieces = [part[i:i + CHUNK] for part in re.split(rb"(?<=WARC)(?=/1\.1)", payload) for i in range(0, len(part), CHUNK)]
    # A cut by length must not leave the marker's parts whole in one chunk either: they only get shorter.
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in pieces) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of chunked framing; raises ``ValueError`` if a chunk is cut short."""
    found, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(found)
        if body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        found.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def records(page_id: int, url: str | None, payload: bytes, first_id: int, segment: int, date: str) -> list[bytes]:
    """The WARC records of one page, captured at ``date``, each without the empty lines that end it."""
    revisit = first_id != page_id
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = http + (b"Content-Length: %d\r\n\r\n" % len(payload) if revisit else b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload))
    blocks = [block[i:i + segment] for i in range(0, len(block), segment)]
    own, found = f"<urn:page:{page_id}>", []
    for number, part in enumerate(blocks, 1):
        head = {"WARC-Type": "continuation" if number > 1 else "revisit" if revisit else "response",
                "WARC-Record-ID": own if number == 1 else f"<urn:page:{page_id}:{number}>",
                "WARC-Date": date,
                "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None,
                "WARC-Payload-Digest": f"sha1:{digest(payload)}" if number == 1 else None}
        if revisit:
            head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{first_id}>"}
        if len(blocks) > 1:
            head |= {"WARC-Segment-Number": number, "WARC-Segment-Origin-ID": own if number > 1 else None,
                     "WARC-Segment-Total-Length": len(block) if number == len(blocks) else None}
        head |= {"Content-Type": "application/http; msgtype=response" if number == 1 else None, "Content-Length": len(part)}
        lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
        found.append((VERSION + lines + "\r\n").encode() + part)
    return found


def write_archive(pages: DataFrame, folder: str, least_revisit: int = 0, segment: int = 32_768, captured: datetime | None = None) -> None:
    """Write a record per page below ``folder``; long ones continue in further records of ``segment`` bytes.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the smallest
    ``page_id`` is stored as a response and the others as revisits that refer to it.
    Null ``html`` is an empty payload.  ``page_id`` identifies a page.  ``captured`` is the records' date, now unless given.
    """
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    for module in (sys.modules[__name__], arrow):
        ship_with_tasks(module)
    html = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("content"))
    firsts = keyed.groupBy("content").agg(F.min("page_id").alias("first_id"))
    first = F.when(F.octet_length("html") >= least_revisit, F.col("first_id")).otherwise(F.col("page_id"))

    def write(batches):
        for batch in arrow.bounded(batches, "html"):
            found = [r for row in zip(*(c.to_pylist() for c in batch.columns), strict=True) for r in records(row[0], row[1], row[2], row[3], segment, date)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["record"])

    (keyed.join(firsts, "content").select("page_id", "url", "html", first.alias("first_id")).mapInArrow(write, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))


def _parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
    return fields, rest[:int(fields.get("Content-Length", 0))]


def _page(name: str | None) -> int | None:
    found = re.match(r"<urn:page:(-?\d+)", name or "")
    return int(found[1]) if found else None


def _reassembled(segments: list[bytes], payloads: bool) -> tuple:
    """One row of ``RECORD`` from a record's segments in any order."""
    parts = sorted((_parsed(s) for s in segments), key=lambda p: int(p[0].get("WARC-Segment-Number", 1)))
    fields, block = parts[0][0], b"".join(b for _, b in parts)
    total = parts[-1][0].get("WARC-Segment-Total-Length", len(block) if len(parts) == 1 and "WARC-Segment-Number" not in fields else -1)
    wanted = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    row = (_page(fields.get("WARC-Record-ID") if fields.get("WARC-Type") != "continuation" else fields.get("WARC-Segment-Origin-ID")),
           fields.get("WARC-Target-URI"), fields.get("WARC-Type"), _page(fields.get("WARC-Refers-To")))
    http, _, body = block.partition(b"\r\n\r\n")
    if row[2] == "revisit":
        size = re.search(rb"Content-Length: (\d+)", http)
        return (*row, int(size[1]) if size else None, wanted, int(total) == len(block), None)
    try:
        payload = unchunked(body) if b"Transfer-Encoding: chunked" in http else body
    except ValueError:
        return (*row, None, wanted, False, None)
    return (*row, len(payload), digest(payload), int(total) == len(block) and digest(payload) == wanted, payload if payloads else None)


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records below ``folder``, one row per record with its continuations.

    Continuations are grouped by their ``WARC-Segment-Origin-ID``, with the record of that id first, put in order of their
    segment numbers and checked against the total length; then chunked framing is
    decoded.  Only segmented records are shuffled.  ``intact`` is false if a segment is missing or the payload
    does not match its digest.  Revisits have the length and digest of the payload they refer to and no ``payload``.
    """
    for module in (sys.modules[__name__], arrow):
        ship_with_tasks(module)
    names = [field.split()[0] for field in RECORD.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.binary()]

    def rows(found):
        columns = list(zip(*found, strict=True)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def single(batches):
        for batch in arrow.bounded(batches, "record"):
            yield rows([_reassembled([r], payloads) for r in batch.column("record").to_pylist()])

    def joined(batches):
        for batch in batches:
            yield rows([_reassembled(r, payloads) for r in batch.column("records").to_pylist()])

    head = F.substring_index("value", "\r\n\r\n", 1)
    read = spark.read.option("lineSep", VERSION).text(folder).filter("value <> ''")
    segmented = F.contains(head, F.lit("\r\nWARC-Segment-Number: "))
    continued, own = (F.nullif(F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}: *([^\r\n]+)", 1), F.lit("")) for name in ("WARC-Segment-Origin-ID", "WARC-Record-ID"))
    origin = F.coalesce(continued, own)
    whole = read.filter(~segmented).select(F.col("value").cast("binary").alias("record")).mapInArrow(single, RECORD)
    parts = (read.filter(segmented).groupBy(origin.alias("origin")).agg(F.collect_list(F.col("value").cast("binary")).alias("records"))
             .select("records").mapInArrow(joined, RECORD))
    return whole.union(parts)
