"""Writing pages to WARC archives, and reading archives back.

Pages are written as HTTP responses with chunked transfer framing.  A record
whose block is longer than the segment size is split: the first segment stays a
``response`` record, the others are ``continuation`` records that name its id,
their number and, in the last one, the total length.  A payload that several
pages share is stored once, the others are ``revisit`` records.

Archives are gzip files that Spark's text source writes and reads with the
blank lines that end a record as line separator, so they may lie in any store
that Spark can reach.  A gzip file is read by one task, as a stream; blocks that
hold blank lines themselves are put together again by ``Content-Length``.
Segments are then grouped by the record they continue, ordered by number,
checked against the total length, and freed of the chunk framing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

#: Bytes of record blocks handed to Spark at a time.
BATCH_BYTES = 8_000_000

_PAGE_ID, _REFERS_TO_PAGE = "X-Page-ID", "X-Refers-To-Page-ID"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column as 32 upper-case base32 characters."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _framed(payload: bytes, chunk_bytes: int) -> bytes:
    parts = [payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in [*parts, b""])


def _unframed(body: bytes) -> bytes:
    parts, at = [], 0
    while size := int(body[at : (line := body.index(b"\r\n", at))].split(b";")[0], 16):
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size
    return b"".join(parts)


def _records(page: dict, segment_bytes: int, chunk_bytes: int) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end each."""
    name = f"urn:page-record:{page['record_id']}"
    fields = {"WARC-Type": page["record_type"], "WARC-Record-ID": f"<{name}>", _PAGE_ID: page["page_id"]}
    fields["WARC-Target-URI"] = page["url"] and re.sub(r"[\r\n]", "", page["url"])
    fields["WARC-Payload-Digest"] = f"sha1:{page['payload_digest']}"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if page["record_type"] == "revisit":
        fields |= {"WARC-Refers-To": f"<urn:page-record:{page['refers_to_record']}>", _REFERS_TO_PAGE: page["refers_to"]}
        block += b"Content-Length: %d\r\n\r\n" % page["payload_bytes"]
    else:
        block += b"Transfer-Encoding: chunked\r\n\r\n" + _framed(page["payload"], chunk_bytes)
    segments = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, segment in enumerate(segments, 1):
        if len(segments) > 1:
            fields["WARC-Segment-Number"] = number
        if number > 1:
            fields |= {"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{number}>"}
            fields["WARC-Segment-Origin-ID"] = f"<{name}>"
        if number == len(segments) > 1:
            fields["WARC-Segment-Total-Length"] = len(block)
        fields["Content-Length"] = len(segment)
        lines = "".join(f"{key}: {value}\r\n" for key, value in fields.items() if value is not None)
        yield b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + segment


def _in_batches(rows: Iterator[dict], schema: pa.Schema, size_of: str) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[size_of] or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        names = batch.schema.names
        for row in zip(*batch.columns, strict=True):
            yield {name: value.as_py() for name, value in zip(names, row, strict=True)}


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages with their payload, its digest and length, and whether each is a response or a revisit.

    ``pages`` has ``(page_id, url, html)``; a null html is an empty payload.  Of
    pages with equal payloads of at least ``min_bytes`` the one with the largest
    id is the response and the others revisit it; null ids count as smallest,
    and of equal ids the largest URL wins.  A repeated row is returned as often
    as given; its copies revisit the first.  Revisits carry no payload.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.encode(html, "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # One key for a row's id, URL and payload, so that payloads are shuffled once.
    rows = rows.withColumn("row_key", F.sha1(F.to_json(F.struct("page_id", "url", "digest")).cast("binary")))
    whole = rows.groupBy("row_key").agg(
        *(F.first(name).alias(name) for name in ("page_id", "url", "payload")), F.count("*").alias("copies")
    )
    last = rows.groupBy("digest").agg(F.max(F.struct("page_id", "url", "row_key")).alias("last"))
    roles = rows.select("row_key", "digest").distinct().join(last, "digest").drop("digest")
    copies = whole.join(roles, "row_key").select(
        "page_id", "url", "payload", "last", "row_key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    size = F.octet_length("payload").cast("bigint")
    response = (size < min_bytes) | ((F.col("row_key") == F.col("last.row_key")) & (F.col("copy") == 1))
    return copies.select(
        F.concat_ws("-", "row_key", "copy").alias("record_id"),
        "page_id",
        "url",
        F.when(response, "response").otherwise("revisit").alias("record_type"),
        F.when(~response, F.col("last.page_id")).alias("refers_to"),
        F.when(~response, F.concat("last.row_key", F.lit("-1"))).alias("refers_to_record"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        size.alias("payload_bytes"),
        F.when(response, F.col("payload")).alias("payload"),
    )


def write_archives(
    pages: DataFrame,
    path: str,
    min_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write ``(page_id, url, html)`` rows as gzip WARC files into the new folder ``path``.

    An empty table leaves a folder without records.  See ``mark_revisits`` for
    equal payloads, nulls and repeated rows; further columns are ignored.
    """
    schema = pa.schema([("record", pa.binary())])

    def as_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (r for page in _rows(batches) for r in _records(page, segment_bytes, chunk_bytes))
        yield from _in_batches(({"record": record} for record in records), schema, "record")

    records = mark_revisits(pages, min_bytes).mapInArrow(as_records, "record binary")
    text = records.select(F.col("record").cast("string").alias("value"))
    text.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Header fields (names in lower case) and ``block`` of each record in a stream of blank-line pieces."""
    end, file, fields, parts, held = RECORD_END.encode(), None, None, [], 0
    for row in _rows(batches):
        if row["file"] != file:
            if fields:
                raise ValueError("an archive ends inside a record")
            file, parts, held = row["file"], [], 0
        parts += [row["piece"], end]
        held += len(row["piece"]) + len(end)
        while True:
            if fields is None:
                head, found, rest = b"".join(parts).lstrip(b"\r\n").partition(end)
                parts, held = [rest if found else head], len(rest if found else head)
                if not found:
                    break
                lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
                fields = {name.strip().lower(): value.strip() for name, _, value in lines}
            length = int(fields["content-length"])
            if held < length + len(end):
                break
            data = b"".join(parts)
            yield fields | {"block": data[:length]}
            fields, parts, held = None, [data[length + len(end) :]], held - length - len(end)
    if fields:
        raise ValueError("an archive ends inside a record")


_SEGMENT = pa.schema([
    ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("record_type", pa.string()),
    ("page_id", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
    ("block", pa.binary()),
])
_PAGE = pa.schema([
    ("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("complete", pa.bool_()),
])


def _as_segments(batches: Iterator[pa.RecordBatch], split: bool) -> Iterator[pa.RecordBatch]:
    """Records that are segments of a longer one, or else those that are whole."""

    def rows() -> Iterator[dict]:
        for record in _split_records(batches):
            wanted = ("warc-segment-number" in record) == split
            if wanted and record["warc-type"] in ("response", "revisit", "continuation"):
                yield {
                    "origin": record.get("warc-segment-origin-id", record["warc-record-id"]),
                    "segment": int(record.get("warc-segment-number", 0)),
                    "total": int(record["warc-segment-total-length"]) if "warc-segment-total-length" in record else None,
                    "record_type": record["warc-type"],
                    "page_id": record.get(_PAGE_ID.lower()),
                    "url": record.get("warc-target-uri"),
                    "refers_to": record.get(_REFERS_TO_PAGE.lower()),
                    "payload_digest": record.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                    "block": record["block"],
                }

    yield from _in_batches(rows(), _SEGMENT, "block")


def _page(segments: list[dict]) -> dict:
    """One page from the ordered segments of its record."""
    first, block = segments[0], b"".join(s["block"] for s in segments)
    total = segments[-1]["total"]
    numbers = [s["segment"] for s in segments]
    # A record in one piece has no segment number; the last of several segments states the length of all.
    complete = numbers == [0] or (numbers == list(range(1, len(segments) + 1)) and total == len(block))
    page = {name: first[name] for name in ("page_id", "url", "record_type", "refers_to", "payload_digest")}
    head, found, body = block.partition(b"\r\n\r\n")
    http = dict(re.findall(r"(?m)^([\w-]+):[ \t]*(.*?)\r?$", head.decode("latin-1").lower()))
    if first["record_type"] == "revisit":
        stated = http.get("content-length", "")
        return page | {"payload_bytes": int(stated) if stated.isdecimal() else None, "payload": None, "complete": complete}
    try:
        payload = _unframed(body) if http.get("transfer-encoding") == "chunked" else body
    except ValueError:
        complete = False
    if not (complete and found):
        return page | {"payload_bytes": None, "payload": None, "complete": False}
    return page | {"payload_bytes": len(payload), "payload": payload, "complete": True}


def _as_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grouped = groupby(_rows(batches), key=lambda row: row["origin"])
    yield from _in_batches((_page(list(segments)) for _, segments in grouped), _PAGE, "payload")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each response or revisit record in the gzip WARC files under ``path``.

    ``payload`` is free of transfer framing; revisits have its length and digest
    only.  A record with a missing segment, a wrong total length or broken
    framing has ``complete`` false and no payload; a revisit that does not state
    its length has null ``payload_bytes``.  An archive that ends inside a record
    is an error.  Other record types are skipped.  The archives are read twice, so that only the segments of long
    records are shuffled.
    """
    pieces = spark.read.option("lineSep", RECORD_END).text(path)
    pieces = pieces.select(F.xxhash64(F.input_file_name()).alias("file"), F.col("value").cast("binary").alias("piece"))
    segments = pieces.mapInArrow(
        lambda batches: _as_segments(batches, True),
        "origin string, segment int, total bigint, record_type string, page_id string, url string,"
        " refers_to string, payload_digest string, block binary",
    )
    ordered = segments.repartition("origin").sortWithinPartitions("origin", "segment")
    page = (
        "page_id string, url string, record_type string, refers_to string, payload_digest string,"
        " payload_bytes bigint, payload binary, complete boolean"
    )
    whole = pieces.mapInArrow(lambda batches: _as_pages(_as_segments(batches, False)), page)
    return whole.union(ordered.mapInArrow(_as_pages, page))
