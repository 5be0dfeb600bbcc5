"""Web archives (WARC 1.1): pages written as records, and records read back as pages.

Writing: a page is an HTTP response in chunked transfer coding.  Of pages with the same
payload the one with the smallest ``page_id`` is a ``response`` record; the others are
``revisit`` records that refer to it.  A response longer than ``SEGMENT`` bytes is cut into
segments: a first record and ``continuation`` records, which may end up in any archive.

Reading: continuation records are grouped by the record that they continue, put in order of
their segment number, and joined if no number is missing and the length is the total that the
last one declares.  Then the chunked framing is removed and the payload's digest checked.
``intact`` is false for what fails; its payload is null.

A null page is empty.  Page ids may be null, which makes every such page a response, or
repeated.  Other columns may have any name.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeweave.llm.scratch import Scratch
from timeweave.sources.tables import table_path

#: Bytes of a record's block and of a chunk, and pages in one archive file, at most.
SEGMENT, CHUNK, PAGES = 16_384, 4_096, 10_000
#: Payloads of fewer bytes are never revisits.
LEAST_REVISIT = 0
_END = b"\r\n\r\n"
_NAME = "urn:timeweave:page"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "page_id bigint, record_type string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string, intact boolean"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    parts = [payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """Payload of a chunked body, or None if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        if end < 0:
            return None
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        at = end + 2
        if size == 0:
            return b"".join(parts)
        if body[at + size : at + size + 2] != b"\r\n":
            return None
        parts.append(body[at : at + size])
        at += size + 2


def record(kind: str, name: str, block: bytes, fields: dict[str, object]) -> bytes:
    """One record without the empty lines that end it."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", **fields, "Content-Length": len(block)}
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in head.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + _END + block


def page_records(page: dict, date: str) -> Iterator[bytes]:
    """The records of one page: one, or as many as it has segments."""
    payload = page["payload"]
    number = "" if page["page_id"] is None else page["page_id"]
    name = f"{_NAME}:{number}:{page['sha1']}:{page['copy']}"
    fields = {"WARC-Date": date, "WARC-Target-URI": page["url"], "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if page["refers_to"] is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{_NAME}:{page['refers_to']}:{page['sha1']}:1>"}
        yield record("revisit", name, head + b"Content-Length: %d" % len(payload) + _END, fields)
        return
    block = head + b"Transfer-Encoding: chunked" + _END + chunked(payload)
    parts = [block[i : i + SEGMENT] for i in range(0, len(block), SEGMENT)]
    if len(parts) == 1:
        yield record("response", name, block, fields)
        return
    yield record("response", name, parts[0], fields | {"WARC-Segment-Number": 1})
    for i, part in enumerate(parts[1:], 2):
        more = {"WARC-Date": date, "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": i}
        yield record("continuation", f"{name}:{i}", part, more | ({"WARC-Segment-Total-Length": len(block)} if i == len(parts) else {}))


def write_archives(pages: DataFrame, location: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes ``pages`` (``page_id, url, html``) as compressed archives to a new folder.

    The text writer puts the two empty lines after each record that end it.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    named = pages.select(F.col("page_id").cast("bigint").alias("_id"), F.sha1(payload).alias("_sha1"), F.octet_length(payload).alias("_size"))
    first = named.where(F.col("_size") >= LEAST_REVISIT).groupBy(F.col("_sha1").alias("_same")).agg(F.min("_id").alias("refers_to"), F.count("*").alias("_n"))
    revisits = named.join(first.where("_n > 1"), F.col("_sha1") == F.col("_same")).where("_id > refers_to").select("_id", "_sha1", "refers_to").distinct()
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    rows = rows.join(revisits, (F.col("page_id") == F.col("_id")) & (F.col("sha1") == F.col("_sha1")), "left")
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("page_id", "sha1").orderBy("url")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                found = [r for page in batch.slice(start, 500).to_pylist() for r in page_records(page, date)]
                yield pa.record_batch([pa.array(found, pa.binary())], ["record"])

    records = rows.select("page_id", "url", "payload", "sha1", "refers_to", "copy").mapInArrow(run, "record binary")
    writer = records.select(F.col("record").cast("string")).write.option("lineSep", _END.decode())
    writer.option("compression", "gzip").option("maxRecordsPerFile", PAGES).text(location)


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and block of each record of an archive."""
    at = 0
    while at < len(archive):
        end = archive.index(_END, at)
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(head["content-length"])
        yield head, archive[end + 4 : at]
        at += 4


def _number(name: str | None) -> int | None:
    """Page id in a record's name."""
    return int(number) if name and (number := name.strip("<>").split(":")[3]) else None


def read_page(head: dict[str, str], block: bytes | None) -> dict:
    """The page in a whole record; ``block`` is None if a segment is missing."""
    declared = head.get("warc-payload-digest", "").removeprefix("sha1:")
    page = {"page_id": _number(head["warc-record-id"]), "record_type": head["warc-type"], "refers_to": _number(head.get("warc-refers-to"))}
    http, _, body = (block or b"").partition(_END)
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(b":") for line in http.split(b"\r\n")[1:])}
    if head["warc-type"] == "revisit":
        return page | {"payload": None, "payload_bytes": int(fields[b"content-length"]), "payload_digest": declared, "intact": True}
    payload = unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
    if block is None or payload is None or digest(payload) != declared:
        return page | {"payload": None, "payload_bytes": None, "payload_digest": declared, "intact": False}
    return page | {"payload": payload, "payload_bytes": len(payload), "payload_digest": declared, "intact": True}


_PAGE = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_())])
_SEGMENT = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("head", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _all_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
    for batch in batches:
        for archive in batch.column("content"):
            yield from records(gzip.decompress(archive.as_py()))


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches((read_page(head, block) for head, block in _all_records(batches) if "warc-segment-number" not in head), _PAGE)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for head, block in _all_records(batches):
            if "warc-segment-number" in head:
                number, total = int(head["warc-segment-number"]), head.get("warc-segment-total-length")
                origin = head.get("warc-segment-origin-id", head["warc-record-id"])
                yield {"origin": origin, "number": number, "total": total and int(total), "head": list(head.items()) if number == 1 else None, "block": block}

    return _batches(rows(), _SEGMENT)


def _reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                parts = row["parts"]
                block = b"".join(p["block"] for p in parts)
                whole = [p["number"] for p in parts] == list(range(1, len(parts) + 1)) and len(block) == row["total"]
                head = dict(row["head"] or {"warc-type": "response", "warc-record-id": row["origin"]})
                yield read_page(head, block if whole else None)

    return _batches(rows(), _PAGE, 50)


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """All pages in the archives of a folder, with the columns of ``PAGE``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(location).select("content")
    parts = files.mapInArrow(_segments, "origin string, number int, total bigint, head map<string,string>, block binary")
    parts = parts.groupBy("origin").agg(
        F.max("total").alias("total"),
        F.first("head", ignorenulls=True).alias("head"),
        F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"),
    )
    return files.mapInArrow(_whole, PAGE).union(parts.mapInArrow(_reassembled, PAGE))


def run_web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all ``pages`` to archives and describes what those hold."""
    location = f"{Scratch(spark, 'web-archive').path}/archives"
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), location)
    pages = read_archives(spark, location)
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
