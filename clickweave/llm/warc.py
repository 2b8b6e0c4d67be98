"""Web archives (WARC): writing pages as records and putting segmented records together again."""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.llm.tables import portions, stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads below this size are stored every time.
LEAST_REVISIT_BYTES = 100
#: Record blocks are cut into segments of this size, which with the records per file bounds every file.
SEGMENT_BYTES = 8192
RECORDS_PER_FILE = 4000
CHUNK_BYTES = 4096
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_RECORDS = """record_id string, record_type string, uri string, refers_to string, payload_digest string,
    segment_number int, origin_id string, total_length long, block binary"""


def chunked(payload: bytes) -> bytes:
    """Frame a payload for chunked transfer."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload inside chunked framing; null if the framing is broken or ends early."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = body[at:end].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None
        size, at = int(size, 16), end + 2
        if not size:
            return b"".join(parts)
        if body[at + size : at + size + 2] != b"\r\n":
            return None
        parts.append(body[at : at + size])
        at += size + 2
    return None


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP response, without its transfer framing."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return None
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:[^\r\n]*chunked", head) else body


def _record(fields: dict[str, str | int | None], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def _page_records(segment_bytes: int, date: str):
    def records(page: dict) -> Iterator[bytes]:
        fields = {
            "WARC-Record-ID": f"<{page['record_id']}>", "WARC-Date": date, "Content-Type": "application/http; msgtype=response",
            "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"]) if page["url"] else None,
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
        }
        if page["refers_to"]:
            yield _record({"WARC-Type": "revisit", **fields, "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{page['refers_to']}>"}, _HTTP)
            return
        block = _HTTP + chunked(page["payload"])
        parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
        yield _record({"WARC-Type": "response", **fields, "WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
        for number, part in enumerate(parts[1:], 2):
            yield _record({
                "WARC-Type": "continuation", "WARC-Record-ID": f"<{page['record_id']}:{number}>", "WARC-Date": date,
                "WARC-Segment-Origin-ID": fields["WARC-Record-ID"], "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
            }, part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield pa.RecordBatch.from_arrays([pa.array([r for page in batch.to_pylist() for r in records(page)], pa.binary())], ["record"])

    return run


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                segment_bytes: int = SEGMENT_BYTES, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to gzipped WARC files below ``path``.

    The payload is the page in UTF-8 (null: empty), framed for chunked transfer and cut into
    continuation records. Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, that
    with the least id is stored and the others are revisit records that refer to it. Record ids
    hold the page id and a hash of the row, and a number where equal rows repeat; a page without
    an id is always stored.

    Spark's text writer puts a record per row with the blank lines that WARC asks for between
    them, so files reach any storage that Spark does, with its protection against lost tasks.
    """
    payload = F.coalesce(pages[html_col].cast("string"), F.lit("")).cast("binary")
    key = pages[id_col].cast("long")
    record_id = F.concat(F.lit("urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(":"), F.hex(F.xxhash64(pages[url_col], payload)))
    rows = pages.select(key.alias("page_id"), pages[url_col].cast("string").alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"), record_id.alias("record_id"))
    repeated = stored(rows.groupBy("record_id").count().where("count > 1"), "repeated-pages")
    if not repeated.isEmpty():
        number = F.row_number().over(Window.partitionBy("record_id").orderBy("digest"))
        rows = rows.withColumn("number", number).withColumn("record_id", F.concat("record_id", F.when(F.col("number") > 1, F.concat(F.lit("-"), "number")).otherwise(""))).drop("number")
    first = (
        rows.where((F.octet_length("payload") >= LEAST_REVISIT_BYTES) & F.col("page_id").isNotNull())
        .groupBy("digest").agg(F.min(F.struct("page_id", "record_id")).alias("first"), F.max("page_id").alias("last"))
        .where("first.page_id < last").select("digest", "first")
    )
    refers_to = F.when(F.col("page_id") > F.col("first.page_id"), F.col("first.record_id"))
    records = rows.join(first, "digest", "left").select("record_id", "url", "digest", refers_to.alias("refers_to"), "payload")
    (
        records.mapInArrow(_page_records(segment_bytes, date), "record binary").select(F.col("record").cast("string"))
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _RECORDS.split(",")]
    types = dict(zip(names, (pa.string(),) * 5 + (pa.int32(), pa.string(), pa.int64(), pa.binary())))
    bare = lambda x: x.strip("<>") if x else None
    for batch in batches:
        for content in batch.column("content"):
            data, rows, at = content.as_py(), {n: [] for n in names}, 0
            if data[:2] == b"\x1f\x8b":
                data = gzip.decompress(data)
            while (at := data.find(b"WARC/", at)) >= 0:
                head = data.find(b"\r\n\r\n", at)
                if head < 0:
                    break
                lines = (x.partition(":") for x in data[at:head].decode("utf-8", "replace").split("\r\n")[1:])
                f = {k.strip().lower(): v.strip() for k, _, v in lines}
                end = head + 4 + int(f.get("content-length", 0))
                number, total = f.get("warc-segment-number"), f.get("warc-segment-total-length")
                row = (bare(f.get("warc-record-id")), f.get("warc-type"), f.get("warc-target-uri"), bare(f.get("warc-refers-to")), f.get("warc-payload-digest"),
                       int(number) if number else None, bare(f.get("warc-segment-origin-id")), int(total) if total else None, data[head + 4 : end])
                for name, value in zip(names, row):
                    rows[name].append(value)
                at = end
            yield pa.RecordBatch.from_arrays([pa.array(rows[n], types[n]) for n in names], names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files below ``path``, plain or gzipped, with its main fields and block.

    A file is parsed in one piece, so files should stay well below the memory of a task.
    """
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content").mapInArrow(_parse, _RECORDS)


def join_segments(records: DataFrame) -> DataFrame:
    """Put segmented records together; other records pass through.

    Segments are grouped by the id of the record they continue and ordered by number. ``block``
    is null unless the numbers run from 1 without gaps and the last segment's total length is
    met. A segment delivered twice counts once.
    """
    columns = ["record_id", "record_type", "uri", "refers_to", "payload_digest", "block"]
    whole = records.where("segment_number IS NULL").select(columns)
    parts = F.array_sort(F.collect_set(F.struct("segment_number", "block")))
    of_first = lambda c: F.max(F.when(F.col("segment_number") == 1, F.col(c))).alias(c)
    grouped = (
        records.where("segment_number IS NOT NULL").withColumn("origin", F.coalesce("origin_id", "record_id")).groupBy("origin")
        .agg(*map(of_first, columns[1:-1]), F.max("total_length").alias("total"), F.max("segment_number").alias("last"), parts.alias("parts"))
        .withColumn("joined", F.expr("aggregate(parts.block, X'', (a, b) -> concat(a, b))"))
    )
    complete = (F.size("parts") == F.col("last")) & (F.octet_length("joined") == F.col("total"))
    return whole.union(grouped.select(F.col("origin").alias("record_id"), *columns[1:-1], F.when(complete, F.col("joined")).alias("block")))


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [http_payload(b) if t == "response" and b is not None else None
                  for t, b in zip(batch.column("record_type").to_pylist(), batch.column("block").to_pylist())]
        columns = {n: batch.column(n) for n in batch.schema.names if n != "block"}
        yield pa.RecordBatch.from_pydict(columns | {"payload": pa.array(blocks, pa.binary())})


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Response and revisit records below ``path`` with decoded payloads.

    Returns ``record_id, record_type, uri, refers_to, payload_digest, payload``. The payload is
    null for revisits and for records with missing segments or broken framing.
    """
    records = join_segments(read_records(spark, path)).where(F.col("record_type").isin("response", "revisit"))
    return records.mapInArrow(
        _payloads, "record_id string, record_type string, uri string, refers_to string, payload_digest string, payload binary"
    )


def page_id(record_id: Column) -> Column:
    """The page id inside a record id that ``write_pages`` made."""
    return F.nullif(F.split_part(record_id, F.lit(":"), F.lit(3)), F.lit("")).cast("long")
