"""Web archives: exact round trips, and segments that are missing, repeated or broken."""

import hashlib
import random

import pytest
from prose import prose

from clickweave.llm import queries, warc

_RECORDS = "record_id string, record_type string, uri string, refers_to string, payload_digest string, segment_number int, origin_id string, total_length long, block binary"


def pages(rng):
    long = prose(rng, 9000)
    texts = [long, long, prose(rng, 30), None, "", "short", "short", "x" * 99, "x" * 99, "y" * 100, "y" * 100, "y" * 100, "é" * 50, "é" * 50,
             "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nb", "line\r\n\r\n0\r\n\r\n", "\x00 � \U0001f600", "z" * warc.SEGMENT_BYTES * 2]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_pages_come_back_from_the_archive(spark, scratch):
    rows = pages(random.Random(7))
    urls = ["http://example.org/a b\r\nX: 1", None]
    table = spark.createDataFrame([(i, urls[i % 2], t, "x") for i, t in rows], "page_id long, url string, html string, record_id string")
    table.write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: r for r in queries.archived_pages(spark, scratch).collect()}
    first = {}
    for i, text in rows:
        payload = (text or "").encode()
        origin = first.setdefault(payload, i) if len(payload) >= 100 else i
        row = found.pop(i)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if origin == i else ("revisit", origin))
    assert not found


def test_equal_rows_come_back_each(spark, scratch):
    long, short = prose(random.Random(8), 9000), "short"
    rows = [(1, "u", long), (1, "u", long), (1, "u", long), (2, "u", short), (2, "u", short), (3, "u", long), (3, "u", long), (None, None, long), (None, None, long)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = [(r.page_id, r.payload_bytes, r.refers_to) for r in queries.archived_pages(spark, scratch).collect()]
    assert sorted(found, key=str) == sorted([(i, len(t), 1 if i == 3 else None) for i, _, t in rows], key=str)
    warc.write_pages(spark.read.parquet(f"{scratch}/pages.parquet"), f"{scratch}/archive")
    ids = [r.record_id for r in warc.read_responses(spark, f"{scratch}/archive").collect()]
    assert len(set(ids)) == len(rows)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert queries.archived_pages(spark, scratch).collect() == []


@pytest.mark.parametrize("numbers, total, whole", [
    ([3, 1, 2], 6, True), ([1, 2, 2, 3], 6, True), ([1, 3], 6, False), ([2, 3], 6, False), ([1, 2], None, False), ([1, 2, 3], 7, False),
])
def test_segments_join_only_when_complete(spark, numbers, total, whole):
    rows = [
        ("r" if n == 1 else f"r:{n}", "response" if n == 1 else "continuation", None, None, None, n, None if n == 1 else "r", total if n == 3 else None, b"ab")
        for n in numbers
    ]
    (row,) = warc.join_segments(spark.createDataFrame(rows, _RECORDS)).collect()
    assert row.record_id == "r"
    assert (row.block and bytes(row.block)) == (b"ababab" if whole else None)


def test_chunked_framing():
    for size in (0, 1, warc.CHUNK_BYTES, 3 * warc.CHUNK_BYTES + 5):
        payload = random.Random(size).randbytes(size)
        assert warc.unchunked(warc.chunked(payload)) == payload
    # Framing that is broken on purpose.
    for body in (b"", b"5\r\nabc", b"3\r\nabcd\r\n0\r\n\r\n", b"x\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n"):
        assert warc.unchunked(body) is None
    assert warc.unchunked(b"3;name=value\r\nabc\r\n0\r\n\r\n") == b"abc"
