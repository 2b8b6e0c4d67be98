"""Token ids in files, packed with Simple-8b: many small ids per 64-bit word.

The top 4 bits of a word select how many ids of how many bits fill the other 60. Selector 0
is the escape: the next word holds one id of up to 64 bits as it is. Ids are packed in blocks
of ``BLOCK``; each block starts a word of its own, and its place is stored, so that many blocks
are packed and unpacked at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.llm.tokens import byte_level_encoder

VOCABULARY = "byte_bpe_50k.json"
BLOCK = 128
END = 0
#: Ids unpacked at a time, some 100 MB of arrays.
UNPACKED = 2_000_000
#: Ids per word and bits per id, by selector; selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_SCHEMA = "part int, doc_id long, first long, n_tokens int, words binary, blocks binary"


def _block_edges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First id and end of every block, and the number of blocks, for lists of ids laid end to end."""
    blocks = -(-sizes // BLOCK)
    ends = np.cumsum(sizes)
    nth = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    first = np.repeat(ends - sizes, blocks) + nth * BLOCK
    return first, np.minimum(first + BLOCK, np.repeat(ends, blocks)), blocks


def pack(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack lists of ids laid end to end.

    Returns the words, the first word of every block, and the number of blocks of each list.
    """
    ids = np.ascontiguousarray(ids, np.uint64)
    n = len(ids)
    first, end, blocks = _block_edges(sizes)
    until = np.repeat(end, end - first).astype(np.int32)
    here = np.arange(n, dtype=np.int32)
    choice = np.zeros(n, np.int8)
    most = int(ids.max()).bit_length() if n else 0
    for selector in range(len(BITS) - 1, 0, -1):
        count, bits = int(COUNTS[selector]), int(BITS[selector])
        if bits >= most:
            choice.fill(selector)
            continue
        wide = np.where(ids >> np.uint64(bits), here, np.int32(n))
        fits = np.minimum.accumulate(wide[::-1])[::-1] >= np.minimum(here + count, until)
        if not fits.any():
            break
        choice[fits] = selector

    starts, at, stop = [], first, end
    while len(at):
        starts.append(at)
        at = at + COUNTS[choice[at]]
        at, stop = at[at < stop], stop[at < stop]
    starts = np.sort(np.concatenate(starts)) if starts else np.empty(0, np.int64)
    chosen = choice[starts]
    place = np.arange(len(starts)) + np.cumsum(chosen == 0) - (chosen == 0)
    words = np.zeros(len(starts) + int((chosen == 0).sum()), np.uint64)
    words[place[chosen == 0] + 1] = ids[starts[chosen == 0]]
    for selector in np.unique(chosen[chosen > 0]):
        mine = chosen == selector
        begin, stop, value = starts[mine], until[starts[mine]], np.full(int(mine.sum()), np.uint64(selector) << np.uint64(60))
        for i in range(COUNTS[selector]):
            inside = begin + i < stop
            value[inside] |= ids[begin[inside] + i] << np.uint64(i * BITS[selector])
        words[place[mine]] = value
    return words, place[np.searchsorted(starts, first)], blocks


def unpack(words: np.ndarray, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` was given, from its words, block offsets and the sizes of the lists."""
    first, end, _ = _block_edges(sizes)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    if not selectors.all():
        # The word after an escape is no selector, though it may look like one.
        for i in np.flatnonzero(selectors == 0):
            if not raw[i]:
                raw[i + 1] = True
    counts = np.where(raw, 0, COUNTS[np.minimum(selectors, len(COUNTS) - 1)])
    before = np.cumsum(counts) - counts
    block = np.searchsorted(offsets, np.arange(len(words)), side="right") - 1
    start = before - before[offsets][block] + first[block] if len(words) else before
    ids = np.zeros(int(sizes.sum()), np.uint64)
    escaped = np.flatnonzero((selectors == 0) & ~raw)
    ids[start[escaped]] = words[escaped + 1]
    for selector in np.unique(selectors[~raw & (selectors > 0)]):
        mine = np.flatnonzero((selectors == selector) & ~raw)
        begin, stop, value = start[mine], end[block[mine]], words[mine]
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for i in range(COUNTS[selector]):
            inside = begin + i < stop
            ids[begin[inside] + i] = (value[inside] >> np.uint64(i * BITS[selector])) & mask
    return ids


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, done = byte_level_encoder(path), 0
        for batch in batches:
            for first, texts in encoder.runs(pc.fill_null(batch.column("text"), "")):
                sizes = texts.sizes + 1
                words, offsets, blocks = pack(np.insert(texts.ids, texts.starts + texts.sizes, END), sizes)
                last = np.cumsum(blocks)
                edges = np.append(offsets, len(words))[np.append(0, last)]
                packed = [words[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
                places = [(offsets[b - n : b] - a).astype("<u4").tobytes() for a, b, n in zip(edges, last, blocks)]
                mine = batch.slice(first, len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [mine.column("part"), mine.column("doc_id"), pa.array(done + np.cumsum(sizes) - sizes), pa.array(sizes, pa.int32()),
                     pa.array(packed, pa.binary()), pa.array(places, pa.binary())],
                    ["part", "doc_id", "first", "n_tokens", "words", "blocks"],
                )
                done += int(sizes.sum())

    return run


def write_tokens(docs: DataFrame, path: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add the end id, and write the packed ids in ascending order of id.

    Files hold one row per document: its file (``part``), the ids before it in that file, its
    number of ids, the packed words, and the first word of every block, all little-endian.
    Parquet carries them, so they reach any storage Spark does and a lost task leaves no part
    behind. No text is empty and holds the end id alone. Rows without an id come first; rows
    that repeat an id follow each other.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(_encode(vocabulary), _SCHEMA).write.parquet(path)


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows that hold up to ``UNPACKED`` ids together, or one row with more."""
    before = np.append(0, np.cumsum(batch.column("n_tokens").to_numpy().astype(np.int64)))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(before, before[first] + UNPACKED, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (x for b in batches for x in _runs(b)):
        sizes = batch.column("n_tokens").to_numpy().astype(np.int64)
        words = [np.frombuffer(x.as_py(), "<u8") for x in batch.column("words")]
        before = np.cumsum([0, *map(len, words)])
        offsets = np.concatenate([np.frombuffer(x.as_py(), "<u4").astype(np.int64) + b for x, b in zip(batch.column("blocks"), before)])
        ids = unpack(np.concatenate(words), offsets, sizes).astype("<u4")
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids.view(np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column(x) for x in ("part", "doc_id", "first", "n_tokens")] + [lists], ["part", "doc_id", "first", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files below ``path``: ``part, doc_id, first, n_tokens, ids`` (array of int)."""
    return spark.read.schema(_SCHEMA).parquet(path).mapInArrow(_decode, "part int, doc_id long, first long, n_tokens int, ids array<int>")


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _decode(batches):
        sums = [zlib.crc32(x.values.to_numpy().tobytes()) for x in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([batch.column(x) for x in ("part", "doc_id", "first", "n_tokens")] + [pa.array(sums, pa.int64())], ["part", "doc_id", "first", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies among all ids below ``path``, with a checksum of the unpacked ids.

    Returns ``doc_id, start, n_tokens, ids_crc32``: the ids of all documents before it, its own
    number, and the CRC-32 of its ids as little-endian 32-bit integers.
    """
    files = spark.read.schema(_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    found = files.mapInArrow(_sums, "part int, doc_id long, first long, n_tokens int, ids_crc32 long").join(starts, "part")
    return found.select("doc_id", (F.col("before") + F.col("first")).alias("start"), F.col("n_tokens").cast("long"), "ids_crc32")
