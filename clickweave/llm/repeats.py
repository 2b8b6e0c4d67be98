"""Repeated passages: every byte string of a set length that starts at two places or more.

In suffix order, equal beginnings stand side by side. For each place, the nearest places before
and after it in that order that come earlier in the corpus share the longest earlier match with
it: its longest previous factor. A string has an earlier copy if that factor is long enough.

Suffixes are dealt over the cluster by an anchor, so each task orders only those that can match.
The anchor of a string is its window of ``ANCHOR`` bytes with the least hash: equal strings have
equal anchors wherever they lie, so one row stands for all neighbouring strings with the same
anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.hotkeys import join_groups
from clickweave.llm.tables import stored, texts
from clickweave.llm.words import GOLDEN, mix

ANCHOR = 64
#: String starts hashed at a time; longer texts are taken in pieces that overlap.
PIECE = 1 << 18
#: Anchors with more different surroundings than this are spread over tasks string by string.
CROWD = 2000
#: Passages compared in one task, about.
BUCKET = 8192

_BASE = int(GOLDEN)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
_PLACE = np.uint64((1 << 20) - 1)
_POWERS: dict[int, np.ndarray] = {}
#: What tells a text apart: its id, or the largest number without one, and a hash of id and text.
ROW = ["id", "row"]
LAST_ID = (1 << 63) - 1


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_POWERS.get(base, ())) < n:
        out = np.ones(1, np.uint64)
        while len(out) < n:
            out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
        _POWERS[base] = out
    return _POWERS[base]


class RollingHash:
    """Hashes of any substrings of one byte string, from sums over its prefixes."""

    def __init__(self, data: bytes):
        values = _BYTES[np.frombuffer(data, np.uint8)]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(data))[: len(data)], out=self.sums[1:])
        self.back = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])

    def every(self, length: int) -> np.ndarray:
        """One hash per substring of ``length`` bytes."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.back[:n])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(data: bytes, length: int) -> list[np.ndarray]:
    """Neighbouring string starts with one anchor: first start, number, anchor hash, hash of all they cover."""
    parts = []
    for base in range(0, len(data) - length + 1, PIECE):
        rolling = RollingHash(data[base : base + PIECE + length - 1])
        hashes = rolling.every(ANCHOR)
        placed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (_least(placed, length - ANCHOR + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        end = np.r_[first[1:], len(anchors)]
        anchor = anchors[first]
        around = rolling.of(first, end + length - 1) ^ mix((anchor - first).astype(np.uint64))
        parts.append((first + base, end - first, hashes[anchor], around))
    return [np.concatenate(x) for x in zip(*parts)] if parts else [np.empty(0, np.int64)] * 2 + [np.empty(0, np.uint64)] * 2


def _utf8(value: pa.Scalar) -> bytes:
    return (value.as_py() or "").encode("utf-8", "surrogatepass")


def _stretch_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(_utf8(text), length) for text in batch.column("text")]
            if not found:
                continue
            start, number, anchor, around = (np.concatenate(x) for x in zip(*found))
            sizes = [len(x[0]) for x in found]
            owner = {x: pa.array(np.repeat(batch.column(x).to_numpy(), sizes)) for x in ROW}
            yield pa.RecordBatch.from_pydict(owner | {
                "start": pa.array(start, pa.int64()), "number": pa.array(number, pa.int32()),
                "anchor": pa.array(anchor.view(np.int64)), "around": pa.array(around.view(np.int64)),
            })

    return run


def _passages(length: int):
    """Cut the wanted stretches out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, row, text, wanted in zip(*(batch.column(x) for x in (*ROW, "text", "wanted"))):
                data, owner = _utf8(text), (doc_id.as_py(), row.as_py())
                rows += [(*owner, w["start"], w["anchor"], data[w["start"] : w["start"] + w["number"] + length - 1]) for w in wanted.as_py()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, [pa.int64()] * 4 + [pa.binary()])], [*ROW, "start", "anchor", "passage"])

    return run


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct keys in order."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.r_[False, keys[order][1:] != keys[order][:-1]])
    return ranks


class SuffixOrder:
    """Suffixes of ``data`` in the order of their first ``length`` bytes, eight or more."""

    def __init__(self, data: bytes, length: int):
        padded = np.frombuffer(data + bytes(2 * length + 8), np.uint8)
        self.words = np.zeros(len(padded) - 7, np.uint64)
        for i in range(8):
            self.words = self.words << np.uint64(8) | padded[i : len(padded) - 7 + i]
        self.length, self.ranks = length, {8: _ranks(self.words)}
        size = 8
        while 2 * size <= length:
            half = self.ranks[size]
            self.ranks[2 * size] = _ranks(half[:-size] * len(half) + half[size:])
            size *= 2

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """``starts`` in suffix order; suffixes that agree on all ``length`` bytes keep their order."""
        size = max(self.ranks)
        half = self.ranks[size]
        return starts[np.argsort(half[starts] * len(half) + half[starts + self.length - size], kind="stable")]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of bytes, up to ``length``, that the suffixes at ``a`` and ``b`` begin with alike."""
        found = np.zeros(len(a), np.int64)
        for size in sorted(self.ranks, reverse=True):
            found += size * (self.ranks[size][a + found] == self.ranks[size][b + found])
        for size in (4, 2, 1):
            differ = self.words[a + found] ^ self.words[b + found]
            found += size * (differ >> np.uint64(64 - 8 * size) == 0)
        return np.minimum(found, self.length)


def nearest_smaller(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, the positions of the nearest smaller ones before and after it, or its own where there is none."""
    numbers, open_ = values.tolist(), []
    before, after = list(range(len(numbers))), list(range(len(numbers)))
    for i, value in enumerate(numbers):
        while open_ and numbers[open_[-1]] > value:
            after[open_.pop()] = i
        if open_:
            before[i] = open_[-1]
        open_.append(i)
    return np.array(before, np.int64), np.array(after, np.int64)


def previous_factors(order: SuffixOrder, starts: np.ndarray, later: bool = False) -> np.ndarray:
    """The longest match, up to the length of the order, that each of the ascending ``starts`` has with an earlier one.

    With ``later``, matches with later starts count instead.
    """
    ordered = order.sort(starts)
    factors = np.zeros(len(ordered), np.int64)
    for other in nearest_smaller(-ordered if later else ordered):
        found = np.flatnonzero(other != np.arange(len(ordered)))
        factors[found] = np.maximum(factors[found], order.common(ordered[found], ordered[other[found]]))
    return factors[np.argsort(ordered)]


def _compare(length: int, keep_first: bool):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(x, "ascending") for x in (*ROW, "start")])
        ids, rows, first = (table.column(x).to_numpy() for x in (*ROW, "start"))
        # Equal rows hold the same passages; one of each is enough.
        new = np.r_[True, (ids[1:] != ids[:-1]) | (rows[1:] != rows[:-1]) | (first[1:] != first[:-1])]
        passages = [p for p, n in zip(table.column("passage").to_pylist(), new) if n]
        ids, rows, first = ids[new], rows[new], first[new]
        sizes = np.array([len(p) for p in passages])
        numbers, begins = sizes - length + 1, np.cumsum(sizes) - sizes
        nth = np.arange(numbers.sum()) - np.repeat(np.cumsum(numbers) - numbers, numbers)
        starts = np.repeat(begins, numbers) + nth
        order = SuffixOrder(b"".join(passages), length)
        gone = previous_factors(order, starts) >= length
        if not keep_first:
            gone |= previous_factors(order, starts, later=True) >= length
        # Runs of neighbouring strings; the first of a passage always opens one.
        opens = np.flatnonzero(gone & np.r_[True, ~gone[:-1] | (nth[1:] == 0)])
        closes = np.flatnonzero(gone & np.r_[~gone[1:] | (nth[1:] == 0), True])
        owner, at = np.repeat(np.arange(len(sizes)), numbers)[opens], np.repeat(first, numbers) + nth
        return pa.table({"id": ids[owner], "row": rows[owner], "first": at[opens], "last": at[closes]})

    return run


def _single_strings(length: int):
    """A hash of every string in the passages, with its place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            marks = mix(batch.column("anchor").to_numpy().view(np.uint64))
            hashes = [RollingHash(p.as_py()).every(length) ^ mark for p, mark in zip(batch.column("passage"), marks)]
            sizes = [len(x) for x in hashes]
            at = np.concatenate([np.arange(s, s + n) for s, n in zip(batch.column("start").to_numpy(), sizes)])
            owner = {x: pa.array(np.repeat(batch.column(x).to_numpy(), sizes)) for x in ROW}
            yield pa.RecordBatch.from_pydict({"string": pa.array(np.concatenate(hashes).view(np.int64))} | owner | {"at": pa.array(at)})

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, spans = [], [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data = _utf8(text)
                sizes.append(len(data))
                if not runs.is_valid:
                    kept.append(data)
                    removed.append(0)
                    spans.append(0)
                    continue
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, [r["first"] for r in runs.as_py()], 1)
                np.add.at(edges, [r["last"] + length for r in runs.as_py()], -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, keep_first: bool = True) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts at another place too.

    Strings are judged on the texts as given, within one document as well as across documents.
    With ``keep_first`` the copy at the least (id, position) stays; otherwise all copies go.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: the UTF-8 size, the bytes removed, the
    maximal runs they form, and the remaining bytes. A cut can fall inside a character, so
    ``kept`` is binary.

    - No text counts as empty. Texts shorter than ``length`` stay whole.
    - Each row is judged by its own text, also where ids repeat. Rows without an id come last.
    - Rows equal in id and text are one document given twice: with ``keep_first`` both stay as they
      would alone, otherwise each is a copy of the other.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    docs = texts(docs, id_col, text_col).withColumns({"id": F.coalesce("doc_id", F.lit(LAST_ID)), "row": F.xxhash64("doc_id", "text")})
    rows = stored(docs.select(*ROW, "text").mapInArrow(_stretch_rows(length), "id long, row long, start long, number int, anchor long, around long"), "stretches")
    common = rows.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(join_groups(rows, stored(common, "anchors"), "anchor", "n"), "shared-anchors")

    # Stretches that cover equal bytes repeat as a whole; the first of them stands for all.
    place = F.struct(*ROW, "start")
    kinds = stored(shared.groupBy("anchor", "around").agg(F.count("*").alias("copies"), F.min(F.struct(*ROW, "start", "number")).alias("first")), "kinds")
    kind = F.struct("anchor", "around").alias("kind")
    repeated = kinds.where("copies > 1").select(kind, "copies", F.struct(*[F.col(f"first.{x}") for x in (*ROW, "start")]).alias("first"))
    whole = join_groups(shared.select(kind, *ROW, "start", "number"), repeated, "kind", "copies")
    if keep_first:
        whole = whole.where(place != F.col("first"))
    whole = whole.select(*ROW, F.col("start").alias("first"), (F.col("start") + F.col("number") - 1).alias("last"))

    # Stretches with one anchor but different surroundings may still share some strings.
    kinds_per_anchor = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    partly = stored(kinds.join(kinds_per_anchor, "anchor").select("anchor", "kinds", "first.*"), "partly-shared")
    buckets = partly.count() // BUCKET + 1

    def cut_out(wanted: DataFrame) -> DataFrame:
        lists = wanted.groupBy(*ROW).agg(F.collect_list(F.struct("start", "number", "anchor")).alias("wanted"))
        return docs.join(lists, ROW).mapInArrow(_passages(length), "id long, row long, start long, anchor long, passage binary")

    few = (
        cut_out(partly.where(F.col("kinds") <= CROWD))
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
        .applyInArrow(_compare(length, keep_first), "id long, row long, first long, last long")
    )
    crowd = cut_out(partly.where(F.col("kinds") > CROWD)).mapInArrow(_single_strings(length), "string long, id long, row long, at long")
    again = crowd.groupBy("string").agg(F.min(F.struct(*ROW, "at")).alias("first"), F.max(F.struct(*ROW, "at")).alias("last")).where("first < last")
    many = crowd.join(again.drop("last"), "string")
    if keep_first:
        many = many.where(F.struct(*ROW, "at") != F.col("first"))
    many = many.select(*ROW, F.col("at").alias("first"), F.col("at").alias("last"))

    runs = whole.union(few).union(many).groupBy(*ROW).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    return docs.join(runs, ROW, "left").select("doc_id", "text", "runs").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
