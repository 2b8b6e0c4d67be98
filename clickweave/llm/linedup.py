"""Removing passages that a document shares, line by line, with an earlier one."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.tables import portions, stored

#: Aligned blocks with fewer words stay: headings, single-word lines, short phrases.
LEAST_WORDS = 10
#: Runs of lines are told apart by a polynomial of their line hashes, modulo this prime.
_PRIME, _BASE = (1 << 61) - 1, 0x9E3779B97F4A7C1


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, given in order of their first part, whose second parts rise."""
    tops: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        back.append(ends[at - 1] if at else -1)
        tops[at : at + 1] = [j]
        ends[at : at + 1] = [k]
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def patience_diff(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned positions of equal lines, in order.

    Lines that occur once on either side are anchors, of which the longest rising sequence
    holds. Matches grow from the ends of each gap between anchors, and the rest of a gap is
    aligned the same way.
    """
    out, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            out.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        once_a, once_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        where = {x: k for k, x in enumerate(b[j:j_end], j) if once_b[x] == 1}
        anchors = _longest_rising([(k, where[x]) for k, x in enumerate(a[i:i_end], i) if once_a[x] == 1 and x in where])
        if anchors:
            out += anchors
            edges = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:])]
    return sorted(out)


def line_runs(lines: list[int], words: list[int], least_words: int) -> dict[tuple[int, int], int]:
    """Shortest runs (first, last) of neighbouring lines with ``least_words`` words, and a hash of each.

    They are the shortest from every line on and the shortest up to every line, so together
    they cover any longer run.
    """
    n, least_words = len(lines), max(least_words, 1)
    total = list(accumulate(words, initial=0))
    spans = set()
    for i in range(n):
        k = bisect_left(total, total[i] + least_words, i + 1)
        if k <= n:
            spans.add((i, k - 1))
        if total[i + 1] >= least_words:
            spans.add((bisect_right(total, total[i + 1] - least_words, 0, i + 1) - 1, i))
    sums = list(accumulate(lines, lambda h, x: ((h + 1) * _BASE + x) % _PRIME, initial=0))
    powers = list(accumulate(range(max((k - i for i, k in spans), default=0) + 1), lambda h, _: h * _BASE % _PRIME, initial=1))
    return {(i, k): (sums[k + 1] - sums[i] * powers[k + 1 - i]) % _PRIME for i, k in spans}


def common_blocks(later: list[int], earlier: list[int], words: list[int], least_words: int) -> list[tuple[int, int]]:
    """Runs (first, last) of lines of ``later`` that stand as neighbouring lines in ``earlier``.

    The alignment keeps to one order and pairs each line once. Runs it leaves over, because a
    block moved or lines repeat, are then looked up one by one.
    """
    blocks: list[list[int]] = []
    for i, j in patience_diff(later, earlier):
        if blocks and blocks[-1][1] == i - 1 and blocks[-1][2] == j - 1:
            blocks[-1][1:] = [i, j]
        else:
            blocks.append([i, i, j])
    found = [(i, k) for i, k, _ in blocks if sum(words[i : k + 1]) >= least_words]
    if sum(k - i + 1 for i, k in found) == len(later):
        return found
    block_of = {x: b for b, (i, k) in enumerate(found) for x in range(i, k + 1)}
    left = {r: h for r, h in line_runs(later, words, least_words).items() if r[0] not in block_of or block_of[r[0]] != block_of.get(r[1])}
    if left:
        # A line that only ``earlier`` has is in no common run, so its number of words does not matter.
        known = dict(zip(later, words))
        held = set(line_runs(earlier, [known.get(x, 0) for x in earlier], least_words).values())
        found += [r for r, h in left.items() if h in held]
    return found


def _add_runs(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            both = zip(batch.column("lines").to_pylist(), batch.column("words").to_pylist())
            runs = [list(set(line_runs(lines, words, least_words).values())) for lines, words in both]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(runs, pa.list_(pa.int64()))], [*batch.schema.names, "runs"])

    return run


def _align(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows = [
                (row["doc_id"], row["text_hash"], first, last)
                for row in batch.to_pylist() for first, last in common_blocks(row["lines"], row["earlier"], row["words"], least_words)
            ]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["doc_id", "text_hash", "first", "last"])

    return run


def _delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        rows = []
        for doc_id, text, blocks in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "text", "blocks"))):
            lines = text.split("\n") if text is not None else []
            gone = {k for b in blocks or () for k in range(b["first"], b["last"] + 1)}
            kept = "\n".join(x for k, x in enumerate(lines) if k not in gone) if gone else text
            rows.append((doc_id, len(lines), len(gone), kept))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.string()))], ["doc_id", "n_lines", "n_removed", "text"])


def remove_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Delete from each document the blocks of lines it shares, in order, with earlier documents.

    A document's partners are the first holders (least id) of its shortest runs of neighbouring
    lines with ``least_words`` words. Any longer block is made up of such runs, so all that a
    document shares with any earlier one is found, while a run costs each document one partner
    and never all pairs of its holders. Pairs are aligned by patience diff on line hashes, and
    what that leaves over is looked up run by run; blocks of at least ``least_words`` words go
    from the document with the larger id.

    Returns ``doc_id, n_lines, n_removed, text``. No text has no lines and stays null. Lines
    are compared without the white space around them. A row without an id stays as it is, and
    rows that repeat an id are not compared with each other.
    """
    text = docs[text_col].cast("string")
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    split = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text_hash", F.transform(F.split("text", "\n", -1), lambda x: F.trim(F.regexp_replace(x, r"[\x09-\x0D]+", " "))).alias("line"))
    hashed = split.select(
        "doc_id", "text_hash", F.transform("line", lambda x: F.xxhash64(x)).alias("lines"),
        F.transform("line", lambda x: F.when(x == "", 0).otherwise(F.size(F.split(x, " +")))).alias("words"),
    ).dropDuplicates(["doc_id", "text_hash"])
    with_runs = stored(hashed.mapInArrow(_add_runs(least_words), "doc_id long, text_hash long, lines array<long>, words array<int>, runs array<long>"), "lines")
    held, lines = with_runs.select("doc_id", "text_hash", F.explode("runs").alias("run")), with_runs.drop("runs")
    first = held.groupBy("run").agg(F.min(F.struct("doc_id", "text_hash")).alias("holder"), F.max("doc_id").alias("last")).where("holder.doc_id < last")
    pairs = held.join(first, "run").where("doc_id > holder.doc_id").select("doc_id", "text_hash", F.col("holder.doc_id").alias("earlier_id"), F.col("holder.text_hash").alias("earlier_hash")).distinct()
    earlier = lines.select(F.col("doc_id").alias("earlier_id"), F.col("text_hash").alias("earlier_hash"), F.col("lines").alias("earlier"))
    aligned = pairs.join(earlier, ["earlier_id", "earlier_hash"]).join(lines, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "lines", "words", "earlier")
    blocks = aligned.mapInArrow(_align(least_words), "doc_id long, text_hash long, first int, last int").groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("blocks"))
    return docs.join(blocks, ["doc_id", "text_hash"], "left").select("doc_id", "text", "blocks").mapInArrow(_delete, "doc_id long, n_lines int, n_removed int, text string")
