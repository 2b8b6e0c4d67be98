"""Importance resampling: draw the documents that look most like texts of a target set.

Texts become counts of hashed word runs. A run's gain is how much likelier its bucket is in the
target than in the corpus, and a document weighs the sum of its gains. Random noise of the Gumbel
distribution turns the highest scores into a weighted draw without replacement. The exact cutoff
of the draw comes from a weighted median of medians, so no task and no driver sorts all scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.ranking import in_ranges, numbered
from clickweave.llm.tables import stored, texts

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42

#: ASCII letters in lower case and digits stay, other ASCII becomes a space; bytes of longer characters stay.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_PIECE = 1 << 16
_LAST_ID = (1 << 63) - 1


def text_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if text else []


def run_buckets(words: list[bytes]) -> Iterator[np.ndarray]:
    """The bucket of every run of one to ``LONGEST_RUN`` neighbouring words, some at a time."""
    for start in range(0, len(words), _PIECE):
        piece = words[start : start + _PIECE + LONGEST_RUN - 1]
        hashes = list(map(crc32, piece[:_PIECE]))
        piece = [b" " + w for w in piece]
        for size in range(1, LONGEST_RUN + 1):
            yield np.array(hashes, np.int64) % BUCKETS
            # A checksum goes on where that of the run one word shorter ended.
            hashes = list(map(crc32, piece[size:], hashes))


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            for found in run_buckets(text_words(text.as_py())):
                runs += np.bincount(found, minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(runs)], ["bucket", "runs"])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Runs per bucket over all of ``text``: one number per bucket comes to the driver."""
    rows = docs.select("text").mapInArrow(_count_runs, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows:
        counts[row["bucket"]] = row["runs"]
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target; one is added to every count."""
    ratio = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.array([floor(1000 * log(x)) for x in ratio.tolist()], np.int64)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """Thousandths of a Gumbel variable that depends on the id alone."""
    draw = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((draw + 0.5) / 2**32)))


def _score(gains: np.ndarray, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words, runs, weight = text_words(text.as_py()), 0, 0
                for found in run_buckets(words):
                    runs, weight = runs + len(found), weight + int(gains[found].sum())
                rows.append((doc_id, len(words), runs, weight, weight + noise(doc_id, seed)))
            columns = [pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [()] * 5)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight", "score"])

    return run


def _split_at(pivot: tuple[int, int] | None):
    """Per partition: how many keys come before, at and after the pivot, and the median of either side."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("score").to_numpy(), b.column("id").to_numpy()) for b in batches]
        if not parts:
            return
        scores, ids = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        low = high = 0
        if pivot:
            low = int(((scores > pivot[0]) | ((scores == pivot[0]) & (ids < pivot[1]))).sum())
            high = low + int(((scores == pivot[0]) & (ids == pivot[1])).sum())
        sides = [(-1, 0, low), (0, low, high), (1, high, len(ids))]
        rows = [(side, b - a, int(scores[(a + b) // 2]), int(ids[(a + b) // 2])) for side, a, b in sides if b > a]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [()] * 4)], ["side", "rows", "score", "id"])

    return run


def cutoff(keys: DataFrame, place: int) -> tuple[int, int]:
    """The key at ``place`` (from 1) among ``keys(score, id)``, highest score first, then least id.

    Each round asks every partition for its median and splits all keys at the weighted median of
    these. At least a quarter of the keys falls away for sure, until the cutoff itself is the
    pivot. Two rows per partition come to the driver. ``keys`` is read once per round, and stored
    anew whenever it has shrunk to an eighth.
    """
    pivot, side, kept = None, 1, None
    while True:
        found = keys.mapInArrow(_split_at(pivot), "side long, rows long, score long, id long").collect()
        sizes = {s: sum(r["rows"] for r in found if r["side"] == s) for s in (-1, 0, 1)}
        if pivot and sizes[-1] < place <= sizes[-1] + sizes[0]:
            return pivot
        side = -1 if place <= sizes[-1] else 1
        ahead = F.col("score") > pivot[0] if pivot else None
        if pivot:
            tied = F.col("score") == pivot[0]
            keys = keys.where(ahead | (tied & (F.col("id") < pivot[1])) if side < 0 else (F.col("score") < pivot[0]) | (tied & (F.col("id") > pivot[1])))
        place -= sizes[-1] + sizes[0] if side > 0 else 0
        kept = kept or sizes[side]
        if sizes[side] * 8 < kept:
            keys, kept = stored(keys, "remaining-keys"), sizes[side]
        medians = sorted((r for r in found if r["side"] == side), key=lambda r: (-r["score"], r["id"]))
        passed = 0
        for row in medians:
            passed += row["rows"]
            if 2 * passed >= sizes[side]:
                pivot = row["score"], row["id"]
                break


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text"
) -> DataFrame:
    """Draw ``percent`` of the documents with ``LEAST_WORDS`` words or more, by likeness to ``target``.

    Returns one row per row: ``doc_id, n_features`` (word runs, repeats counted), ``weight,
    score`` and ``rank``, from 1 for the highest score; null for documents that are not drawn.
    Equal scores rank by id.

    - No text has no features and weighs 0. An empty target makes all gains depend on the corpus alone.
    - Rows that repeat an id are documents of their own with the same noise.
    - Rows without an id share one noise and come last among equal scores.
    """
    docs = texts(docs, id_col, text_col)
    gains = bucket_gains(bucket_counts(target.select(target[target_text_col].cast("string").alias("text"))), bucket_counts(docs))
    scored = stored(docs.mapInArrow(_score(gains, seed), "doc_id long, n_words long, n_features long, weight long, score long"), "scored")
    able = F.col("n_words") >= LEAST_WORDS
    drawn = percent * scored.where(able).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last_id: Column = F.coalesce("doc_id", F.lit(_LAST_ID))
    score, last = cutoff(scored.where(able).select("score", last_id.alias("id")), drawn)
    ahead = able & ((F.col("score") > score) | ((F.col("score") == score) & (last_id <= last)))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    winners = in_ranges(scored.where(ahead).withColumn("all", F.lit(0)), order, "range")
    ranks = numbered(winners, "all", F.col("range"), order, "place").withColumn("rank", F.col("place") + 1)
    # Rows equal to the last one drawn in score and id may exceed the number to draw.
    ranks = ranks.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank"))
    return ranks.union(scored.where(~ahead).select(*columns, F.lit(None).cast("long")))
