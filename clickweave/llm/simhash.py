"""Near duplicates by SimHash fingerprints, found through one-wildcard variants of half fingerprints.

Of two fingerprints that differ in at most three bits, one half differs in at most one. Every
half is therefore indexed once per bit with that bit left out, and two such fingerprints share a
variant. Half a fingerprint tells far more apart than the quarter that an exact match would
need, so buckets stay small; those that don't are split by variants of the other half.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickweave.llm.components import components
from clickweave.llm.hotkeys import join_groups
from clickweave.llm.tables import stored, texts

WORDS = 3
SEED = 42
MOST_BITS = 3
#: Larger buckets are split again. A bucket split down to 8 free bits has at most 2,048 fingerprints.
MOST_IN_BUCKET = 4096
#: Fingerprint bits that are not yet compared at each split; two halves of them are.
WIDTHS = (64, 32, 16)


def fingerprint(text: str | None) -> int:
    """The bits that are set in more than half of the hashes of a text's word shingles, repeats included."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(WORDS)))) if len(words) > WORDS else iter([b" ".join(words)])
    total = max(len(words) - WORDS + 1, 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, 1 << 16):
        size = min(1 << 16, total - start)
        hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED, size)), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(x.as_py()) for x in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def _variants(rows: DataFrame, width: int) -> DataFrame:
    """Cut the ``width`` bits in ``rest`` in two; one row per half and bit of it that is left out.

    The half joins the bucket's key without that bit, the other half is the new ``rest``.
    ``zero`` and ``one`` say which value the bit has. They are null for a half's first bit.
    """
    half = width // 2
    mask = (1 << half) - 1
    low, high = F.col("rest").bitwiseAND(F.lit(mask)), F.shiftrightunsigned("rest", half).bitwiseAND(F.lit(mask))
    halves = F.array(
        F.struct(F.lit(0).alias("side"), low.alias("own"), high.alias("rest")), F.struct(F.lit(1).alias("side"), high.alias("own"), low.alias("rest"))
    )
    bits = F.array(*[F.lit(1 << i).cast("long") for i in range(half)])
    cut = rows.select("fingerprint", "bucket", F.explode(halves).alias("half")).select("fingerprint", "bucket", "half.*", F.explode(bits).alias("bit"))
    left_out = F.col("own").bitwiseAND(F.col("bit"))
    return cut.select(
        "fingerprint", "rest", F.xxhash64("bucket", "side", "bit", F.col("own") - left_out).alias("bucket"),
        F.when(F.col("bit") > 1, left_out == 0).alias("zero"), F.when(F.col("bit") > 1, left_out != 0).alias("one"),
    )


def _shared(variants: DataFrame) -> DataFrame:
    """The rows of buckets that can hold a new pair.

    Halves that are equal meet in the bucket of every bit, so a bucket counts only if its bit
    tells two members apart, or if it is the half's first.
    """
    sizes = variants.groupBy("bucket").agg(F.count("*").alias("members"), F.max("zero").alias("zeros"), F.max("one").alias("ones"))
    sizes = sizes.where("members > 1 AND coalesce(zeros AND ones, true)").select("bucket", "members")
    # Buckets grow with the documents, so they are never broadcast.
    return variants.drop("zero", "one").join(sizes.hint("merge"), "bucket")


def _forest(buckets: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Pairs of row numbers that connect all fingerprints of a bucket linked within it; rows are sorted by bucket."""
    root, rows, pairs = np.arange(len(buckets)), np.arange(len(buckets)), []

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for step in count(1):
        rows = rows[rows + step < len(buckets)]
        rows = rows[buckets[rows + step] == buckets[rows]]
        if not len(rows):
            return np.array(pairs, np.int64).reshape(-1, 2)
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= MOST_BITS]
        near = near[root[near] != root[near + step]]
        for i in near:
            a, b = find(i), find(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                pairs.append((i, i + step))
        while len(near) and (root[root] != root).any():
            root = root[root]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each bucket; a bucket may go on in the next batch."""
    buckets, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in chain(batches, [None]):
        whole = len(buckets)
        if batch is not None:
            buckets = np.append(buckets, batch.column("bucket").to_numpy())
            prints = np.append(prints, batch.column("fingerprint").to_numpy().view(np.uint64))
            whole = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
        ends = prints[_forest(buckets[:whole], prints[:whole])].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])
        buckets, prints = buckets[whole:], prints[whole:]


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``fingerprint`` values within ``MOST_BITS`` bits of each other."""
    # Few bytes hold many fingerprints, each of which becomes 64 rows: spread them over all tasks first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = prints.repartition(tasks, "fingerprint").select("fingerprint", F.lit(0).cast("long").alias("bucket"), F.col("fingerprint").alias("rest"))
    links = None
    for width in WIDTHS:
        found = stored(_shared(_variants(rows, width)), "fingerprint-buckets")
        large = F.col("members") > (MOST_IN_BUCKET if width > WIDTHS[-1] else 1 << 62)
        compared = found.where(~large).select("bucket", "fingerprint").repartition("bucket").sortWithinPartitions("bucket")
        compared = compared.mapInArrow(_links, "a long, b long")
        links = compared if links is None else links.union(compared)
        rows = found.where(large).select("fingerprint", "bucket", "rest")
        if rows.isEmpty():
            break
    return links


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``MOST_BITS`` bits, directly or through others.

    Returns ``doc_id, fingerprint, component_id``, one row per row of ``docs``: 16 hex digits, and
    the least id reachable over links. Words are runs without ASCII white space, A to Z in lower
    case; a text with fewer than ``WORDS`` words is one shingle.

    - No text, or no word: the fingerprint is zero and is linked like any other.
    - Rows that repeat an id are judged by their own texts.
    - A row without an id belongs to its group but never names it; ``component_id`` is null where no row of the group has an id.
    """
    signed = stored(texts(docs, id_col, text_col).mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    classes = stored(signed.groupBy("fingerprint").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first")), "fingerprint-classes")
    linked = components(near_fingerprints(classes)).withColumnRenamed("node", "fingerprint")
    classes = stored(classes.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "linked-classes")
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(classes.join(least, "component").select("fingerprint", "copies", "component_id"), "named-classes")
    return join_groups(signed, named, "fingerprint", "copies").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
