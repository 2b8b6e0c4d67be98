"""Near-duplicate documents: banded MinHash candidates, odd sketches, exact confirmation.

An odd sketch folds a document's MinHash samples into a bitmap of parities. The XOR of two
sketches has a bit for every sample the documents do not share (up to collisions), so its
population count estimates their similarity far more precisely at the high end than equal
band keys do. Only pairs whose estimate comes near the threshold are confirmed on full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clickweave.llm.components import components
from clickweave.llm.tables import ROW_KEY, portions, stored, texts, with_row_key
from clickweave.llm.words import GOLDEN, mix, shingle_set

#: Two documents of similarity 0.8 share none of 32 bands of 5 samples once in 300,000 pairs.
BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: Estimates this far below the threshold are still confirmed: over five standard deviations.
MARGIN = 0.2
#: Documents compared with each other in one task: at most two tiles.
TILE = 256

_DRAWS = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64) * GOLDEN).astype(np.uint32)
_FACTORS, _OFFSETS = _DRAWS[:SAMPLES] | np.uint32(1), _DRAWS[SAMPLES:]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of ``SAMPLES`` hash functions over a non-empty set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(SAMPLES, np.uint32(0xFFFFFFFF))
    for i in range(0, len(values), 256):
        np.minimum(least, (values[i : i + 256] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> bytes:
    """Parity bitmap of the (function, value) samples."""
    bits = mix(samples.astype(np.uint64) + np.arange(1, SAMPLES + 1, dtype=np.uint64) * GOLDEN) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def most_odd_bits(similarity: float) -> float:
    """Expected population count of the XOR of two sketches at this similarity."""
    return SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS))


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sizes, digests, bands, sketches = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                if not len(shingles):
                    for column in (digests, bands, sketches):
                        column.append(None)
                    continue
                samples = min_hashes(shingles)
                keys = np.arange(BANDS, dtype=np.uint64)
                for column in samples.reshape(BANDS, ROWS).T:
                    keys = mix(keys * GOLDEN + column)
                digests.append(xxh3_128_digest(shingles.tobytes()))
                bands.append(keys.view(np.int64))
                sketches.append(odd_sketch(samples))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["id", "doc_id", "n_shingles", "digest", "bands", "sketch"],
            )

    return run


def _shingle_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = [shingle_set(text.as_py(), words).tobytes() for text in batch.column("text")]
            columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.RecordBatch.from_pydict(columns | {"shingles": pa.array(sets, pa.binary())})

    return run


def _links_in_tile(percent: int):
    """Confirmed links that connect the documents of one tile pair; a forest, never all pairs."""
    limit = most_odd_bits(percent / 100 - MARGIN)

    def run(table: pa.Table) -> pa.Table:
        ids, side = table.column("doc_id").to_numpy(), table.column("tile").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
        sizes = np.array([len(x) for x in sets])
        root = list(range(len(ids)))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        left, right, odd = [], [], []
        within = side.min() == side.max()
        for i in range(len(ids) - 1):
            count = np.bitwise_count(sketches[i + 1 :] ^ sketches[i]).sum(axis=1, dtype=np.int64)
            near = (count <= limit) & (100 * np.minimum(sizes[i + 1 :], sizes[i]) >= percent * np.maximum(sizes[i + 1 :], sizes[i]))
            if not within:
                near &= side[i + 1 :] != side[i]
            found = np.flatnonzero(near)
            left.append(np.full(len(found), i))
            right.append(found + i + 1)
            odd.append(count[found])
        links = []
        if left:
            left, right = np.concatenate(left), np.concatenate(right)
            for k in np.argsort(np.concatenate(odd), kind="stable"):
                i, j = int(left[k]), int(right[k])
                a, b = find(i), find(j)
                if a == b:
                    continue
                both = np.concatenate([sets[i], sets[j]])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared):
                    root[max(a, b)] = min(a, b)
                    links.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` of their word shingles.

    Returns ``doc_id, n_shingles, component_id``, one row per row of ``docs``: the size of the
    shingle set and the least id reachable over links. Words are runs without ASCII white
    space, A to Z in lower case; a text with fewer than ``words`` words is one shingle.

    - No text, or no word: ``n_shingles`` 0, linked with nothing.
    - Equal sets form one class, and only one of its documents is compared further.
    - Documents that meet in a band form a family. Its members are compared tile by tile, so a
      family of any size is spread over tasks, and every pair in it is judged by its sketches
      and, where these come near, by the full sets.
    - Texts that share an id are judged by themselves, each with a component of its own links.
      A null id is linked with nothing.
    """
    # From here on ``doc_id`` is a key of id and text, and ``id`` the id itself.
    docs = with_row_key(texts(docs, id_col, text_col)).select(
        F.col("doc_id").alias("id"), F.when(F.col("doc_id").isNotNull(), F.col(ROW_KEY)).alias("doc_id"), "text"
    )
    signed = stored(
        docs.mapInArrow(_signatures(words), "id long, doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"),
        "signatures",
    )
    classes = signed.where("doc_id IS NOT NULL AND digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first"), F.min("id").alias("least"))
    firsts = stored(classes, "classes")

    keys = (
        signed.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .select("doc_id", F.explode("bands").alias("band"))
    )
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last").drop("last")
    families = stored(components(keys.join(shared, "band").select("a", F.col("doc_id").alias("b"))), "families")

    tiles = families.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    members = (
        families.join(tiles, "component")
        .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
        .select(F.col("node").alias("doc_id"), "component", "tile", "tiles")
        .join(signed.where("sketch IS NOT NULL").groupBy("doc_id").agg(F.min("sketch").alias("sketch")), "doc_id")
    )
    sets = docs.drop("id").join(members, "doc_id").mapInArrow(
        _shingle_sets(words), "doc_id long, component long, tile int, tiles int, sketch binary, shingles binary"
    )
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "doc_id", "component", "tile", "sketch", "shingles",
        F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
    )
    links = pairs.groupBy("component", "low", "high").applyInArrow(_links_in_tile(percent), "a long, b long")
    linked = components(links)

    grouped = firsts.join(linked, firsts["first"] == linked["node"], "left").select("digest", "least", F.coalesce("component", "first").alias("component"))
    ids = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return signed.select("id", "n_shingles", "digest").join(grouped.join(ids, "component").select("digest", "component_id"), "digest", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group, that with the least id; columns and other rows stay as they are.

    Texts are judged by themselves: those that share an id, or have none, are documents of their
    own, and one without an id gives way to one with. Rows equal in id and text are one document.
    """
    keyed = with_row_key(docs, id_col, text_col)
    groups = near_duplicates(keyed, ROW_KEY, text_col, words, percent).select(F.col("doc_id").alias(ROW_KEY), "component_id").distinct()
    ids = keyed.select(ROW_KEY, docs[id_col].cast("long").alias("_id"))
    groups = stored(groups.join(ids, ROW_KEY), "row-groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("_id"), "_id", ROW_KEY))[ROW_KEY].alias("_first"))
    copies = groups.join(first, "component_id").where(F.col(ROW_KEY) != F.col("_first")).select(ROW_KEY).distinct()
    return keyed.join(copies, ROW_KEY, "left_anti").select(docs.columns)
