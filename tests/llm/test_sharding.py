"""Placement by the weighted hash tree: shares, movement and slots."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickweave.llm import sharding


def shards(spark, tree, n=20_000):
    return [r[0] for r in spark.range(n).select(sharding.place(F.col("id"), tree)).collect()]


def test_shares_follow_weights(spark):
    tree = {"r1": {"a": {0: 1.0, 1: 3.0}, "b": {2: 2.0}}, "r2": {"c": {3: 4.0, 4: 0.0}}}
    found = Counter(shards(spark, tree))
    assert set(found) == {0, 1, 2, 3}
    for shard, weight in ((0, 1), (1, 3), (2, 2), (3, 4)):
        assert found[shard] == pytest.approx(2000 * weight, rel=0.1)


def test_a_new_shard_only_takes_keys(spark):
    tree = sharding.even_tree(12)
    before, after = shards(spark, tree), shards(spark, tree | {"new": {"rack": {12: 1.0}}})
    moved = {b for a, b in zip(before, after) if a != b}
    assert moved == {12}
    assert Counter(after)[12] == pytest.approx(20_000 / 13, rel=0.15)


def test_a_changed_weight_moves_keys_only_into_its_subtrees(spark):
    tree = sharding.even_tree(20, racks=2, shards_per_rack=5)
    heavier = {r: {k: dict(s) for k, s in racks.items()} for r, racks in tree.items()}
    heavier["region0"]["rack1"][7] = 3.0
    of = {n: (r, k) for r, racks in tree.items() for k, s in racks.items() for n in s}
    for a, b in zip(shards(spark, tree), shards(spark, heavier)):
        if a != b:
            assert of[b][0] == "region0" if of[a][0] != "region0" else b == 7 or of[b][1] == "rack1"


def test_slots_and_sizes(spark):
    rows = [(i, None if i % 50 == 0 else "é" * (i % 7), i) for i in range(500)] + [(3, "again", 1), (3, "again", 1), (None, "no id", 2), (None, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    found = sharding.shard_documents(docs, sharding.even_tree(7)).collect()
    assert len(found) == len(rows)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in found if r.doc_id == 3}) == 1
    expected = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == expected
    assert sharding.shard_documents(docs.limit(0), sharding.even_tree(7)).collect() == []


def test_files_per_shard(spark, scratch):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    sharding.write_shards(docs, sharding.even_tree(4), f"{scratch}/out")
    read = spark.read.parquet(f"{scratch}/out")
    assert read.count() == 1000
    assert read.where(sharding.place(F.col("doc_id"), sharding.even_tree(4)) != F.col("shard")).count() == 0


def test_a_tree_needs_weight():
    with pytest.raises(ValueError):
        sharding.place(None, {"r": {"k": {0: 0.0}}})
