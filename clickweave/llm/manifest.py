"""A Merkle manifest of a dataset: proves that a row belongs to it, and shows rows that changed.

Each group's rows are the leaves of a binary hash tree, and the groups' roots those of another.
Trees are stored in aligned blocks of ``2**HEIGHT`` leaves; the roots of one tier of blocks are the
leaves of the next. Inside a block, digests lie in van Emde Boas order: the upper half of the
levels first, then each subtree below it, every one laid out the same way. The nodes on a leaf's
way up thus lie close together, whatever the size of a page or cache line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.ranking import in_ranges, numbered
from clickweave.llm.tables import stored

#: Levels above the leaves of a full block: 4,096 leaves, 256 KB of digests.
HEIGHT = 12
DIGEST = 32


def digest_of(values: list[Column]) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text; a null is a dash."""
    field = lambda v: F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*map(field, values)).cast("binary"), 256)


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where a complete tree's nodes lie in van Emde Boas order: for each level from the top, one address per node."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top = addresses(levels // 2)
    below = addresses(levels - len(top))
    starts = (1 << len(top)) - 1 + np.arange(1 << len(top))[:, None] * ((1 << len(below)) - 1)
    return top + [(starts + level).ravel() for level in below]


def _hash(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _build(height: int):
    def run(table: pa.Table) -> pa.Table:
        """One block from its leaves. Only a tree's one and only block may end below the full height."""
        table = table.sort_by("place")
        block = table.column("place")[0].as_py() >> height
        level = table.column("digest").to_pylist()
        levels = 1 + (height if block else (len(level) - 1).bit_length())
        nodes = np.zeros(((1 << levels) - 1, DIGEST), np.uint8)
        for places in reversed(addresses(levels)):
            nodes[places[: len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, DIGEST)
            root, level = level[0], [_hash(*level[i : i + 2]) for i in range(0, len(level), 2)]
        return pa.table({
            "tree": table.column("tree")[:1], "block": pa.array([block], pa.int64()), "leaves": pa.array([len(table)], pa.int32()),
            "digest": pa.array([root]), "nodes": pa.array([nodes.tobytes()], pa.binary()),
        })

    return run


def siblings(nodes: bytes, leaves: int) -> Iterator[list[str]]:
    """For each leaf of a block, what stands beside it on every level on the way up.

    ``<`` and a digest stand to its left, ``>`` and a digest to its right; nothing, at the end of a level, is empty.
    """
    levels, text = addresses((len(nodes) // DIGEST).bit_length()), nodes.hex()
    sides = []
    for up, places in enumerate(reversed(levels[1:])):
        size = (leaves - 1 >> up) + 1
        beside = np.arange(size) ^ 1
        at = 2 * DIGEST * places[np.minimum(beside, size - 1)]
        sides.append(["" if b >= size else "<>"[b & 1] + text[a : a + 2 * DIGEST] for a, b in zip(at.tolist(), beside.tolist())])
    for leaf in range(leaves):
        yield [side[leaf >> up] for up, side in enumerate(sides)]


def _blocks(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Store the trees over ``tree, place, digest``, one table per tier; in the last, every tree is one block."""
    tiers = []
    while True:
        grouped = leaves.select("tree", "place", "digest").groupBy("tree", F.shiftright("place", height))
        tiers.append(stored(grouped.applyInArrow(_build(height), "tree string, block long, leaves int, digest string, nodes binary"), "manifest"))
        if tiers[-1].where("block > 0").isEmpty():
            return tiers
        leaves = tiers[-1].withColumnRenamed("block", "place")


def _ways_up(height: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per leaf of each block, itself the root of a block of the tier below."""
        for row in (row for batch in batches for row in batch.to_pylist()):
            ways = [own + row["way"] for own in siblings(row["nodes"], row["leaves"])]
            places = (row["block"] << height) + np.arange(len(ways))
            yield pa.RecordBatch.from_arrays([pa.array([row["tree"]] * len(ways)), pa.array(places), pa.array(ways, pa.list_(pa.string()))], ["tree", "block", "way"])

    return run


def _with_ways(tiers: list[DataFrame], top: DataFrame, height: int) -> DataFrame:
    """The blocks of the lowest tier with ``way``: what stands beside their roots, up to the end of ``top(tree, block, way)``."""
    for blocks in reversed(tiers[1:]):
        top = blocks.join(top, ["tree", "block"]).mapInArrow(_ways_up(height), "tree string, block long, way array<string>")
    return tiers[0].join(top, ["tree", "block"])


def _prove(leaves: pa.Table, block: pa.Table) -> pa.Table:
    """Fold each leaf's received digest up to the root."""
    leaves = leaves.sort_by("place")
    row = block.select(["nodes", "leaves", "way"]).to_pylist()[0]
    proofs, folded = [], []
    for digest, own in zip(leaves.column("received").to_pylist(), siblings(row["nodes"], row["leaves"])):
        way = own + row["way"]
        proofs.append(_hash(*(x[1:] for x in way)))
        for x in way:
            digest = _hash(x[1:], digest) if x[:1] == "<" else _hash(digest, x[1:])
        folded.append(digest)
    return leaves.select(["doc_id", "tree", "digest"]).append_column("proof_sha256", pa.array(proofs, pa.string())).append_column(
        "folded_root", pa.array(folded, pa.string())
    )


def verify_documents(
    docs: DataFrame, fields: list[str], received: dict[str, Column] | None = None, id_col: str = "doc_id", group_col: str = "lang", height: int = HEIGHT
) -> DataFrame:
    """Build the manifest of ``docs`` and check every row, as it was received, against its root.

    ``fields`` are hashed in order. ``received`` gives those that may have changed since, as
    columns over ``docs``. Leaves stand in ascending order of id within their group, groups in
    ascending order (null first, then by code point).

    Returns one row per row: ``doc_id, leaf, subroot, root``, ``proof_sha256`` (hash of the
    digests beside its way from leaf to root), ``folded_root`` (what the received row and that
    way lead to) and ``verified``. Rows that repeat an id are leaves of their own; rows without
    one come first. Nulls, empty texts and texts of any length are hashed as they are.
    """
    received = received or {}
    group = docs[group_col].cast("string")
    leaf = digest_of([docs[x] for x in fields])
    leaves = docs.select(
        docs[id_col].cast("long").alias("doc_id"), F.coalesce(F.concat(F.lit("1"), group), F.lit("0")).alias("tree"), leaf.alias("digest"),
        (digest_of([received.get(x, docs[x]) for x in fields]) if received else leaf).alias("received"),
    )
    ordered = in_ranges(stored(leaves, "leaves"), ["tree", "doc_id", "digest"], "range")
    leaves = stored(numbered(ordered, "tree", F.col("range"), ["doc_id", "digest", "received"], "place"), "numbered-leaves")

    tiers = _blocks(leaves, height)
    subroots = in_ranges(tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"], "range")
    subroots = stored(numbered(subroots, "tree", F.col("range"), ["group"], "place"), "subroots")
    top = _blocks(subroots, height)
    whole = top[-1].select("digest").first()
    ways = _with_ways(top, top[-1].select("tree", "block", F.array().cast("array<string>").alias("way")), height)
    ways = ways.mapInArrow(_ways_up(height), "tree string, block long, way array<string>").select(F.col("block").alias("place"), "way")
    groups = stored(subroots.join(ways, "place").select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("block"), "way", F.col("digest").alias("subroot")), "group-ways")

    blocks = stored(_with_ways(tiers, groups.drop("subroot"), height), "blocks-with-ways")
    proved = leaves.groupBy("tree", F.shiftright("place", height).alias("block")).cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        _prove, "doc_id long, tree string, digest string, proof_sha256 string, folded_root string"
    )
    root = F.lit(whole["digest"] if whole else None).cast("string")
    return proved.join(groups.select("tree", "subroot"), "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
