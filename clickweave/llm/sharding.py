"""Placing documents on shards by a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.ranking import numbered
from clickweave.llm.tables import stored

#: region -> rack -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]

def even_tree(shards: int, racks: int = 2, shards_per_rack: int = 5) -> Tree:
    """Shards 0 to ``shards - 1`` of equal weight, dealt in order to racks and regions."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def _draw(key: Column, children: Column) -> Column:
    """The child with the earliest of exponential clocks that run at the children's weights.

    A child wins with probability weight / sum of weights. When one weight grows, only that
    child's clock runs faster, so keys move to it and between no others.
    """
    unit = lambda c: (F.shiftrightunsigned(F.xxhash64(key, c["path"]), 11) + 0.5) * 2.0**-53
    clocks = F.transform(children, lambda c: F.struct((-F.log(unit(c)) / c["weight"]).alias("clock"), c["path"].alias("path")))
    return F.array_min(clocks)["path"]


def _nodes(children: dict[str, float]) -> Column:
    return F.array(*[F.struct(F.lit(p).alias("path"), F.lit(float(w)).alias("weight")) for p, w in sorted(children.items()) if w > 0])


def place(key: Column, tree: Tree) -> Column:
    """The shard of a key: a region is drawn, then a rack in it, then a shard in that.

    Each draw uses the weights of one node's children, a node weighing what its shards weigh
    together. Changing a weight moves keys only into or out of the subtrees that hold it; a
    shard added in a region of its own takes keys only to itself. Weights of 0 get nothing.
    """
    regions = {r: sum(w for rack in racks.values() for w in rack.values()) for r, racks in tree.items()}
    racks = {r: {f"{r}/{k}": sum(s.values()) for k, s in ks.items()} for r, ks in tree.items()}
    shards = {f"{r}/{k}": {f"{r}/{k}/{n}": w for n, w in s.items()} for r, ks in tree.items() for k, s in ks.items()}
    if not any(regions.values()):
        raise ValueError("the tree has no shard with a positive weight")

    def below(children: dict[str, dict[str, float]]) -> Column:
        return F.create_map(*[x for node in sorted(children) if any(children[node].values()) for x in (F.lit(node), _nodes(children[node]))])

    region = _draw(key, _nodes(regions))
    rack = _draw(key, F.element_at(below(racks), region))
    shard = _draw(key, F.element_at(below(shards), rack))
    return F.element_at(F.split(shard, "/"), -1).cast("int")


def shard_documents(
    docs: DataFrame, tree: Tree, grown: Tree | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Give every document a shard of ``tree`` and a slot in it.

    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard``: UTF-8 bytes of the text plus
    16 for its frame, the text's CRC-32, the slot counted from 0 without gaps, and the shard in
    ``grown``, a later state of the tree (null without one). The id alone decides the shard, so
    rows that repeat an id lie together in slots of their own; rows without an id are placed by
    their text. No text has size 16 and CRC-32 0.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit("")).cast("binary")
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    key = F.coalesce("doc_id", "text_crc32")
    placed = stored(
        rows.select(
            "*", place(key, tree).alias("shard"),
            (place(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
            F.xxhash64(F.lit("slot"), key, "text_crc32").alias("_spread"),
        ),
        "placed",
    )
    ranges = F.shiftrightunsigned("_spread", 56).cast("int")
    return numbered(placed, "shard", ranges, ["_spread", "doc_id", "size"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long"), "grown_shard"
    )


def with_shard(docs: DataFrame, tree: Tree, id_col: str = "doc_id") -> DataFrame:
    """All columns of ``docs`` and its ``shard``, without moving a row. A null id counts as 0."""
    return docs.withColumn("shard", place(F.coalesce(docs[id_col].cast("long"), F.lit(0)), tree))


def write_shards(docs: DataFrame, tree: Tree, path: str, id_col: str = "doc_id") -> None:
    """Write all columns of ``docs`` to one folder per shard (``shard=<n>``) below ``path``.

    Rows go out in balanced files; a large shard is split over several tasks.
    """
    with_shard(docs, tree, id_col).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
