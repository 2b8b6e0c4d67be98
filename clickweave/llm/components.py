"""Connected components of a graph held as an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.tables import stored


def _point_to_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Attach each node's neighbours to its least neighbour.

    ``upward`` moves the larger neighbours of every node, otherwise the smaller ones and the
    node itself. The minimum is a partial aggregate and comes back through a join, so the
    neighbours of a hub are never gathered in one place.
    """
    if upward:
        links = edges.union(edges.select("b", "a").toDF("a", "b"))
        least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = links.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(a, b)`` to the least node it is connected with.

    Returns ``node, component``, one row per node. Rounds alternate between moving larger and
    smaller neighbours until the edges form stars; each round is stored, and only a count and
    a checksum come to the driver. Null ends and loops are ignored.
    """
    edges = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges"
    )
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        edges = stored(_point_to_least(_point_to_least(edges, True), False), "edges")
    centres = edges.select("b").distinct()
    return edges.toDF("node", "component").union(centres.select("b", "b"))
