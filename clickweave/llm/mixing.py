"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.ranking import numbered
from clickweave.llm.tables import stored

#: A document is taken at most so many times.
MOST_COPIES = 3
#: Random offsets drawn per source; that whose words come nearest to the target is used.
OFFSETS = 64


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; no text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Share the total size over sources by weight, none above ``most`` times its own size.

    ``sources`` has ``source_size`` and ``weight``. What a full source can't take is shared anew
    by weight among the rest until none is above. All full sources have a smaller cap per weight
    than the rest, so each round only needs three sums; they alone come to the driver.
    """
    cap = F.col("source_size") * most
    level = 0.0
    while True:
        full = (F.col("weight") * level > cap) | (F.col("weight") <= 0)
        total, taken, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full & (F.col("weight") > 0), cap)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        new = ((total or 0) - (taken or 0.0)) / weight if weight else level
        if new <= level:
            break
        level = new
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least(F.col("weight") * level, cap)).otherwise(0.0))


def _spread(docs: DataFrame, seed: int, id_col: str, text_col: str) -> Column:
    """A hash that lines documents up at random. It tells texts apart that share an id or have none."""
    return F.xxhash64(F.lit(seed), docs[id_col], docs[text_col])


def copies_per_document(
    docs: DataFrame, weight: Column | None = None, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """How often the mix takes each document.

    ``weight`` is computed over one row per source with the columns ``source, source_size,
    rank`` (by code point from 0, null last); by default all weigh the same. Each source's
    documents are lined up by size and hash, their expected copies (target / source size) are
    added up from a random offset, and a document is taken once for every whole number its own
    share crosses. Lining up by size keeps the words taken close to the target.

    Returns ``doc_id, source, size, source_size, target, copies``. Reruns agree. Sources
    without words take nothing. A null source is a source. Rows that repeat an id count each.
    """
    return _copies(docs, weight, seed, id_col, text_col, source_col).drop("_spread")


def _copies(docs: DataFrame, weight: Column | None, seed: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    rows = stored(
        docs.select(
            docs[id_col].cast("long").alias("doc_id"), docs[source_col].cast("string").alias("source"),
            word_count(docs[text_col].cast("string")).alias("size"), _spread(docs, seed, id_col, text_col).alias("_spread"),
        ).withColumn("_source", F.concat(F.when(F.isnull("source"), "1").otherwise("0"), F.coalesce("source", F.lit("")))),
        "sizes",
    )
    sources = rows.groupBy("_source").agg(F.min("source").alias("source"), F.sum("size").alias("source_size")).withColumn("_all", F.lit(0))
    sources = numbered(sources, "_all", F.substring("_source", 1, 3), ["_source"], "rank").drop("_all")
    sources = stored(sources.withColumn("weight", (F.lit(1.0) if weight is None else weight).cast("double")), "sources")
    shares = targets(sources).select(
        "_source", "source_size", "target",
        F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)).alias("_rate"),
    )

    # Sizes in steps of about 9%, each cut into hash ranges, so no task holds a whole source.
    step = F.floor(F.log2(F.col("size") + F.lit(1.0)) * 8).cast("int")
    bucket = step * 256 + F.shiftrightunsigned(F.col("_spread").bitwiseXOR(F.lit(-(1 << 63))), 56).cast("int")
    lined_up = stored(numbered(rows, "_source", bucket, ["_spread", "doc_id"], "_place").join(shares, "_source"), "lined-up")

    def taken(offset: Column) -> Column:
        part = F.col("_rate") - F.floor("_rate")
        crossed = F.floor(part * (F.col("_place") + 1) + offset) - F.floor(part * F.col("_place") + offset)
        return (F.floor("_rate") + crossed).cast("long")

    def offset(draw: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(draw), "_source"), F.lit(1 << 20)) / float(1 << 20)

    misses = [
        F.struct(F.abs(F.sum(F.col("size") * taken(offset(i))) - F.first("target")).alias("miss"), F.first(offset(i)).alias("offset"))
        for i in range(OFFSETS)
    ]
    offsets = lined_up.groupBy("_source").agg(F.array_min(F.array(*misses))["offset"].alias("_offset"))
    return lined_up.join(offsets, "_source").select(
        "doc_id", "source", "size", "source_size", "target", taken(F.col("_offset")).alias("copies"), "_spread"
    )


def mix(docs: DataFrame, weight: Column | None = None, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as it is taken, with its own columns.

    Texts that share an id, or have none, are taken each by itself. Rows equal in id and text are
    taken alike, as often as the one taken most.
    """
    taken = _copies(docs, weight, seed, id_col, text_col, source_col).groupBy("_spread").agg(F.max("copies").cast("int").alias("copies"))
    taken = taken.where("copies > 0").select("_spread", F.sequence(F.lit(1), "copies").alias("_times"))
    joined = docs.join(taken, _spread(docs, seed, id_col, text_col) == taken["_spread"])
    return joined.select(*[docs[c] for c in docs.columns], F.explode("_times").alias("_time")).drop("_time")
