"""Finding benchmark items inside documents by size-partitioned MinHash containment search.

Similarity search can't see a short item in a long document, because the document's own
shingles drown it. Containment search turns this round: the item's ``SAMPLES`` least shingle
hashes are a uniform sample of it, and a document that holds most of the item holds most of
them. Items are partitioned by size, and a document looks up only hashes up to the largest
sampled one among items small enough to fit into it. Items shorter than a shingle are looked
up whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.tables import ROW_KEY, stored, texts, with_row_key

WORDS = 5
#: An item that is contained to 80% is missed if none of 8 samples is there: 3 times in a million.
SAMPLES = 8
#: An item needs so many words for a document that holds it to be dropped.
EVIDENCE_WORDS = 8


def _lower_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")


def shingle_hashes(text: Column, words: int = WORDS) -> Column:
    """One hash per run of ``words`` lower-case words; empty for shorter texts."""
    runs = lambda w: F.when(
        F.size(w) >= words, F.transform(F.sequence(F.lit(1), F.size(w) - (words - 1)), lambda i: F.xxhash64(F.slice(w, i, words)))
    ).otherwise(F.array().cast("array<bigint>"))
    # A one-element transform names the split words, which would else be computed for every run.
    return F.element_at(F.transform(F.array(_lower_words(text)), runs), 1)


def _size_class(n: Column) -> Column:
    return F.floor(F.log2(n.cast("double"))).cast("int")


def _short_items_held(docs: DataFrame, items: DataFrame, words: int) -> DataFrame | None:
    """Every (document, item) where the document holds an item of fewer than ``words`` words; none without such items."""
    split = items.select("item_id", _lower_words(F.col("text")).alias("words")).where(F.size("words").between(1, words - 1))
    short = stored(split.select("item_id", F.size("words").alias("n_words"), F.xxhash64("words").alias("hash")).distinct(), "short-items")
    lengths = [r["n_words"] for r in short.select("n_words").distinct().orderBy("n_words").collect()]
    if not lengths:
        return None
    held = F.array_distinct(F.concat(*[shingle_hashes(F.col("text"), n) for n in lengths]))
    return docs.select("doc_id", F.explode(held).alias("hash")).join(short, "hash").select("doc_id", "item_id", F.lit(1).alias("matched"), F.lit(1).alias("n_shingles"))


def contained_items(
    docs: DataFrame, items: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", words: int = WORDS,
) -> DataFrame:
    """Every (document, item) where the document holds at least ``percent`` of the item's word shingles.

    Returns ``doc_id, item_id, matched, n_shingles``: the shingles found, and those the item has.
    Candidates come from sampled hashes and are verified on the full shingle sets.

    - An item with fewer than ``words`` words is one shingle of its own length. One without words matches nothing.
    - Rows that repeat an id, of a document or an item, yield one row with the best match.
    - Rows without an id match nothing.
    """
    docs = texts(docs, id_col, text_col).where("doc_id IS NOT NULL")
    short = _short_items_held(docs, texts(items, item_id_col, item_text_col).where("doc_id IS NOT NULL").withColumnRenamed("doc_id", "item_id"), words)
    hashes = F.array_sort(F.array_distinct(shingle_hashes(items[item_text_col].cast("string"), words)))
    items = stored(
        items.select(items[item_id_col].cast("long").alias("item_id"), hashes.alias("hashes"))
        .where(F.col("item_id").isNotNull() & (F.size("hashes") > 0)).withColumn("size_class", _size_class(F.size("hashes"))),
        "benchmark-items",
    )
    samples = items.select("item_id", "size_class", F.explode(F.slice("hashes", 1, SAMPLES)).alias("hash"))
    # One row per power of two: at most 31.
    largest = samples.groupBy("size_class").agg(F.max("hash").alias("largest")).orderBy("size_class").collect()

    bound = F.lit(None).cast("long")
    top = None
    for row in largest:
        top = row["largest"] if top is None else max(top, row["largest"])
        bound = F.when(F.size("hashes") * 100 >= (1 << row["size_class"]) * percent, F.lit(top)).otherwise(bound)
    looked_up = docs.select("doc_id", shingle_hashes(F.col("text"), words).alias("hashes")).select("doc_id", "hashes", bound.alias("bound"))
    looked_up = looked_up.select("doc_id", "bound", F.explode("hashes").alias("hash")).where("hash <= bound").select("doc_id", "hash")
    candidates = stored(looked_up.join(stored(samples.select("item_id", "hash"), "item-samples"), "hash").select("doc_id", "item_id").distinct(), "candidates")

    # Candidates grow with the documents, so they are never broadcast.
    pairs = docs.join(candidates.groupBy("doc_id").agg(F.collect_set("item_id").alias("item_ids")).hint("merge"), "doc_id")
    pairs = pairs.select("doc_id", shingle_hashes(F.col("text"), words).alias("held"), "item_ids")
    pairs = pairs.select("doc_id", "held", F.explode("item_ids").alias("item_id")).join(items, "item_id")
    matched = pairs.select("doc_id", "item_id", F.size(F.array_intersect("hashes", "held")).alias("matched"), F.size("hashes").alias("n_shingles"))
    matched = matched.where(F.col("matched") * 100 >= F.col("n_shingles") * percent)
    return (matched if short is None else matched.union(short)).groupBy("doc_id", "item_id").agg(
        F.max("matched").alias("matched"), F.max("n_shingles").alias("n_shingles")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", item_text_col: str = "text", least_words: int = EVIDENCE_WORDS
) -> DataFrame:
    """Only the documents that hold no item; columns and other rows stay as they are.

    Texts are judged by themselves, also where they share an id or have none. Items of fewer than
    ``least_words`` words are passed over: common phrases stand in many documents that leak nothing.
    """
    keyed = with_row_key(docs, id_col, text_col)
    telling = items.where(F.size(_lower_words(items[item_text_col].cast("string"))) >= least_words)
    found = contained_items(keyed, telling, percent, ROW_KEY, text_col, item_text_col=item_text_col).select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return keyed.join(found, ROW_KEY, "left_anti").select(docs.columns)
