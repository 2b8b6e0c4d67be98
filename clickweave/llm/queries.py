"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import (
    decontaminate, linedup, mixing, neardup, quality, repeats, resample, sharding, simhash, tokencount, tokenfile, warc,
)
from clickweave.llm.tables import stored
from clickweave.llm.tokens import tokenizer_path
from clickweave.runtime import run_dir
from clickweave.sources.tables import read_source

SHARDS = 40


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles overlap by at least 80%."""
    found = neardup.near_duplicates(read_source(spark, data_dir, "documents"), words=4)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back, and list each page's record.

    A revisit's size and digest are those of the response it refers to.
    """
    path = run_dir(spark, "archive")
    warc.write_pages(read_source(spark, data_dir, "pages"), path)
    read = warc.read_responses(spark, path).select(
        "record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    )
    read = stored(read, "archived-records")
    origin = read.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    columns = ["record_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    revisits = read.where("record_type = 'revisit'").select("record_id", "record_type", "refers_to").join(origin, "refers_to", "left")
    return read.where("record_type = 'response'").select(columns).union(revisits.select(columns)).select(
        warc.page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_id(F.col("refers_to")).alias("refers_to")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents on 40 shards, and show where they go once a region with one more opens."""
    tree = sharding.even_tree(SHARDS)
    grown = tree | {"new": {"rack": {SHARDS: 1.0}}}
    return sharding.shard_documents(read_source(spark, data_dir, "documents"), tree, grown).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with source weights 1, 2, 3, repeating, and show the words taken of each."""
    taken = mixing.copies_per_document(read_source(spark, data_dir, "documents"), F.col("rank") % 3 + 1)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every byte of the documents that a 200-byte string found elsewhere covers."""
    left = repeats.remove_repeats(read_source(spark, data_dir, "documents"), keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, tokenizer measures and the verdict on every document."""
    return quality.rate_documents(read_source(spark, data_dir, "documents"), tokenizer_path(quality.VOCABULARY))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids, read the files back, and say where each document lies."""
    path = run_dir(spark, "tokens")
    tokenfile.write_tokens(read_source(spark, data_dir, "documents"), path, tokenizer_path(tokenfile.VOCABULARY))
    return tokenfile.token_index(spark, path)


def lines_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the blocks of lines that an earlier document holds too."""
    return linedup.remove_shared_lines(read_source(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the shingles they share."""
    return decontaminate.contained_items(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "benchmark"))


def edited_token_counts(docs: DataFrame) -> DataFrame:
    """Token counts before and after the ``edits`` of each document, and how much was encoded for them."""
    vocabulary = tokenizer_path(tokenfile.VOCABULARY)
    counted = docs.select("doc_id", "text", "edits", tokencount.count_tokens(docs["text"], vocabulary).alias("tree"))
    done = counted.select("doc_id", F.element_at("tree.tokens", 2).cast("long").alias("n_tokens_before"), tokencount.recount(F.col("text"), F.col("tree"), F.col("edits"), vocabulary).alias("new"))
    return done.select("doc_id", "n_tokens_before", "new.n_tokens", "new.encoded_chars", F.length("new.text").alias("n_chars"), F.crc32(F.col("new.text").cast("binary")).alias("text_crc32"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.similar_documents(read_source(spark, data_dir, "documents"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 5% of the documents by their likeness to the benchmark's texts, and rank them."""
    return resample.resample(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "benchmark"))
