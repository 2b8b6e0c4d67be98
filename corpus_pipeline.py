"""From raw documents to a sharded training corpus, stage by stage.

Each stage takes (spark, docs, data_dir) and gets the documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import decontaminate, mixing, neardup, quality, sharding
from clickweave.llm.queries import SHARDS
from clickweave.llm.tables import stored
from clickweave.llm.tokens import tokenizer_path
from clickweave.sources.tables import read_source

#: Sources weigh their size to this power, which lifts small ones without dropping large ones.
SOURCE_POWER = 0.7


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.drop_poor_documents(docs, tokenizer_path(quality.VOCABULARY))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return neardup.drop_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_source(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until sources meet their target share."""
    return mixing.mix(docs, F.pow("source_size", F.lit(SOURCE_POWER)))


def place_on_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's shard."""
    return sharding.with_shard(docs, sharding.even_tree(SHARDS))


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_one_copy),
    ("decontamination", keep_clean),
    ("mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored and read again.

    Every stage judges a row by its own text. Rows that share an id, or have none, are documents
    of their own and keep their columns; no text, or an empty one, goes at the first stage.
    """
    docs = read_source(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
