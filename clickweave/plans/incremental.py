"""Incremental upsert of the deduplicated event table by event id.

The table is stored partitioned by a hash bucket of the event id. A batch rewrites only
the buckets its ids fall in (dynamic partition overwrite); untouched buckets keep their
files. Within a touched bucket the stored rows and the batch are re-decided with the
deduplication rule, so the table always equals a full rebuild, and re-merging a batch
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import cleaning

BUCKET_COL = "id_bucket"


def id_bucket(key: str = "event_id", buckets: int = 64) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_deduplicated(df: DataFrame, path: str, buckets: int = 64) -> None:
    """Store a deduplicated table partitioned by id bucket (full overwrite)."""
    df.withColumn(BUCKET_COL, id_bucket(buckets=buckets)).write.mode("overwrite").partitionBy(BUCKET_COL).parquet(path)


def upsert_deduplicated(spark: SparkSession, path: str, batch_valid: DataFrame, buckets: int = 64) -> None:
    """Merge a batch of valid rows into the stored table, rewriting touched buckets only."""
    stored = spark.read.parquet(path)
    cols = [c for c in stored.columns if c != BUCKET_COL]
    batch = batch_valid.select(*cols).withColumn(BUCKET_COL, id_bucket(buckets=buckets))
    touched = batch.select(BUCKET_COL).distinct()
    current = stored.join(F.broadcast(touched), BUCKET_COL, "left_semi")  # at most `buckets` rows
    merged = cleaning.merge_dedup(current.select(*cols), batch.select(*cols))
    # Materialize before overwriting the partitions the plan reads from.
    staged = f"{path}_staging"
    merged.withColumn(BUCKET_COL, id_bucket(buckets=buckets)).write.mode("overwrite").partitionBy(BUCKET_COL).parquet(staged)
    (
        spark.read.parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET_COL)
        .parquet(path)
    )
