"""Stored streaming results written per micro-batch, idempotently.

Each micro-batch writes its rows to ``<target>/batch_id=<n>`` with overwrite, so a retried
batch replaces its own output and never adds to it. Readers take, per key, the row of the
highest batch id: the value written last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException


def batch_writer(target: str):
    """A ``foreachBatch`` function writing each batch to its own batch-id folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """All stored batches with their ``batch_id``; empty when nothing was written yet."""
    try:
        return spark.read.parquet(target)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema.add("batch_id", "int"))


def latest_per_key(stored: DataFrame, keys: list[str]) -> DataFrame:
    """The last written row per key (highest batch id), as one aggregation."""
    values = [c for c in stored.columns if c not in keys and c != "batch_id"]
    g = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
    return g.select(*keys, *[F.col("__v")[c].alias(c) for c in values])
