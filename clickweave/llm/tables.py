"""Intermediate tables in the shared folder, and rows in portions for jobs that run Python in tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.runtime import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and scan it: cuts lineage, survives lost executors."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def portions(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches cut to at most ``rows`` rows, so that what Python makes of long texts fits in memory.

    Spark itself ends a batch at ``spark.sql.execution.arrow.maxBytesPerBatch``.
    """
    return (batch.slice(i, rows) for batch in batches for i in range(0, len(batch), rows))


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text columns alone, under plain names, so other columns can't clash."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))


#: Name of the key that tells rows apart where ids are missing or repeat.
ROW_KEY = "_row_key"


def with_row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add a hash of id and text, so that each text is judged by itself, whatever its id. Equal rows share a key."""
    return docs.withColumn(ROW_KEY, F.xxhash64(docs[id_col].cast("long"), docs[text_col].cast("string")))
