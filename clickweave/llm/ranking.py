"""Gapless numbering inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.tables import stored


def numbered(rows: DataFrame, group: str, bucket: Column, order: list[str | Column], name: str) -> DataFrame:
    """Add ``name``: the rows of each ``group`` from 0, without gaps, by bucket and then ``order``.

    One window over a group would put it into one task. Here rows are numbered within
    (group, bucket), and each bucket starts after the rows of the buckets before it, whose
    counts are small. Neither ``group`` nor ``bucket`` may be null.
    """
    rows = rows.withColumn("_bucket", bucket)
    counts = rows.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inner = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return (
        rows.withColumn("_row", inner)
        .join(starts, [group, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_row") - 1)
        .drop("_bucket", "_row", "_start")
    )


def in_ranges(rows: DataFrame, order: list[str | Column], name: str) -> DataFrame:
    """Store ``rows`` cut into balanced ranges of ``order``, and add ``name``: each row's range, counted upwards.

    Ranges serve :func:`numbered` as buckets where the values of the order give none.
    """
    return stored(rows.repartitionByRange(*order).withColumn(name, F.spark_partition_id()), "ranges")
