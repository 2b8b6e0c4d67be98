"""Reading and writing tables by name or path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One source table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a catalog table by name, or files by path (anything containing '/')."""
    if "/" in name_or_path:
        return spark.read.format(fmt).load(name_or_path)
    return spark.table(name_or_path)


def write_table(
    df: DataFrame,
    name_or_path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Overwrite a table in full, schema included, and return a scan of what was written.

    ``path`` is where a table by name keeps its files; without it the catalog decides.

    Re-running gives the same table. Reading back cuts the lineage, so later stages start
    from stored files instead of recomputing the plan that produced them. Parquet files are packed
    with zstd, as event and session ids take most of their space.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark = df.sparkSession
    if "/" in name_or_path:
        writer.save(name_or_path)
        return spark.read.format(fmt).load(name_or_path)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name_or_path)
    return spark.table(name_or_path)


def describe_catalog(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of every table in ``database``: table, column, type, nullable.

    The listing is catalog metadata (a few rows per table), so it is built on the driver.
    """
    rows = [
        (t.name, c.name, c.dataType, c.nullable)
        for t in spark.catalog.listTables(database)
        for c in spark.catalog.listColumns(f"{database}.{t.name}")
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, nullable boolean")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table if it exists; a missing table is not an error."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
