"""Intermediate tables that live no longer than the job that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.runtime import run_dir
from clickweave.sources.tables import write_table


class Scratch:
    """Tables in a fresh folder below the shared folder; :meth:`clear` removes that folder and nothing else."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._path = run_dir(spark, name)
        self._tables = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Store a table and scan it: cuts lineage, and later steps don't compute it again."""
        self._tables += 1
        return write_table(df, f"{self._path}/{self._tables}-{name}")

    def clear(self) -> None:
        """Remove all tables kept so far; frames that read them can't be used any more."""
        jvm = self._spark._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self._path)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
