"""Session settings the jobs rely on, and the shared folder for intermediate tables."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: event dates and hours are UTC calendar values."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it so that lineage is
    cut on storage every executor can reach. The setting is read, never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        # A single-machine session may use a scratch folder of its own.
        path = tempfile.mkdtemp(prefix="clickweave-")
        logging.getLogger(__name__).warning("spark.checkpoint.dir unset; using local scratch folder %s", path)
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/clickweave/{name}-{uuid.uuid4().hex[:12]}"
