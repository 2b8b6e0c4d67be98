"""Publishing metric views for all later sessions, behind the reconciliation of all layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.plans.jobs import reconcile
from clickweave.plans.layers import StoredColdPath
from clickweave.plans.warehouse import metric_definitions
from clickweave.runtime import run_dir, shared_dir, use_utc
from clickweave.sources.tables import write_table

#: Checks that fail on faults which arriving events can carry, such as a click on an unknown campaign.
KNOWN_FAULTS = (
    "check_row_counts.fact_ad_attribution", "check_unique_keys.fact_ad_attribution", "check_chain_campaigns.all",
    "check_orphans.engagement_content", "check_orphans.attribution_campaign", "check_orphans.clicks_impressions",
    "check_fact_rules.null_content_id", "check_fact_rules.null_campaign_id", "check_fact_rules.completion_out_of_range",
    "check_fact_rules.negative_time_to_click", "check_fact_rules.negative_time_to_conversion", "check_fact_rules.negative_conversion_value",
)
DATABASE = "clickweave_metrics"


def publish(metrics: dict[str, DataFrame], database: str, location: str) -> None:
    """Store each metric as a table and point the view of its name at it; an earlier version is replaced.

    The views read stored rows, so a query costs a scan of a few rows, and all queries between
    two releases agree.
    """
    spark = next(iter(metrics.values())).sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, rows in metrics.items():
        table = name.removeprefix("vw_")
        write_table(rows, f"{database}.{table}", path=f"{location}/{table}")
        spark.sql(f"CREATE OR REPLACE VIEW default.{name} AS SELECT * FROM {database}.{table}")


def release_metric_views(spark: SparkSession, data_dir: str, known_faults: tuple[str, ...] = KNOWN_FAULTS) -> DataFrame:
    """Publish the metric views if no check fails beyond ``known_faults``; else leave earlier views as they were.

    Returns one row per view: ``view_name, published, row_count`` (as a later session counts
    them, null when not published), ``blocking_fails, known_fails``.
    """
    layers = StoredColdPath(use_utc(spark), data_dir, run_dir(spark, "release"))
    known = F.col("check_name").isin(*known_faults)
    blocking, tolerated = reconcile(layers).where("status = 'FAIL'").agg(F.count_if(~known), F.count_if(known)).first()
    metrics = metric_definitions(layers)
    if not blocking:
        publish(metrics, DATABASE, f"{shared_dir(spark)}/clickweave/{DATABASE}")
    later = spark.newSession()
    rows = [(name, not blocking, None if blocking else later.table(f"default.{name}").count(), blocking, tolerated) for name in metrics]
    return spark.createDataFrame(rows, "view_name string, published boolean, row_count long, blocking_fails long, known_fails long")
