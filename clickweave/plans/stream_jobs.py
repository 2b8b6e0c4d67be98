"""Jobs over the broker feed and the stored warehouse: each takes (spark, data_dir).

Streaming jobs read ``event_messages.parquet`` of the data folder as a file stream,
process everything available with a checkpoint in a fresh run folder below the shared
folder (``spark.checkpoint.dir``), and return the stored result as a static DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import cleaning
from clickweave.plans import incremental, named_tables, refresh, release, warehouse
from clickweave.plans.layers import ColdPath
from clickweave.runtime import run_dir, shared_dir, use_utc
from clickweave.sources.messages import decode_messages
from clickweave.sources.tables import read_source, write_table
from clickweave.streaming import alerts, attribution, watchlist
from clickweave.streaming import jobs as sj
from clickweave.streaming.views import VIEWS, as_read, timed_events

# A pattern, so that a single file and a folder of part files both read as a stream.
MESSAGES = "event_messages.parque[t]"
DEFAULT_NOW = "2026-03-15T12:00:00Z"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return sj.message_stream(spark, f"{data_dir.rstrip('/')}/{MESSAGES}")


def ingest_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker messages decoded and appended to a bronze table, exactly once."""
    use_utc(spark)
    root = run_dir(spark, "ingest")
    sj.run_ingest(_stream(spark, data_dir), f"{root}/bronze", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/bronze")


def dual_write_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message written to the hot and the cold store; the union of both stores."""
    use_utc(spark)
    root = run_dir(spark, "dual-write")
    sj.run_dual_write(_stream(spark, data_dir), f"{root}/hot", f"{root}/cold", f"{root}/checkpoint")
    cols = ["stream_partition", "stream_offset", "event_id", "event_type"]
    hot = spark.read.parquet(f"{root}/hot").select(F.lit("hot").alias("store"), *cols)
    cold = spark.read.parquet(f"{root}/cold").select(F.lit("cold").alias("store"), *cols)
    return hot.unionByName(cold)


def _view(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    use_utc(spark)
    root = run_dir(spark, f"view-{view}")
    sj.run_view(_stream(spark, data_dir), view, f"{root}/view", f"{root}/checkpoint")
    return sj.read_view(spark, f"{root}/view", view)


def volume_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts per 5-minute bucket, maintained by a streaming aggregation."""
    return _view(spark, data_dir, "volume")


def violation_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and violations per 5-minute bucket, maintained by a streaming aggregation."""
    return _view(spark, data_dir, "violations")


def user_daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client sessions and events per user and day, maintained by a streaming aggregation."""
    return _view(spark, data_dir, "user_daily").select("user_id", "activity_date", "session_count", "event_count")


def ad_funnel_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad event counts per type and 5-minute bucket, maintained by a streaming aggregation."""
    return _view(spark, data_dir, "ad_funnel")


def _hot_views(spark: SparkSession, data_dir: str) -> dict[str, str]:
    use_utc(spark)
    root = run_dir(spark, "hot-views")
    return sj.run_hot_views(lambda: _stream(spark, data_dir), root)


def maintain_hot_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and maintain the four hot views; the stored violation view as read."""
    paths = _hot_views(spark, data_dir)
    return sj.read_view(spark, paths["violations"], "violations")


def latest_volume_buckets(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """The most recent buckets of the stored volume view, latest first."""
    from pyspark.sql import Window

    paths = _hot_views(spark, data_dir)
    view = sj.read_view(spark, paths["volume"], "volume")
    order = F.desc("bucket_start")
    return view.orderBy(order).limit(n).select(
        F.row_number().over(Window.orderBy(order)).cast("int").alias("rank"), "bucket_start", "event_count"
    )


def _batch_view(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    """A hot view computed over the whole feed as a batch (same definition as the stream)."""
    use_utc(spark)
    return as_read(view, VIEWS[view](timed_events(decode_messages(read_source(spark, data_dir, "event_messages")))))


def violation_alert(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """One alert row when the last ten minutes' violation rate exceeds two percent."""
    return alerts.violation_alert(_batch_view(spark, data_dir, "violations"), now)


def violation_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The violation alert replayed at every five-minute check."""
    return alerts.violation_alert_history(_batch_view(spark, data_dir, "violations"))


def volume_drop_alert(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """An alert row when traffic fell silent after recent activity."""
    return alerts.volume_drop_alert(_batch_view(spark, data_dir, "volume"), now)


def user_churn_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose daily activity drops against their own baseline."""
    return alerts.user_churn_alert(_batch_view(spark, data_dir, "user_daily"))


def streaming_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated events dropped from the live feed; the first copy received per id."""
    use_utc(spark)
    root = run_dir(spark, "stream-dedup")
    sj.run_stream_dedup(_stream(spark, data_dir), f"{root}/dedup", f"{root}/checkpoint")
    return sj.read_stream_dedup(spark, f"{root}/dedup")


def streaming_flat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat 30-minute sessions maintained over the live feed."""
    use_utc(spark)
    root = run_dir(spark, "stream-sessions")
    sj.run_stream_sessions(_stream(spark, data_dir), root, f"{root}/checkpoint")
    return sj.read_stream_sessions(spark, root)


def streaming_ad_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of impressions, clicks and conversions maintained over the live feed, without a time limit."""
    use_utc(spark)
    root = run_dir(spark, "stream-attribution")
    sj.run_ad_attribution(_stream(spark, data_dir), root, f"{root}/checkpoint")
    return attribution.read_chains(spark, root)


def continue_watching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's unfinished titles and where to resume them, maintained over the live feed."""
    use_utc(spark)
    root = run_dir(spark, "watch-lists")
    sj.run_watch_lists(_stream(spark, data_dir), root, f"{root}/checkpoint")
    return watchlist.read_watch_lists(spark, root)


def incremental_dedup_merge(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-09T00:00:00Z") -> DataFrame:
    """Deduplicated events before the cutoff, upserted with the valid rows arriving after it."""
    cp = ColdPath(spark, data_dir)
    c = F.to_timestamp(F.lit(cutoff))
    old = cp.bronze.filter(F.col("ingested_at") < c)
    new = cp.bronze.filter(F.col("ingested_at") >= c)
    old_valid, _ = cleaning.split_dead_letter(cleaning.validate_events(old))
    new_valid, _ = cleaning.split_dead_letter(cleaning.validate_events(new))
    path = f"{run_dir(spark, 'incremental-dedup')}/deduped"
    incremental.write_deduplicated(cleaning.dedup_events(old_valid), path)
    incremental.upsert_deduplicated(spark, path, new_valid)
    cols = ["event_id", "user_id", "session_id", "event_type", "event_timestamp", "device_type", "app_version",
            "properties", "ts", "ingested_at"]
    return spark.read.parquet(path).select(*cols)


def incremental_warehouse_refresh(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-09T00:00:00Z") -> DataFrame:
    """All event tables built from the rows before the cutoff, then brought up to date with the rest; changes per table."""
    bronze = read_source(use_utc(spark), data_dir, "bronze_events")
    early = F.col("ingested_at") < F.to_timestamp(F.lit(cutoff))
    tables = refresh.StoredTables(spark, run_dir(spark, "incremental-refresh"))
    tables.build(bronze.where(early))
    return tables.apply(bronze.where(~early))


def erase_users(spark: SparkSession, data_dir: str, user_ids: tuple[str, ...] = ("user_0000000",)) -> DataFrame:
    """Erase users from a stored copy of the cold path, raw rows included; rows per layer before and after."""
    cp = ColdPath(spark, data_dir)
    root = run_dir(spark, "erasure")
    tables = refresh.StoredTables(spark, root)
    tables.store_bronze(cp.bronze)
    tables.build(cp.bronze)
    catalogs = {n: write_table(df, f"{root}/{n}").count() for n, df in (("dim_content", cp.content), ("dim_campaign", cp.campaigns))}
    before = tables.layer_counts()
    tables.erase_users(list(user_ids))
    after = tables.layer_counts() | catalogs
    rows = [(layer, n, after[layer]) for layer, n in (before | catalogs).items()]
    return spark.createDataFrame(rows, "layer string, rows_before long, rows_after long")


def named_layer_tables(spark: SparkSession, data_dir: str, database: str = "clickweave_layers") -> DataFrame:
    """Every stage of the cold path stored under its lasting name; the tables' columns as a later session finds them."""
    named_tables.write_layers(spark, data_dir, database, f"{shared_dir(spark)}/clickweave/{database}")
    return named_tables.describe_layers(spark.newSession(), database)


def release_metric_views(spark: SparkSession, data_dir: str, known_faults: tuple[str, ...] = release.KNOWN_FAULTS) -> DataFrame:
    """Reconcile all layers, then publish the metric views for later sessions unless a check blocks."""
    return release.release_metric_views(spark, data_dir, known_faults)


def load_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the star schema and reload every table from its staging result."""
    cp = ColdPath(spark, data_dir, store_aware=True)
    return warehouse.load_warehouse(spark, warehouse.staging_tables(cp), "clickweave_wh", f"{shared_dir(spark)}/clickweave/warehouse")


def cold_path_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cold path from bronze to the star schema; rows per stored layer."""
    use_utc(spark)
    return warehouse.cold_path_refresh(spark, data_dir, run_dir(spark, "cold-path"), f"{shared_dir(spark)}/clickweave/warehouse")


def publish_metric_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six metric views registered for SQL users, with their row counts."""
    return warehouse.publish_metric_views(spark, ColdPath(spark, data_dir, store_aware=True))
