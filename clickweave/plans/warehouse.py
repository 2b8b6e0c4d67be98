"""The star schema: declared tables with fixed types, reloads from staging, the full
cold-path refresh, and the published metric views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweave.operators import metrics
from clickweave.plans.layers import ColdPath
from clickweave.sources.tables import write_table

# Column types of the seven warehouse tables, in column order.
STAR_SCHEMA = {
    "dim_users": "user_key bigint, user_id string, subscription_tier string, device_type string, "
    "app_version string, behavioral_archetype string, churn_risk_score decimal(5,2), is_current int, "
    "valid_from timestamp, valid_to timestamp",
    "dim_content": "content_id string, title string, genre string, content_tier string, duration_seconds int, "
    "release_year int",
    "dim_date": "date_key int, calendar_date date, day_of_week string, day_of_week_num int, is_weekend int, "
    "week_number int, month_name string, year_num int",
    "dim_campaign": "campaign_id string, advertiser_id string, advertiser_name string, campaign_type string, "
    "budget_tier string, target_genres string",
    "fact_sessions": "session_id string, user_id string, device_type string, app_version string, "
    "session_start timestamp, session_end timestamp, duration_seconds int, event_count int, content_plays int, "
    "content_completes int, content_abandons int, searches int, ad_impressions int, ad_clicks int, "
    "conversions int, session_date date, session_hour int, is_bounce int",
    "fact_content_engagement": "engagement_id string, user_id string, session_id string, content_id string, "
    "event_type string, play_timestamp timestamp, watch_duration_seconds int, content_duration_seconds int, "
    "completion_rate decimal(5,2), is_completed int, is_abandoned int, content_quality string, "
    "engagement_date date",
    "fact_ad_attribution": "attribution_id string, user_id string, session_id string, campaign_id string, "
    "advertiser_id string, impression_event_id string, click_event_id string, conversion_event_id string, "
    "impression_timestamp timestamp, click_timestamp timestamp, conversion_timestamp timestamp, "
    "time_to_click_seconds int, time_to_conversion_seconds int, conversion_value decimal(10,2), "
    "attribution_date date",
}

# Columns that may not hold nulls; a null fails that table's load.
REQUIRED = {
    "dim_users": ("user_id", "valid_from"),
    "dim_content": ("content_id",),
    "dim_date": ("date_key",),
    "dim_campaign": ("campaign_id",),
    "fact_sessions": ("session_id",),
    "fact_content_engagement": ("engagement_id",),
    "fact_ad_attribution": ("attribution_id",),
}


def create_star_schema(spark: SparkSession, database: str, location: str) -> list[str]:
    """Declare the seven tables with fixed column types under ``location``; idempotent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = []
    for table, ddl in STAR_SCHEMA.items():
        name = f"{database}.{table}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet OPTIONS (compression 'zstd') LOCATION '{location}/{table}'")
        names.append(name)
    return names


class LoadError(ValueError):
    """A staging table broke a warehouse constraint; the target was left as it was."""


def load_from_staging(staging: DataFrame, table: str, required: tuple[str, ...] = ()) -> DataFrame:
    """Empty the target table and insert the staging rows cast to the target's types.

    Columns are matched by name. A null in a required column rejects the load before the
    target is touched; the check is one aggregation, not a collect of rows.
    """
    spark = staging.sparkSession
    target: StructType = spark.table(table).schema
    typed = staging.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    if required:
        nulls = typed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
        bad = [c for c in required if nulls[c]]
        if bad:
            raise LoadError(f"{table}: nulls in required columns {bad}")
    typed.write.insertInto(table, overwrite=True)
    return spark.table(table)


def staging_tables(cp: ColdPath) -> dict[str, DataFrame]:
    """The staging result for every warehouse table."""
    return {
        "dim_users": cp.users_scd2(),
        "dim_content": cp.content,
        "dim_date": cp.dates,
        "dim_campaign": cp.campaigns,
        "fact_sessions": cp.fact_sessions,
        "fact_content_engagement": cp.fact_engagement,
        "fact_ad_attribution": cp.fact_attribution,
    }


def load_warehouse(spark: SparkSession, staging: dict[str, DataFrame], database: str, location: str) -> DataFrame:
    """Declare the schema and reload every table; one row per table with its row count."""
    create_star_schema(spark, database, location)
    out = None
    for table, df in staging.items():
        loaded = load_from_staging(df, f"{database}.{table}", REQUIRED[table])
        row = loaded.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def cold_path_refresh(spark: SparkSession, data_dir: str, root: str, location: str, database: str = "clickweave_wh") -> DataFrame:
    """Run the cold path end to end, writing every layer in full, in dependency order.

    Layers go below ``root``, the warehouse tables below ``location``, which all runs share.

    Each stage reads the stored output of the stage before it, so lineage is cut at every
    layer and a failed stage restarts from stored files. Reruns overwrite every layer.
    """
    from clickweave.operators import cleaning, model, sessions

    cp = ColdPath(spark, data_dir)
    layers: list[tuple[str, DataFrame]] = []

    def keep(name: str, df: DataFrame) -> DataFrame:
        stored = write_table(df, f"{root}/{name}")
        layers.append((name, stored))
        return stored

    layers.append(("bronze", cp.bronze))
    tagged = cleaning.validate_events(cp.bronze)
    valid, dead = cleaning.split_dead_letter(tagged)
    valid = keep("valid", valid)
    keep("dead_letter", dead)
    deduped = keep("deduped", cleaning.dedup_events(valid))
    # One scan numbers flat sessions, activity-aware sessions and streaks; the table holds all three numbers.
    timelines = keep("aware_events", sessions.scan_timelines(model.fact_columns(deduped)))
    flat, aware = sessions.flat_rows(timelines), sessions.aware_rows(timelines)
    keep("flat_sessions", sessions.session_summary(flat, "computed_session_id", "session_number"))
    keep("aware_sessions", sessions.session_summary(aware, "computed_session_id_aware", "session_number_aware"))
    keep("viewing_streaks", sessions.streak_summary(timelines))
    users = keep("dim_users", model.scd2_initial(model.dim_users(aware), F.to_timestamp(F.lit("2026-03-16T00:00:00Z"))))
    content = keep("dim_content", model.dim_content(cp.source("content_catalog")))
    dates = keep("dim_date", model.dim_date(aware))
    campaigns = keep("dim_campaign", model.dim_campaign(cp.source("ad_campaigns")))
    fs = keep("fact_sessions", model.fact_sessions(aware))
    fce = keep("fact_content_engagement", model.fact_content_engagement(aware))
    faa = keep("fact_ad_attribution", model.fact_ad_attribution(model.typed_ad_events(aware)))
    staging = {
        "dim_users": users,
        "dim_content": content,
        "dim_date": dates,
        "dim_campaign": campaigns,
        "fact_sessions": fs,
        "fact_content_engagement": fce,
        "fact_ad_attribution": faa,
    }
    load_warehouse(spark, staging, database, location)
    out = None
    for name, df in layers:
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def metric_definitions(cp: ColdPath) -> dict[str, DataFrame]:
    """The six metrics that SQL users query, by the names of their views."""
    return {
        "vw_daily_active_users": metrics.daily_active_users(cp.fact_sessions),
        "vw_session_duration_distribution": metrics.session_duration_distribution(cp.fact_sessions),
        "vw_funnel_conversion": metrics.funnel_conversion(cp.fact_sessions),
        "vw_content_completion": metrics.content_completion(cp.fact_engagement, cp.content),
        "vw_campaign_attribution": metrics.campaign_attribution(cp.fact_attribution, cp.campaigns),
        "vw_user_engagement_by_archetype": metrics.engagement_by_archetype(cp.fact_sessions, cp.users_scd2()),
    }


def publish_metric_views(spark: SparkSession, cp: ColdPath) -> DataFrame:
    """Register the six metric definitions as views; re-registering replaces them."""
    out = None
    for name, df in metric_definitions(cp).items():
        df.createOrReplaceTempView(name)
        row = spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}")
        out = row if out is None else out.unionByName(row)
    return out
