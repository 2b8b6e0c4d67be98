"""Every stage of the cold path as a table with a lasting name, for anyone who works in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import cleaning, model, sessions
from clickweave.plans.layers import ColdPath
from clickweave.sources.scratch import Scratch
from clickweave.sources.tables import describe_catalog, write_table

#: Stage tables, then the staging tables that the warehouse is loaded from.
TABLES = (
    "silver_validated_events", "dead_letter_events", "silver_deduped_events", "silver_sessionized_events", "silver_sessions",
    "silver_sessionized_events_aware", "silver_sessions_aware", "silver_viewing_streaks", "dim_users_staging", "dim_content_staging",
    "dim_date_staging", "dim_campaign_staging", "fact_sessions_staging", "fact_content_engagement_staging", "fact_ad_attribution_staging",
)
FLAT_COLUMNS = ["event_id", "user_id", "ts", "gap_seconds", "is_new_session", "session_number", "computed_session_id"]
AWARE_COLUMNS = [
    "event_id", "user_id", "event_type", "ts", "gap_seconds", "is_content_continuation", "effective_timeout", "is_new_session_aware",
    "session_number_aware", "computed_session_id_aware",
]


def write_layers(spark: SparkSession, data_dir: str, database: str, location: str) -> None:
    """Run the cold path and store each stage in ``database``, every table in a folder of its name below ``location``.

    Each stage reads the stored one before it. A table is overwritten in full, so a second run
    leaves one copy of each and the same rows. With a lasting metastore the names outlive the
    application; without one, :func:`attach_layers` declares them again.
    """
    source = ColdPath(spark, data_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def save(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{database}.{name}", path=f"{location}/{name}")

    valid, dead = cleaning.split_dead_letter(source.tagged)
    valid = save("silver_validated_events", valid)
    save("dead_letter_events", dead)
    events = save("silver_deduped_events", cleaning.dedup_events(valid))
    # One scan numbers all sessions and streaks. The tables made from it lack columns that later stages read.
    scratch = Scratch(spark, "layers")
    timelines = scratch.keep(sessions.scan_timelines(model.fact_columns(events)), "timelines")
    flat, aware = sessions.flat_rows(timelines), sessions.aware_rows(timelines)
    save("silver_sessionized_events", flat.select(FLAT_COLUMNS))
    save("silver_sessions", sessions.session_summary(flat, "computed_session_id", "session_number"))
    save("silver_sessionized_events_aware", aware.select(AWARE_COLUMNS))
    save("silver_sessions_aware", sessions.session_summary(aware, "computed_session_id_aware", "session_number_aware"))
    save("silver_viewing_streaks", sessions.streak_summary(timelines))
    save("dim_users_staging", model.dim_users(aware))
    save("dim_content_staging", source.content)
    save("dim_date_staging", model.dim_date(events))
    save("dim_campaign_staging", source.campaigns)
    save("fact_sessions_staging", model.fact_sessions(aware))
    save("fact_content_engagement_staging", model.fact_content_engagement(aware))
    save("fact_ad_attribution_staging", model.fact_ad_attribution(model.typed_ad_events(aware)))
    scratch.clear()


def attach_layers(spark: SparkSession, database: str, location: str) -> None:
    """Declare the tables that :func:`write_layers` left below ``location``, where the catalog doesn't know them."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in TABLES:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} USING parquet LOCATION '{location}/{name}'")


def describe_layers(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of the stage tables: ``table_name, column_name, column_type, row_count``."""
    columns = describe_catalog(spark, database).where(F.col("table_name").isin(*TABLES))
    counts = None
    for name in TABLES:
        row = spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = row if counts is None else counts.union(row)
    return columns.join(counts, "table_name").select("table_name", "column_name", F.lower("data_type").alias("column_type"), "row_count")
