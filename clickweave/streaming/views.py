"""Hot-path views. One definition serves static and streaming DataFrames alike.

A stream keeps the counts of ``VIEWS``; ``as_read`` turns them into the rows users see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.text import blank_to_null, is_blank
from clickweave.functions.timeparse import parse_event_time

BUCKET = "5 minutes"
AD_TYPES = ("ad_impression", "ad_click", "conversion")

# Key columns of each view as stored: it holds one current row per key.
VIEW_KEYS = {
    "volume": ["bucket_start"],
    "violations": ["bucket_start"],
    "user_daily": ["user_id", "activity_date", "session_id"],
    "ad_funnel": ["event_type", "bucket_start"],
}


def timed_events(decoded: DataFrame) -> DataFrame:
    """Decoded events with a readable event time; rows with unreadable times are dropped."""
    return decoded.withColumn("ts", parse_event_time("event_timestamp")).filter(F.col("ts").isNotNull())


def _bucket() -> F.Column:
    return F.window("ts", BUCKET).start.alias("bucket_start")


def volume_view(events: DataFrame) -> DataFrame:
    """Event count per 5-minute bucket; repeats count each time."""
    return events.groupBy(_bucket()).agg(F.count(F.lit(1)).alias("event_count"))


def violation_view(events: DataFrame) -> DataFrame:
    """Rows and rows missing a user or a type (each once) per 5-minute bucket."""
    bad = is_blank("user_id") | is_blank("event_type")
    return events.groupBy(_bucket()).agg(F.count(F.lit(1)).alias("total"), F.count_if(bad).alias("violations"))


def user_session_view(events: DataFrame) -> DataFrame:
    """Events per user, day and client session; rows without a session share a null one."""
    return events.groupBy(
        blank_to_null("user_id").alias("user_id"), F.to_date("ts").alias("activity_date"), blank_to_null("session_id").alias("session_id")
    ).agg(F.count(F.lit(1)).alias("event_count"))


def user_days(user_sessions: DataFrame) -> DataFrame:
    """Distinct client sessions and events per user and day, added up from those per session."""
    return user_sessions.groupBy("user_id", "activity_date").agg(
        F.count("session_id").alias("session_count"), F.sum("event_count").alias("event_count")
    )


def ad_funnel_view(events: DataFrame) -> DataFrame:
    """Impressions, clicks and conversions per 5-minute bucket."""
    ads = events.filter(F.col("event_type").isin(*AD_TYPES))
    return ads.groupBy("event_type", _bucket()).agg(F.count(F.lit(1)).alias("event_count"))


VIEWS = {
    "volume": volume_view,
    "violations": violation_view,
    "user_daily": user_session_view,
    "ad_funnel": ad_funnel_view,
}


def as_read(view: str, rows: DataFrame) -> DataFrame:
    """The view's rows from its current counts: user days are added up from their sessions."""
    return user_days(rows) if view == "user_daily" else rows
