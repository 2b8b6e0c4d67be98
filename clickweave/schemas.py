"""Event envelope, event types and payload keys of the clickstream."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The twelve event types a client can send.
EVENT_TYPES = (
    "page_view",
    "search",
    "content_play",
    "content_pause",
    "content_resume",
    "content_complete",
    "content_abandon",
    "ad_impression",
    "ad_click",
    "conversion",
    "add_to_watchlist",
    "subscription_change",
)

# Playback events: a run of these is a viewing streak and stretches a session's timeout.
CONTENT_EVENTS = (
    "content_play",
    "content_pause",
    "content_resume",
    "content_complete",
    "content_abandon",
)

AD_EVENTS = ("ad_impression", "ad_click", "conversion")

# Payload keys each event type carries; content_quality is sent only by app version 2.3.0.
PAYLOAD_KEYS = {
    "page_view": ("page", "referrer"),
    "search": ("query_text", "result_count", "search_type"),
    "content_play": ("content_id", "genre", "position_seconds"),
    "content_pause": ("content_id", "position_seconds"),
    "content_resume": ("content_id", "position_seconds"),
    "content_complete": ("content_id", "genre", "watch_duration_seconds", "content_duration_seconds"),
    "content_abandon": ("content_id", "genre", "position_seconds", "content_duration_seconds", "abandon_reason"),
    "ad_impression": ("campaign_id", "advertiser_id", "ad_format", "placement"),
    "ad_click": ("campaign_id", "advertiser_id", "landing_url", "impression_event_id"),
    "conversion": ("campaign_id", "advertiser_id", "conversion_type", "conversion_value", "click_event_id"),
    "add_to_watchlist": ("content_id", "genre"),
    "subscription_change": ("old_tier", "new_tier", "change_reason"),
}
QUALITY_KEY = "content_quality"
QUALITY_VERSION = "2.3.0"

SUBSCRIPTION_TIERS = ("free", "basic", "premium")

ENVELOPE_FIELDS = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "event_timestamp",
    "device_type",
    "app_version",
    "properties",
)

# Every envelope field is nullable text; properties is JSON text, never a parsed struct.
ENVELOPE_SCHEMA = StructType([StructField(name, StringType()) for name in ENVELOPE_FIELDS])

BRONZE_SCHEMA = StructType(ENVELOPE_SCHEMA.fields + [StructField("ingested_at", TimestampType())])

MESSAGE_SCHEMA = StructType(
    [
        StructField("stream_partition", IntegerType()),
        StructField("stream_offset", LongType()),
        StructField("enqueued_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

CONTENT_CATALOG_SCHEMA = StructType(
    [
        StructField("content_id", StringType()),
        StructField("title", StringType()),
        StructField("genre", StringType()),
        StructField("content_tier", StringType()),
        StructField("duration_seconds", IntegerType()),
        StructField("release_year", IntegerType()),
    ]
)

AD_CAMPAIGNS_SCHEMA = StructType(
    [
        StructField("campaign_id", StringType()),
        StructField("advertiser_id", StringType()),
        StructField("advertiser_name", StringType()),
        StructField("campaign_type", StringType()),
        StructField("budget_tier", StringType()),
        StructField("target_genres", ArrayType(StringType())),
    ]
)
