"""Star-schema dimensions and facts built from activity-aware sessionized events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.numeric import ratio_half_up
from clickweave.functions.payload import extract_properties, payload_struct
from clickweave.functions.text import pack_id, unpack_id
from clickweave.functions.timeparse import epoch_seconds
from clickweave.operators.sequencing import ordered_scan
from clickweave.schemas import AD_EVENTS, SUBSCRIPTION_TIERS

SESSION_ID = "computed_session_id_aware"
ENGAGEMENT_EVENTS = ("content_play", "content_complete", "content_abandon")

# Payload keys that the facts are made of, with their types.
ENGAGEMENT_FIELDS = {
    "content_id": "string",
    "position_seconds": "int",
    "watch_duration_seconds": "int",
    "content_duration_seconds": "int",
    "content_quality": "string",
}
AD_FIELDS = {
    "campaign_id": "string",
    "advertiser_id": "string",
    "impression_event_id": "string",
    "click_event_id": "string",
    "conversion_value": "decimal(10,2)",
}

# Session-count ladders for the user dimension: (minimum sessions, label).
ARCHETYPES = ((40, "power", "premium"), (10, "regular", "basic"), (3, "casual", "free"))
FALLBACK_ARCHETYPE = ("low_activity", "basic")
CHURN_RISK = ((40, 0.05), (20, 0.15), (10, 0.35), (3, 0.65))
FALLBACK_CHURN_RISK = 0.90


def fact_payload() -> Column:
    """The payload of events that become facts; null for all others."""
    return F.when(F.col("event_type").isin(*ENGAGEMENT_EVENTS, *AD_EVENTS), F.col("properties"))


def fact_columns(events: DataFrame) -> DataFrame:
    """Events with what sessions, dimensions and facts are made of; payloads keep the keys that facts read."""
    kept = [c for c in ("event_id", "user_id", "event_type", "ts", "device_type", "app_version") if c in events.columns]
    read = F.to_json(payload_struct(fact_payload(), (*ENGAGEMENT_FIELDS, *AD_FIELDS))).alias("properties")
    return events.select(*kept, *[read] * ("properties" in events.columns))


def dim_date(events: DataFrame, ts: str = "ts") -> DataFrame:
    """One row per UTC day from the first to the last event's date, both included."""
    bounds = events.agg(F.min(F.to_date(ts)).alias("lo"), F.max(F.to_date(ts)).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("calendar_date"))
    d = F.col("calendar_date")
    dow = (F.weekday(d) + 1).cast("int")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d,
        F.date_format(d, "EEEE").alias("day_of_week"),
        dow.alias("day_of_week_num"),
        F.when(dow >= 6, 1).otherwise(0).cast("int").alias("is_weekend"),
        F.weekofyear(d).cast("int").alias("week_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.year(d).cast("int").alias("year_num"),
    )


def _one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One row per non-null key; of rows that differ, always the same one, the smallest column by column."""
    others = [c for c in rows.columns if c != key]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*others)).alias("_row")).select(key, "_row.*")


def dim_content(catalog: DataFrame) -> DataFrame:
    """Conform a title catalog: one row per content id, values copied as delivered."""
    return (
        _one_per_key(catalog, "content_id")
        .select(
            "content_id",
            "title",
            "genre",
            "content_tier",
            F.col("duration_seconds").cast("int"),
            F.col("release_year").cast("int"),
        )
    )


def dim_campaign(campaigns: DataFrame) -> DataFrame:
    """Conform a campaign list; target genres become comma-joined text in list order."""
    genres = F.col("target_genres")
    return (
        _one_per_key(campaigns, "campaign_id")
        .select(
            "campaign_id",
            "advertiser_id",
            "advertiser_name",
            "campaign_type",
            "budget_tier",
            F.when(genres.isNotNull(), F.concat_ws(",", genres)).alias("target_genres"),
        )
    )


def _ladder(s: Column, steps, fallback) -> Column:
    expr = None
    for threshold, value in steps:
        expr = F.when(s >= threshold, F.lit(value)) if expr is None else expr.when(s >= threshold, F.lit(value))
    return expr.otherwise(F.lit(fallback))


def dim_users(
    aware: DataFrame,
    archetypes=ARCHETYPES,
    fallback=FALLBACK_ARCHETYPE,
    churn_risk=CHURN_RISK,
    fallback_risk=FALLBACK_CHURN_RISK,
) -> DataFrame:
    """One row per user: first device and version, session count and derived labels.

    Device and version are those of the user's earliest event by ``(ts, event_id)``; the
    session count is the user's number of activity-aware sessions. Thresholds are
    parameters.
    """
    per_user = aware.groupBy("user_id").agg(
        F.min_by(F.struct("device_type", "app_version"), F.struct("ts", "event_id")).alias("first"),
        F.max("session_number_aware").alias("session_count"),
    )
    s = F.col("session_count")
    return per_user.select(
        "user_id",
        F.col("first.device_type").alias("device_type"),
        F.col("first.app_version").alias("app_version"),
        s.cast("long").alias("session_count"),
        _ladder(s, [(t, a) for t, a, _ in archetypes], fallback[0]).alias("behavioral_archetype"),
        _ladder(s, [(t, tier) for t, _, tier in archetypes], fallback[1]).alias("subscription_tier"),
        _ladder(s, churn_risk, fallback_risk).cast("decimal(5,2)").alias("churn_risk_score"),
    )


def scd2_initial(users: DataFrame, valid_from) -> DataFrame:
    """Stamp dimension rows as the first version of a slowly changing dimension.

    ``user_key`` is a 64-bit hash of (user_id, valid_from): stable across reruns.
    """
    vf = F.lit(valid_from).cast("timestamp")
    return users.select(
        F.xxhash64("user_id", vf).alias("user_key"),
        "user_id",
        "subscription_tier",
        "device_type",
        "app_version",
        "behavioral_archetype",
        "churn_risk_score",
        F.lit(1).cast("int").alias("is_current"),
        vf.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )


def scd2_current(dim: DataFrame) -> DataFrame:
    """Current rows of a slowly changing dimension."""
    return dim.filter(F.col("is_current") == 1)


def apply_subscription_changes(users: DataFrame, aware: DataFrame, tiers=SUBSCRIPTION_TIERS) -> DataFrame:
    """Dated versions of each user's row from subscription change events.

    Version 1 starts at the user's first event. A change to a known tier that differs
    from the current tier opens a version and closes the previous one. A change to the
    tier already current is ignored, so it is enough to compare each change with the row
    just before it.
    """
    firsts = aware.groupBy("user_id").agg(F.min("ts").alias("ts"))
    base = users.join(firsts, "user_id").select(
        "user_id",
        "ts",
        F.lit(0).alias("kind"),
        F.lit("").alias("event_id"),
        "subscription_tier",
        "behavioral_archetype",
    )
    changes = extract_properties(
        aware.filter(F.col("event_type") == "subscription_change"), {"new_tier": "string"}
    ).filter(F.col("new_tier").isin(*tiers))
    archetype = users.select("user_id", "behavioral_archetype")
    change_rows = changes.join(archetype, "user_id").select(
        "user_id",
        "ts",
        F.lit(1).alias("kind"),
        "event_id",
        F.col("new_tier").alias("subscription_tier"),
        "behavioral_archetype",
    )
    # Order within a user: time, the starting row before changes, then event id.
    seq = base.unionByName(change_rows).withColumn("__order", F.concat(F.col("kind").cast("string"), "event_id"))

    def opens(prev, cur) -> Column:
        new_tier = ~cur("subscription_tier").eqNullSafe(prev("subscription_tier"))
        return F.when(prev("ts").isNull() | (cur("kind") == 0) | new_tier, 1).otherwise(0)

    # The skew-safe ordered scan gives the previous row and the running count of versions
    # without sending all of one user's rows to one task.
    scanned = ordered_scan(seq, "user_id", "ts", "__order", ["subscription_tier", "kind"], {"opens": opens}, ("opens",))
    opened = scanned.filter(F.col("opens") == 1).select(
        "user_id",
        F.col("opens_number").cast("long").alias("version"),
        "subscription_tier",
        "behavioral_archetype",
        F.col("ts").alias("valid_from"),
    )
    # Version v ends where version v + 1 starts; (user, version) keys are unique.
    ends = opened.select("user_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return opened.join(ends, ["user_id", "version"], "left").withColumn(
        "is_current", F.when(F.col("valid_to").isNull(), 1).otherwise(0).cast("int")
    )


def _count_type(t: str) -> Column:
    return F.count_if(F.col("event_type") == t).cast("int")


def fact_sessions(aware: DataFrame) -> DataFrame:
    """One row per activity-aware session with bounds, per-type counts and a bounce flag."""
    g = aware.groupBy("user_id", "session_number_aware").agg(
        F.any_value(pack_id(SESSION_ID)).alias("session_id"),
        F.min("device_type").alias("device_type"),
        F.min("app_version").alias("app_version"),
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).cast("int").alias("event_count"),
        _count_type("content_play").alias("content_plays"),
        _count_type("content_complete").alias("content_completes"),
        _count_type("content_abandon").alias("content_abandons"),
        _count_type("search").alias("searches"),
        _count_type("ad_impression").alias("ad_impressions"),
        _count_type("ad_click").alias("ad_clicks"),
        _count_type("conversion").alias("conversions"),
    )
    return g.select(
        unpack_id("session_id").alias("session_id"),
        "user_id",
        "device_type",
        "app_version",
        "session_start",
        "session_end",
        (epoch_seconds("session_end") - epoch_seconds("session_start")).cast("int").alias("duration_seconds"),
        "event_count",
        "content_plays",
        "content_completes",
        "content_abandons",
        "searches",
        "ad_impressions",
        "ad_clicks",
        "conversions",
        F.to_date("session_start").alias("session_date"),
        F.hour("session_start").cast("int").alias("session_hour"),
        F.when(F.col("event_count") == 1, 1).otherwise(0).cast("int").alias("is_bounce"),
    )


def fact_content_engagement(aware: DataFrame) -> DataFrame:
    """One row per play, complete or abandon with watched time and completion rate.

    Watched seconds: ``watch_duration_seconds`` on a complete, ``position_seconds`` on an
    abandon, null on a play. Completion = min(1, watched / length), half-up to 2 decimals,
    null unless watched is known and the length is positive.
    """
    plays = aware.filter(F.col("event_type").isin(*ENGAGEMENT_EVENTS))
    p = extract_properties(plays.select("event_id", "user_id", SESSION_ID, "event_type", "ts", "properties"), ENGAGEMENT_FIELDS)
    t = F.col("event_type")
    watched = (
        F.when(t == "content_complete", F.col("watch_duration_seconds"))
        .when(t == "content_abandon", F.col("position_seconds"))
        .cast("int")
    )
    length = F.col("content_duration_seconds")
    rate = F.when(
        watched.isNotNull() & (length > 0),
        F.least(ratio_half_up(watched, length, 2), F.lit(1).cast("decimal(38,2)")),
    ).try_cast("decimal(5,2)")
    return p.select(
        F.col("event_id").alias("engagement_id"),
        "user_id",
        F.col(SESSION_ID).alias("session_id"),
        "content_id",
        "event_type",
        F.col("ts").alias("play_timestamp"),
        watched.alias("watch_duration_seconds"),
        length.alias("content_duration_seconds"),
        rate.alias("completion_rate"),
        F.when(t == "content_complete", 1).otherwise(0).cast("int").alias("is_completed"),
        F.when(t == "content_abandon", 1).otherwise(0).cast("int").alias("is_abandoned"),
        "content_quality",
        F.to_date("ts").alias("engagement_date"),
    )


def typed_ad_events(aware: DataFrame) -> DataFrame:
    """Impressions, clicks and conversions as typed rows with their parent event ids."""
    ads = aware.filter(F.col("event_type").isin(*AD_EVENTS))
    p = extract_properties(ads.select("event_id", "event_type", "user_id", SESSION_ID, "ts", "properties"), AD_FIELDS)
    t = F.col("event_type")
    return p.select(
        "event_id",
        "event_type",
        "user_id",
        F.col(SESSION_ID).alias("session_id"),
        "ts",
        "campaign_id",
        "advertiser_id",
        F.when(t == "ad_click", F.col("impression_event_id")).alias("impression_event_id"),
        F.when(t == "conversion", F.col("click_event_id")).alias("click_event_id"),
        F.when(t == "conversion", F.col("conversion_value")).alias("conversion_value"),
    )


def fact_ad_attribution(typed: DataFrame) -> DataFrame:
    """Every impression with its clicks, and each click with its conversions.

    Two left equi-joins on parent ids, with no time window; an impression with two clicks
    gives two rows, and orphan clicks with their conversions drop out. Neither side is
    forced to broadcast: clicks grow with the data.
    """
    t = F.col("event_type")
    imp = typed.filter(t == "ad_impression").select(
        F.col("event_id").alias("impression_event_id"),
        "user_id",
        "session_id",
        "campaign_id",
        "advertiser_id",
        F.col("ts").alias("impression_timestamp"),
    )
    clk = typed.filter((t == "ad_click") & F.col("impression_event_id").isNotNull()).select(
        F.col("impression_event_id").alias("__imp"),
        F.col("event_id").alias("click_event_id"),
        F.col("ts").alias("click_timestamp"),
    )
    cnv = typed.filter((t == "conversion") & F.col("click_event_id").isNotNull()).select(
        F.col("click_event_id").alias("__clk"),
        F.col("event_id").alias("conversion_event_id"),
        F.col("ts").alias("conversion_timestamp"),
        "conversion_value",
    )
    # Clicks first: most impressions have none, and their null keys would meet in one task.
    followed = clk.join(cnv, clk.click_event_id == cnv.__clk, "left")
    chain = imp.join(followed, imp.impression_event_id == followed.__imp, "left")
    return chain.select(
        F.col("impression_event_id").alias("attribution_id"),
        "user_id",
        "session_id",
        "campaign_id",
        "advertiser_id",
        "impression_event_id",
        "click_event_id",
        "conversion_event_id",
        "impression_timestamp",
        "click_timestamp",
        "conversion_timestamp",
        (epoch_seconds("click_timestamp") - epoch_seconds("impression_timestamp")).cast("int").alias(
            "time_to_click_seconds"
        ),
        (epoch_seconds("conversion_timestamp") - epoch_seconds("click_timestamp")).cast("int").alias(
            "time_to_conversion_seconds"
        ),
        "conversion_value",
        F.to_date("impression_timestamp").alias("attribution_date"),
    )
