"""Business metrics over the session, engagement and attribution facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.numeric import pct_half_up, ratio_half_up, trunc_div
from clickweave.operators.sequencing import ordered_scan
from clickweave.operators.totals import attach_totals

# Session duration buckets: (upper bound in seconds, exclusive, label); the rest is 60+ min.
DURATION_BUCKETS = (
    (60, "01: 0-1 min"),
    (300, "02: 1-5 min"),
    (900, "03: 5-15 min"),
    (1800, "04: 15-30 min"),
    (3600, "05: 30-60 min"),
)
LAST_BUCKET = "06: 60+ min"


def _n() -> Column:
    return F.count(F.lit(1))


def _trunc_mean(c: str) -> Column:
    """Mean of non-null values truncated toward zero to an integer; null when none."""
    return trunc_div(F.sum(c), F.count(c)).cast("int")


def _mean_decimal(c: str, scale: int, precision: int, src_scale: int = 0) -> Column:
    """Mean of non-null values rounded half-up, exact; ``src_scale`` for decimal inputs."""
    units = F.sum(F.col(c) * (10**src_scale)).cast("long") if src_scale else F.sum(c)
    if src_scale == 0:
        return ratio_half_up(units, F.count(c), scale, precision)
    return ratio_half_up(units, F.count(c) * (10**src_scale), scale, precision)


def daily_active_users(fs: DataFrame) -> DataFrame:
    """Per session start date: distinct users, sessions, bounces and bounce rate."""
    g = fs.groupBy(F.col("session_date").alias("activity_date")).agg(
        F.countDistinct("user_id").alias("dau"),
        _n().alias("total_sessions"),
        F.count_if(F.col("is_bounce") == 1).alias("bounce_sessions"),
    )
    return g.withColumn("bounce_rate_pct", pct_half_up("bounce_sessions", "total_sessions"))


def duration_bucket(c: str = "duration_seconds") -> Column:
    d = F.col(c)
    expr = None
    for bound, label in DURATION_BUCKETS:
        expr = F.when(d < bound, label) if expr is None else expr.when(d < bound, label)
    return expr.otherwise(LAST_BUCKET)


def session_duration_distribution(fs: DataFrame) -> DataFrame:
    """Sessions per duration bucket with truncated mean duration and distinct users."""
    return fs.groupBy(duration_bucket().alias("duration_bucket")).agg(
        _n().alias("session_count"),
        _trunc_mean("duration_seconds").alias("avg_duration_in_bucket"),
        F.countDistinct("user_id").alias("unique_users"),
    )


def funnel_conversion(fs: DataFrame) -> DataFrame:
    """Share of all sessions with a search, play, complete or conversion (parallel rates)."""
    stages = [("search", "searches"), ("play", "content_plays"), ("complete", "content_completes"),
              ("conversion", "conversions")]
    g = fs.agg(_n().alias("total_sessions"), *[F.count_if(F.col(c) > 0).alias(f"sessions_with_{s}") for s, c in stages])
    return g.select(
        "*", *[pct_half_up(f"sessions_with_{s}", "total_sessions").alias(f"{s}_rate_pct") for s, _ in stages]
    )


def content_completion(fce: DataFrame, content: DataFrame) -> DataFrame:
    """Completion and abandonment per genre and tier of titles found in the dimension."""
    j = fce.join(content.select("content_id", "genre", "content_tier"), "content_id")
    g = j.groupBy("genre", "content_tier").agg(
        _n().alias("total_interactions"),
        F.sum("is_completed").cast("long").alias("completed"),
        F.sum("is_abandoned").cast("long").alias("abandoned"),
        _mean_decimal("completion_rate", 2, 5, src_scale=2).alias("avg_completion_rate"),
        _trunc_mean("watch_duration_seconds").alias("avg_watch_duration_sec"),
    )
    return g.select(
        "genre",
        "content_tier",
        "total_interactions",
        "completed",
        "abandoned",
        (F.col("total_interactions") - F.col("completed") - F.col("abandoned")).alias("plays_only"),
        "avg_completion_rate",
        "avg_watch_duration_sec",
    )


def _attribution_aggs() -> list[Column]:
    return [
        _n().alias("impressions"),
        F.count("click_event_id").alias("clicks"),
        F.count("conversion_event_id").alias("conversions"),
        F.sum("conversion_value").cast("decimal(12,2)").alias("total_conversion_value"),
    ]


def _rates() -> list[Column]:
    return [
        pct_half_up("clicks", "impressions").alias("click_through_rate_pct"),
        pct_half_up("conversions", "clicks").alias("conversion_rate_pct"),
    ]


def campaign_attribution(faa: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign in the dimension: funnel counts, rates, value and mean latencies."""
    dims = campaigns.select("campaign_id", "advertiser_name", "campaign_type", "budget_tier")
    g = faa.groupBy("campaign_id").agg(
        *_attribution_aggs(),
        _trunc_mean("time_to_click_seconds").alias("avg_time_to_click_sec"),
        _trunc_mean("time_to_conversion_seconds").alias("avg_time_to_conv_sec"),
    )
    return g.join(dims, "campaign_id").select(
        "campaign_id",
        "advertiser_name",
        "campaign_type",
        "budget_tier",
        "impressions",
        "clicks",
        "conversions",
        *_rates(),
        "total_conversion_value",
        "avg_time_to_click_sec",
        "avg_time_to_conv_sec",
    )


def campaign_type_performance(faa: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Funnel counts, rates and conversion value per campaign type, highest value first.

    Attribution rows are pre-aggregated per campaign before meeting the campaign list, so
    the join carries one row per campaign instead of one per impression.
    """
    per_campaign = faa.groupBy("campaign_id").agg(
        _n().alias("impressions"),
        F.count("click_event_id").alias("clicks"),
        F.count("conversion_event_id").alias("conversions"),
        F.sum("conversion_value").alias("value"),
    )
    j = per_campaign.join(campaigns.select("campaign_id", "campaign_type"), "campaign_id")
    g = j.groupBy("campaign_type").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum("value").cast("decimal(12,2)").alias("total_conversion_value"),
    )
    return g.select(
        "campaign_type", "impressions", "clicks", "conversions", *_rates(), "total_conversion_value"
    ).orderBy(F.desc_nulls_last("total_conversion_value"), "campaign_type")


def engagement_by_archetype(fs: DataFrame, users_scd2: DataFrame) -> DataFrame:
    """Session engagement per archetype and tier, over current user rows only."""
    current = users_scd2.filter(F.col("is_current") == 1).select(
        "user_id", "behavioral_archetype", "subscription_tier"
    )
    j = fs.join(current, "user_id")
    g = j.groupBy("behavioral_archetype", "subscription_tier").agg(
        F.countDistinct("user_id").alias("users"),
        _n().alias("total_sessions"),
        _trunc_mean("duration_seconds").alias("avg_session_duration_sec"),
        _mean_decimal("event_count", 1, 5).alias("avg_events_per_session"),
        _mean_decimal("content_plays", 2, 5).alias("avg_content_plays"),
        F.count_if(F.col("is_bounce") == 1).alias("bounces"),
    )
    return g.withColumn("bounce_rate_pct", pct_half_up("bounces", "total_sessions")).drop("bounces")


def top_genres(fce: DataFrame, content: DataFrame, n: int = 10) -> DataFrame:
    """Genres ranked by mean completion rate (unrounded, nulls last, then genre)."""
    j = fce.join(content.select("content_id", "genre"), "content_id")
    g = j.groupBy("genre").agg(
        _n().alias("interactions"),
        F.sum("is_completed").cast("long").alias("completes"),
        F.sum("is_abandoned").cast("long").alias("abandons"),
        F.sum("completion_rate").alias("__sum"),
        F.count("completion_rate").alias("__cnt"),
    )
    exact = F.col("__sum") / F.col("__cnt")  # decimal quotient, used only for ordering
    order = [exact.desc_nulls_last(), F.col("genre").asc_nulls_first()]
    top = g.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "genre",
        "interactions",
        "completes",
        "abandons",
        ratio_half_up((F.col("__sum") * 100).cast("long"), F.col("__cnt") * 100, 2, 5).alias("avg_completion_rate"),
    )


def device_engagement(fs: DataFrame) -> DataFrame:
    """Sessions, truncated mean duration and bounce rate per device type."""
    g = fs.groupBy("device_type").agg(
        _n().alias("sessions"),
        _trunc_mean("duration_seconds").alias("avg_duration_sec"),
        F.count_if(F.col("is_bounce") == 1).alias("bounces"),
    )
    return g.withColumn("bounce_rate_pct", pct_half_up("bounces", "sessions")).drop("bounces")


def ad_funnel_raw(events: DataFrame) -> DataFrame:
    """Ad impressions, clicks and conversions before any linking, with both rates."""
    t = F.col("event_type")
    g = events.agg(
        F.count_if(t == "ad_impression").alias("impressions"),
        F.count_if(t == "ad_click").alias("clicks"),
        F.count_if(t == "conversion").alias("conversions"),
    )
    zero = F.lit(0).cast("decimal(5,2)")
    return g.select(
        "*",
        F.coalesce(pct_half_up("clicks", "impressions"), zero).alias("click_rate_pct"),
        F.coalesce(pct_half_up("conversions", "clicks"), zero).alias("conversion_rate_pct"),
    )


def attribution_funnel(faa: DataFrame) -> DataFrame:
    """Narrowing of the linked funnel with truncated mean latencies."""
    return faa.agg(
        _n().alias("impressions"),
        F.count("click_event_id").alias("clicked"),
        F.count("conversion_event_id").alias("converted"),
        F.count_if(F.col("click_event_id").isNotNull() & F.col("conversion_event_id").isNotNull()).alias(
            "full_chains"
        ),
        _trunc_mean("time_to_click_seconds").alias("avg_time_to_click_sec"),
        _trunc_mean("time_to_conversion_seconds").alias("avg_time_to_conversion_sec"),
    )


def fact_overview(fs: DataFrame, fce: DataFrame) -> DataFrame:
    """Headline totals of the session and engagement facts."""
    s = fs.agg(
        _n().alias("total_sessions"),
        F.count_if(F.col("is_bounce") == 1).alias("bounce_sessions"),
        _trunc_mean("duration_seconds").alias("avg_duration_sec"),
        _trunc_mean("event_count").alias("avg_events"),
    )
    t = F.col("event_type")
    e = fce.agg(
        F.count_if(t == "content_play").alias("plays"),
        F.count_if(t == "content_complete").alias("completes"),
        F.count_if(t == "content_abandon").alias("abandons"),
    )
    return attach_totals(s, e)


def user_segments(users: DataFrame) -> DataFrame:
    """Users per behavioural archetype and per subscription tier, as long rows."""
    labels = F.explode(
        F.array(
            F.struct(F.lit("behavioral_archetype").alias("dimension"), F.col("behavioral_archetype").alias("value")),
            F.struct(F.lit("subscription_tier").alias("dimension"), F.col("subscription_tier").alias("value")),
        )
    )
    return (
        users.select(labels.alias("l"))
        .groupBy(F.col("l.dimension").alias("dimension"), F.col("l.value").alias("value"))
        .agg(_n().alias("users"))
    )


# Names under which the metric definitions are published for SQL users.
METRIC_VIEWS = (
    "vw_daily_active_users",
    "vw_session_duration_distribution",
    "vw_funnel_conversion",
    "vw_content_completion",
    "vw_campaign_attribution",
    "vw_user_engagement_by_archetype",
)


def retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Per day of first activity and day since: how many of that day's new users are active, and their share."""
    active = sessions.select("user_id", "session_date").distinct()
    first = active.groupBy("user_id").agg(F.min("session_date").alias("cohort_date"))
    sizes = first.groupBy("cohort_date").agg(F.count("*").alias("cohort_users"))
    days = active.join(first, "user_id").groupBy("cohort_date", F.datediff("session_date", "cohort_date").alias("day_number"))
    return days.agg(F.count("*").alias("active_users")).join(sizes, "cohort_date").select(
        "cohort_date", "day_number", "cohort_users", "active_users", pct_half_up("active_users", "cohort_users").alias("retention_pct")
    )


def ad_frequency_response(attribution: DataFrame) -> DataFrame:
    """Per campaign and time that a user sees its ads: impressions, and the shares that were clicked and that converted.

    Impressions are numbered per user and campaign by a scan that splits long timelines over tasks.
    """
    seen = attribution.where("campaign_id IS NOT NULL").groupBy("impression_event_id", "user_id", "campaign_id", "impression_timestamp").agg(
        F.max(F.col("click_event_id").isNotNull()).alias("clicked"), F.max(F.col("conversion_event_id").isNotNull()).alias("converted")
    )
    seen = seen.withColumn("viewer", F.struct("user_id", "campaign_id"))
    numbered = ordered_scan(seen, "viewer", "impression_timestamp", "impression_event_id", [], {"exposure": lambda prev, cur: F.lit(1)}, ("exposure",))
    counts = numbered.groupBy("campaign_id", F.col("exposure_number").cast("long").alias("exposure_number")).agg(
        F.count("*").alias("impressions"), F.count_if("clicked").alias("clicked"), F.count_if("converted").alias("converted")
    )
    return counts.select(
        "*", pct_half_up("clicked", "impressions").alias("click_rate_pct"), pct_half_up("converted", "impressions").alias("conversion_rate_pct")
    )
