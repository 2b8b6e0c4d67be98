"""Jobs: each takes a Spark session and a data folder and returns a result DataFrame.

The folder holds the source tables as ``<name>.parquet``: bronze_events, event_messages,
content_catalog, ad_campaigns and price_bars. Jobs build lazy plans; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.numeric import ratio_half_up
from clickweave.functions.payload import extract_properties
from clickweave.functions.text import token_match
from clickweave.operators import (
    checks, churn, cleaning, faults, health, metrics, model, playbacks, recovery, searches, sessions, similarity, timeseries,
)
from clickweave.operators.totals import attach_totals
from clickweave.plans.layers import ColdPath, StoredColdPath
from clickweave.runtime import run_dir
from clickweave.sources.messages import encode_events_json
from clickweave.sources.tables import write_table

# ---------------------------------------------------------------- validation and dedup


def validate_bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row tagged with ``ts`` and its first failing validation rule."""
    return ColdPath(spark, data_dir).tagged


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per validation status with their share and the dead-letter share."""
    return cleaning.validation_summary(ColdPath(spark, data_dir).tagged)


def find_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids on two or more valid rows."""
    return cleaning.find_duplicates(ColdPath(spark, data_dir).valid)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id among valid rows: the earliest copy."""
    cols = ["event_id", "user_id", "session_id", "event_type", "event_timestamp", "device_type", "app_version",
            "properties", "ts", "ingested_at"]
    return ColdPath(spark, data_dir).deduped.select(*cols)


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after deduplication and whether the removed share is in band."""
    cp = ColdPath(spark, data_dir)
    return cleaning.dedup_summary(cp.valid, cp.deduped)


def recover_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined events after repair; those that now pass join the stored events, the others stay dead letters."""
    cp = ColdPath(spark, data_dir)
    root = run_dir(spark, "recovery")
    repaired = write_table(recovery.repair_events(cp.tagged), f"{root}/repaired")
    passed = F.col("validation_status") == cleaning.STATUS_PASS
    write_table(recovery.add_recovered(cp.deduped, repaired), f"{root}/events")
    write_table(repaired.where(~passed), f"{root}/dead_letters")
    return repaired.select("event_id", "first_status", "user_id", "event_type", "ts", passed.alias("recovered"))


# ---------------------------------------------------------------- sessions and streaks


def sessionize_flat(spark: SparkSession, data_dir: str, timeout: int = 1800) -> DataFrame:
    """Flat sessions: a new session after a gap longer than the timeout."""
    return ColdPath(spark, data_dir).flat(timeout).select(
        "event_id", "user_id", "ts", "gap_seconds", "is_new_session", "session_number", "computed_session_id"
    )


def sessionize_activity_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity-aware sessions: a longer timeout between consecutive content events."""
    return ColdPath(spark, data_dir).aware.select(
        "event_id",
        "user_id",
        "event_type",
        "ts",
        "gap_seconds",
        "is_content_continuation",
        "effective_timeout",
        "is_new_session_aware",
        "session_number_aware",
        "computed_session_id_aware",
    )


def flat_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flat 30-minute session."""
    return ColdPath(spark, data_dir).flat_sessions


def session_window_flat(spark: SparkSession, data_dir: str, timeout: int = 1800) -> DataFrame:
    """Flat sessions by Spark's native session windows; must equal the flat summary."""
    return sessions.session_window_flat(ColdPath(spark, data_dir).deduped, timeout)


def aware_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per activity-aware session."""
    return ColdPath(spark, data_dir).aware_sessions


def compare_sessionization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, flat against activity-aware session counts."""
    return sessions.compare_sessionization(ColdPath(spark, data_dir).deduped)


def viewing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of uninterrupted content events per user."""
    return ColdPath(spark, data_dir).streaks


def binge_streaks(spark: SparkSession, data_dir: str, min_titles: int = 3) -> DataFrame:
    """Viewing streaks in which at least three titles were started."""
    return sessions.binge_streaks(ColdPath(spark, data_dir).streaks, min_titles)


def longest_sessions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten longest activity-aware sessions."""
    return sessions.longest_sessions(ColdPath(spark, data_dir).aware_sessions, n)


def timeout_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session metrics at flat timeouts of 15, 30 and 60 minutes."""
    return sessions.timeout_sensitivity(ColdPath(spark, data_dir).deduped)


def sensitivity_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timeout's metrics as percentage changes against the 30-minute baseline."""
    return sessions.sensitivity_deltas(sessions.timeout_sensitivity(ColdPath(spark, data_dir).deduped))


# ---------------------------------------------------------------- dimensions and facts


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension over the days on which aware events occur."""
    return ColdPath(spark, data_dir).dates


def dim_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title catalog conformed to the content dimension."""
    return ColdPath(spark, data_dir).content


def dim_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign list conformed to the campaign dimension."""
    return ColdPath(spark, data_dir).campaigns


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dimension derived from activity."""
    return ColdPath(spark, data_dir).users


def dim_users_scd2(spark: SparkSession, data_dir: str, load_time: str = "2026-03-16T00:00:00Z") -> DataFrame:
    """User dimension stamped as the first version of a slowly changing dimension."""
    return ColdPath(spark, data_dir).users_scd2(load_time)


def apply_subscription_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated user-dimension versions from subscription change events."""
    cp = ColdPath(spark, data_dir, store_aware=True)
    return model.apply_subscription_changes(cp.users, cp.aware)


def fact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session fact table."""
    return ColdPath(spark, data_dir).fact_sessions


def fact_content_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content engagement fact table."""
    return ColdPath(spark, data_dir).fact_engagement


def typed_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and conversions with parent ids."""
    return ColdPath(spark, data_dir).typed_ads


def fact_ad_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad attribution fact table."""
    return ColdPath(spark, data_dir).fact_attribution


def extract_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payload fields of every deduplicated event."""
    fields = {
        "content_id": "string",
        "genre": "string",
        "position_seconds": "int",
        "watch_duration_seconds": "int",
        "content_duration_seconds": "int",
        "content_quality": "string",
        "campaign_id": "string",
        "advertiser_id": "string",
        "impression_event_id": "string",
        "click_event_id": "string",
        "conversion_value": "decimal(10,2)",
        "query_text": "string",
        "result_count": "int",
    }
    d = ColdPath(spark, data_dir).deduped.select("event_id", "event_type", "properties")
    return extract_properties(d, fields).drop("properties")


def search_token_matches(spark: SparkSession, data_dir: str, term: str = "river") -> DataFrame:
    """Per user, searches whose query text contains the term as a whole word."""
    d = ColdPath(spark, data_dir).deduped.filter(F.col("event_type") == "search")
    q = extract_properties(d.select("user_id", "properties"), {"query_text": "string"})
    return (
        q.filter(F.col("user_id").isNotNull() & token_match("query_text", term))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("matching_searches"))
    )


def user_timeline(spark: SparkSession, data_dir: str, user: str = "user_0000000", n: int = 100) -> DataFrame:
    """One user's first events in time order."""
    d = ColdPath(spark, data_dir).deduped.filter(F.col("user_id") == user)
    order = [F.col("ts"), F.col("event_id")]
    from pyspark.sql import Window

    return (
        d.orderBy(*order)
        .limit(n)
        .select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("seq"),
            "event_id",
            "ts",
            "event_type",
            "session_id",
        )
    )


# ---------------------------------------------------------------- metrics


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, sessions and bounce rate per session start date."""
    return metrics.daily_active_users(ColdPath(spark, data_dir).fact_sessions)


def session_duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per duration bucket."""
    return metrics.session_duration_distribution(ColdPath(spark, data_dir).fact_sessions)


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sessions that searched, played, completed or converted."""
    return metrics.funnel_conversion(ColdPath(spark, data_dir).fact_sessions)


def content_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion and abandonment per genre and content tier."""
    cp = ColdPath(spark, data_dir)
    return metrics.content_completion(cp.fact_engagement, cp.content)


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-campaign funnel, rates, value and latencies."""
    cp = ColdPath(spark, data_dir)
    return metrics.campaign_attribution(cp.fact_attribution, cp.campaigns)


def engagement_by_archetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session engagement per archetype and tier of current user rows."""
    cp = ColdPath(spark, data_dir, store_aware=True)
    return metrics.engagement_by_archetype(cp.fact_sessions, cp.users_scd2())


def campaign_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution counts, rates and value per campaign type."""
    cp = ColdPath(spark, data_dir)
    return metrics.campaign_type_performance(cp.fact_attribution, cp.campaigns)


def top_genres(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten genres with the highest mean completion rate."""
    cp = ColdPath(spark, data_dir)
    return metrics.top_genres(cp.fact_engagement, cp.content, n)


def device_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, mean length and bounce rate per device type."""
    return metrics.device_engagement(ColdPath(spark, data_dir).fact_sessions)


def ad_funnel_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad event counts and rates before linking."""
    return metrics.ad_funnel_raw(ColdPath(spark, data_dir).deduped)


def attribution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowing of the linked ad funnel."""
    return metrics.attribution_funnel(ColdPath(spark, data_dir).fact_attribution)


def fact_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals of the session and engagement facts."""
    cp = ColdPath(spark, data_dir, store_aware=True)
    return metrics.fact_overview(cp.fact_sessions, cp.fact_engagement)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per archetype and per tier."""
    return metrics.user_segments(ColdPath(spark, data_dir).users)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's new users who come back on each later day."""
    return metrics.retention_cohorts(ColdPath(spark, data_dir).fact_sessions)


def ad_frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click and conversion rates per campaign as the same user sees its ads again."""
    return metrics.ad_frequency_response(ColdPath(spark, data_dir).fact_attribution)


def _viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of viewings, stored once as the jobs on playbacks read them more than once."""
    return write_table(playbacks.viewing_events(ColdPath(spark, data_dir).deduped), f"{run_dir(spark, 'viewing')}/events")


def fact_playbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per viewing of a title, with watched time and outcome, written as a fact table."""
    found = playbacks.fact_playbacks(playbacks.viewing_events(ColdPath(spark, data_dir).deduped))
    return write_table(found, f"{run_dir(spark, 'playbacks')}/fact_playbacks")


def concurrent_playbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hour, the most playbacks that ran at one moment."""
    return playbacks.concurrent_playbacks(playbacks.running_times(_viewing(spark, data_dir)))


def title_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far into each title its viewers get."""
    cp = ColdPath(spark, data_dir)
    return playbacks.title_retention(playbacks.fact_playbacks(playbacks.viewing_events(cp.deduped)), cp.content)


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every search text, how often it finds nothing and how often a play follows."""
    return searches.search_outcomes(ColdPath(spark, data_dir, store_aware=True).aware)


def _engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and titles of the engagement facts, stored once as the jobs on similar titles read them more than once."""
    facts = ColdPath(spark, data_dir).fact_engagement.select("user_id", "content_id", "is_completed")
    return write_table(facts, f"{run_dir(spark, 'engagement')}/facts")


def recommend_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unwatched titles for every viewer, by what viewers of their finished titles also finished."""
    return similarity.recommend(_engagement(spark, data_dir), ColdPath(spark, data_dir).content)


def engagement_fields_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type, the engagement facts that carry each field."""
    columns = ["content_id", "watch_duration_seconds", "content_duration_seconds", "completion_rate", "content_quality"]
    return health.fields_by_group(ColdPath(spark, data_dir).fact_engagement, "event_type", columns)


def co_watched_titles(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """For every title, the titles most often finished by the same viewers."""
    return similarity.co_watched(_engagement(spark, data_dir), top)


def churn_scores(
    spark: SparkSession, data_dir: str, learn_at: str = "2026-03-10T00:00:00Z", score_at: str = "2026-03-13T00:00:00Z"
) -> DataFrame:
    """Every user's risk of going quiet, learned from who went quiet before."""
    scratch = run_dir(spark, "churn")
    return churn.churn_scores(write_table(ColdPath(spark, data_dir).fact_sessions, f"{scratch}/sessions"), learn_at, score_at)


# ---------------------------------------------------------------- health of raw events


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bronze rows with parsed ``ts``; repeats and malformed rows kept."""
    return ColdPath(spark, data_dir).tagged


def event_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events per UTC day."""
    v = health.event_volume(_raw(spark, data_dir), "1 day")
    return v.select(F.to_date("bucket_start").alias("event_date"), "event_count")


def event_volume_last_hour(
    spark: SparkSession, data_dir: str, now: str = "2026-03-15T12:00:00Z", lookback_minutes: int = 60
) -> DataFrame:
    """Raw events per minute over the hour before ``now``."""
    end = F.to_timestamp(F.lit(now))
    start = end - F.make_dt_interval(mins=F.lit(lookback_minutes))
    return health.event_volume(_raw(spark, data_dir), "1 minute", start=start, end=end)


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing users, types and readable times, summed into a violation rate."""
    return health.schema_violations(_raw(spark, data_dir))


def malformed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no user or no type, split by which is missing."""
    return health.malformed_count(_raw(spark, data_dir))


def event_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of raw rows per event type."""
    return health.event_type_mix(_raw(spark, data_dir))


def app_version_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of raw rows per app version."""
    return health.value_distribution(_raw(spark, data_dir), "app_version", fold_blank=True)


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids arriving more than once in the raw table."""
    return health.duplicate_stats(_raw(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str, n: int = 20, skip_blank: bool = False) -> DataFrame:
    """The twenty most active raw users."""
    return health.top_users(_raw(spark, data_dir), n, skip_blank)


def user_activity_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of raw events per user."""
    return health.user_activity_skew(_raw(spark, data_dir))


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest readable event time."""
    return health.time_span(_raw(spark, data_dir))


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users, sessions and ids, and the duplicate share of bronze."""
    return health.bronze_profile(ColdPath(spark, data_dir).bronze)


def property_coverage(
    spark: SparkSession, data_dir: str, event_type: str = "content_play", key: str = "content_quality"
) -> DataFrame:
    """Share of one type's raw rows carrying a payload key, per app version."""
    return health.property_coverage(_raw(spark, data_dir), event_type, key)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null, null and distinct counts per column of the engagement fact."""
    return health.null_profile(ColdPath(spark, data_dir).fact_engagement)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, range, quartiles and mean of the facts' numeric measures."""
    cp = ColdPath(spark, data_dir, store_aware=True)
    m = health.long_measures(cp.fact_engagement, ["watch_duration_seconds", "completion_rate"]).unionByName(
        health.long_measures(
            cp.fact_attribution, ["time_to_click_seconds", "time_to_conversion_seconds", "conversion_value"]
        )
    )
    return health.numeric_summary(m)


def session_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of session duration and size, sessions per user and streak measures."""
    cp = StoredColdPath(spark, data_dir, run_dir(spark, "session-distributions"), timelines_only=True)
    s = cp.aware_sessions
    per_user = s.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions_per_user"))
    st = cp.streaks
    parts = [
        s.select(F.lit("session_duration_seconds").alias("measure"), F.col("duration_seconds").cast("double").alias("value")),
        s.select(F.lit("session_event_count").alias("measure"), F.col("event_count").cast("double").alias("value")),
        per_user.select(F.lit("sessions_per_user").alias("measure"), F.col("sessions_per_user").cast("double").alias("value")),
        st.select(F.lit("streak_duration_seconds").alias("measure"), F.col("streak_duration_seconds").cast("double").alias("value")),
        st.select(F.lit("streak_titles_played").alias("measure"), F.col("titles_played").cast("double").alias("value")),
        st.select(F.lit("streak_completion_rate").alias("measure"), F.col("completion_rate").cast("double").alias("value")),
    ]
    m = parts[0]
    for p in parts[1:]:
        m = m.unionByName(p)
    out = health.numeric_summary(m)
    return out.select(
        F.col("measure").alias("metric"), "n", "min_value", F.col("q1").alias("p25"), F.col("median").alias("p50"),
        F.col("q3").alias("p75"), "max_value", "mean_value",
    )


# ---------------------------------------------------------------- checks


def _check_inputs(spark: SparkSession, data_dir: str) -> ColdPath:
    return ColdPath(spark, data_dir)


def split_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation splits bronze exactly; deduplication only removes repeats."""
    cp = ColdPath(spark, data_dir)
    return checks.split_conservation(cp.tagged, cp.deduped)


def event_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated event lands in exactly one session fact."""
    cp = ColdPath(spark, data_dir, store_aware=True)
    return checks.event_conservation(cp.deduped, cp.fact_sessions, cp.fact_engagement, cp.fact_attribution)


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension and fact sizes against their sources."""
    cp = ColdPath(spark, data_dir, store_aware=True)
    return checks.check_row_counts(
        cp.aware, cp.source("content_catalog"), cp.source("ad_campaigns"), cp.dates, cp.content, cp.campaigns,
        cp.users, cp.aware_sessions, cp.fact_sessions, cp.fact_attribution,
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys in the three fact tables."""
    cp = ColdPath(spark, data_dir, store_aware=True)
    return checks.check_unique_keys(cp.fact_sessions, cp.fact_engagement, cp.fact_attribution)


def check_fact_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each business rule of the facts."""
    cp = ColdPath(spark, data_dir, store_aware=True)
    return checks.check_fact_rules(cp.fact_sessions, cp.fact_engagement, cp.fact_attribution, cp.aware)


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact and event rows whose referenced parent is missing."""
    cp = ColdPath(spark, data_dir, store_aware=True)
    return checks.check_orphans(
        cp.fact_engagement, cp.fact_sessions, cp.fact_attribution, cp.typed_ads, cp.content, cp.users, cp.dates,
        cp.campaigns,
    )


def check_chain_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution chains naming different campaigns along the way."""
    cp = ColdPath(spark, data_dir, store_aware=True)
    return checks.check_chain_campaigns(cp.fact_attribution, cp.typed_ads)


def check_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily active users view accounts for every session fact row."""
    cp = ColdPath(spark, data_dir, store_aware=True)
    return checks.check_view_totals(metrics.daily_active_users(cp.fact_sessions), cp.fact_sessions)


def check_event_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated events against the event contract."""
    return checks.check_event_contract(ColdPath(spark, data_dir).deduped)


def lifecycle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content and ad lifecycles balance."""
    return checks.lifecycle_balance(ColdPath(spark, data_dir).deduped)


def cross_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reconciliation checks as PASS/FAIL lines, run over layers stored once."""
    return reconcile(StoredColdPath(spark, data_dir, run_dir(spark, "reconciliation")))


def reconcile(cp: ColdPath) -> DataFrame:
    """All reconciliation checks over the layers of one cold path."""
    c = F.col
    fs, fce, faa = cp.fact_sessions, cp.fact_engagement, cp.fact_attribution
    # Sessions are only counted here. Not stored, they are grouped without the columns that nobody reads.
    aware_sessions = sessions.session_summary(cp.aware, "computed_session_id_aware", "session_number_aware")
    parts = [
        ("split_conservation", checks.split_conservation(cp.tagged, cp.deduped), "check_name", c("passed")),
        ("event_conservation", checks.event_conservation(cp.deduped, fs, fce, faa), "check_name", c("passed")),
        ("check_row_counts", checks.check_row_counts(
            cp.aware, cp.source("content_catalog"), cp.source("ad_campaigns"), cp.dates, cp.content, cp.campaigns,
            cp.users, aware_sessions, fs, faa), "check_name", c("passed")),
        ("check_unique_keys", checks.check_unique_keys(fs, fce, faa), "table_name", c("passed")),
        ("check_fact_rules", checks.check_fact_rules(fs, fce, faa, cp.aware), "rule", c("violations") == 0),
        ("check_orphans", checks.check_orphans(fce, fs, faa, cp.typed_ads, cp.content, cp.users, cp.dates,
                                               cp.campaigns), "check_name", c("orphans") == 0),
        ("check_chain_campaigns", checks.check_chain_campaigns(faa, cp.typed_ads), None, c("mismatched") == 0),
        ("check_view_totals", checks.check_view_totals(metrics.daily_active_users(fs), fs), None, c("passed")),
    ]
    out = None
    for job, df, name_col, ok in parts:
        lines = checks.reconciliation_status(job, df, name_col, ok)
        out = lines if out is None else out.unionByName(lines)
    return out


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the twelve pipeline tables in pipeline order, over layers stored once."""
    cp = StoredColdPath(spark, data_dir, run_dir(spark, "layer-counts"))
    layers = [
        ("bronze", cp.bronze),
        ("valid", cp.valid),
        ("dead_letter", cp.dead_letter),
        ("deduped", cp.deduped),
        ("aware_events", cp.aware),
        ("dim_users", cp.users),
        ("dim_content", cp.content),
        ("dim_date", cp.dates),
        ("dim_campaign", cp.campaigns),
        ("fact_sessions", cp.fact_sessions),
        ("fact_content_engagement", cp.fact_engagement),
        ("fact_ad_attribution", cp.fact_attribution),
    ]
    out = None
    for pos, (name, df) in enumerate(layers, start=1):
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(pos).cast("int").alias("position"), F.lit(name).alias("layer"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------- price series


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ColdPath(spark, data_dir).source("price_bars")


def bucket_price_means(spark: SparkSession, data_dir: str, step_days: int = 7) -> DataFrame:
    """Mean close per ticker and multi-day bucket."""
    return timeseries.bucket_price_means(_prices(spark, data_dir), step_days)


def series_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview of the price table."""
    return timeseries.series_overview(_prices(spark, data_dir))


def widest_ranges(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten widest daily ranges."""
    return timeseries.widest_ranges(_prices(spark, data_dir), n)


def top_ticker_series(spark: SparkSession, data_dir: str, n: int = 5, step_days: int = 7) -> DataFrame:
    """Bucketed means for the five tickers with most rows."""
    return timeseries.top_ticker_series(_prices(spark, data_dir), n, step_days)


def make_price_series(spark: SparkSession, data_dir: str, step_days: int = 7) -> DataFrame:
    """Evenly spaced mean-close series per ticker, gaps filled with zero."""
    return timeseries.make_price_series(_prices(spark, data_dir), step_days)


def detect_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous points of each ticker's bucketed price series."""
    return timeseries.detect_price_anomalies(_prices(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose raw event volume departs from trend and daily pattern."""
    return timeseries.volume_anomalies(_raw(spark, data_dir))


# ---------------------------------------------------------------- test-copy transforms


def inject_faults(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Outcome counts of injecting faults into the deduplicated events."""
    return faults.fault_outcomes(faults.inject_faults(ColdPath(spark, data_dir).deduped, seed))


def strip_versioned_properties(spark: SparkSession, data_dir: str, version: str = "2.2.0") -> DataFrame:
    """Payloads of an older app version without the version-specific quality key."""
    d = ColdPath(spark, data_dir).deduped.select("event_id", "app_version", "properties")
    s = faults.strip_versioned_properties(d, version)
    has = F.coalesce(F.array_contains(F.json_object_keys("properties"), "content_quality"), F.lit(False))
    return s.withColumn("has_quality", has)


def write_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated events encoded as JSON message bodies."""
    return encode_events_json(ColdPath(spark, data_dir).deduped)


# ---------------------------------------------------------------- reports


def sessionization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the sessionization stage, over layers stored once."""
    cp = StoredColdPath(spark, data_dir, run_dir(spark, "sessionization-report"), timelines_only=True)
    flat, aware = cp.flat_sessions, cp.aware_sessions
    c = F.col
    ev = cp.deduped.agg(F.count(F.lit(1)).alias("events_in"))
    out = cp.aware.agg(F.count(F.lit(1)).alias("events_out"))
    fa = flat.agg(F.count(F.lit(1)).alias("flat_sessions"), F.sum("event_count").alias("__fe"),
                  F.sum("duration_seconds").alias("__fd"))
    aa = aware.agg(F.count(F.lit(1)).alias("aware_sessions"), F.sum("event_count").alias("__ae"),
                   F.sum("duration_seconds").alias("__ad"))
    st = cp.streaks.agg(F.count(F.lit(1)).alias("streaks"), F.count_if(c("titles_played") >= 3).alias("binge_streaks"))
    # Session numbers run from 1 per user, so the largest is the user's session count.
    per_user = flat.groupBy("user_id").agg(F.max("session_number").alias("__f")).join(
        aware.groupBy("user_id").agg(F.max("session_number").alias("__a")), "user_id", "full")
    affected = per_user.agg(
        F.count_if(F.coalesce(c("__f"), F.lit(0)) > F.coalesce(c("__a"), F.lit(0))).alias("users_affected"))
    j = attach_totals(ev, out, fa, aa, st, affected)
    splits = c("flat_sessions") - c("aware_sessions")
    zero = F.lit(0.0)
    return j.select(
        "events_in",
        "events_out",
        "flat_sessions",
        "aware_sessions",
        splits.alias("splits_prevented"),
        "users_affected",
        F.coalesce(ratio_half_up(splits * 100, "flat_sessions", 2).cast("double"), zero).alias("reduction_pct"),
        F.coalesce(ratio_half_up("__fe", "flat_sessions", 1).cast("double"), zero).alias("avg_events_flat"),
        F.coalesce(ratio_half_up("__ae", "aware_sessions", 1).cast("double"), zero).alias("avg_events_aware"),
        F.coalesce(ratio_half_up("__fd", "flat_sessions", 1).cast("double"), zero).alias("avg_duration_flat_sec"),
        F.coalesce(ratio_half_up("__ad", "aware_sessions", 1).cast("double"), zero).alias("avg_duration_aware_sec"),
        "streaks",
        "binge_streaks",
        F.coalesce(ratio_half_up(c("binge_streaks") * 100, "streaks", 1).cast("double"), zero).alias("binge_rate_pct"),
    )


def dashboard_tiles(spark: SparkSession, data_dir: str, now: str = "2026-03-15T12:00:00Z") -> DataFrame:
    """Data behind the six real-time tiles as (tile, label, value) rows.

    Tiles: 5-minute volume over the hour before ``now`` and violation share from the hot
    feed (event_messages); total events, type mix, duplicated ids and the top ten named
    users from the cold store (bronze_events).
    """
    from clickweave.sources.messages import decode_messages
    from clickweave.streaming.views import timed_events, violation_view, volume_view

    cp = ColdPath(spark, data_dir)
    hot = timed_events(decode_messages(cp.source("event_messages")))
    at = F.to_timestamp(F.lit(now))
    recent = hot.filter((F.col("ts") > at - F.expr("INTERVAL 1 HOUR")) & (F.col("ts") <= at))

    def tile(df: DataFrame, name: str, label, value) -> DataFrame:
        return df.select(F.lit(name).alias("tile"), F.lit(label).cast("string").alias("label")
                         if isinstance(label, str) else label.cast("string").alias("label"),
                         value.cast("double").alias("value"))

    vol = volume_view(recent)
    viol = violation_view(hot).agg(F.sum("total").alias("t"), F.sum("violations").alias("v"))
    raw = cp.tagged
    parts = [
        tile(vol, "volume_5min", F.date_format("bucket_start", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.col("event_count")),
        tile(raw.agg(F.count(F.lit(1)).alias("n")), "total_events", "all", F.col("n")),
        tile(viol, "violation_pct", "all", ratio_half_up(F.col("v") * 100, F.col("t"), 2)),
        tile(health.event_type_mix(raw), "event_type_mix", F.coalesce(F.col("event_type"), F.lit("(missing)")),
             F.col("event_count")),
        tile(health.duplicate_stats(raw), "duplicated_ids", "ids", F.col("duplicated_ids")),
        tile(health.top_users(raw, 10, skip_blank=True), "top_users", F.col("user_id"), F.col("event_count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
