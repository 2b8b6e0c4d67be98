"""Data-quality checks and cross-layer reconciliation; each returns a small DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.text import pack_id
from clickweave.operators.totals import attach_totals
from clickweave.schemas import EVENT_TYPES, PAYLOAD_KEYS, QUALITY_KEY, QUALITY_VERSION

CHECK_SCHEMA = "check_name string, expected bigint, actual bigint, passed boolean"


def _n() -> Column:
    return F.count(F.lit(1))


def _check(name: str, expected: Column, actual: Column, passed: Column | None = None) -> Column:
    ok = (expected == actual) if passed is None else passed
    return F.struct(
        F.lit(name).alias("check_name"),
        expected.cast("long").alias("expected"),
        actual.cast("long").alias("actual"),
        ok.alias("passed"),
    )


def _rows(one_row: DataFrame, checks: list[Column]) -> DataFrame:
    return one_row.select(F.explode(F.array(*checks)).alias("c")).select("c.*")


def split_conservation(tagged: DataFrame, deduped: DataFrame) -> DataFrame:
    """Validation splits bronze exactly; deduplication only removes repeated ids."""
    ok = F.col("validation_status") == "PASS"
    t = tagged.agg(
        _n().alias("bronze"),
        F.count_if(ok).alias("valid"),
        F.count_if(~ok).alias("dead"),
        F.countDistinct(F.when(ok, pack_id("event_id"))).alias("valid_ids"),
    )
    d = deduped.agg(_n().alias("deduped"))
    j = attach_totals(t, d)
    c = F.col
    return _rows(
        j,
        [
            _check("bronze_equals_valid_plus_dead", c("bronze"), c("valid") + c("dead")),
            _check(
                "dedup_removes_only",
                c("valid"),
                c("deduped"),
                (c("deduped") <= c("valid")) & (c("deduped") == c("valid_ids")),
            ),
        ],
    )


def event_conservation(deduped: DataFrame, fs: DataFrame, fce: DataFrame, faa: DataFrame) -> DataFrame:
    """Every deduplicated event lands in one session; the other fact sizes are reported."""
    j = attach_totals(
        deduped.agg(_n().alias("d")),
        fs.agg(F.coalesce(F.sum("event_count"), F.lit(0)).alias("s")),
        fce.agg(_n().alias("e")),
        faa.agg(_n().alias("a")),
    )
    c = F.col
    return _rows(
        j,
        [
            _check("deduped_equals_session_events", c("d"), c("s")),
            _check("engagement_rows", c("e"), c("e"), F.lit(True)),
            _check("attribution_rows", c("a"), c("a"), F.lit(True)),
        ],
    )


def check_row_counts(
    aware: DataFrame,
    catalog: DataFrame,
    campaigns_raw: DataFrame,
    dates: DataFrame,
    content: DataFrame,
    campaigns: DataFrame,
    users: DataFrame,
    aware_sessions: DataFrame,
    fs: DataFrame,
    faa: DataFrame,
) -> DataFrame:
    """Dimension and fact sizes against what their sources imply."""
    a = aware.agg(
        (F.datediff(F.max(F.to_date("ts")), F.min(F.to_date("ts"))) + 1).alias("days"),
        F.countDistinct("user_id").alias("users"),
        F.count_if(F.col("event_type") == "ad_impression").alias("impressions"),
    )
    parts = [
        a,
        catalog.agg(F.countDistinct("content_id").alias("catalog_ids")),
        campaigns_raw.agg(F.countDistinct("campaign_id").alias("campaign_ids")),
        dates.agg(_n().alias("dim_date")),
        content.agg(_n().alias("dim_content")),
        campaigns.agg(_n().alias("dim_campaign")),
        users.agg(_n().alias("dim_users")),
        aware_sessions.agg(_n().alias("aware_sessions")),
        fs.agg(_n().alias("fact_sessions")),
        faa.agg(_n().alias("fact_ad_attribution")),
    ]
    j = attach_totals(*parts)
    c = F.col
    return _rows(
        j,
        [
            _check("dim_date", F.coalesce(c("days"), F.lit(0)), c("dim_date")),
            _check("dim_content", c("catalog_ids"), c("dim_content")),
            _check("dim_campaign", c("campaign_ids"), c("dim_campaign")),
            _check("dim_users", c("users"), c("dim_users")),
            _check("fact_sessions", c("aware_sessions"), c("fact_sessions")),
            _check("fact_ad_attribution", c("impressions"), c("fact_ad_attribution")),
        ],
    )


def check_unique(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values on two or more rows and the extra rows they add (null is a value)."""
    per_key = df.groupBy(pack_id(key)).agg(_n().alias("n"))
    return per_key.agg(
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("extra_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "repeated_keys",
        "extra_rows",
        (F.col("repeated_keys") == 0).alias("passed"),
    )


def check_unique_keys(fs: DataFrame, fce: DataFrame, faa: DataFrame) -> DataFrame:
    return (
        check_unique(fs, "session_id", "fact_sessions")
        .unionByName(check_unique(fce, "engagement_id", "fact_content_engagement"))
        .unionByName(check_unique(faa, "attribution_id", "fact_ad_attribution"))
    )


def _rule_rows(one_row: DataFrame, names: list[str]) -> DataFrame:
    return one_row.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations"))
                            for n in names])).alias("r")
    ).select("r.*")


def check_fact_rules(fs: DataFrame, fce: DataFrame, faa: DataFrame, aware: DataFrame) -> DataFrame:
    """Rows breaking each business rule; null values never break a range rule."""
    c = F.col
    s = fs.agg(
        F.count_if(c("duration_seconds") < 0).alias("negative_session_duration"),
        F.count_if((c("is_bounce") == 1) != (c("event_count") == 1)).alias("bounce_mismatch"),
    )
    e = fce.agg(
        F.count_if((c("completion_rate") < 0) | (c("completion_rate") > 1)).alias("completion_out_of_range"),
        F.count_if(c("content_id").isNull()).alias("null_content_id"),
    )
    a = faa.agg(
        F.count_if(c("time_to_click_seconds") < 0).alias("negative_time_to_click"),
        F.count_if(c("time_to_conversion_seconds") < 0).alias("negative_time_to_conversion"),
        F.count_if(c("conversion_value") < 0).alias("negative_conversion_value"),
        F.count_if(c("campaign_id").isNull()).alias("null_campaign_id"),
    )
    per_user = aware.groupBy("user_id").agg(
        F.count_if(c("gap_seconds").isNull()).alias("nulls"),
        F.min_by(F.when(c("gap_seconds").isNull(), 1).otherwise(0), F.struct("ts", "event_id")).alias("first_null"),
    )
    g = per_user.agg(F.coalesce(F.sum(c("nulls") - c("first_null")), F.lit(0)).alias("null_gap_after_first_event"))
    j = attach_totals(s, e, a, g)
    return _rule_rows(
        j,
        [
            "negative_session_duration",
            "bounce_mismatch",
            "completion_out_of_range",
            "null_content_id",
            "negative_time_to_click",
            "negative_time_to_conversion",
            "negative_conversion_value",
            "null_campaign_id",
            "null_gap_after_first_event",
        ],
    )


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, name: str,
            skip_null: bool = False, pack: bool = False) -> DataFrame:
    """Child rows whose key names no parent row; a null key is an orphan unless skipped.

    ``pack`` compares keys as bytes, which suits UUIDs and digests.
    """
    key = pack_id if pack else F.col
    rows = child.groupBy(key(child_key).alias("__k")).agg(_n().alias("__n"))
    if skip_null:
        rows = rows.filter(F.col("__k").isNotNull())
    keys = parent.select(key(parent_key).alias("__k"))
    missing = rows.join(keys, rows["__k"] == keys["__k"], "left_anti")
    return missing.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("orphans")).select(F.lit(name).alias("check_name"), "orphans")


def check_orphans(fce, fs, faa, typed, content, users, dates, campaigns) -> DataFrame:
    imps = typed.filter(F.col("event_type") == "ad_impression")
    clicks = typed.filter(F.col("event_type") == "ad_click")
    parts = [
        orphans(fce, "content_id", content, "content_id", "engagement_content", skip_null=True),
        orphans(fce, "user_id", users, "user_id", "engagement_users"),
        orphans(fce, "session_id", fs, "session_id", "engagement_sessions", pack=True),
        orphans(fs, "user_id", users, "user_id", "sessions_users"),
        orphans(fs, "session_date", dates, "calendar_date", "sessions_date"),
        orphans(faa, "campaign_id", campaigns, "campaign_id", "attribution_campaign"),
        orphans(faa, "user_id", users, "user_id", "attribution_users"),
        orphans(faa, "session_id", fs, "session_id", "attribution_sessions", pack=True),
        orphans(clicks, "impression_event_id", imps, "event_id", "clicks_impressions", pack=True),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_chain_campaigns(faa: DataFrame, typed: DataFrame) -> DataFrame:
    """Chains whose click or conversion names another campaign than the impression.

    Only the events a chain has are looked up: most chains have no click, and their null
    keys would meet in one task.
    """
    chain = ["impression_event_id", "click_event_id", "conversion_event_id"]
    later = faa.filter(F.col("click_event_id").isNotNull()).select(
        *chain, "campaign_id", F.explode(F.array_compact(F.array("click_event_id", "conversion_event_id"))).alias("__event")
    )
    named = typed.filter(F.col("event_type").isin("ad_click", "conversion") & F.col("campaign_id").isNotNull()).select(
        F.col("event_id").alias("__event"), F.col("campaign_id").alias("__campaign")
    )
    differing = later.join(named, "__event").filter(~F.col("__campaign").eqNullSafe(F.col("campaign_id")))
    return attach_totals(
        faa.agg(_n().alias("chains")), differing.select(chain).distinct().agg(_n().alias("mismatched"))
    )


def check_view_totals(dau: DataFrame, fs: DataFrame) -> DataFrame:
    """The daily view's sessions add up to the session fact's rows."""
    v = dau.agg(F.coalesce(F.sum("total_sessions"), F.lit(0)).cast("long").alias("view_total"))
    f = fs.agg(_n().alias("fact_rows"))
    return attach_totals(v, f).withColumn("passed", F.col("view_total") == F.col("fact_rows"))


def check_event_contract(deduped: DataFrame) -> DataFrame:
    """Payload keys per type, the version-dependent quality key, sessions opened by page views."""
    keys = F.json_object_keys("properties")
    t, v = F.col("event_type"), F.col("app_version")
    has_quality = F.coalesce(F.array_contains(keys, QUALITY_KEY), F.lit(False))

    def lacks(required: tuple[str, ...]) -> Column:
        req = F.array(*[F.lit(k) for k in required])
        return keys.isNull() | (F.size(F.array_except(req, F.coalesce(keys, F.array().cast("array<string>")))) > 0)

    agg = deduped.agg(
        *[F.count_if((t == et) & lacks(PAYLOAD_KEYS[et])).alias(f"m_{et}") for et in EVENT_TYPES],
        F.count_if((t == "content_play") & (v == QUALITY_VERSION) & ~has_quality).alias("q_missing"),
        F.count_if((t == "content_play") & ~v.eqNullSafe(QUALITY_VERSION) & has_quality).alias("q_present"),
    )
    openers = (
        deduped.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min_by("event_type", F.struct("ts", "event_id")).alias("first_type"))
        .agg(F.count_if(~F.col("first_type").eqNullSafe("page_view")).alias("not_opened"))
    )
    j = attach_totals(agg, openers)

    def row(rule: str, et, col: str) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(et).cast("string").alias("event_type"),
            F.col(col).cast("long").alias("violations"),
        )

    rows = [row("missing_keys", et, f"m_{et}") for et in EVENT_TYPES] + [
        row("quality_missing", "content_play", "q_missing"),
        row("quality_present", "content_play", "q_present"),
        row("session_not_opened_by_page_view", None, "not_opened"),
    ]
    return j.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def lifecycle_balance(deduped: DataFrame) -> DataFrame:
    """Plays against endings, pauses against resumes, and a narrowing ad funnel."""
    t = F.col("event_type")
    g = deduped.agg(
        F.count_if(t == "content_play").alias("plays"),
        F.count_if(t.isin("content_complete", "content_abandon")).alias("endings"),
        F.count_if(t == "content_pause").alias("pauses"),
        F.count_if(t == "content_resume").alias("resumes"),
        F.count_if(t == "ad_impression").alias("impressions"),
        F.count_if(t == "ad_click").alias("clicks"),
        F.count_if(t == "conversion").alias("conversions"),
    )
    return g.withColumn(
        "funnel_narrows", (F.col("impressions") >= F.col("clicks")) & (F.col("clicks") >= F.col("conversions"))
    )


def reconciliation_status(job: str, checks: DataFrame, name_col: str | None, ok: Column) -> DataFrame:
    """One PASS/FAIL line per check, named ``<job>.<check>``."""
    name = F.lit(f"{job}.all") if name_col is None else F.concat(F.lit(f"{job}."), F.col(name_col))
    return checks.select(name.alias("check_name"), F.when(ok, "PASS").otherwise("FAIL").alias("status"))
