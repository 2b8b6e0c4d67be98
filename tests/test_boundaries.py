"""Hand-worked boundary cases on small made-up event rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from clickweave.operators import cleaning, metrics, model, sessions
from clickweave.schemas import BRONZE_SCHEMA
from clickweave.streaming import alerts

T0 = dt.datetime(2026, 3, 5, 10, 0, 0)


def iso(seconds: float) -> str:
    t = T0 + dt.timedelta(seconds=seconds)
    return t.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def bronze(spark, rows):
    """rows: (event_id, user_id, event_type, seconds or text, properties dict or None)."""
    out = []
    for eid, user, etype, when, props in rows:
        text = when if isinstance(when, str) else iso(when)
        out.append((eid, user, "sess_000000000001", etype, text, "desktop", "2.3.0",
                    json.dumps(props) if props is not None else None, T0))
    return spark.createDataFrame(out, BRONZE_SCHEMA)


def deduped(spark, rows):
    valid, _ = cleaning.split_dead_letter(cleaning.validate_events(bronze(spark, rows)))
    return cleaning.dedup_events(valid)


def test_first_failing_rule_wins(spark):
    rows = [
        ("", None, "page_view", 0, {}),
        ("e2", "u", "page_view", "10:00:00", {}),
        ("e3", "u", "Page_View", 0, {}),
        ("e4", "u", "page_view", "2026-02-30T10:00:00Z", {}),
        ("e5", "  ", "page_view", 0, {}),
        ("e6", "u", "page_view", 0, {}),
    ]
    got = {r.event_id: r.validation_status for r in cleaning.validate_events(bronze(spark, rows)).collect()}
    assert got == {
        "": "FAIL: null event_id",
        "e2": "FAIL: invalid timestamp",
        "e3": "FAIL: unknown event_type",
        "e4": "FAIL: invalid timestamp",
        "e5": "FAIL: null user_id",
        "e6": "PASS",
    }


def test_dedup_keeps_earliest_and_is_idempotent(spark):
    d = deduped(spark, [("e1", "u", "page_view", 3600, {}), ("e1", "u", "page_view", 0, {})])
    assert [r.event_timestamp for r in d.collect()] == [iso(0)]
    assert d.count() == cleaning.dedup_events(d).count() == 1


def _session_sizes(df, number_col):
    return sorted(r["count"] for r in df.groupBy(number_col).count().collect())


def test_flat_sessions_split_on_strict_gap(spark):
    d = deduped(spark, [("a", "u", "page_view", 0, {}), ("b", "u", "search", 1800, {}),
                        ("c", "u", "search", 3601, {})])
    assert _session_sizes(sessions.sessionize_flat(d), "session_number") == [1, 2]
    d2 = deduped(spark, [("a", "u", "page_view", 0.1, {}), ("b", "u", "search", 1800.9, {})])
    assert _session_sizes(sessions.sessionize_flat(d2), "session_number") == [2]


def test_aware_sessions_use_content_timeout(spark):
    one = deduped(spark, [("a", "u", "content_play", 0, {}), ("b", "u", "content_complete", 3600, {})])
    two = deduped(spark, [("a", "u", "content_play", 0, {}), ("b", "u", "content_complete", 3601, {})])
    mixed = deduped(spark, [("a", "u", "page_view", 0, {}), ("b", "u", "content_play", 1801, {})])
    count = lambda d: sessions.sessionize_aware(d).agg(F.max("session_number_aware")).first()[0]
    assert (count(one), count(two), count(mixed)) == (1, 2, 2)


def test_streaks_and_completion(spark):
    d = deduped(spark, [("a", "u", "content_play", 0, {}), ("b", "u", "search", 10, {}),
                        ("c", "u", "content_play", 20, {})])
    assert sessions.viewing_streaks(d).count() == 2
    d2 = deduped(spark, [("a", "u", "content_play", 0, {}), ("b", "u", "content_complete", 10, {}),
                         ("c", "u", "content_resume", 20, {}), ("d", "u", "content_complete", 30, {}),
                         ("e", "v", "content_complete", 0, {})])
    rates = {r.user_id: r.completion_rate for r in sessions.viewing_streaks(d2).collect()}
    assert rates == {"u": 100.0, "v": 0.0}


def test_bucketed_scan_equals_single_window(spark):
    """The skew-safe scan gives the same sessions for any bucket width."""
    rows = [(f"e{i}", f"u{i % 3}", ["page_view", "content_play", "content_pause", "search"][i % 4], i * 997 % 20000, {})
            for i in range(300)]
    d = deduped(spark, rows)
    cols = ["event_id", "gap_seconds", "session_number_aware", "is_content_continuation"]
    fine = sessions.sessionize_aware(d, bucket_seconds=60).select(*cols)
    whole = sessions.sessionize_aware(d, bucket_seconds=10**9).select(*cols)
    assert sorted(fine.collect()) == sorted(whole.collect())


def test_user_ladders(spark):
    rows = []
    for user, n in (("u2", 2), ("u3", 3), ("u10", 10), ("u20", 20), ("u40", 40)):
        rows += [(f"{user}-{k}", user, "page_view", k * 4000, {}) for k in range(n)]
    aware = sessions.sessionize_aware(deduped(spark, rows))
    got = {r.user_id: (r.behavioral_archetype, float(r.churn_risk_score)) for r in model.dim_users(aware).collect()}
    assert got == {"u2": ("low_activity", 0.9), "u3": ("casual", 0.65), "u10": ("regular", 0.35),
                   "u20": ("regular", 0.15), "u40": ("power", 0.05)}


def test_engagement_completion_rate(spark):
    rows = [
        ("a", "u", "content_abandon", 0, {"content_id": "c1", "position_seconds": 29, "content_duration_seconds": 200}),
        ("b", "u", "content_complete", 5, {"content_id": "c1", "watch_duration_seconds": 250,
                                           "content_duration_seconds": 200}),
        ("c", "u", "content_complete", 9, {"content_id": "c1", "watch_duration_seconds": "30",
                                           "content_duration_seconds": 0}),
        ("d", "u", "content_play", 12, {"content_id": "c1", "position_seconds": 0}),
    ]
    fce = model.fact_content_engagement(sessions.sessionize_aware(deduped(spark, rows)))
    got = {r.engagement_id: (None if r.completion_rate is None else float(r.completion_rate)) for r in fce.collect()}
    assert got == {"a": 0.15, "b": 1.0, "c": None, "d": None}


def test_attribution_chains(spark):
    rows = [
        ("i1", "u", "ad_impression", 0, {"campaign_id": "k1"}),
        ("i2", "u", "ad_impression", 1, {"campaign_id": "k1"}),
        ("c1", "u", "ad_click", 5, {"campaign_id": "k1", "impression_event_id": "i2"}),
        ("c2", "u", "ad_click", 6, {"campaign_id": "k1", "impression_event_id": "i2"}),
        ("c3", "u", "ad_click", 7, {"campaign_id": "k1", "impression_event_id": "missing"}),
        ("v1", "u", "conversion", 20, {"campaign_id": "k1", "click_event_id": "c3", "conversion_value": "9.995"}),
    ]
    faa = model.fact_ad_attribution(model.typed_ad_events(sessions.sessionize_aware(deduped(spark, rows))))
    got = sorted((r.attribution_id, r.click_event_id, r.time_to_click_seconds) for r in faa.collect())
    assert got == [("i1", None, None), ("i2", "c1", 4), ("i2", "c2", 5)]
    campaigns = spark.createDataFrame([("k1", "a", "n", "t", "b", "x"), ("k2", "a", "n", "t", "b", "x")],
                                      "campaign_id string, advertiser_id string, advertiser_name string, "
                                      "campaign_type string, budget_tier string, target_genres string")
    m = metrics.campaign_attribution(faa.filter(F.col("click_event_id").isNull()), campaigns).first()
    assert (float(m.click_through_rate_pct), m.conversion_rate_pct, m.total_conversion_value) == (0.0, None, None)


def _violations(spark, bad, total):
    b = dt.datetime(2026, 3, 15, 11, 55)
    return spark.createDataFrame([(b, total, bad)], "bucket_start timestamp, total long, violations long")


def test_violation_alert_threshold(spark):
    now = "2026-03-15T12:00:00Z"
    assert alerts.violation_alert(_violations(spark, 2, 100), now).count() == 0
    fired = alerts.violation_alert(_violations(spark, 3, 100), now).collect()
    assert len(fired) == 1 and fired[0].message == (
        "Schema violation rate spiked to 3% in the last 10 minutes. Total violations: 3 out of 100 events.")
    empty = spark.createDataFrame([], "bucket_start timestamp, total long, violations long")
    assert alerts.violation_alert(empty, now).count() == 0


def test_volume_drop_alert(spark):
    view = spark.createDataFrame([(dt.datetime(2026, 3, 15, 11, 50), 50)], "bucket_start timestamp, event_count long")
    fired = alerts.volume_drop_alert(view, "2026-03-15T12:01:00Z").collect()
    assert len(fired) == 1 and fired[0].silent_seconds == 360
    assert alerts.volume_drop_alert(view, "2026-03-15T11:52:00Z").count() == 0
