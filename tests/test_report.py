"""The one-row sessionization report agrees with the single-layer jobs it summarizes."""

from decimal import ROUND_HALF_UP, Decimal

import pytest

from clickweave.plans import jobs


def _half_up(num, den, places):
    if not den:
        return 0.0
    q = Decimal(1).scaleb(-places)
    return float((Decimal(num) / Decimal(den)).quantize(q, rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_its_parts(spark, data_root, folder):
    d = str(data_root / folder)
    rep = jobs.sessionization_report(spark, d).collect()
    assert len(rep) == 1
    r = rep[0]
    flat = jobs.flat_session_summary(spark, d).collect()
    aware = jobs.aware_session_summary(spark, d).collect()
    streaks = jobs.viewing_streaks(spark, d).count()
    binges = jobs.binge_streaks(spark, d).count()
    saved = jobs.compare_sessionization(spark, d).filter("sessions_saved > 0").count()
    nf, na = len(flat), len(aware)
    assert (r.events_in, r.events_out) == (jobs.dedup_events(spark, d).count(), jobs.sessionize_activity_aware(spark, d).count())
    assert (r.flat_sessions, r.aware_sessions, r.splits_prevented) == (nf, na, nf - na)
    assert r.users_affected == saved
    assert r.reduction_pct == _half_up((nf - na) * 100, nf, 2)
    assert r.avg_events_flat == _half_up(sum(s.event_count for s in flat), nf, 1)
    assert r.avg_events_aware == _half_up(sum(s.event_count for s in aware), na, 1)
    assert r.avg_duration_flat_sec == _half_up(sum(s.duration_seconds for s in flat), nf, 1)
    assert r.avg_duration_aware_sec == _half_up(sum(s.duration_seconds for s in aware), na, 1)
    assert (r.streaks, r.binge_streaks) == (streaks, binges)
    assert r.binge_rate_pct == _half_up(binges * 100, streaks, 1)


def test_cold_path_refresh_counts_match_single_jobs(spark, data_root):
    from clickweave.plans import stream_jobs

    d = str(data_root / "sf0.001")
    got = {r.layer: r.row_count for r in stream_jobs.cold_path_refresh(spark, d).collect()}
    tagged = jobs.validate_bronze_events(spark, d)
    expected = {
        "bronze": spark.read.parquet(f"{d}/bronze_events.parquet").count(),
        "valid": tagged.filter("validation_status = 'PASS'").count(),
        "dead_letter": tagged.filter("validation_status <> 'PASS'").count(),
        "deduped": jobs.dedup_events(spark, d).count(),
        "flat_sessions": jobs.flat_session_summary(spark, d).count(),
        "aware_events": jobs.sessionize_activity_aware(spark, d).count(),
        "aware_sessions": jobs.aware_session_summary(spark, d).count(),
        "viewing_streaks": jobs.viewing_streaks(spark, d).count(),
        "dim_users": jobs.dim_users_scd2(spark, d).count(),
        "dim_content": jobs.dim_content(spark, d).count(),
        "dim_date": jobs.dim_date(spark, d).count(),
        "dim_campaign": jobs.dim_campaign(spark, d).count(),
        "fact_sessions": jobs.fact_sessions(spark, d).count(),
        "fact_content_engagement": jobs.fact_content_engagement(spark, d).count(),
        "fact_ad_attribution": jobs.fact_ad_attribution(spark, d).count(),
    }
    assert got == expected
