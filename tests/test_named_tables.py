"""Stage tables and metric views that later sessions read by name."""

from pathlib import Path

from helpers import spark_rows

from clickweave.plans import jobs, named_tables, release, stream_jobs


def test_stages_are_tables_of_later_sessions_with_one_copy_each(spark, data_root, scratch):
    folder, database = str(data_root / "odd"), "layers_test"
    for _ in range(2):
        named_tables.write_layers(spark, folder, database, f"{scratch}/layers")
    found = named_tables.describe_layers(spark.newSession(), database).collect()
    assert {r.table_name for r in found} == set(named_tables.TABLES)
    assert {p.name for p in Path(scratch, "layers").iterdir()} == set(named_tables.TABLES)
    later = spark.newSession()
    for table, job in {
        "silver_deduped_events": jobs.dedup_events, "silver_sessions": jobs.flat_session_summary, "silver_viewing_streaks": jobs.viewing_streaks,
        "fact_ad_attribution_staging": jobs.fact_ad_attribution, "dim_date_staging": jobs.dim_date,
    }.items():
        expected = job(spark, folder)
        assert spark_rows(later.table(f"{database}.{table}"), expected.columns) == spark_rows(expected), table
    types = {(r.table_name, r.column_name): r.column_type for r in found}
    assert types["dead_letter_events", "quarantined_at"] == "timestamp" and ("silver_validated_events", "validation_status") not in types
    assert types["fact_ad_attribution_staging", "conversion_value"] == "decimal(10,2)"


def test_views_are_released_only_when_no_check_blocks(spark, data_root):
    folder = str(data_root / "sf0.001")
    first = stream_jobs.release_metric_views(spark, folder).collect()
    assert len(first) == 6 and all(r.published and r.blocking_fails == 0 for r in first)
    view = lambda: spark_rows(spark.newSession().table("default.vw_daily_active_users"))
    published = view()
    assert published == spark_rows(jobs.daily_active_users(spark, folder))
    # The dirty copy fails checks; with none of them known, nothing may change.
    blocked = release.release_metric_views(spark, str(data_root / "odd"), known_faults=()).collect()
    assert all(not r.published and r.row_count is None and r.blocking_fails > 0 for r in blocked)
    assert view() == published
