"""Jobs that need several kinds of sessions scan the users' timelines once, and carry no more than they read."""

import random

import pytest
from helpers import spark_rows
from pyspark.sql import functions as F
from test_refresh import made_up_events

from clickweave.functions import text
from clickweave.operators import cleaning, model, sessions
from clickweave.plans import jobs, named_tables, stream_jobs
from clickweave.plans import layers as layers_module
from clickweave.plans.layers import StoredColdPath
from clickweave.plans.refresh import StoredTables
from clickweave.runtime import run_dir
from clickweave.schemas import AD_EVENTS, BRONZE_SCHEMA


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Source tables with invented events, titles and campaigns."""
    at = str(tmp_path_factory.mktemp("source"))
    events = made_up_events(random.Random(5), events=300)
    spark.createDataFrame(events, BRONZE_SCHEMA).write.parquet(f"{at}/bronze_events.parquet")
    spark.createDataFrame([("c1", "One", "drama", "free", 90, 2020)], "content_id string, title string, genre string, content_tier string, duration_seconds int, release_year int").write.parquet(f"{at}/content_catalog.parquet")
    spark.createDataFrame([("k", "a", "A", "video", "low", ["drama"])], "campaign_id string, advertiser_id string, advertiser_name string, campaign_type string, budget_tier string, target_genres array<string>").write.parquet(f"{at}/ad_campaigns.parquet")
    return at


@pytest.fixture
def scans(monkeypatch):
    """The columns of every frame whose timelines are scanned."""
    seen, scan = [], sessions.ordered_scan
    monkeypatch.setattr(sessions, "ordered_scan", lambda df, *a, **b: seen.append(df.columns) or scan(df, *a, **b))
    return seen


def test_one_scan_gives_the_rows_of_three(spark, folder):
    events = jobs.dedup_events(spark, folder)
    timelines = sessions.scan_timelines(events)
    assert spark_rows(sessions.streak_summary(timelines)) == spark_rows(sessions.viewing_streaks(events))
    for made, expected in ((sessions.flat_rows(timelines), sessions.sessionize_flat(events)), (sessions.aware_rows(timelines), sessions.sessionize_aware(events))):
        assert set(made.columns) == set(expected.columns)
        assert spark_rows(made, expected.columns) == spark_rows(expected)


def test_copies_are_told_apart_without_their_payload(spark, folder):
    valid = cleaning.split_dead_letter(cleaning.validate_events(spark.read.parquet(f"{folder}/bronze_events.parquet")))[0]
    few = ["event_id", "ts", "ingested_at", "user_id", "session_id", "event_type"]
    assert spark_rows(cleaning.dedup_events(valid.select(few))) == spark_rows(cleaning.dedup_events(valid), few)


def test_sessionization_report_scans_narrow_events_once(spark, folder, scans):
    jobs.sessionization_report(spark, folder).collect()
    assert [sorted(c) for c in scans] == [["event_id", "event_type", "ts", "user_id"]]


def test_all_layers_share_one_shuffle_of_the_events(spark, folder):
    timelines = sessions.scan_timelines(jobs.dedup_events(spark, folder))
    timelines.collect()
    assert "ReusedExchange" in timelines._jdf.queryExecution().executedPlan().toString()


def test_only_events_that_become_facts_carry_their_payload(spark, folder):
    layers = StoredColdPath(spark, folder, run_dir(spark, "payload"))
    kept = {r.event_type for r in layers.aware.where("properties IS NOT NULL").select("event_type").distinct().collect()}
    assert kept == {*model.ENGAGEMENT_EVENTS, *AD_EVENTS}
    assert not {"session_id", "event_timestamp", "ingested_at"} & set(layers.aware.columns)


def test_layer_counts_store_no_second_copy_of_the_raw_rows(spark, folder, monkeypatch):
    stored, write = [], layers_module.write_table
    monkeypatch.setattr(layers_module, "write_table", lambda df, path: stored.append(path.rsplit("/", 1)[1]) or write(df, path))
    counts = {r.layer: r.row_count for r in jobs.layer_counts(spark, folder).collect()}
    assert counts["bronze"] == counts["valid"] + counts["dead_letter"] and counts["deduped"] == counts["aware_events"]
    assert "deduped" in stored and "tagged" not in stored


def test_session_distributions_scan_narrow_events_once(spark, folder, scans):
    jobs.session_distributions(spark, folder).collect()
    assert [sorted(c) for c in scans] == [["event_id", "event_type", "ts", "user_id"]]


def test_cold_path_refresh_scans_events_once(spark, folder, scans):
    rows = {r.layer: r.row_count for r in stream_jobs.cold_path_refresh(spark, folder).collect()}
    assert len(scans) == 1 and rows["flat_sessions"] == jobs.flat_session_summary(spark, folder).count()


def test_named_tables_come_from_one_scan(spark, folder, scans, tmp_path):
    named_tables.write_layers(spark, folder, "timelines_test", str(tmp_path))
    assert len(scans) == 1


def test_ids_survive_packing(spark):
    # Made-up ids: two UUIDs, a digest, and texts that are none of these.
    uuid = "0195577e-8a00-7abc-8def-0123456789ab"
    ids = [uuid, uuid.replace("a", "b"), uuid.upper(), uuid + "\n", uuid.replace("-", ""), uuid[1:], "x" * 16, "é" * 8 + "x", "", "\0", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("packed", text.pack_id("id"))
    found = rows.select("id", "packed", text.unpack_id("packed").alias("back")).collect()
    assert [r.back for r in found] == ids and len({r.packed for r in found}) == len(ids)
    assert [len(r.packed) for r in found[:5]] == [16, 16, 54, 55, 17]


def test_stored_layers_hold_only_what_facts_read(spark, folder):
    layers = StoredColdPath(spark, folder, run_dir(spark, "narrow"))
    assert not {"session_id", "event_timestamp", "ingested_at"} & set(layers.deduped.columns)
    keys = layers.deduped.selectExpr("explode(json_object_keys(properties)) AS key").distinct().collect()
    assert keys and {r.key for r in keys} <= {*model.ENGAGEMENT_FIELDS, *model.AD_FIELDS}
    aware = jobs.sessionize_activity_aware(spark, folder).select("event_id", "computed_session_id_aware")
    assert spark_rows(layers.aware.select(aware.columns)) == spark_rows(aware)
    for made, expected in ((layers.fact_engagement, jobs.fact_content_engagement), (layers.fact_attribution, jobs.fact_ad_attribution)):
        assert spark_rows(made) == spark_rows(expected(spark, folder), made.columns)


def test_short_times_keep_the_order_of_copies(spark):
    # Made-up spellings of one instant.
    times = ["2026-03-05T10:00:00.500Z", "2026-03-05T10:00:00.500000+00:00", "2026-03-05T12:00:00.500+02:00", "2026-03-05T08:00:00.5-02:00", "2026-03-05T10:00:00.5Z"]
    rows = spark.createDataFrame([(t,) for t in times], "event_timestamp string").selectExpr("*", "timestamp'2026-03-05 10:00:00.5' AS ts")
    assert [r.event_timestamp for r in rows.orderBy(cleaning.short_time()).collect()] == sorted(times)
    assert {r.event_timestamp for r in rows.where(F.length(cleaning.short_time()) == 1).collect()} == {times[0]}


def test_stored_events_of_one_kind_lie_together(spark, folder):
    layers = StoredColdPath(spark, folder, run_dir(spark, "order"))
    stored = layers.deduped.select(F.input_file_name().alias("file"), "event_type", "device_type").collect()
    assert stored and stored == sorted(stored, key=lambda r: (stored.index(next(x for x in stored if x.file == r.file)), r.event_type, r.device_type))


def test_reconciliation_stores_no_sessions_that_it_only_counts(spark, folder, monkeypatch):
    stored, write = [], layers_module.write_table
    monkeypatch.setattr(layers_module, "write_table", lambda df, path: stored.append(path.rsplit("/", 1)[1]) or write(df, path))
    status = {r.check_name: r.status for r in jobs.cross_layer_reconciliation(spark, folder).collect()}
    assert status["check_row_counts.fact_sessions"] == "PASS" and len(status) == 34
    assert "fact_sessions" in stored and "aware_sessions" not in stored


def test_release_stores_each_layer_once_and_no_session_summary(spark, folder, monkeypatch):
    stored, write = [], layers_module.write_table
    monkeypatch.setattr(layers_module, "write_table", lambda df, path: stored.append(path.rsplit("/", 1)[1]) or write(df, path))
    assert stream_jobs.release_metric_views(spark, folder).count() == 6
    assert len(stored) == len(set(stored)) and "fact_sessions" in stored and "aware_sessions" not in stored


def test_incremental_tables_are_built_from_one_scan(spark, folder, scans):
    tables = StoredTables(spark, run_dir(spark, "one-scan"))
    tables.build(spark.read.parquet(f"{folder}/bronze_events.parquet"))
    assert len(scans) == 1 and not {"session_id", "event_timestamp", "ingested_at"} & set(scans[0])
    assert tables.read("flat_sessions").count() == jobs.flat_session_summary(spark, folder).count()
