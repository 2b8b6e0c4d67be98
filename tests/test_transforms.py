"""Round trips, fault bands, incremental merge, warehouse loads and plan shape."""

import pytest
from pyspark.sql import functions as F

from clickweave.operators import cleaning, faults
from clickweave.plans import incremental, jobs, warehouse
from clickweave.plans.layers import ColdPath
from clickweave.sources.messages import decode_messages, encode_events_json
from clickweave.schemas import ENVELOPE_FIELDS
from helpers import spark_rows


def test_json_encoding_round_trips(spark, data_root):
    d = ColdPath(spark, str(data_root / "odd")).deduped
    enc = encode_events_json(d).select(
        F.lit(0).alias("stream_partition"), F.lit(0).cast("long").alias("stream_offset"),
        F.current_timestamp().alias("enqueued_at"), "body")
    back = decode_messages(enc).select(*ENVELOPE_FIELDS)
    assert spark_rows(back) == spark_rows(d.select(*ENVELOPE_FIELDS))


def test_fault_rates_in_band_and_deterministic(spark, data_root):
    clean = ColdPath(spark, str(data_root / "sf0.01")).deduped
    n = clean.count()
    assert n >= 10000
    out = {r.outcome: r.input_rows for r in faults.fault_outcomes(faults.inject_faults(clean, 7)).collect()}
    assert sum(out.values()) == n
    assert 0.01 <= out["duplicate"] / n <= 0.04
    assert 0.03 <= out["late"] / n <= 0.08
    assert 0.001 <= out["malformed"] / n <= 0.015
    again = {r.outcome: r.input_rows for r in faults.fault_outcomes(faults.inject_faults(clean, 7)).collect()}
    assert again == out


def test_strip_versioned_properties(spark):
    df = spark.createDataFrame(
        [("a", "2.2.0", '{"content_id": "c", "position_seconds": 12, "content_quality": "hd"}'),
         ("b", "2.3.0", '{"content_id": "c", "content_quality": "hd"}'),
         ("c", "2.2.0", None)], "event_id string, app_version string, properties string")
    got = {r.event_id: r.properties for r in faults.strip_versioned_properties(df).collect()}
    assert got == {"a": '{"content_id":"c","position_seconds":12}',
                   "b": '{"content_id": "c", "content_quality": "hd"}', "c": None}


def test_incremental_merge_equals_rebuild(spark, data_root, scratch):
    cp = ColdPath(spark, str(data_root / "sf0.001"))
    c = F.to_timestamp(F.lit("2026-03-09T00:00:00Z"))
    old, _ = cleaning.split_dead_letter(cleaning.validate_events(cp.bronze.filter(F.col("ingested_at") < c)))
    new, _ = cleaning.split_dead_letter(cleaning.validate_events(cp.bronze.filter(F.col("ingested_at") >= c)))
    path = f"{scratch}/deduped"
    incremental.write_deduplicated(cleaning.dedup_events(old), path, buckets=8)
    incremental.upsert_deduplicated(spark, path, new, buckets=8)
    cols = [c for c in cp.deduped.columns]
    first = spark_rows(spark.read.parquet(path).select(*cols))
    assert first == spark_rows(cp.deduped.select(*cols))
    incremental.upsert_deduplicated(spark, path, new, buckets=8)
    assert spark_rows(spark.read.parquet(path).select(*cols)) == first


def test_warehouse_reload_is_identical_and_rejects_null_keys(spark, data_root, scratch):
    cp = ColdPath(spark, str(data_root / "sf0.001"))
    staging = warehouse.staging_tables(cp)
    one = spark_rows(warehouse.load_warehouse(spark, staging, "wh_test", f"{scratch}/wh"))
    facts = spark_rows(spark.table("wh_test.fact_sessions"))
    two = spark_rows(warehouse.load_warehouse(spark, staging, "wh_test", f"{scratch}/wh"))
    assert one == two and facts == spark_rows(spark.table("wh_test.fact_sessions"))
    broken = cp.content.withColumn("content_id", F.lit(None).cast("string"))
    with pytest.raises(warehouse.LoadError):
        warehouse.load_from_staging(broken, "wh_test.dim_content", warehouse.REQUIRED["dim_content"])
    assert spark.table("wh_test.dim_content").count() == cp.content.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fact_sessions", "viewing_streaks", "timeout_sensitivity", "check_event_contract",
                                  "top_users", "fact_ad_attribution", "detect_price_anomalies"])
def test_plans_stay_in_the_jvm(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = jobs.property_coverage(spark, str(data_root / "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,content_play)]" in plan
    assert "ReadSchema: struct<event_type:string,app_version:string,properties:string>" in plan
