"""Streams equal batch over several micro-batches and a restart from the checkpoint."""

import pytest
from pyspark.sql import functions as F

from clickweave.operators import cleaning, sessions
from clickweave.plans import stream_jobs
from clickweave.sources.messages import decode_messages
from clickweave.streaming import jobs as sj
from clickweave.streaming.views import VIEWS, timed_events
from helpers import spark_rows


@pytest.fixture()
def feed(spark, data_root, scratch):
    """The sf0.001 broker feed landed in two rounds of files; returns (messages, land_second_round)."""
    msgs = spark.read.parquet(str(data_root / "sf0.001" / "event_messages.parquet"))
    cut = msgs.approxQuantile("stream_offset", [0.5], 0.0)[0]
    landing = f"{scratch}/landing"
    msgs.filter(F.col("stream_offset") < cut).repartition(3).write.mode("append").parquet(landing)

    def second_round():
        msgs.filter(F.col("stream_offset") >= cut).repartition(3).write.mode("append").parquet(landing)

    return msgs, landing, second_round


def _stream(spark, landing):
    return sj.message_stream(spark, landing, max_files=1)


@pytest.mark.parametrize("view", ["volume", "violations", "ad_funnel"])
def test_view_survives_restart(spark, feed, scratch, view):
    msgs, landing, second_round = feed
    target, cp = f"{scratch}/{view}", f"{scratch}/{view}-cp"
    sj.run_view(_stream(spark, landing), view, target, cp)
    second_round()
    sj.run_view(_stream(spark, landing), view, target, cp)
    expected = VIEWS[view](timed_events(decode_messages(msgs)))
    got = sj.read_view(spark, target, view)
    assert spark_rows(got, expected.columns) == spark_rows(expected)


def test_user_daily_view_is_exact(spark, feed, scratch):
    msgs, landing, second_round = feed
    sj.run_view(_stream(spark, landing), "user_daily", f"{scratch}/ud", f"{scratch}/ud-cp")
    second_round()
    sj.run_view(_stream(spark, landing), "user_daily", f"{scratch}/ud", f"{scratch}/ud-cp")
    got = {(r.user_id, r.activity_date): (r.event_count, r.session_count)
           for r in sj.read_view(spark, f"{scratch}/ud", "user_daily").collect()}
    ev = timed_events(decode_messages(msgs)).withColumn("u", F.when(F.trim("user_id") != "", F.col("user_id")))
    exact = ev.groupBy(F.col("u").alias("user_id"), F.to_date("ts").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct(F.when(F.trim("session_id") != "", F.col("session_id"))).alias("s"))
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        n, s = got[(r.user_id, r.activity_date)]
        assert (n, s) == (r.n, r.s)


def test_ingest_exactly_once_across_restart(spark, feed, scratch):
    msgs, landing, second_round = feed
    sj.run_ingest(_stream(spark, landing), f"{scratch}/bronze", f"{scratch}/bronze-cp")
    second_round()
    sj.run_ingest(_stream(spark, landing), f"{scratch}/bronze", f"{scratch}/bronze-cp")
    sj.run_ingest(_stream(spark, landing), f"{scratch}/bronze", f"{scratch}/bronze-cp")
    bronze = spark.read.parquet(f"{scratch}/bronze")
    assert spark_rows(bronze) == spark_rows(decode_messages(msgs).select(*bronze.columns))


def test_undecodable_bodies_are_kept(spark, feed):
    msgs, _, _ = feed
    bad = spark.createDataFrame([(1, 0, None, '{"event_id": "x"'), (1, 1, None, '{"event_id": "y", "properties": {"a": 1}}'),
                                 (1, 2, None, '{"event_id": "z"} more'), (1, 3, None, '{"event_id": "z"}{"event_id": "w"}')],
                                "stream_partition int, stream_offset long, enqueued_at timestamp, body string")
    rows = {r.stream_offset: r for r in decode_messages(bad).collect()}
    assert rows[0].event_id is None and rows[0].raw_body == '{"event_id": "x"'
    assert rows[1].event_id == "y" and rows[1].raw_body is None and rows[1].properties == '{"a":1}'
    assert all(rows[n].event_id is None and rows[n].raw_body for n in (2, 3))


def test_dual_write_stores_match(spark, feed, scratch):
    msgs, landing, second_round = feed
    args = (f"{scratch}/hot", f"{scratch}/cold", f"{scratch}/dw-cp")
    sj.run_dual_write(_stream(spark, landing), *args)
    second_round()
    sj.run_dual_write(_stream(spark, landing), *args)
    cols = ["stream_partition", "stream_offset", "event_id"]
    hot = spark_rows(spark.read.parquet(args[0]).select(*cols))
    cold = spark_rows(spark.read.parquet(args[1]).select(*cols))
    assert hot == cold and len(hot) == msgs.count()


def test_stream_dedup_equals_batch(spark, feed, scratch):
    msgs, landing, second_round = feed
    sj.run_stream_dedup(_stream(spark, landing), f"{scratch}/dd", f"{scratch}/dd-cp")
    second_round()
    sj.run_stream_dedup(_stream(spark, landing), f"{scratch}/dd", f"{scratch}/dd-cp")
    got = sj.read_stream_dedup(spark, f"{scratch}/dd")
    d = decode_messages(msgs).filter(F.trim("event_id") != "")
    best = d.groupBy("event_id").agg(F.min(F.struct("ingested_at", "stream_partition", "stream_offset")).alias("m"))
    expected = best.select("event_id", "m.stream_partition", "m.stream_offset")
    assert spark_rows(got, expected.columns) == spark_rows(expected)


def test_stream_sessions_equal_batch(spark, feed, scratch):
    msgs, landing, second_round = feed
    sj.run_stream_sessions(_stream(spark, landing), f"{scratch}/ss", f"{scratch}/ss-cp")
    second_round()
    sj.run_stream_sessions(_stream(spark, landing), f"{scratch}/ss", f"{scratch}/ss-cp")
    got = sj.read_stream_sessions(spark, f"{scratch}/ss")
    valid, _ = cleaning.split_dead_letter(cleaning.validate_events(decode_messages(msgs)))
    flat = sessions.session_summary(sessions.sessionize_flat(cleaning.dedup_events(valid)), "computed_session_id",
                                    "session_number")
    cols = ["user_id", "session_start", "session_end", "event_count"]
    assert spark_rows(got, cols) == spark_rows(flat, cols)


def test_view_status_reports_progress(spark, feed, scratch):
    msgs, landing, _ = feed
    q = sj.run_view(_stream(spark, landing), "volume", f"{scratch}/v", f"{scratch}/v-cp")
    status = sj.view_status(q)
    assert status["active"] is False and status["error"] is None
    assert status["batches"] >= 1
    assert status["input_rows"] == msgs.filter(F.col("stream_offset") < msgs.approxQuantile("stream_offset", [0.5], 0.0)[0]).count()


def test_stream_sessions_follow_a_copy_that_moves_between_users(spark, scratch):
    # Made-up feed: event id e1 first arrives under user_a, then an earlier copy under user_b.
    import datetime as dt
    import json

    def msg(offset, enq, event_id, user, ts):
        body = {"event_id": event_id, "user_id": user, "session_id": "s", "event_type": "page_view",
                "event_timestamp": ts, "device_type": "tv", "app_version": "3.0.0", "properties": {}}
        return (0, offset, dt.datetime(2026, 3, 1, 12, enq), json.dumps(body))

    schema = "stream_partition int, stream_offset long, enqueued_at timestamp, body string"
    first = [msg(0, 0, "e1", "user_a", "2026-03-01T10:00:00Z"), msg(1, 0, "e2", "user_a", "2026-03-01T10:10:00Z")]
    second = [msg(2, 5, "e1", "user_b", "2026-03-01T09:00:00Z"), msg(3, 5, "e3", "user_b", "2026-03-01T09:05:00Z")]
    landing, root = f"{scratch}/landing", f"{scratch}/ss"
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(landing)
    sj.run_stream_sessions(_stream(spark, landing), root, f"{root}-cp")
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(landing)
    sj.run_stream_sessions(_stream(spark, landing), root, f"{root}-cp")
    got = {(r.user_id, r.event_count) for r in sj.read_stream_sessions(spark, root).collect()}
    assert got == {("user_a", 1), ("user_b", 2)}

    # The only event left of user_a moves too.
    third = [msg(4, 9, "e2", "user_b", "2026-03-01T09:10:00Z")]
    spark.createDataFrame(third, schema).coalesce(1).write.mode("append").parquet(landing)
    sj.run_stream_sessions(_stream(spark, landing), root, f"{root}-cp")
    got = {(r.user_id, r.event_count) for r in sj.read_stream_sessions(spark, root).collect()}
    assert got == {("user_b", 3)}


def test_stateful_views_keep_state_in_rocksdb(spark, feed, scratch):
    _, landing, _ = feed
    sj.run_view(_stream(spark, landing), "volume", f"{scratch}/v", f"{scratch}/v-cp")
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("RocksDBStateStoreProvider")
    import glob
    assert glob.glob(f"{scratch}/v-cp/state/**/*.zip", recursive=True)


def test_feed_reads_from_one_file_and_from_a_folder(spark, data_root, scratch):
    msgs = spark.read.parquet(str(data_root / "sf0.001" / "event_messages.parquet"))
    msgs.repartition(3).write.parquet(f"{scratch}/event_messages.parquet")
    for folder in (scratch, str(data_root / "sf0.001")):
        assert stream_jobs.ingest_event_messages(spark, folder).count() == msgs.count()
