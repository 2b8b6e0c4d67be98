"""Lists of unfinished titles kept over a stream equal a plain loop, whatever the order of arrival."""

import random

from pyspark.sql import functions as F
from test_boundaries import bronze

from clickweave.operators import cleaning
from clickweave.operators.playbacks import title_events
from clickweave.sources.messages import decode_messages
from clickweave.streaming import jobs
from clickweave.streaming.watchlist import WatchLists, read_watch_lists


def test_shuffled_feed_with_restarts_equals_a_plain_loop(spark, data_root, scratch):
    messages = spark.read.parquet(f"{data_root}/sf0.001/event_messages.parquet")
    rows = messages.collect()
    random.Random(5).shuffle(rows)
    for part in (rows[::2], rows[1::2]):
        # Each run continues from the checkpoint with the file that landed since.
        spark.createDataFrame(part, messages.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        jobs.run_watch_lists(jobs.message_stream(spark, f"{scratch}/feed"), f"{scratch}/lists", f"{scratch}/checkpoint")
    valid, _ = cleaning.split_dead_letter(cleaning.validate_events(decode_messages(messages)))
    last = {}
    for r in sorted(title_events(cleaning.dedup_events(valid)).collect(), key=lambda r: (r.ts, r.event_id)):
        last[r.user_id, r.content_id] = r
    expected = {(*k, r.ts, r.position_seconds) for k, r in last.items() if r.event_type != "content_complete"}
    found = read_watch_lists(spark, f"{scratch}/lists").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0


def test_late_and_replaced_events(spark, scratch):
    """Invented events: a late pause leaves a finished title finished; a copy that arrived earlier replaces the last event."""
    lists = WatchLists(spark, f"{scratch}/lists")
    lists.start()

    def add(rows, earlier=0):
        events = [(i, user, f"content_{kind}", at, {"content_id": title, "position_seconds": at}) for i, user, kind, title, at in rows]
        batch = bronze(spark, events).withColumn("ingested_at", F.col("ingested_at") - F.make_dt_interval(secs=F.lit(earlier)))
        for _ in range(2):
            lists.add(batch)
        return {(r.user_id, r.content_id, r.resume_position_seconds) for r in read_watch_lists(spark, f"{scratch}/lists").collect()}

    assert add([("e1", "u", "play", "a", 10), ("e2", "u", "pause", "a", 50), ("e3", "u", "complete", "b", 90)]) == {("u", "a", 50)}
    assert add([("e4", "u", "pause", "b", 80)]) == {("u", "a", 50)}
    assert add([("e2", "v", "pause", "a", 50)], earlier=60) == {("u", "a", 10), ("v", "a", 50)}
    assert add([("e5", "u", "complete", "a", 95), ("e6", "u", "play", "b", 99)]) == {("v", "a", 50), ("u", "b", 99)}
