"""Ad chains kept over a stream equal those of a batch, whatever the order of arrival."""

import random

from helpers import spark_rows

from clickweave.operators import cleaning, model
from clickweave.sources.messages import decode_messages
from clickweave.streaming import jobs
from clickweave.streaming.attribution import read_chains


def batch_chains(messages, columns):
    valid, _ = cleaning.split_dead_letter(cleaning.validate_events(decode_messages(messages)))
    events = cleaning.dedup_events(valid).withColumnRenamed("session_id", model.SESSION_ID)
    return spark_rows(model.fact_ad_attribution(model.typed_ad_events(events)), columns)


def test_shuffled_feed_with_restarts_equals_a_batch(spark, data_root, scratch):
    messages = spark.read.parquet(f"{data_root}/sf0.01/event_messages.parquet")
    rows = messages.collect()
    random.Random(3).shuffle(rows)
    thirds = [rows[i::3] for i in range(3)]
    for part in thirds:
        # Each run continues from the checkpoint with the file that landed since.
        spark.createDataFrame(part, messages.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        jobs.run_ad_attribution(jobs.message_stream(spark, f"{scratch}/feed"), f"{scratch}/chains", f"{scratch}/checkpoint")
    found = read_chains(spark, f"{scratch}/chains")
    expected = batch_chains(messages, found.columns)
    assert spark_rows(found) == expected and any(r[2] for r in expected)
