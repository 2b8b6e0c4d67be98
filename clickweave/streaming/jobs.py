"""Streaming queries over the broker feed and the readers of what they store.

Each ``run_*`` function starts a checkpointed query that processes every message
available now and stops; running it again resumes from the checkpoint with the messages
that arrived since. Readers return static DataFrames of the stored results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.operators import cleaning, sessions
from clickweave.schemas import MESSAGE_SCHEMA
from clickweave.sources.messages import decode_messages
from clickweave.streaming import store
from clickweave.streaming.attribution import AdChains
from clickweave.streaming.views import VIEW_KEYS, VIEWS, as_read, timed_events
from clickweave.streaming.watchlist import WatchLists


def message_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Broker messages landed as Parquet files in ``source_dir``, read as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(source_dir)


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    The default provider holds every key in executor memory; stream dedup remembers every
    event id and the hot views every bucket, which outgrows memory on a long-running
    feed. Spark records the provider in each checkpoint, so a restarted query keeps it.
    """
    if spark.conf.get(_STATE_PROVIDER, _DEFAULT_PROVIDER) == _DEFAULT_PROVIDER:
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB_PROVIDER)


def _run(query_writer, checkpoint: str, spark: SparkSession) -> StreamingQuery:
    use_rocksdb_state(spark)
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def view_status(query: StreamingQuery) -> dict:
    """Health of a maintained view's query: active flag, exception, batches and rows seen.

    Reads the query's own progress reports, so it costs no Spark job.
    """
    progress = query.recentProgress
    last = query.lastProgress or {}
    error = query.exception()
    return {
        "id": str(query.id),
        "active": query.isActive,
        "error": None if error is None else str(error),
        "batches": len(progress),
        "input_rows": sum(p.get("numInputRows", 0) for p in progress),
        "last_batch_id": last.get("batchId"),
        "message": query.status.get("message"),
    }


# ---------------------------------------------------------------- ingestion


def run_ingest(messages: DataFrame, bronze_path: str, checkpoint: str) -> None:
    """Decode messages and append them to the bronze table, exactly once.

    The file sink commits each micro-batch in its metadata log together with the source
    offsets in the checkpoint, so a restart neither loses nor repeats a message.
    """
    decoded = decode_messages(messages)
    writer = decoded.writeStream.format("parquet").option("path", bronze_path).outputMode("append")
    _run(writer, checkpoint, messages.sparkSession)


def run_dual_write(messages: DataFrame, hot_path: str, cold_path: str, checkpoint: str) -> None:
    """Write every decoded message to both the hot and the cold store per micro-batch.

    Both writes of a batch go to folders named by the batch id with overwrite, so a
    retried batch rewrites the same output in each store instead of adding to it.
    """
    hot, cold = store.batch_writer(hot_path), store.batch_writer(cold_path)

    def both(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        hot(batch, batch_id)
        cold(batch, batch_id)
        batch.unpersist()

    _run(decode_messages(messages).writeStream.foreachBatch(both), checkpoint, messages.sparkSession)


# ---------------------------------------------------------------- hot views


def run_view(messages: DataFrame, view: str, target: str, checkpoint: str) -> StreamingQuery:
    """Maintain one hot view: a stateful aggregation whose updated rows land per batch.

    There is no watermark, so no late row is ever dropped: it updates its event-time
    bucket in the state store.
    """
    agg = VIEWS[view](timed_events(decode_messages(messages)))
    writer = agg.writeStream.outputMode("update").foreachBatch(store.batch_writer(target))
    return _run(writer, checkpoint, messages.sparkSession)


def read_view(spark: SparkSession, target: str, view: str) -> DataFrame:
    """Current rows of a stored hot view, from the value written last per key."""
    return as_read(view, store.latest_per_key(store.read_batches(spark, target), VIEW_KEYS[view]))


def run_hot_views(messages_fn, root: str) -> dict[str, str]:
    """Backfill and then maintain all four hot views below ``root``; returns their paths.

    ``messages_fn()`` gives a fresh message stream per view. The first run processes all
    messages already landed (the backfill); later runs continue from each checkpoint.
    """
    paths = {}
    for view in VIEWS:
        target = f"{root}/views/{view}"
        run_view(messages_fn(), view, target, f"{root}/checkpoints/{view}")
        paths[view] = target
    return paths


# ---------------------------------------------------------------- ad chains


def run_ad_attribution(messages: DataFrame, root: str, checkpoint: str) -> None:
    """Maintain the chains of impressions, clicks and conversions below ``root``.

    A batch that is retried after a failure is applied to what it left behind, with the same result.
    """
    AdChains(messages.sparkSession, root).start()

    def process(batch: DataFrame, batch_id: int) -> None:
        AdChains(batch.sparkSession, root).add(batch)

    _run(decode_messages(messages).writeStream.foreachBatch(process), checkpoint, messages.sparkSession)


# ---------------------------------------------------------------- unfinished titles


def run_watch_lists(messages: DataFrame, root: str, checkpoint: str) -> None:
    """Maintain each user's list of unfinished titles below ``root``; a retried batch gives the same result."""
    WatchLists(messages.sparkSession, root).start()

    def process(batch: DataFrame, batch_id: int) -> None:
        WatchLists(batch.sparkSession, root).add(batch)

    _run(decode_messages(messages).writeStream.foreachBatch(process), checkpoint, messages.sparkSession)


# ---------------------------------------------------------------- stream dedup and sessions


def run_stream_dedup(messages: DataFrame, target: str, checkpoint: str) -> None:
    """Drop repeated events as they arrive, remembering every id in the state store.

    State per id is the preferred copy (smallest enqueue time, partition, offset), so
    repeats hours apart are still recognised and the stored result does not depend on
    how messages were cut into micro-batches.
    """
    d = decode_messages(messages).filter(F.trim(F.col("event_id")) != "")
    first = d.groupBy("event_id").agg(
        F.min(
            F.struct(
                F.col("ingested_at").alias("enqueued_at"),
                "stream_partition",
                "stream_offset",
                "user_id",
                "event_type",
                "event_timestamp",
            )
        ).alias("c")
    )
    writer = first.writeStream.outputMode("update").foreachBatch(store.batch_writer(target))
    _run(writer, checkpoint, messages.sparkSession)


def read_stream_dedup(spark: SparkSession, target: str) -> DataFrame:
    stored = store.read_batches(spark, target)
    g = stored.groupBy("event_id").agg(F.min("c").alias("c"))
    return g.select(
        "event_id", "c.stream_partition", "c.stream_offset", "c.user_id", "c.event_type", "c.event_timestamp"
    )


def run_stream_sessions(messages: DataFrame, root: str, checkpoint: str, timeout: int = 1800) -> None:
    """Maintain flat sessions over the live feed, late events included.

    Each micro-batch appends its validated events to an event store, then recomputes the
    sessions of the users it touched from their stored events (validated, deduplicated and
    sessionized exactly as in batch) and stores that user set's sessions under the batch id.
    A late event that bridges or extends sessions thus changes them as a rebuild would.

    The touched users include the owners of stored copies of the batch's event ids, and
    every copy of their ids takes part in deduplication, so a repeated id whose preferred
    copy moves to another user leaves both users' sessions as a rebuild would.
    """
    events_path, sessions_path = f"{root}/events", f"{root}/sessions"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = cleaning.validate_events(batch)
        valid, _ = cleaning.split_dead_letter(tagged)
        valid.drop("raw_body").write.mode("overwrite").parquet(f"{events_path}/batch_id={batch_id}")
        stored = spark.read.parquet(events_path).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        new = spark.read.parquet(f"{events_path}/batch_id={batch_id}")
        sharing = stored.join(new.select("event_id"), "event_id", "left_semi").select("user_id")
        users = new.select("user_id").unionByName(sharing).distinct()
        ids = stored.join(users, "user_id", "left_semi").select("event_id")
        copies = stored.join(ids, "event_id", "left_semi")
        deduped = cleaning.dedup_events(copies).join(users, "user_id", "left_semi")
        flat = sessions.sessionize_flat(deduped, timeout)
        summary = flat.groupBy("user_id", "session_number").agg(
            F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("event_count"),
        ).drop("session_number")
        # A user left without events gets an empty row, which replaces the sessions stored before.
        users.join(summary, "user_id", "left").write.mode("overwrite").parquet(f"{sessions_path}/batch_id={batch_id}")

    _run(decode_messages(messages).writeStream.foreachBatch(process), checkpoint, messages.sparkSession)


def read_stream_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Current sessions: per user, those stored by the last batch that touched the user."""
    stored = spark.read.parquet(f"{root}/sessions")
    last = stored.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(last, ["user_id", "batch_id"]).where("session_start IS NOT NULL").drop("batch_id")
