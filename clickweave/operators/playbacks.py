"""Playbacks: one viewing of a title from its start to its end, and what can be told from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.numeric import pct_half_up
from clickweave.functions.payload import extract_properties
from clickweave.functions.timeparse import epoch_seconds
from clickweave.operators.sequencing import Accessor, ordered_scan
from clickweave.schemas import CONTENT_EVENTS

START, RESUME, ENDINGS = "content_play", "content_resume", ("content_complete", "content_abandon")
HOUR_MICROS = 3_600_000_000


def _opens(prev: Accessor, cur: Accessor) -> Column:
    """Whether a stretch of events starts here: at a play, at the first event, or after an ending."""
    after_end = F.coalesce(prev("event_type").isin(*ENDINGS), F.lit(True))
    return F.when((cur("event_type") == START) | after_end, 1).otherwise(0)


def title_events(events: DataFrame) -> DataFrame:
    """The content events that name a title, with the title and the position in it."""
    content = events.where(F.col("event_type").isin(*CONTENT_EVENTS)).select(
        "event_id", "user_id", "session_id", "event_type", "ts", "properties"
    )
    fields = {"content_id": "string", "position_seconds": "int"}
    return extract_properties(content, fields).drop("properties").where("content_id IS NOT NULL")


def viewing_events(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Content events of known titles, numbered by stretch within user, client session and title.

    A stretch that holds a play is a playback; the others are stray events without one.
    Adds ``viewing`` (the user, session and title as one key), ``stretch``, and ``runs_from``: the
    time of the event before, where the title ran from there until this event.
    """
    # JSON leaves null fields out, so a missing session is a value of its own.
    rows = title_events(events).withColumn("viewing", F.to_json(F.struct("user_id", "session_id", "content_id")))
    scanned = ordered_scan(rows, "viewing", "ts", "event_id", ["event_type"], {"opens": _opens}, ("opens",), bucket_seconds)
    ran = (F.col("opens") == 0) & F.col("prev_event_type").isin(START, RESUME)
    return scanned.select(*rows.columns, F.col("opens_number").alias("stretch"), F.when(ran, F.col("prev_ts")).alias("runs_from"))


def fact_playbacks(viewing: DataFrame) -> DataFrame:
    """One row per play of a title, from :func:`viewing_events`: bounds, pauses, watched time and outcome."""
    kind = F.col("event_type")
    found = viewing.groupBy("viewing", "stretch").agg(
        F.max(F.when(kind == START, F.col("event_id"))).alias("playback_id"),
        *[F.any_value(c).alias(c) for c in ("user_id", "session_id", "content_id")],
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count_if(kind == "content_pause").alias("pauses"),
        F.coalesce(F.sum(epoch_seconds("ts") - epoch_seconds("runs_from")), F.lit(0)).alias("viewing_seconds"),
        F.max("position_seconds").alias("furthest_position_seconds"),
        F.max(F.when(kind == ENDINGS[0], "completed").when(kind == ENDINGS[1], "abandoned")).alias("ending"),
    )
    return found.where("playback_id IS NOT NULL").select(
        "playback_id", "user_id", "session_id", "content_id", "started_at", "ended_at", "pauses", "viewing_seconds",
        "furthest_position_seconds", F.coalesce("ending", F.lit("open")).alias("outcome"),
    )


def running_times(viewing: DataFrame) -> DataFrame:
    """The intervals ``runs_from`` to ``runs_until`` in which playbacks run; pauses and stray events are left out."""
    plays = viewing.where(F.col("event_type") == START).select("viewing", "stretch")
    ran = viewing.where("runs_from < ts").select("viewing", "stretch", "runs_from", F.col("ts").alias("runs_until"))
    return ran.join(plays, ["viewing", "stretch"], "left_semi").select("runs_from", "runs_until")


def concurrent_playbacks(running: DataFrame) -> DataFrame:
    """Per UTC hour, the most intervals of ``running(runs_from, runs_until)`` that overlap, when, and their total time.

    Intervals become changes of a level: one up at the start, one down at the end. Running sums
    are taken within seconds, then over the seconds of an hour, then over hours, so that no task
    holds more than one second's changes, 3,600 seconds or one row per hour. An hour without a
    change keeps the level of the one before.
    """
    ends = F.array(F.struct(F.col("runs_from").alias("at"), F.lit(1).alias("change")), F.struct(F.col("runs_until").alias("at"), F.lit(-1).alias("change")))
    changes = running.select(F.inline(ends)).select(F.unix_micros("at").alias("at"), "change")
    hour = F.col("at") - F.pmod("at", F.lit(HOUR_MICROS))
    # A change of nothing at the start of each hour, where the level of the hour before still holds.
    moments = changes.groupBy("at").agg(F.sum("change").alias("change"))
    moments = moments.union(moments.select(hour, F.lit(0).cast("long")).distinct()).groupBy("at").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("hour", hour).withColumn("second", F.col("at") - F.pmod("at", F.lit(1_000_000)))

    def before(window) -> Column:
        return F.coalesce(F.sum("net").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    seconds = moments.groupBy("hour", "second").agg(F.sum("change").alias("net"))
    hours = seconds.groupBy("hour").agg(F.sum("net").alias("net"))
    by_hour = Window.orderBy("hour")
    hours = hours.select("hour", before(by_hour).alias("level"), "net", F.lead("hour").over(by_hour).alias("next"))
    starts = seconds.select("hour", "second", before(Window.partitionBy("hour").orderBy("second")).alias("earlier"))
    within = Window.partitionBy("hour", "second").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = moments.withColumn("here", F.sum("change").over(within)).join(starts, ["hour", "second"])
    busiest = levels.groupBy("hour").agg(
        F.max(F.struct((F.col("here") + F.col("earlier")).alias("rise"), (-F.col("at")).alias("at"))).alias("peak"),
        F.sum(F.col("change") * (F.col("hour") + HOUR_MICROS - F.col("at"))).alias("micros"),
    )
    changing = busiest.join(hours, "hour").select(
        "hour", (F.col("level") + F.col("peak.rise")).alias("peak"), (-F.col("peak.at")).alias("at"),
        (F.col("micros") + F.col("level") * HOUR_MICROS).alias("micros"),
    )
    lasting = hours.where((F.col("level") + F.col("net") > 0) & (F.col("next") > F.col("hour") + HOUR_MICROS))
    steady = lasting.select(
        F.explode(F.sequence(F.col("hour") + HOUR_MICROS, F.col("next") - HOUR_MICROS, F.lit(HOUR_MICROS))).alias("hour"),
        (F.col("level") + F.col("net")).alias("peak"),
    ).select("hour", "peak", F.col("hour").alias("at"), (F.col("peak") * HOUR_MICROS).alias("micros"))
    return changing.union(steady).where("peak > 0").select(
        F.timestamp_micros("hour").alias("hour_start"), F.col("peak").alias("peak_playbacks"),
        F.timestamp_micros("at").alias("peak_at"), (F.col("micros") / 1_000_000).alias("playback_seconds"),
    )


def title_retention(playbacks: DataFrame, content: DataFrame) -> DataFrame:
    """How many playbacks of each title reach every tenth of its length; titles without a length are left out.

    Playbacks are counted per title and furthest position before they meet the catalog.
    """
    completed = F.col("outcome") == "completed"
    counted = playbacks.groupBy("content_id", completed.alias("completed"), F.when(~completed, F.col("furthest_position_seconds")).alias("position")).agg(
        F.count("*").alias("n")
    )
    sized = counted.join(content.where("duration_seconds > 0").select("content_id", "duration_seconds"), "content_id")
    tenths = F.when(F.col("completed"), 10).otherwise(F.coalesce(F.call_function("div", F.col("position").cast("long") * 10, F.col("duration_seconds")), F.lit(0)))
    reaching = [F.sum(F.when((tenths >= k) | F.lit(k == 0), F.col("n")).otherwise(0)) for k in range(11)]
    curve = sized.groupBy("content_id").agg(F.sum("n").alias("playbacks"), F.array(*reaching).alias("reaching"))
    return curve.select("content_id", "playbacks", F.posexplode("reaching").alias("k", "playbacks_reaching")).select(
        "content_id", (F.col("k") * 10).alias("percent_of_length"), "playbacks", "playbacks_reaching",
        pct_half_up("playbacks_reaching", "playbacks").alias("reaching_pct"),
    )
