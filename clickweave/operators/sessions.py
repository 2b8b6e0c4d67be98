"""Sessionization, viewing streaks and the session statistics built on them.

All scans order each user's events by ``(ts, event_id)``. Gaps are differences of event
times floored to whole seconds, and every threshold is a strict ``>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.numeric import pct_half_up, ratio_half_up
from clickweave.functions.text import pack_id, unpack_id
from clickweave.functions.timeparse import epoch_seconds
from clickweave.operators.sequencing import Accessor, ordered_scan
from clickweave.operators.totals import attach_totals
from clickweave.schemas import CONTENT_EVENTS, EVENT_TYPES

USER, TS, ID, TYPE = "user_id", "ts", "event_id", "event_type"
DEFAULT_BUCKET_SECONDS = 3600


def _gap(prev: Accessor, cur: Accessor) -> Column:
    return epoch_seconds(cur(TS)) - epoch_seconds(prev(TS))


def is_content(c: Column) -> Column:
    return F.coalesce(c.isin(*CONTENT_EVENTS), F.lit(False))


def _flat_flag(timeout: int):
    def flag(prev: Accessor, cur: Accessor) -> Column:
        return F.when(prev(TS).isNull() | (_gap(prev, cur) > timeout), 1).otherwise(0)

    return flag


def _aware_flag(timeout: int, content_timeout: int):
    def flag(prev: Accessor, cur: Accessor) -> Column:
        cont = prev(TS).isNotNull() & is_content(cur(TYPE)) & is_content(prev(TYPE))
        limit = F.when(cont, content_timeout).otherwise(timeout)
        return F.when(prev(TS).isNull() | (_gap(prev, cur) > limit), 1).otherwise(0)

    return flag


def _streak_flag(gap: int):
    def flag(prev: Accessor, cur: Accessor) -> Column:
        starts = is_content(cur(TYPE)) & (
            prev(TS).isNull() | ~is_content(prev(TYPE)) | (_gap(prev, cur) > gap)
        )
        return F.when(starts, 1).otherwise(0)

    return flag


def session_id(number: str, infix: str = "_") -> Column:
    """The id of a user's session by its number; ``infix`` tells the kinds of sessions apart."""
    return F.md5(F.concat(F.col(USER), F.lit(infix), F.col(number).cast("string")))


def sessionize_flat(events: DataFrame, timeout: int = 1800, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """A new session at a user's first event or after a gap longer than ``timeout`` seconds.

    Adds ``gap_seconds``, ``is_new_session``, ``session_number`` (from 1) and
    ``computed_session_id`` = md5 of ``<user>_<number>``. The client session id plays no part.
    """
    scanned = ordered_scan(
        events, USER, TS, ID, [TS], {"is_new_session": _flat_flag(timeout)}, ("is_new_session",), bucket_seconds
    )
    return (
        scanned.withColumn("gap_seconds", epoch_seconds(TS) - epoch_seconds("prev_ts"))
        .withColumnRenamed("is_new_session_number", "session_number")
        .withColumn("computed_session_id", session_id("session_number"))
        .drop("prev_ts")
    )


def sessionize_aware(
    events: DataFrame,
    timeout: int = 1800,
    content_timeout: int = 3600,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Sessionize with ``content_timeout`` between two consecutive content events.

    Long viewing (play, pause, resume ... complete) is not split by quiet stretches that
    would end a flat session. Adds ``gap_seconds``, ``is_content_continuation``,
    ``effective_timeout``, ``is_new_session_aware``, ``session_number_aware`` and
    ``computed_session_id_aware`` = md5 of ``<user>_aware_<number>``.
    """
    scanned = ordered_scan(
        events,
        USER,
        TS,
        ID,
        [TS, TYPE],
        {"is_new_session_aware": _aware_flag(timeout, content_timeout)},
        ("is_new_session_aware",),
        bucket_seconds,
    )
    cont = F.col("prev_ts").isNotNull() & is_content(F.col(TYPE)) & is_content(F.col(f"prev_{TYPE}"))
    return (
        scanned.withColumn("gap_seconds", epoch_seconds(TS) - epoch_seconds("prev_ts"))
        .withColumn("is_content_continuation", cont)
        .withColumn("effective_timeout", F.when(cont, F.lit(content_timeout)).otherwise(F.lit(timeout)).cast("int"))
        .withColumnRenamed("is_new_session_aware_number", "session_number_aware")
        .withColumn("computed_session_id_aware", session_id("session_number_aware", "_aware_"))
        .drop("prev_ts", f"prev_{TYPE}")
    )


def scan_timelines(
    events: DataFrame,
    timeout: int = 1800,
    content_timeout: int = 3600,
    streak_gap: int = 900,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Flat sessions, activity-aware sessions and viewing streaks numbered in a single ordered scan.

    For jobs that need more than one of them: :func:`flat_rows`, :func:`aware_rows` and
    :func:`streak_summary` take what they need from the result. All columns of ``events`` travel
    with the rows, so leave out those that nobody reads.
    """
    flags = {
        "is_new_session": _flat_flag(timeout),
        "is_new_session_aware": _aware_flag(timeout, content_timeout),
        "streak_start": _streak_flag(streak_gap),
    }
    scanned = ordered_scan(events, USER, TS, ID, [TS, TYPE], flags, tuple(flags), bucket_seconds, whole_rows=True)
    cont = F.col("prev_ts").isNotNull() & is_content(F.col(TYPE)) & is_content(F.col(f"prev_{TYPE}"))
    return (
        scanned.withColumn("gap_seconds", epoch_seconds(TS) - epoch_seconds("prev_ts"))
        .withColumn("is_content_continuation", cont)
        .withColumn("effective_timeout", F.when(cont, F.lit(content_timeout)).otherwise(F.lit(timeout)).cast("int"))
        .withColumnsRenamed({"is_new_session_number": "session_number", "is_new_session_aware_number": "session_number_aware"})
        .drop("prev_ts", f"prev_{TYPE}", "streak_start")
    )


_FLAT = ["is_new_session", "session_number"]
_AWARE = ["is_new_session_aware", "session_number_aware", "is_content_continuation", "effective_timeout"]


def flat_rows(timelines: DataFrame) -> DataFrame:
    """What :func:`sessionize_flat` gives, from :func:`scan_timelines`."""
    return timelines.drop(*_AWARE, "streak_start_number").withColumn("computed_session_id", session_id("session_number"))


def aware_rows(timelines: DataFrame) -> DataFrame:
    """What :func:`sessionize_aware` gives, from :func:`scan_timelines`."""
    return timelines.drop(*_FLAT, "streak_start_number").withColumn("computed_session_id_aware", session_id("session_number_aware", "_aware_"))


def session_summary(sessionized: DataFrame, id_col: str, number_col: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per session: bounds, size, event-type variety, number and duration.

    ``extra`` names further aggregates over a session's events.
    """
    extra = extra or {}
    return sessionized.groupBy(USER, number_col).agg(
        F.any_value(pack_id(id_col)).alias(id_col),
        F.min(TS).alias("session_start"),
        F.max(TS).alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        # A set per session: counting distinct values would shuffle a row per session and type first.
        F.size(F.collect_set(TYPE)).cast("long").alias("distinct_event_types"),
        *[c.alias(name) for name, c in extra.items()],
    ).select(
        unpack_id(id_col).alias(id_col),
        USER,
        "session_start",
        "session_end",
        "event_count",
        "distinct_event_types",
        F.col(number_col).alias("session_number"),
        (epoch_seconds("session_end") - epoch_seconds("session_start")).alias("duration_seconds"),
        *extra,
    )


def _type_bit(col: str) -> Column:
    """A one-bit mask per known event type, so type variety merges with ``bit_or``."""
    idx = F.array_position(F.array(*[F.lit(t) for t in EVENT_TYPES]), F.col(col)).cast("int")
    return F.when(idx > 0, F.call_function("shiftleft", F.lit(1).cast("long"), idx)).otherwise(F.lit(0).cast("long"))


def session_window_flat(events: DataFrame, timeout: int = 1800, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Flat sessions through Spark's native ``session_window``, one row per session.

    The same rule as :func:`sessionize_flat`: events of a user share a session while
    whole-second gaps stay within ``timeout``. ``session_window`` gives each event the
    window ``[t, t + gap]`` and merges a window that starts at or before the previous
    end, so ``gap = timeout`` over times floored to whole seconds is "gap <= timeout".

    Two passes keep a hot user out of a single task. First, sessions are formed within
    each (user, time bucket), so a user's events spread over many tasks. Then each partial
    session ``[s, e]`` opens a window ``[s, e + timeout]``: partial sessions whose
    edge gap is within ``timeout`` merge, which joins sessions split by a bucket edge.
    The second pass sees one row per partial session, not per event. Every aggregate
    (min, max, count, type bitmask) merges, so Spark combines rows before each shuffle.
    """
    sec = epoch_seconds(TS)
    gap = f"{timeout} seconds"
    first = events.groupBy(
        USER,
        F.floor(sec / F.lit(bucket_seconds)).alias("__bkt"),
        F.session_window(F.timestamp_seconds(sec), gap).alias("__w"),
    ).agg(
        F.min(TS).alias("__start"),
        F.max(TS).alias("__end"),
        F.count(F.lit(1)).alias("__n"),
        F.bit_or(_type_bit(TYPE)).alias("__types"),
    )
    s, e = epoch_seconds("__start"), epoch_seconds("__end")
    reach = F.concat((e - s + F.lit(timeout)).cast("string"), F.lit(" seconds"))
    merged = first.groupBy(USER, F.session_window(F.timestamp_seconds(s), reach).alias("__w")).agg(
        F.min("__start").alias("session_start"),
        F.max("__end").alias("session_end"),
        F.sum("__n").alias("event_count"),
        F.bit_or("__types").alias("__types"),
    )
    return merged.select(
        USER,
        "session_start",
        "session_end",
        "event_count",
        F.bit_count("__types").cast("long").alias("distinct_event_types"),
        (epoch_seconds("session_end") - epoch_seconds("session_start")).alias("duration_seconds"),
    )


def compare_sessionization(
    events: DataFrame,
    timeout: int = 1800,
    content_timeout: int = 3600,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per user, flat and activity-aware session counts from one ordered scan."""
    scanned = ordered_scan(
        events,
        USER,
        TS,
        ID,
        [TS, TYPE],
        {"flat": _flat_flag(timeout), "aware": _aware_flag(timeout, content_timeout)},
        (),
        bucket_seconds,
    )
    return (
        scanned.groupBy(USER)
        .agg(F.sum("flat").alias("flat_sessions"), F.sum("aware").alias("aware_sessions"))
        .withColumn("sessions_saved", F.col("flat_sessions") - F.col("aware_sessions"))
    )


def viewing_streaks(events: DataFrame, gap: int = 900, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Runs of content events per user, numbered first over all events, then summarized.

    A content event starts a streak when the user's previous event is absent, is not a
    content event, or lies more than ``gap`` seconds back; other events never start one.
    """
    scanned = ordered_scan(
        events, USER, TS, ID, [TS, TYPE], {"streak_start": _streak_flag(gap)}, ("streak_start",), bucket_seconds
    )
    return streak_summary(scanned)


def streak_summary(scanned: DataFrame) -> DataFrame:
    """One row per viewing streak, from events with their ``streak_start_number``."""
    content = scanned.filter(is_content(F.col(TYPE)))
    played = F.count_if(F.col(TYPE) == "content_play")
    summary = content.groupBy(USER, F.col("streak_start_number").alias("viewing_streak_number")).agg(
        F.min(TS).alias("streak_start"),
        F.max(TS).alias("streak_end"),
        F.count(F.lit(1)).alias("content_events"),
        F.bit_count(F.bit_or(_type_bit(TYPE))).cast("long").alias("distinct_content_types"),
        played.alias("titles_played"),
        F.count_if(F.col(TYPE) == "content_complete").alias("titles_completed"),
        F.count_if(F.col(TYPE) == "content_abandon").alias("titles_abandoned"),
    )
    rate = F.when(
        F.col("titles_played") > 0,
        F.least(ratio_half_up(F.col("titles_completed") * 100, "titles_played", 1), F.lit(100)),
    )
    return summary.select(
        USER,
        "viewing_streak_number",
        "streak_start",
        "streak_end",
        "content_events",
        "distinct_content_types",
        "titles_played",
        "titles_completed",
        "titles_abandoned",
        (epoch_seconds("streak_end") - epoch_seconds("streak_start")).alias("streak_duration_seconds"),
        F.coalesce(rate, F.lit(0)).cast("double").alias("completion_rate"),
    )


def binge_streaks(streaks: DataFrame, min_titles: int = 3) -> DataFrame:
    """Streaks in which at least ``min_titles`` titles were started (play events)."""
    return streaks.filter(F.col("titles_played") >= min_titles).select(
        USER, "viewing_streak_number", "titles_played", "titles_completed", "streak_duration_seconds", "completion_rate"
    )


def longest_sessions(sessions: DataFrame, n: int = 10, id_col: str = "computed_session_id_aware") -> DataFrame:
    """The ``n`` longest sessions, ties broken by session id; rank from 1."""
    order = [F.desc("duration_seconds"), F.asc(id_col)]
    top = sessions.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        id_col,
        USER,
        "session_start",
        "session_end",
        "duration_seconds",
        "event_count",
    )


def timeout_sensitivity(
    events: DataFrame,
    timeouts: tuple[int, ...] = (900, 1800, 3600),
    accuracy: int = 10000,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Session metrics per flat timeout, from one ordered scan over the events.

    Sessions of a longer timeout are made of whole sessions of a shorter one. So only those of
    the shortest are built from events; the others join these where the gap between them allows.
    Quartiles of duration are approximate (rank error at most 1/``accuracy`` of the
    session count). Non-count metrics are rounded half-up to one decimal; a timeout with
    no sessions reports zeros.
    """
    spark = events.sparkSession
    shortest = ordered_scan(events.select(USER, TS, ID), USER, TS, ID, [TS], {"opens": _flat_flag(min(timeouts))}, ("opens",), bucket_seconds)
    short = shortest.groupBy(USER, F.col("opens_number").alias("n")).agg(
        F.min(TS).alias("start"), F.max(TS).alias("end"), F.count(F.lit(1)).alias("events")
    )

    def apart(timeout: int):
        def flag(prev: Accessor, cur: Accessor) -> Column:
            gap = epoch_seconds(cur("start")) - epoch_seconds(prev("end"))
            return F.when(prev("end").isNull() | (gap > timeout), 1).otherwise(0)

        return flag

    flags = {f"t{t}": apart(t) for t in timeouts}
    joined = ordered_scan(short, USER, "start", "n", ["end"], flags, tuple(flags), 24 * bucket_seconds)
    per_timeout = F.explode(
        F.array(*[F.struct(F.lit(t).alias("timeout"), F.col(f"t{t}_number").alias("n")) for t in timeouts])
    )
    sessions = (
        joined.select(USER, "start", "end", "events", per_timeout.alias("s"))
        .groupBy(F.col("s.timeout").alias("timeout"), USER, F.col("s.n").alias("n"))
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"))
        .withColumn("duration", epoch_seconds("end") - epoch_seconds("start"))
    )
    q = F.percentile_approx("duration", [0.25, 0.5, 0.75], accuracy)
    metrics = sessions.groupBy("timeout").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.countDistinct(USER).alias("users"),
        F.sum("duration").alias("dur_sum"),
        F.sum("events").alias("ev_sum"),
        F.count_if(F.col("events") == 1).alias("single_event_sessions"),
        q.alias("q"),
    )
    grid = spark.createDataFrame([(int(t),) for t in timeouts], "timeout int")
    m = grid.join(metrics, "timeout", "left")
    zero = F.lit(0.0)
    return m.select(
        F.call_function("div", F.col("timeout"), F.lit(60)).cast("long").alias("timeout_minutes"),
        F.coalesce(F.col("total_sessions"), F.lit(0)).cast("long").alias("total_sessions"),
        F.coalesce(ratio_half_up("total_sessions", "users", 1).cast("double"), zero).alias("sessions_per_user"),
        F.coalesce(ratio_half_up("dur_sum", "total_sessions", 1).cast("double"), zero).alias("avg_duration_sec"),
        F.coalesce(F.col("q")[0].cast("double"), zero).alias("p25_duration_sec"),
        F.coalesce(F.col("q")[1].cast("double"), zero).alias("median_duration_sec"),
        F.coalesce(F.col("q")[2].cast("double"), zero).alias("p75_duration_sec"),
        F.coalesce(ratio_half_up("ev_sum", "total_sessions", 1).cast("double"), zero).alias("avg_events_per_session"),
        F.coalesce(F.col("single_event_sessions"), F.lit(0)).cast("long").alias("single_event_sessions"),
        F.coalesce(pct_half_up("single_event_sessions", "total_sessions", 1, 38).cast("double"), zero).alias(
            "bounce_rate_pct"
        ),
    )


def _tenths(c: str) -> Column:
    """A metric already rounded to one decimal, as an exact count of tenths."""
    return F.round(F.col(c).cast("decimal(38,1)") * 10).cast("long")


def sensitivity_deltas(metrics: DataFrame, baseline_minutes: int = 30) -> DataFrame:
    """Percentage change of each timeout's metrics against the baseline timeout's row."""
    base = metrics.filter(F.col("timeout_minutes") == baseline_minutes).select(
        F.col("total_sessions").alias("b_sessions"),
        _tenths("avg_duration_sec").alias("b_dur"),
        _tenths("avg_events_per_session").alias("b_ev"),
        F.col("bounce_rate_pct").alias("baseline_bounce_rate_pct"),
    )

    def change(value: Column, basis: str) -> Column:
        return F.coalesce(
            ratio_half_up((value - F.col(basis)) * 100, F.col(basis), 1).cast("double"), F.lit(0.0)
        )

    return attach_totals(metrics, base).filter(F.col("b_sessions").isNotNull()).select(
        "timeout_minutes",
        change(F.col("total_sessions"), "b_sessions").alias("sessions_change_pct"),
        change(_tenths("avg_duration_sec"), "b_dur").alias("avg_duration_change_pct"),
        change(_tenths("avg_events_per_session"), "b_ev").alias("avg_events_change_pct"),
        "bounce_rate_pct",
        "baseline_bounce_rate_pct",
    )
