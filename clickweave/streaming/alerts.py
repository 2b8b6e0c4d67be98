"""Alerts read from stored hot views at an explicit instant.

A silent stream starts no micro-batch, so alerts are evaluated against the stored views
with ``now`` given, on a schedule, rather than inside the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.numeric import ratio_half_up
from clickweave.operators.timeseries import detect_anomalies
from clickweave.operators.totals import attach_totals

BUCKET_SECONDS = 300


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.to_timestamp(F.lit(value))


def _minutes(m: int) -> Column:
    return F.make_dt_interval(mins=F.lit(m))


def _message(v: Column, t: Column, lookback_minutes: int) -> Column:
    shown = F.regexp_replace(ratio_half_up(v * 100, t, 2).cast("string"), r"\.?0+$", "")
    return F.concat(
        F.lit("Schema violation rate spiked to "), shown,
        F.lit(f"% in the last {lookback_minutes} minutes. Total violations: "), v.cast("string"),
        F.lit(" out of "), t.cast("string"), F.lit(" events."),
    )


def violation_alert(view: DataFrame, now, lookback_minutes: int = 10, threshold: float = 2.0) -> DataFrame:
    """One row when the violation rate over buckets in (now - lookback, now] exceeds threshold."""
    at = _ts(now)
    recent = view.filter((F.col("bucket_start") > at - _minutes(lookback_minutes)) & (F.col("bucket_start") <= at))
    sums = recent.agg(F.sum("total").alias("total"), F.sum("violations").alias("violations"))
    rate = F.col("violations") * 100.0 / F.col("total")
    return sums.filter((F.col("total") > 0) & (rate > threshold)).select(
        at.alias("alert_time"),
        rate.alias("violation_rate"),
        F.col("violations").cast("long").alias("violations"),
        F.col("total").cast("long").alias("total"),
        _message(F.col("violations"), F.col("total"), lookback_minutes).alias("message"),
    )


def violation_alert_history(view: DataFrame, lookback_minutes: int = 10, threshold: float = 2.0) -> DataFrame:
    """Replay the alert at every 5-minute check from the first bucket to the last + 5 min.

    A bucket starting at b is inside the lookback of the checks at b, b + 5 min, ... up to
    the lookback; exploding each bucket to those checks and grouping by check instant gives
    every check's sums in one aggregation, without a grid of instants.
    """
    steps = max(lookback_minutes * 60 // BUCKET_SECONDS, 1)
    bound = view.agg((F.max("bucket_start") + _minutes(BUCKET_SECONDS // 60)).alias("__last_check"))
    k = F.explode(F.sequence(F.lit(0), F.lit(steps - 1)))
    spread = view.select("bucket_start", "total", "violations", k.alias("k")).withColumn(
        "alert_time", F.col("bucket_start") + F.make_dt_interval(mins=F.col("k") * (BUCKET_SECONDS // 60))
    )
    spread = attach_totals(spread, bound).filter(F.col("alert_time") <= F.col("__last_check"))
    sums = spread.groupBy("alert_time").agg(F.sum("total").alias("total"), F.sum("violations").alias("violations"))
    rate = F.col("violations") * 100.0 / F.col("total")
    return sums.filter((F.col("total") > 0) & (rate > threshold)).select(
        "alert_time",
        rate.alias("violation_rate"),
        F.col("violations").cast("long").alias("violations"),
        F.col("total").cast("long").alias("total"),
        _message(F.col("violations"), F.col("total"), lookback_minutes).alias("message"),
    )


def volume_drop_alert(view: DataFrame, now, silence_minutes: int = 5, window_minutes: int = 60) -> DataFrame:
    """One row when traffic fell silent after recent activity."""
    at = _ts(now)
    b = F.col("bucket_start")
    active = view.filter(F.col("event_count") > 0)
    quiet_from = at - _minutes(silence_minutes)
    g = active.agg(
        F.count_if((b > quiet_from) & (b <= at)).alias("recent"),
        F.count_if((b > quiet_from - _minutes(window_minutes)) & (b <= quiet_from)).alias("before"),
        F.max(F.when(b <= at, b)).alias("last_bucket"),
    )
    silent = F.unix_seconds(at) - F.unix_seconds(F.col("last_bucket")) - F.lit(BUCKET_SECONDS)
    return g.filter((F.col("recent") == 0) & (F.col("before") > 0)).select(
        at.alias("alert_time"), "last_bucket", F.greatest(silent, F.lit(0)).cast("long").alias("silent_seconds")
    )


def user_churn_alert(user_daily: DataFrame, period: int = 7, threshold: float = 1.5) -> DataFrame:
    """Users whose daily events fall far below their own trend and weekly pattern.

    Each user's daily series runs from the first active day to the last day seen across
    all users, with inactive days as 0, so a user who stops entirely shows as a drop.
    Only drops (anomaly -1) are reported.
    """
    days = user_daily.filter(F.col("user_id").isNotNull())
    last = days.agg(F.max("activity_date").alias("last_day"))
    spans = days.groupBy("user_id").agg(F.min("activity_date").alias("first_day"))
    spans = attach_totals(spans, last)
    grid = spans.select(
        "user_id", "first_day", F.explode(F.sequence("first_day", "last_day")).alias("activity_date")
    ).withColumn("idx", F.datediff("activity_date", "first_day"))
    series = grid.join(days.select("user_id", "activity_date", "event_count"), ["user_id", "activity_date"], "left")
    series = series.withColumn("value", F.coalesce(F.col("event_count"), F.lit(0)).cast("double"))
    scored = detect_anomalies(series, "user_id", period=period, threshold=threshold)
    return scored.filter(F.col("anomaly") == -1).select(
        "user_id", "activity_date", F.col("value").cast("long").alias("event_count"), "baseline", "score"
    )
