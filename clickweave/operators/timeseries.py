"""Evenly spaced series, bucketed means and anomaly detection, for many keys at once.

Buckets are aligned to 1970-01-01 UTC, so 7-day buckets start on a Thursday. Series are
long-form rows (key, bucket, value), which keeps every step a grouped DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400


def bucket_start(ts: str, step_seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``step_seconds`` holding ``ts``."""
    secs = F.unix_seconds(F.col(ts))
    return F.timestamp_seconds(F.floor(secs / F.lit(step_seconds)) * F.lit(step_seconds))


def bucket_means(df: DataFrame, ts: str, value: str, key: str, step_seconds: int) -> DataFrame:
    """Mean and count of non-null values per key and bucket; buckets without values absent."""
    rows = df.filter(F.col(value).isNotNull())
    return rows.groupBy(key, bucket_start(ts, step_seconds).alias("bucket_start")).agg(
        F.avg(value).alias("avg_value"), F.count(F.lit(1)).alias("bars")
    )


def bucket_price_means(prices: DataFrame, step_days: int = 7) -> DataFrame:
    """Mean closing price per ticker and bucket of ``step_days`` days."""
    m = bucket_means(prices, "price_date", "close", "ticker", step_days * DAY)
    return m.select("ticker", "bucket_start", F.col("avg_value").alias("avg_close"), "bars")


def series_overview(prices: DataFrame) -> DataFrame:
    """Rows, approximate distinct tickers, mean close, highest high and lowest low."""
    return prices.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct("ticker", 0.01).alias("distinct_tickers"),
        F.avg("close").alias("mean_close"),
        F.max("high").alias("highest_high"),
        F.min("low").alias("lowest_low"),
    )


def widest_ranges(prices: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` bars with the widest high-low range (negative when high is below low)."""
    r = prices.withColumn("price_range", F.col("high") - F.col("low"))
    order = [F.desc("price_range"), F.asc("ticker"), F.asc("price_date")]
    top = r.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "ticker",
        "price_date",
        "high",
        "low",
        "price_range",
    )


def top_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` keys with most rows (ties by key); at most ``n`` rows by construction."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows")).orderBy(F.desc("__rows"), F.asc(key)).limit(n)


def top_ticker_series(prices: DataFrame, n: int = 5, step_days: int = 7) -> DataFrame:
    """Bucketed means restricted to the ``n`` tickers with most rows.

    The top list has at most ``n`` rows, so broadcasting it for the semi join is safe.
    """
    top = F.broadcast(top_keys(prices, "ticker", n).select("ticker"))
    return bucket_price_means(prices.join(top, "ticker", "left_semi"), step_days)


def make_series(df: DataFrame, ts: str, value: str, key: str, step_seconds: int) -> DataFrame:
    """Evenly spaced per-key series of bucket means, empty buckets filled with 0.

    Each key spans from the bucket of its first to that of its last timestamp; ``idx``
    counts buckets from 0 and ``filled`` marks the buckets that had no value.
    """
    step = F.lit(step_seconds)
    spans = df.groupBy(key).agg(
        F.min(bucket_start(ts, step_seconds)).alias("lo"), F.max(bucket_start(ts, step_seconds)).alias("hi")
    )
    n_steps = F.call_function("div", F.unix_seconds(F.col("hi")) - F.unix_seconds(F.col("lo")), step)
    grid = spans.select(key, "lo", F.explode(F.sequence(F.lit(0).cast("long"), n_steps)).alias("idx")).select(
        key, F.timestamp_seconds(F.unix_seconds(F.col("lo")) + F.col("idx") * step).alias("bucket_start"),
        F.col("idx").cast("int").alias("idx"),
    )
    means = bucket_means(df, ts, value, key, step_seconds)
    return grid.join(means, [key, "bucket_start"], "left").select(
        key,
        "bucket_start",
        "idx",
        F.coalesce(F.col("avg_value"), F.lit(0.0)).alias("value"),
        F.col("avg_value").isNull().alias("filled"),
    )


def make_price_series(prices: DataFrame, step_days: int = 7) -> DataFrame:
    s = make_series(prices, "price_date", "close", "ticker", step_days * DAY)
    return s.select("ticker", "bucket_start", "idx", F.col("value").alias("avg_close"), "filled")


def detect_anomalies(series: DataFrame, key: str, idx: str = "idx", value: str = "value",
                     period: int = 7, threshold: float = 1.5) -> DataFrame:
    """Flag points far from a trend-plus-seasonal baseline, per key.

    Baseline = least-squares line over the index plus the median of the detrended values
    at the same phase (index mod ``period``). The residual's score is its distance beyond
    the nearer quartile in interquartile ranges (0 between the quartiles); a point is
    anomalous (+1 / -1) when the score's size exceeds ``threshold``. With zero spread any
    residual outside the quartiles is flagged and scored 0. Residuals below a billionth of
    the largest value are rounding noise and count as 0.
    """
    x, i = F.col(value).cast("double"), F.col(idx).cast("double")
    fit = series.groupBy(key).agg(
        F.regr_slope(x, i).alias("__slope"), F.regr_intercept(x, i).alias("__icpt"), F.avg(x).alias("__mean"),
        F.max(F.abs(x)).alias("__size"),
    )
    s = series.join(fit, key)
    trend = F.coalesce(F.col("__icpt"), F.col("__mean")) + F.coalesce(F.col("__slope"), F.lit(0.0)) * i
    s = s.withColumn("__trend", trend).withColumn("__d", x - F.col("__trend"))
    s = s.withColumn("__phase", F.pmod(F.col(idx), F.lit(period)))
    seasonal = s.groupBy(key, "__phase").agg(F.median("__d").alias("__seasonal"))
    s = s.join(seasonal, [key, "__phase"]).withColumn("baseline", F.col("__trend") + F.col("__seasonal"))
    away = x - F.col("baseline")
    s = s.withColumn("__r", F.when(F.abs(away) <= F.col("__size") * 1e-9, 0.0).otherwise(away))
    spread = s.groupBy(key).agg(F.percentile("__r", [0.25, 0.75]).alias("__q"))
    s = s.join(spread, key)
    r, q1, q3 = F.col("__r"), F.col("__q")[0], F.col("__q")[1]
    iqr = q3 - q1
    score = F.when(iqr == 0, F.lit(0.0)).when(r > q3, (r - q3) / iqr).when(r < q1, (r - q1) / iqr).otherwise(0.0)
    anomaly = (
        F.when(iqr == 0, F.when(r > q3, 1).when(r < q1, -1).otherwise(0))
        .when(F.col("score") > threshold, 1)
        .when(F.col("score") < -threshold, -1)
        .otherwise(0)
    )
    s = s.withColumn("score", score).withColumn("anomaly", anomaly.cast("int"))
    return s.drop("__slope", "__icpt", "__mean", "__size", "__trend", "__d", "__phase", "__seasonal", "__r", "__q")


def detect_price_anomalies(prices: DataFrame, step_days: int = 7, period: int = 7, threshold: float = 1.5) -> DataFrame:
    s = make_series(prices, "price_date", "close", "ticker", step_days * DAY)
    d = detect_anomalies(s, "ticker", period=period, threshold=threshold)
    return d.select("ticker", "bucket_start", F.col("value").alias("avg_close"), "baseline", "score", "anomaly")


def volume_anomalies(raw: DataFrame, period: int = 24, threshold: float = 1.5) -> DataFrame:
    """Hourly event counts from the first to the last active hour, scored for anomalies.

    Counting happens before anything is gathered: the series holds one row per hour.
    """
    hourly = raw.filter(F.col("ts").isNotNull()).groupBy(bucket_start("ts", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n")
    ).withColumn("__k", F.lit(0))
    spans = hourly.groupBy("__k").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    n_steps = F.call_function("div", F.unix_seconds(F.col("hi")) - F.unix_seconds(F.col("lo")), F.lit(3600))
    grid = spans.select("__k", "lo", F.explode(F.sequence(F.lit(0).cast("long"), n_steps)).alias("idx")).select(
        "__k", F.timestamp_seconds(F.unix_seconds(F.col("lo")) + F.col("idx") * 3600).alias("hour_start"), "idx"
    )
    series = grid.join(hourly, ["__k", "hour_start"], "left").withColumn(
        "event_count", F.coalesce(F.col("n"), F.lit(0)).cast("long")
    )
    d = detect_anomalies(series, "__k", value="event_count", period=period, threshold=threshold)
    return d.select("hour_start", "event_count", "baseline", "score", "anomaly")
