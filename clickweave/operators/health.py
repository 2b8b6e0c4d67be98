"""Pipeline health and profiling over raw events, repeats and malformed rows included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.numeric import pct_half_up, ratio_half_up
from clickweave.functions.payload import payload_struct
from clickweave.functions.text import blank_to_null, is_blank
from clickweave.operators.totals import attach_totals


def _n() -> Column:
    return F.count(F.lit(1))


def event_volume(raw: DataFrame, bucket: str = "1 day", start=None, end=None) -> DataFrame:
    """Rows per tumbling time bucket of ``ts``; unreadable times and empty buckets absent.

    ``start`` (exclusive) and ``end`` (inclusive) optionally bound the instants counted.
    """
    rows = raw.filter(F.col("ts").isNotNull())
    if start is not None:
        rows = rows.filter(F.col("ts") > F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.filter(F.col("ts") <= F.lit(end).cast("timestamp"))
    return rows.groupBy(F.window("ts", bucket).start.alias("bucket_start")).agg(_n().alias("event_count"))


def schema_violations(raw: DataFrame) -> DataFrame:
    """Missing users, missing types and unreadable times, summed (a row may count twice)."""
    g = raw.agg(
        _n().alias("total_events"),
        F.count_if(is_blank("user_id")).alias("null_user"),
        F.count_if(is_blank("event_type")).alias("null_type"),
        F.count_if(F.col("ts").isNull()).alias("bad_time"),
    )
    v = F.col("null_user") + F.col("null_type") + F.col("bad_time")
    return g.withColumn("violations", v).withColumn(
        "violation_rate_pct",
        F.coalesce(pct_half_up("violations", "total_events", 3, 7), F.lit(0).cast("decimal(7,3)")),
    )


def malformed_count(raw: DataFrame) -> DataFrame:
    """Rows with no user or no type, each once, split by which is missing."""
    um, tm = is_blank("user_id"), is_blank("event_type")
    return (
        raw.filter(um | tm)
        .groupBy(um.alias("user_missing"), tm.alias("type_missing"))
        .agg(_n().alias("row_count"))
    )


def value_distribution(raw: DataFrame, column: str, fold_blank: bool = False, scale: int = 1) -> DataFrame:
    """Rows and share per value, the missing group included as null."""
    value = blank_to_null(column) if fold_blank else F.col(column)
    g = raw.groupBy(value.alias(column)).agg(_n().alias("event_count"))
    total = F.sum("event_count").over(Window.partitionBy())  # over the few distinct values
    return g.withColumn("share_pct", pct_half_up("event_count", total, scale, 4))


def event_type_mix(raw: DataFrame) -> DataFrame:
    """Share per event type as sent (case and spaces kept), missing types folded to null."""
    value = F.when(~is_blank("event_type"), F.col("event_type"))
    g = raw.groupBy(value.alias("event_type")).agg(_n().alias("event_count"))
    total = F.sum("event_count").over(Window.partitionBy())
    return g.withColumn("share_pct", pct_half_up("event_count", total, 1, 4))


def duplicate_stats(raw: DataFrame) -> DataFrame:
    """Ids on two or more rows, the rows they cover, and ids per all rows as a percentage."""
    per_id = raw.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(_n().alias("n"))
    dup = per_id.agg(
        F.count_if(F.col("n") > 1).alias("duplicated_ids"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("rows_covered"),
    )
    total = raw.agg(_n().alias("__rows"))
    return attach_totals(dup, total).select(
        "duplicated_ids",
        F.col("rows_covered").cast("long"),
        pct_half_up("duplicated_ids", "__rows").alias("duplicate_rate_pct"),
    )


def top_users(raw: DataFrame, n: int = 20, skip_blank: bool = False, exact: bool = True) -> DataFrame:
    """The ``n`` most active users, missing users folded into one null user.

    Distinct client sessions and types are exact by default: the distinct pairs are
    pre-aggregated per partition, which stays smaller than a high-precision sketch per
    user. ``exact=False`` uses HyperLogLog (within 2%). Counts and ranking are exact.
    """
    user = blank_to_null("user_id").alias("user_id")
    rows = raw.select(user, blank_to_null("session_id").alias("s"), blank_to_null("event_type").alias("t"))
    if skip_blank:
        rows = rows.filter(F.col("user_id").isNotNull())
    distinct = F.countDistinct if exact else (lambda c: F.approx_count_distinct(c, 0.02))
    g = rows.groupBy("user_id").agg(
        _n().alias("event_count"), distinct("s").alias("distinct_sessions"), distinct("t").alias("distinct_types")
    )
    order = [F.desc("event_count"), F.col("user_id").asc_nulls_first()]
    top = g.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id",
        "event_count",
        F.col("distinct_sessions").cast("long"),
        F.col("distinct_types").cast("long"),
    )


def nearest_rank_percentiles(values: DataFrame, column: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles of an integer column without gathering the values.

    Values are first counted per distinct value, so only the (much smaller) frequency
    table is ordered; the answer for q is the smallest value whose cumulative count
    reaches ceil(q * n).
    """
    freq = values.groupBy(column).agg(_n().alias("__f"))
    w = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = freq.withColumn("__cum", F.sum("__f").over(w)).withColumn("__n", F.sum("__f").over(Window.partitionBy()))
    return cum.agg(
        *[
            F.min(F.when(F.col("__cum") >= F.ceil(F.col("__n") * F.lit(q)), F.col(column))).alias(name)
            for name, q in quantiles.items()
        ]
    )


def user_activity_skew(raw: DataFrame) -> DataFrame:
    """Events per user: mean, nearest-rank p50/p90/p99, max and the p99/p50 tail ratio."""
    per_user = raw.groupBy(blank_to_null("user_id").alias("u")).agg(_n().alias("x"))
    stats = per_user.agg(_n().alias("users"), F.sum("x").alias("__sum"), F.max("x").alias("max_events"))
    pct = nearest_rank_percentiles(per_user, "x", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return attach_totals(stats, pct).select(
        "users",
        ratio_half_up("__sum", "users", 1).cast("double").alias("mean_events"),
        F.col("p50").cast("long"),
        F.col("p90").cast("long"),
        F.col("p99").cast("long"),
        F.col("max_events").cast("long"),
        ratio_half_up("p99", "p50", 2).cast("double").alias("p99_over_p50"),
    )


def time_span(raw: DataFrame) -> DataFrame:
    """Earliest and latest parsed event time, and rows whose time is unreadable."""
    return raw.agg(
        F.min("ts").alias("earliest"), F.max("ts").alias("latest"), F.count_if(F.col("ts").isNull()).alias("unreadable")
    )


def _distinct_with_null(c: str) -> Column:
    return F.countDistinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def bronze_profile(raw: DataFrame) -> DataFrame:
    """Rows, distinct users, client sessions and ids (null counted once), duplicate share."""
    g = raw.agg(
        _n().alias("total_rows"),
        _distinct_with_null("user_id").alias("distinct_users"),
        _distinct_with_null("session_id").alias("distinct_sessions"),
        _distinct_with_null("event_id").alias("distinct_event_ids"),
    )
    return g.select(
        "total_rows",
        F.coalesce("distinct_users", F.lit(0)).cast("long").alias("distinct_users"),
        F.coalesce("distinct_sessions", F.lit(0)).cast("long").alias("distinct_sessions"),
        F.coalesce("distinct_event_ids", F.lit(0)).cast("long").alias("distinct_event_ids"),
        (F.col("total_rows") - F.coalesce("distinct_event_ids", F.lit(0))).cast("long").alias("duplicate_rows"),
        pct_half_up(F.col("total_rows") - F.coalesce("distinct_event_ids", F.lit(0)), "total_rows").alias(
            "duplicate_row_pct"
        ),
    )


def property_coverage(raw: DataFrame, event_type: str = "content_play", key: str = "content_quality") -> DataFrame:
    """Share of one type's rows whose payload holds ``key`` with a non-null value."""
    rows = raw.filter(F.col("event_type") == event_type)
    has = payload_struct("properties", (key,))[key].isNotNull()
    g = rows.groupBy("app_version").agg(_n().alias("events"), F.count_if(has).alias("with_key"))
    return g.withColumn("coverage_pct", pct_half_up("with_key", "events"))


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: non-null, null and distinct non-null counts, in one pass."""
    cols = columns or df.columns
    g = df.agg(
        _n().alias("__rows"),
        *[F.count(c).alias(f"nn_{i}") for i, c in enumerate(cols)],
        *[F.countDistinct(c).alias(f"d_{i}") for i, c in enumerate(cols)],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"nn_{i}").alias("non_null"),
                    (F.col("__rows") - F.col(f"nn_{i}")).alias("nulls"),
                    F.col(f"d_{i}").alias("distinct_values"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return g.select(rows.alias("r")).select("r.*")


def fields_by_group(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Per value of ``group``: its rows, and in how many of them each column is not null."""
    return df.groupBy(group).agg(_n().alias("total_rows"), *[F.count(c).alias(f"with_{c}") for c in columns])


def numeric_summary(measures: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Count, min, approximate quartiles, max and mean per measure of a long table.

    ``measures`` has columns ``measure`` and ``value`` (double); nulls are skipped.
    """
    v = measures.filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    g = v.groupBy("measure").agg(
        _n().alias("n"), F.min("value").alias("min_value"), q.alias("q"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )
    return g.select(
        "measure",
        "n",
        "min_value",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
        "max_value",
        "mean_value",
    )


def long_measures(df: DataFrame, columns: list[str], label_prefix: str = "") -> DataFrame:
    """Stack numeric columns into (measure, value double) rows."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(label_prefix + c).alias("measure"), F.col(c).cast("double").alias("value"))
                  for c in columns])
    )
    return df.select(stacked.alias("m")).select("m.*")
