"""Row selection by time range and ordered previews of a few rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_time(df: DataFrame, start, end, ts: str = "ts") -> DataFrame:
    """Rows whose ``ts`` lies in [start, end], both ends included.

    A plain range on a column, so a parquet scan receives it as a pushed filter.
    """
    return df.filter(F.col(ts).between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))


def filter_recent(df: DataFrame, lookback: str, now, ts: str = "ts") -> DataFrame:
    """Rows strictly newer than ``now - lookback`` and not after ``now``.

    ``lookback`` is an interval text such as "1 hour" or "10 minutes".
    """
    now_c = F.lit(now).cast("timestamp")
    return df.filter((F.col(ts) > now_c - F.expr(f"INTERVAL {lookback}")) & (F.col(ts) <= now_c))


def preview(
    df: DataFrame,
    where: Column | None = None,
    cols: list[str] | None = None,
    order: list[Column | str] | None = None,
    n: int = 20,
) -> DataFrame:
    """Filter, project, sort and keep the first ``n`` rows, for inspection.

    Spark plans ``orderBy().limit(n)`` as a per-partition top-n followed by one merge of
    at most ``n`` rows per partition, so the whole input is never sorted or gathered.
    """
    out = df if where is None else df.filter(where)
    if cols:
        out = out.select(*cols)
    if order:
        out = out.orderBy(*order)
    return out.limit(n)
