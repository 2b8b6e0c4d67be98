"""Skew-safe ordered scans over each key's rows: previous-row values and running counts.

Sessionization and streaks need, per user and in time order, the previous event and a
running count of boundary flags. A plain ``Window.partitionBy(user)`` sends every event of
one user to one task; with one account sending a large share of all traffic that task
holds a large share of the data. Here each user's timeline is cut into fixed time buckets:

1. A window partitioned by ``(key, bucket)`` gives each row its in-bucket previous row,
   its in-bucket flag and the in-bucket running count of flags.
2. A per-bucket summary (first row, last row, flag total) is small: one row per key and
   bucket. A window over it, partitioned by key, hands every bucket the last row of the
   key's previous non-empty bucket and the number of flags before the bucket.
3. Joining the summary back completes the first row of each bucket and offsets the
   running counts.

Buckets are contiguous in time, so the bucket-major order equals the key's global
``(ts, tiebreak)`` order and the results are exactly those of one window per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.text import pack_id, unpack_id

Accessor = Callable[[str], Column]
FlagFn = Callable[[Accessor, Accessor], Column]

_BKT = "__bkt"


def ordered_scan(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    carry: list[str],
    flags: dict[str, FlagFn],
    numbers: tuple[str, ...] = (),
    bucket_seconds: int = 3600,
    whole_rows: bool = False,
) -> DataFrame:
    """Add ``prev_<c>`` for every carried column, each flag, and ``<flag>_number`` counts.

    ``flags[name](prev, cur)`` returns a 0/1 integer column from accessors to the previous
    and current row's carried columns; ``prev(c)`` is null on a key's first row.
    ``numbers`` names flags whose running count (1-based when the first row is flagged)
    is added. ``key`` must be non-null and ``(ts, tiebreak)`` unique within a key.

    ``whole_rows`` is for callers that use all columns of ``df``: the summary then compares whole
    rows, so that it reads the shuffle of the first scan instead of making a narrower one. There
    ``tiebreak`` is an id, and is shuffled as bytes.
    """
    carry = list(dict.fromkeys([ts, *carry]))
    micros = F.lit(bucket_seconds * 1_000_000).cast("long")
    base = df.withColumn(_BKT, F.call_function("div", F.unix_micros(F.col(ts)), micros))
    # The join below drops rows without a key or time. Dropped here, both its sides read the same rows,
    # and share one shuffle where they need the same columns.
    base = base.where(F.col(key).isNotNull() & F.col(_BKT).isNotNull())

    if whole_rows:
        # Ids are ordered as text, so they are unpacked after the shuffle that the window needs.
        base = base.withColumn(tiebreak, pack_id(tiebreak)).repartition(key, _BKT).withColumn(tiebreak, unpack_id(tiebreak))
    w = Window.partitionBy(key, _BKT).orderBy(F.col(ts), F.col(tiebreak))
    local = base.withColumn("__rn", F.row_number().over(w))
    local = local.select("*", *[F.lag(c).over(w).alias(f"__lp_{c}") for c in carry])
    lprev: Accessor = lambda c: F.col(f"__lp_{c}")
    lcur: Accessor = lambda c: F.col(c)
    local = local.select(
        "*",
        *[
            F.when(F.col("__rn") > 1, fn(lprev, lcur)).otherwise(F.lit(0)).cast("int").alias(f"__lf_{n}")
            for n, fn in flags.items()
        ],
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = local.select("*", *[F.sum(f"__lf_{n}").over(running).alias(f"__lc_{n}") for n in numbers])

    row = F.struct(ts, tiebreak, *[c for c in (df.columns if whole_rows else carry) if c not in (key, ts, tiebreak)])
    summary = local.groupBy(key, _BKT).agg(
        F.max(row).alias("__last"),
        F.min(row).alias("__first"),
        *[F.sum(f"__lf_{n}").alias(f"__ls_{n}") for n in numbers],
    )
    summary = summary.withColumns({end: F.struct(*[F.col(end)[c].alias(c) for c in carry]) for end in ("__last", "__first")})
    ws = Window.partitionBy(key).orderBy(_BKT)
    summary = summary.withColumn("__pb", F.lag("__last").over(ws))
    sprev: Accessor = lambda c: F.col("__pb")[c]
    scur: Accessor = lambda c: F.col("__first")[c]
    summary = summary.select("*", *[fn(sprev, scur).cast("int").alias(f"__ff_{n}") for n, fn in flags.items()])
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        key,
        _BKT,
        "__pb",
        *[f"__ff_{n}" for n in flags],
        *[
            F.coalesce(F.sum(F.col(f"__ls_{n}") + F.col(f"__ff_{n}")).over(before), F.lit(0)).alias(f"__off_{n}")
            for n in numbers
        ],
    )

    joined = local.join(summary, [key, _BKT])
    first = F.col("__rn") == 1
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(first, F.col("__pb")[c]).otherwise(F.col(f"__lp_{c}")).alias(f"prev_{c}") for c in carry],
        *[F.when(first, F.col(f"__ff_{n}")).otherwise(F.col(f"__lf_{n}")).alias(n) for n in flags],
        *[(F.col(f"__off_{n}") + F.col(f"__ff_{n}") + F.col(f"__lc_{n}")).alias(f"{n}_number") for n in numbers],
    )
