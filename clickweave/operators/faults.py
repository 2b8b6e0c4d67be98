"""Table transforms that make dirty test copies of clean events, and payload clean-up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_RATES = {"duplicate": 0.02, "late": 0.05, "malformed": 0.005}
MALFORMED_KINDS = ("null_user_id", "bad_timestamp", "null_event_type")


def _draw(seed: int, salt: str, key: Column) -> Column:
    """A uniform number in [0, 1) fixed by (seed, salt, key): the first 52 bits of an md5."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(float(2**52))


def inject_faults(clean: DataFrame, seed: int = 42, rates: dict[str, float] | None = None) -> DataFrame:
    """Inject at most one fault per row, tried in order: repeat, late arrival, malformed.

    Each fault has its own draw fixed by (seed, event_id), so the same seed gives the same
    table on any cluster. A repeat adds an exact copy; a late row keeps its event time and
    arrives 1 to 4 hours later; a malformed row gets, evenly, a null user, the time text
    'not-a-timestamp' or a null type. ``_chaos_type`` tags every row with its outcome.
    """
    r = {**DEFAULT_RATES, **(rates or {})}
    k = F.col("event_id")
    outcome = (
        F.when(_draw(seed, "duplicate", k) < r["duplicate"], "duplicate")
        .when(_draw(seed, "late", k) < r["late"], "late")
        .when(_draw(seed, "malformed", k) < r["malformed"], "malformed")
        .otherwise("clean")
    )
    kind_idx = F.floor(_draw(seed, "kind", k) * len(MALFORMED_KINDS)).cast("int")
    tagged = clean.withColumn("_chaos_type", outcome).withColumn("__kind", kind_idx)
    mal = F.col("_chaos_type") == "malformed"
    cols = []
    for c in clean.columns:
        e = F.col(c)
        if c == "user_id":
            e = F.when(mal & (F.col("__kind") == 0), F.lit(None).cast("string")).otherwise(e)
        elif c == "event_timestamp":
            e = F.when(mal & (F.col("__kind") == 1), F.lit("not-a-timestamp")).otherwise(e)
        elif c == "event_type":
            e = F.when(mal & (F.col("__kind") == 2), F.lit(None).cast("string")).otherwise(e)
        elif c == "ingested_at":
            delay = (F.lit(3600) + F.floor(_draw(seed, "delay", k) * 3 * 3600)).cast("long")
            e = F.when(F.col("_chaos_type") == "late", e + F.make_dt_interval(secs=delay)).otherwise(e)
        cols.append(e.alias(c))
    copies = F.when(F.col("_chaos_type") == "duplicate", F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return tagged.select(*cols, "_chaos_type", F.explode(copies).alias("_copy")).withColumn(
        "_chaos_type",
        F.when((F.col("_chaos_type") == "malformed"),
               F.concat(F.lit("malformed:"), F.element_at(F.array(*[F.lit(x) for x in MALFORMED_KINDS]),
                                                           kind_idx + 1)))
        .otherwise(F.col("_chaos_type")),
    ).drop("_copy")


def fault_outcomes(faulted: DataFrame) -> DataFrame:
    """Input rows per outcome; a repeated input row (two output rows) counts once."""
    outcome = F.when(F.col("_chaos_type").startswith("malformed"), "malformed").otherwise(F.col("_chaos_type"))
    g = faulted.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
    rows = F.when(F.col("outcome") == "duplicate", F.call_function("div", F.col("n"), F.lit(2))).otherwise(F.col("n"))
    return g.select("outcome", rows.cast("long").alias("input_rows"))


def strip_versioned_properties(events: DataFrame, version: str = "2.2.0", keys: tuple[str, ...] = ("content_quality",)) -> DataFrame:
    """Remove version-specific payload keys from events of one app version.

    Only payloads that hold one of the keys are rewritten; the other keys keep their
    value types (values are carried as variants). Everything else is left as sent.
    """
    props = F.col("properties")
    present = F.arrays_overlap(F.json_object_keys(props), F.array(*[F.lit(k) for k in keys]))
    parsed = F.from_json(props, "map<string,variant>")
    drop = F.array(*[F.lit(k) for k in keys])
    stripped = F.to_json(F.map_filter(parsed, lambda k, v: ~F.array_contains(drop, k)))
    rewrite = (F.col("app_version") == version) & F.coalesce(present, F.lit(False))
    return events.withColumn("properties", F.when(rewrite, stripped).otherwise(props))
