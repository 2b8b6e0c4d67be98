"""Validation, dead-letter split and deduplication of raw events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.numeric import pct_half_up
from clickweave.functions.text import is_blank, pack_id, unpack_id
from clickweave.functions.timeparse import parse_event_time
from clickweave.operators.totals import attach_totals
from clickweave.schemas import ENVELOPE_FIELDS, EVENT_TYPES

STATUS_PASS = "PASS"
# Validation rules in the order they are tried; the first failing one names the row.
RULES = (
    "FAIL: null event_id",
    "FAIL: null user_id",
    "FAIL: null event_type",
    "FAIL: invalid timestamp",
    "FAIL: unknown event_type",
)

# Tie-break order between copies of one event id, after event time and arrival time.
DEDUP_TIEBREAK = ("user_id", "session_id", "event_type", "event_timestamp", "device_type", "app_version", "properties")


def with_event_time(df: DataFrame, text: str = "event_timestamp", out: str = "ts") -> DataFrame:
    """Add the parsed UTC event time, null when the text is not a full ISO instant."""
    return df.withColumn(out, parse_event_time(text))


def validate_events(df: DataFrame, event_types: tuple[str, ...] = EVENT_TYPES) -> DataFrame:
    """Tag every row with ``ts`` and the first failing rule, or PASS. No row is dropped."""
    tagged = df if "ts" in df.columns else with_event_time(df)
    status = (
        F.when(is_blank("event_id"), RULES[0])
        .when(is_blank("user_id"), RULES[1])
        .when(is_blank("event_type"), RULES[2])
        .when(F.col("ts").isNull(), RULES[3])
        .when(~F.col("event_type").isin(*event_types), RULES[4])
        .otherwise(STATUS_PASS)
    )
    return tagged.withColumn("validation_status", status)


def split_dead_letter(tagged: DataFrame, quarantined_at=None) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into (valid, dead letter).

    Valid rows lose ``validation_status``; dead-letter rows keep it and gain
    ``quarantined_at`` (the run time unless given). The two filters are complementary.
    """
    ok = F.col("validation_status") == STATUS_PASS
    valid = tagged.filter(ok).drop("validation_status")
    stamp = F.current_timestamp() if quarantined_at is None else F.lit(quarantined_at).cast("timestamp")
    dead = tagged.filter(~ok).withColumn("quarantined_at", stamp)
    return valid, dead


def validation_summary(tagged: DataFrame) -> DataFrame:
    """Rows per validation status, their share, and the dead-letter share on every row."""
    per_status = tagged.groupBy("validation_status").agg(F.count(F.lit(1)).alias("row_count"))
    w = Window.partitionBy()  # over the handful of status rows only
    total = F.sum("row_count").over(w)
    dead = F.sum(F.when(F.col("validation_status") != STATUS_PASS, F.col("row_count")).otherwise(0)).over(w)
    return per_status.select(
        "validation_status",
        "row_count",
        pct_half_up("row_count", total).alias("pct_of_total"),
        pct_half_up(dead, total).alias("dead_letter_pct"),
    )


def find_duplicates(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Keys on two or more rows with their occurrence, most frequent first."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrence"))
        .filter(F.col("occurrence") > 1)
        .orderBy(F.desc("occurrence"), F.asc(key))
    )


def dedup_order(ts: str = "ts", arrival: str = "ingested_at", tiebreak: tuple[str, ...] = DEDUP_TIEBREAK) -> list:
    """Preference order between copies: earliest event time, then arrival, then content."""
    return [F.col(c).asc_nulls_first() for c in (ts, arrival, *tiebreak)]


def short_time(text: str = "event_timestamp", ts: str = "ts") -> Column:
    """Stands for the text of an event time where only the order of copies with the same ``ts`` matters.

    It leaves out what the text nearly always shares with ``ts``: all of it where it is written
    with milliseconds in UTC, else the seconds. Texts of another offset stay whole. All sort as
    the texts do.
    """
    c, shared, usual = F.col(text), F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.date_format(ts, ".SSS'Z'")
    rest = F.substring(c, 20, 2**31 - 1)
    short = F.when(rest == usual, "5").otherwise(F.concat(F.when(rest < usual, "4").otherwise("6"), rest))
    return F.when(F.substring(c, 1, 19) == shared, short).otherwise(F.concat(F.when(c < shared, "!").otherwise("~"), c))


def dedup_events(valid: DataFrame, key: str = "event_id", arrival: str = "ingested_at") -> DataFrame:
    """Keep the preferred copy of each event id (see :func:`dedup_order`).

    ``row_number() == 1`` over the key lets Spark insert a partial top-1 per key before
    the shuffle, so at most one row per key and input partition crosses the network.
    The result does not depend on input order or partitioning, and is idempotent.
    ``valid`` may lack the last columns of :data:`DEDUP_TIEBREAK`: copies that only these tell
    apart are equal in all others, so the columns kept have the same values either way.
    """
    known = DEDUP_TIEBREAK[: sum(c in valid.columns for c in DEDUP_TIEBREAK)]
    w = Window.partitionBy(key).orderBy(*dedup_order(arrival=arrival, tiebreak=known))
    first = valid.withColumn(key, pack_id(key)).withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
    return first.drop("__rn").withColumn(key, unpack_id(key))


def dedup_summary(valid: DataFrame, deduped: DataFrame, band: tuple[float, float] = (1.0, 3.0)) -> DataFrame:
    """Rows before and after deduplication, the removed share and whether it is in band."""
    before = valid.agg(F.count(F.lit(1)).alias("rows_before"))
    after = deduped.agg(F.count(F.lit(1)).alias("rows_after"))
    removed = F.col("rows_before") - F.col("rows_after")
    pct = F.coalesce(pct_half_up(removed, "rows_before"), F.lit(0).cast("decimal(5,2)"))
    return (
        attach_totals(before, after)
        .withColumn("rows_removed", removed)
        .withColumn("removed_pct", pct)
        .withColumn("within_band", (F.col("removed_pct") >= band[0]) & (F.col("removed_pct") <= band[1]))
    )


def merge_dedup(existing: DataFrame, batch_valid: DataFrame, key: str = "event_id") -> DataFrame:
    """Upsert a batch of valid rows into a deduplicated table by key.

    Ids the batch does not touch keep their stored row; touched ids are re-decided among
    the stored row and the batch's copies with the same rule as :func:`dedup_events`, so
    the result equals a full rebuild and merging the same batch twice changes nothing.
    """
    cols = existing.columns
    batch = batch_valid.select(*cols)
    touched = batch.select(key).distinct()
    untouched = existing.join(touched, key, "left_anti")
    contested = existing.join(touched, key, "left_semi").unionByName(batch)
    return untouched.unionByName(dedup_events(contested, key).select(*cols))


def envelope_columns() -> list[str]:
    return list(ENVELOPE_FIELDS)
