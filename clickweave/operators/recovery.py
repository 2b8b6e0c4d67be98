"""Repairing quarantined events from the evidence they still carry."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.text import is_blank
from clickweave.operators.cleaning import STATUS_PASS, dedup_events, validate_events
from clickweave.schemas import EVENT_TYPES, PAYLOAD_KEYS, QUALITY_KEY

_UUID7 = r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-7[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"


def id_time(event_id: Column) -> Column:
    """The time of creation, in milliseconds, that a version 7 UUID carries; null for other ids."""
    millis = F.conv(F.concat(F.substring(event_id, 1, 8), F.substring(event_id, 10, 4)), 16, 10).cast("long")
    return F.when(event_id.rlike(_UUID7), F.timestamp_millis(millis))


def type_of_payload(properties: Column) -> Column:
    """The one event type whose payload has exactly these top-level keys; null if none or several have."""
    known = {t: ",".join(sorted(keys)) for t, keys in PAYLOAD_KEYS.items()}
    shared = Counter(known.values())
    keys = F.array_join(F.array_sort(F.array_distinct(F.array_remove(F.json_object_keys(properties), QUALITY_KEY))), ",")
    return F.coalesce(*[F.when(keys == own, F.lit(t)) for t, own in known.items() if shared[own] == 1])


def repair_events(tagged: DataFrame) -> DataFrame:
    """Every dead-letter row with its failing fields repaired where that leaves no doubt.

    - A missing user is the one that all valid rows of the same client session name.
    - An unreadable time is the one inside the event id.
    - An event type in another spelling is corrected; a missing one follows from the payload's keys.

    A field that can't be repaired keeps its value, and an event without an id stays as it is.
    Adds ``first_status``, the rule that failed before; ``validation_status`` is that after.
    """
    passed = F.col("validation_status") == STATUS_PASS
    dead = tagged.where(~passed).withColumnRenamed("validation_status", "first_status")
    owners = tagged.where(passed & ~is_blank("session_id")).groupBy(F.col("session_id").alias("_session")).agg(
        F.min("user_id").alias("_user"), F.max("user_id").alias("_other")
    )
    # Rows with a user, and those without a session, need no owner: their null key joins nothing.
    wanted = F.when(is_blank("user_id") & ~is_blank("session_id"), F.col("session_id"))
    owned = dead.withColumn("_wanted", wanted).join(owners.where("_user = _other"), F.col("_wanted") == F.col("_session"), "left")
    spelled = F.translate(F.lower(F.trim("event_type")), "-", "_")
    kind = F.when(is_blank("event_type"), type_of_payload(F.col("properties"))).when(spelled.isin(*EVENT_TYPES), spelled)
    repaired = owned.withColumns({
        "user_id": F.coalesce("_user", "user_id"), "event_type": F.coalesce(kind, "event_type"), "ts": F.coalesce("ts", id_time(F.col("event_id"))),
    })
    return validate_events(repaired.drop("_wanted", "_session", "_user", "_other"))


def add_recovered(events: DataFrame, repaired: DataFrame) -> DataFrame:
    """The deduplicated events and those repaired events that now pass, one row per id; a stored event is never replaced."""
    passed = repaired.where(F.col("validation_status") == STATUS_PASS).select(events.columns)
    return events.unionByName(dedup_events(passed).join(events.select("event_id"), "event_id", "left_anti"))
