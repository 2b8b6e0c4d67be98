"""Broker messages: decoding JSON bodies to the event envelope and encoding events back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickweave.schemas import ENVELOPE_FIELDS

_CORRUPT = "_undecodable"
_BODY_SCHEMA = StructType(
    [StructField(f, StringType()) for f in ENVELOPE_FIELDS] + [StructField(_CORRUPT, StringType())]
)


def decode_body(body: Column) -> Column:
    """Parse a message body against the fixed envelope; the schema is never inferred.

    ``properties`` may arrive as text or as a nested object; both come out as JSON text.
    A body that is not a JSON object fills only the undecodable field.
    """
    return F.from_json(body, _BODY_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"})


def decode_messages(messages: DataFrame) -> DataFrame:
    """Broker rows to bronze envelope rows; works on batch and streaming frames alike.

    One row per message. Undecodable bodies keep null envelope fields and the body in
    ``raw_body``; ``ingested_at`` is the broker's enqueue time. Repeats are kept.
    """
    j = F.col("__msg")
    # Only as the one element of an array does text after the object count as an error.
    alone = F.size(F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<struct<event_id:string>>")) == 1
    bad = j.isNull() | j[_CORRUPT].isNotNull() | ~F.coalesce(alone, F.lit(False))
    return messages.withColumn("__msg", decode_body(F.col("body"))).select(
        "stream_partition",
        "stream_offset",
        *[F.when(~bad, j[f]).alias(f) for f in ENVELOPE_FIELDS],
        F.col("enqueued_at").alias("ingested_at"),
        F.when(bad, F.col("body")).alias("raw_body"),
    )


def encode_events_json(events: DataFrame, key: str = "event_id") -> DataFrame:
    """Events to JSON message bodies with the payload as a JSON string.

    Null envelope values are written as JSON null, so decoding the body gives back the
    envelope exactly.
    """
    body = F.to_json(F.struct(*[F.col(f) for f in ENVELOPE_FIELDS]), {"ignoreNullFields": "false"})
    return events.select(F.col(key), body.alias("body"))
