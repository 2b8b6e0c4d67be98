"""Typed fields from the JSON payload text of an event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickweave.schemas import PAYLOAD_KEYS, QUALITY_KEY

# Every key any event type may carry, each read as raw text.
ALL_PAYLOAD_KEYS = tuple(dict.fromkeys([k for keys in PAYLOAD_KEYS.values() for k in keys] + [QUALITY_KEY]))

PAYLOAD_TEXT_SCHEMA = StructType([StructField(k, StringType()) for k in ALL_PAYLOAD_KEYS])

# Typed payload columns the facts use, with their Spark types.
TYPED_FIELDS = {
    "content_id": "string",
    "genre": "string",
    "position_seconds": "int",
    "watch_duration_seconds": "int",
    "content_duration_seconds": "int",
    "content_quality": "string",
    "campaign_id": "string",
    "advertiser_id": "string",
    "impression_event_id": "string",
    "click_event_id": "string",
    "conversion_value": "decimal(10,2)",
    "query_text": "string",
    "result_count": "int",
    "new_tier": "string",
}


def payload_struct(props: Column | str, keys: tuple[str, ...] = ALL_PAYLOAD_KEYS) -> Column:
    """Parse the payload once into a struct of text fields (exact, case-sensitive keys).

    JSON strings come back as they are; numbers and nested values as their JSON text; a
    missing key, JSON null or text that is not a JSON object gives null fields.
    """
    p = F.col(props) if isinstance(props, str) else props
    schema = StructType([StructField(k, StringType()) for k in keys])
    return F.from_json(p, schema)


def typed(text: Column, spark_type: str) -> Column:
    """Cast payload text to a type; values that do not read as the type become null."""
    if spark_type == "string":
        return text
    if spark_type in ("int", "bigint", "long"):
        # JSON integers or text of an optional sign and digits only.
        return F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast(spark_type))
    return text.try_cast(spark_type)


def extract_properties(df: DataFrame, fields: dict[str, str] | None = None, props: str = "properties") -> DataFrame:
    """Add one typed column per payload key, parsing the JSON text a single time."""
    fields = fields or TYPED_FIELDS
    tmp = "__payload"
    parsed = df.withColumn(tmp, payload_struct(props, tuple(fields)))
    return parsed.select(
        "*", *[typed(F.col(tmp)[k], t).alias(k) for k, t in fields.items() if k not in df.columns]
    ).drop(tmp)
