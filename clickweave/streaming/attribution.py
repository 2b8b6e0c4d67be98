"""Ad chains over the live feed: impressions joined with clicks and conversions, however far apart.

A stream join needs a time limit to forget old rows. Here the state is three stored tables, cut
by the day inside the event ids, so a micro-batch reads only the partitions that its own ids and
those they name can lie in. Any event of a chain may come first; each completes what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import model
from clickweave.plans.refresh import EVENT_COLUMNS, StoredTables, ad_links, rows_of
from clickweave.schemas import BRONZE_SCHEMA


def _typed(events: DataFrame) -> DataFrame:
    return model.typed_ad_events(events.withColumn(model.SESSION_ID, F.lit(None).cast("string")))


class AdChains(StoredTables):
    """The events seen so far, one row per id, the links between ad events, and the chains they form."""

    def start(self) -> None:
        """Make the tables unless they are there."""
        events = self.spark.createDataFrame([], BRONZE_SCHEMA).withColumn("ts", F.col("ingested_at")).select(EVENT_COLUMNS)
        self.create("events", events)
        self.create("ad_links", ad_links(_typed(events)))
        self.create("fact_ad_attribution", model.fact_ad_attribution(_typed(events)))

    def add(self, batch: DataFrame) -> None:
        """Bring the chains up to date with a batch of decoded messages; adding it again changes nothing."""
        changed = self.changed_events(batch)
        if not changed.isEmpty():
            old, new = (self.keep(_typed(rows_of(changed, side)), "ads") for side in ("old", "new"))
            self.splice("ad_links", ad_links(old), ad_links(new))
            self.splice("fact_ad_attribution", *self.changed_chains(old, new))
            # Last, so that a batch that fails before finds the same changes when it is tried again.
            self.splice("events", rows_of(changed, "old"), rows_of(changed, "new"))
        self.scratch.clear()


def read_chains(spark: SparkSession, root: str) -> DataFrame:
    """The chains stored below ``root``: one row per impression, click and conversion."""
    return AdChains(spark, root).read("fact_ad_attribution").select(
        "impression_event_id", "click_event_id", "conversion_event_id", "user_id", "campaign_id", "impression_timestamp", "click_timestamp",
        "conversion_timestamp", "time_to_click_seconds", "time_to_conversion_seconds", "conversion_value",
    )
