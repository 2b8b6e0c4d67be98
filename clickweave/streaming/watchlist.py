"""Unfinished titles over the live feed, and where to resume them.

Stored per user and title is the last content event, finished titles included, so that an event
which arrives late can't bring a finished title back. A batch compares its events with these rows
alone. Only where the last event itself is replaced by another copy are the pair's stored events
searched for the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.playbacks import title_events
from clickweave.plans.refresh import EVENT_COLUMNS, PART, TABLES, StoredTables, Table, rows_of, user_bucket
from clickweave.schemas import BRONZE_SCHEMA

PAIR = ["user_id", "content_id"]
LAST = ["ts", "event_id", "event_type", "position_seconds"]


def last_views(events: DataFrame) -> DataFrame:
    """The last of the title events of each user and title."""
    return events.groupBy(*PAIR).agg(F.max(F.struct(*LAST)).alias("last")).select(*PAIR, "last.*")


def unfinished(views: DataFrame) -> DataFrame:
    """The titles to offer again: those whose last event isn't their end."""
    return views.where("event_type != 'content_complete'").select(
        *PAIR, F.col("ts").alias("last_watched_at"), F.col("position_seconds").alias("resume_position_seconds")
    )


class WatchLists(StoredTables):
    """The events seen so far, the last one per user and title, and the list of unfinished titles."""

    tables = TABLES | {"last_views": Table(tuple(PAIR), user_bucket), "continue_watching": Table(tuple(PAIR), user_bucket)}

    def start(self) -> None:
        """Make the tables unless they are there."""
        events = self.spark.createDataFrame([], BRONZE_SCHEMA).withColumn("ts", F.col("ingested_at")).select(EVENT_COLUMNS)
        self.create("events", events)
        self.create("last_views", last_views(title_events(events)))
        self.create("continue_watching", unfinished(last_views(title_events(events))))

    def add(self, batch: DataFrame) -> None:
        """Bring the lists up to date with a batch of decoded messages; adding it again changes nothing."""
        changed = self.changed_events(batch)
        if not changed.isEmpty():
            old, new = (self.keep(title_events(rows_of(changed, side)), "title-events") for side in ("old", "new"))
            pairs = self.keep(old.select(PAIR).union(new.select(PAIR)).distinct(), "pairs")
            stored = self.keep(self.read("last_views").join(pairs, PAIR, "left_semi").drop(PART), "last-views")
            replaced = self.keep(stored.join(old.select("event_id"), "event_id", "left_semi").select(PAIR), "replaced")
            known = stored.join(replaced, PAIR, "left_anti").unionByName(new.select(*PAIR, *LAST))
            if not replaced.isEmpty():
                users = self.read("events").join(replaced.select("user_id").distinct(), "user_id", "left_semi")
                others = title_events(users).join(replaced, PAIR, "left_semi").join(changed.select("event_id"), "event_id", "left_anti")
                known = known.unionByName(others.select(*PAIR, *LAST))
            views = self.keep(last_views(known), "new-views")
            listed = self.read("continue_watching").join(pairs, PAIR, "left_semi").drop(PART)
            self.splice("continue_watching", listed, unfinished(views))
            self.splice("last_views", stored, views)
            # Last, so that a batch that fails before finds the same changes when it is tried again.
            self.splice("events", rows_of(changed, "old"), rows_of(changed, "new"))
        self.scratch.clear()


def read_watch_lists(spark: SparkSession, root: str) -> DataFrame:
    """The unfinished titles stored below ``root``, one row per user and title."""
    return WatchLists(spark, root).read("continue_watching").drop(PART)
