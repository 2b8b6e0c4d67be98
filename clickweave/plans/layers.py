"""The cold path as lazily built layers: bronze, validated, deduplicated, sessionized.

Each layer is a DataFrame built on first use from the layer before it; nothing runs until
a job asks for a result. Jobs that read several layers share one plan per layer.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import cleaning, model, sessions
from clickweave.runtime import run_dir, use_utc
from clickweave.sources.tables import read_source, write_table


class ColdPath:
    """Layers of the batch pipeline over the tables of ``data_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        bucket_seconds: int = sessions.DEFAULT_BUCKET_SECONDS,
        store_deduped: bool = True,
        store_aware: bool = False,
        timelines_only: bool = False,
    ):
        """``timelines_only``: events keep just what sessions and streaks are made of, not their payload."""
        self.spark = use_utc(spark)
        self.data_dir = data_dir
        self.bucket_seconds = bucket_seconds
        self.store_deduped = store_deduped
        self.store_aware = store_aware
        self.timelines_only = timelines_only

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)

    @cached_property
    def bronze(self) -> DataFrame:
        return self.source("bronze_events")

    @cached_property
    def tagged(self) -> DataFrame:
        """Every bronze row with ``ts`` and its validation status."""
        return cleaning.validate_events(self.bronze)

    @cached_property
    def valid(self) -> DataFrame:
        return cleaning.split_dead_letter(self.tagged)[0]

    @cached_property
    def dead_letter(self) -> DataFrame:
        return cleaning.split_dead_letter(self.tagged)[1]

    @cached_property
    def deduped(self) -> DataFrame:
        """One row per event id, stored once and read back.

        Every session scan reads its input twice (events and the per-bucket summary); a
        stored table makes that two cheap scans instead of two deduplication shuffles.
        """
        if self.timelines_only:
            valid = self.valid.select("event_id", "ts", "ingested_at", "user_id", "session_id", "event_type")
            deduped = cleaning.dedup_events(valid).drop("ingested_at", "session_id")
        else:
            deduped = cleaning.dedup_events(self.valid)
        if not self.store_deduped:
            return deduped
        return write_table(deduped, f"{run_dir(self.spark, 'deduped')}/deduped")

    def flat(self, timeout: int = 1800) -> DataFrame:
        return sessions.sessionize_flat(self.deduped, timeout, self.bucket_seconds)

    @cached_property
    def aware(self) -> DataFrame:
        """Deduplicated events with their activity-aware session columns.

        With ``store_aware`` the layer is written once and read back: jobs that derive
        several facts or dimensions from it then run the sessionizer once, not per branch.
        """
        aware = sessions.sessionize_aware(self.deduped, bucket_seconds=self.bucket_seconds)
        if not self.store_aware:
            return aware
        return write_table(aware, f"{run_dir(self.spark, 'aware')}/aware")

    @cached_property
    def flat_sessions(self) -> DataFrame:
        return sessions.session_summary(self.flat(), "computed_session_id", "session_number")

    @cached_property
    def aware_sessions(self) -> DataFrame:
        return sessions.session_summary(self.aware, "computed_session_id_aware", "session_number_aware")

    @cached_property
    def streaks(self) -> DataFrame:
        return sessions.viewing_streaks(self.deduped, bucket_seconds=self.bucket_seconds)

    @cached_property
    def content(self) -> DataFrame:
        return model.dim_content(self.source("content_catalog"))

    @cached_property
    def campaigns(self) -> DataFrame:
        return model.dim_campaign(self.source("ad_campaigns"))

    @cached_property
    def dates(self) -> DataFrame:
        return model.dim_date(self.deduped)

    @cached_property
    def users(self) -> DataFrame:
        return model.dim_users(self.aware)

    def users_scd2(self, load_time: str = "2026-03-16T00:00:00Z") -> DataFrame:
        return model.scd2_initial(self.users, F.to_timestamp(F.lit(load_time)))

    @cached_property
    def fact_sessions(self) -> DataFrame:
        return model.fact_sessions(self.aware)

    @cached_property
    def fact_engagement(self) -> DataFrame:
        return model.fact_content_engagement(self.aware)

    @cached_property
    def typed_ads(self) -> DataFrame:
        return model.typed_ad_events(self.aware)

    @cached_property
    def fact_attribution(self) -> DataFrame:
        return model.fact_ad_attribution(self.typed_ads)


class StoredColdPath(ColdPath):
    """The same layers, each written once below ``root`` and read back.

    Jobs that check or count many layers read stored tables instead of recomputing the
    shared upstream plan for every branch; every stored layer cuts the lineage, so a lost
    executor costs at most the stage that produced the layer it was reading. Validation is
    row by row, so its status is read off the raw rows again. All kinds of sessions and the
    streaks come from one stored scan of the users' timelines.
    """

    STORED = (
        "deduped",
        "aware_sessions",
        "flat_sessions",
        "streaks",
        "users",
        "dates",
        "fact_sessions",
        "fact_engagement",
        "typed_ads",
        "fact_attribution",
    )

    def __init__(self, spark: SparkSession, data_dir: str, root: str, **kw):
        # Every stored layer is written below ``root``; the base class need not store any.
        super().__init__(spark, data_dir, **{**kw, "store_deduped": False, "store_aware": False})
        self.root = root

    @cached_property
    def deduped(self) -> DataFrame:
        """One row per event id, with no columns but those that later layers read.

        Events of one kind lie together: rows that resemble their neighbours take a quarter less
        space when the scan of timelines shuffles them.
        """
        if self.timelines_only:
            events = super().deduped
        else:
            # Copies are told apart by their payload last, so leaving one out changes no other column.
            valid = self.valid.withColumns({"properties": model.fact_payload(), "event_timestamp": cleaning.short_time()})
            events = model.fact_columns(cleaning.dedup_events(valid))
        return events.sortWithinPartitions(*[c for c in ("event_type", "device_type", "app_version") if c in events.columns])

    @cached_property
    def timelines(self) -> DataFrame:
        """Deduplicated events with their sessions and streaks."""
        return write_table(sessions.scan_timelines(self.deduped, bucket_seconds=self.bucket_seconds), f"{self.root}/timelines")

    def flat(self, timeout: int = 1800) -> DataFrame:
        return sessions.flat_rows(self.timelines) if timeout == 1800 else super().flat(timeout)

    @cached_property
    def aware(self) -> DataFrame:
        return sessions.aware_rows(self.timelines)

    @cached_property
    def streaks(self) -> DataFrame:
        return sessions.streak_summary(self.timelines)


def _stored_layer(name: str) -> cached_property:
    compute = (StoredColdPath if name in StoredColdPath.__dict__ else ColdPath).__dict__[name].func

    def layer(self: StoredColdPath) -> DataFrame:
        return write_table(compute(self), f"{self.root}/{name}")

    layer.__name__ = name
    layer.__doc__ = ColdPath.__dict__[name].__doc__
    prop = cached_property(layer)
    prop.__set_name__(StoredColdPath, name)
    return prop


for _name in StoredColdPath.STORED:
    setattr(StoredColdPath, _name, _stored_layer(_name))
