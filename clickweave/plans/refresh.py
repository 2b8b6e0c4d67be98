"""Incremental refresh of the stored cold path: redo what a batch of events changes, and no more.

A new, late or replaced event can extend, join, split or renumber its user's sessions from that
moment on, but never before it. So for each user the batch touches, the timeline is redone from
the last session boundary before the earliest change, with the numbers that come before it. The
new rows are compared with the stored ones, and only partitions with a difference are rewritten.

Tables of events and sessions are partitioned by day, so a batch of recent events rewrites recent
days. Events and ad chains, which are looked up by id, lie by the day of creation that a
version 7 UUID carries: copies of an id always share a partition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.timeparse import epoch_seconds
from clickweave.operators import cleaning, model, sessions
from clickweave.functions.text import is_blank, pack_id, unpack_id
from clickweave.runtime import use_utc
from clickweave.schemas import ENVELOPE_FIELDS
from clickweave.sources.scratch import Scratch

EVENT_COLUMNS = [*ENVELOPE_FIELDS, "ts", "ingested_at"]
#: No session or streak goes on after a longer silence.
LONGEST_GAP = 3600
USER_BUCKETS = 64
PART = "part"
#: Columns of UUIDs and digests, which are shuffled as bytes.
PACKED_IDS = (
    "event_id", "session_id", "computed_session_id", "computed_session_id_aware", "engagement_id", "attribution_id",
    "impression_event_id", "click_event_id", "conversion_event_id", "key",
)


def day_number(ts: Column | str) -> Column:
    """A UTC day as a number such as 20260305."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.day(ts)).cast("int")


def id_day(event_id: Column | str) -> Column:
    """The day on which a version 7 UUID was made; 0 for any other id."""
    text = F.col(event_id) if isinstance(event_id, str) else event_id
    millis = F.conv(F.replace(F.substring(text, 1, 13), F.lit("-"), F.lit("")), 16, 10).cast("long")
    return F.when(text.rlike(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-7"), day_number(F.timestamp_millis(millis))).otherwise(0)


def user_bucket() -> Column:
    """The partition of a table that is looked up by user."""
    return F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("int")


@dataclass(frozen=True)
class Table:
    """A stored table: its key, its partitions, and the columns that its readers see."""

    key: tuple[str, ...]
    part: Callable[[], Column]
    job: str | None = None
    hidden: tuple[str, ...] = ()


TABLES = {
    "events": Table(("event_id",), lambda: id_day("event_id"), "dedup_events"),
    "flat_sessions": Table(("user_id", "session_number"), lambda: day_number("session_start"), "flat_session_summary"),
    "aware_events": Table(
        ("event_id",), lambda: day_number("ts"), "sessionize_activity_aware",
        ("device_type", "app_version", "properties"),
    ),
    "aware_sessions": Table(("user_id", "session_number"), lambda: day_number("session_start"), "aware_session_summary", ("last_type",)),
    "viewing_streaks": Table(("user_id", "viewing_streak_number"), lambda: day_number("streak_start"), "viewing_streaks"),
    "dim_users": Table(("user_id",), user_bucket, "dim_users"),
    "dim_date": Table(("date_key",), lambda: F.lit(0), "dim_date"),
    "fact_sessions": Table(("session_id",), lambda: day_number("session_start"), "fact_sessions"),
    "fact_content_engagement": Table(("engagement_id",), lambda: day_number("play_timestamp"), "fact_content_engagement"),
    "fact_ad_attribution": Table(
        ("impression_event_id", "click_event_id", "conversion_event_id"), lambda: id_day("impression_event_id"), "fact_ad_attribution"
    ),
    "ad_links": Table(("key", "event_id"), lambda: id_day("key")),
}


def _last_type() -> dict[str, Column]:
    return {"last_type": F.max_by("event_type", F.struct("ts", "event_id"))}


def ad_links(typed: DataFrame) -> DataFrame:
    """Ad events under their own id and under that of the event they follow, so both ends find them."""
    parent = F.coalesce("impression_event_id", "click_event_id")
    own = F.when(F.col("event_type") != "conversion", F.col("event_id"))
    return typed.withColumn("key", F.explode(F.array_distinct(F.array_compact(F.array(own, parent)))))


def rows_of(changed: DataFrame, side: str) -> DataFrame:
    """The events on one side, ``old`` or ``new``, of a table of changes."""
    return changed.where(F.col(side).isNotNull()).select(f"{side}.*")


def _dates(aware_sessions: DataFrame) -> DataFrame:
    return model.dim_date(aware_sessions.select(F.explode(F.array("session_start", "session_end")).alias("ts")))


class StoredTables:
    """The cold path's event tables below ``root``, kept up to date batch by batch.

    One batch is applied at a time. The events table is written last, so a batch that failed
    half way can be applied again: it finds the same changes and redoes them.
    """

    tables = TABLES

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root
        self.scratch = Scratch(spark, "refresh")
        self.keep = self.scratch.keep

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """A stored table with its partition column."""
        return self.spark.read.parquet(self.path(name))

    def create(self, name: str, df: DataFrame) -> None:
        """Make a table with the columns of ``df`` and no rows, unless it is there."""
        df.limit(0).write.mode("ignore").parquet(f"{self.path(name)}/{PART}=0")

    def _gathered(self, df: DataFrame) -> DataFrame:
        """The rows of a partition brought together, so that it gets few files; those of a large one are split."""
        ids = [c for c, kind in df.dtypes if c in PACKED_IDS and kind == "string"]
        rows = df.withColumns({c: pack_id(c) for c in ids}).hint("rebalance", PART)
        return rows.withColumns({c: unpack_id(c) for c in ids})

    def _write(self, rows: DataFrame, name: str) -> None:
        """Replace the partitions that ``rows`` has rows for."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
        writer.partitionBy(PART).parquet(self.path(name))

    def build(self, bronze: DataFrame) -> None:
        """Build all tables from all rows of ``bronze``, below a new ``root``."""

        def save(name: str, df: DataFrame) -> DataFrame:
            self.create(name, df)
            self._write(self._gathered(df.withColumn(PART, TABLES[name].part())), name)
            return self.read(name).drop(PART)

        valid, _ = cleaning.split_dead_letter(cleaning.validate_events(bronze))
        events = save("events", cleaning.dedup_events(valid).select(EVENT_COLUMNS))
        timelines = self.keep(sessions.scan_timelines(model.fact_columns(events)), "timelines")
        save("flat_sessions", sessions.session_summary(sessions.flat_rows(timelines), "computed_session_id", "session_number"))
        save("viewing_streaks", sessions.streak_summary(timelines))
        aware = save("aware_events", sessions.aware_rows(timelines))
        aware_sessions = sessions.session_summary(aware, "computed_session_id_aware", "session_number_aware", _last_type())
        save("dim_date", _dates(save("aware_sessions", aware_sessions)))
        save("dim_users", model.dim_users(aware))
        save("fact_sessions", model.fact_sessions(aware))
        save("fact_content_engagement", model.fact_content_engagement(aware))
        typed = model.typed_ad_events(aware)
        save("ad_links", ad_links(typed))
        save("fact_ad_attribution", model.fact_ad_attribution(typed))
        self.scratch.clear()

    # ------------------------------------------------------------ finding what changes

    def with_keys(self, name: str, keys: DataFrame, key: str) -> DataFrame:
        """The rows of a table by id whose ``key`` is in ``keys(key)``; reads only the partitions these can lie in."""
        parts = [r[0] for r in keys.select(id_day(key)).distinct().collect()]  # one per day
        return self.read(name).where(F.col(PART).isin(parts)).join(keys.select(key).distinct(), key, "left_semi")

    def changed_events(self, batch: DataFrame) -> DataFrame:
        """Events that the batch adds or replaces: ``event_id``, the stored row as ``old`` (null for an added one) and the ``new`` row."""
        valid, _ = cleaning.split_dead_letter(cleaning.validate_events(batch))
        valid = self.keep(valid.select(EVENT_COLUMNS), "batch")
        old = self.keep(self.with_keys("events", valid, "event_id").select(EVENT_COLUMNS), "old-copies")
        return self._replaced(old, old.unionByName(valid))

    def _replaced(self, old: DataFrame, copies: DataFrame) -> DataFrame:
        """Where the stored events ``old``, one row per id, differ from the preferred ones of ``copies``."""
        # The order of the fields is that in which copies are preferred, as in cleaning.dedup_events.
        fields = ("ts", "ingested_at", *cleaning.DEDUP_TIEBREAK)
        rows = old.withColumn("side", F.lit("old")).unionByName(copies.withColumn("side", F.lit("new")))
        rows = rows.select(pack_id("event_id").alias("event_id"), "side", F.struct(*fields).alias("row"))
        first = rows.groupBy("event_id").agg(*[F.min(F.when(F.col("side") == side, F.col("row"))).alias(side) for side in ("old", "new")])
        event_id = unpack_id("event_id")
        whole = lambda side: F.when(F.col(side).isNotNull(), F.struct(*[event_id.alias(c) if c == "event_id" else F.col(side)[c].alias(c) for c in EVENT_COLUMNS]))
        changed = first.where("NOT old <=> new").select(event_id.alias("event_id"), whole("old").alias("old"), whole("new").alias("new"))
        return self.keep(changed, "changed-events")

    def _touched_users(self, changed: DataFrame) -> DataFrame:
        """Per touched user, where to start again (``restart``) and what comes before it.

        That is the start of the session the first change may belong to. After a silence that
        ends every session it is the change itself, and the last event before it
        (``last_ts, last_type``) stands for the past.
        """
        points = changed.select(F.explode(F.array_compact(F.array("old", "new"))).alias("event")).select("event.user_id", "event.ts")
        points = self.keep(points.groupBy("user_id").agg(F.min("ts").alias("first_change")), "first-changes")
        earlier = self.read("aware_sessions").join(points, "user_id").where("session_start < first_change")
        last = earlier.groupBy("user_id").agg(F.max(F.struct("session_start", "session_end", "last_type")).alias("last"))
        silent = (F.col("last.session_end") < F.col("first_change")) & (epoch_seconds("first_change") - epoch_seconds("last.session_end") > LONGEST_GAP)
        users = points.join(last, "user_id", "left").select(
            "user_id", "first_change", F.coalesce(silent, F.lit(False)).cast("int").alias("silent"),
            F.when(silent | F.col("last").isNull(), F.col("first_change")).otherwise(F.col("last.session_start")).alias("restart"),
            F.when(silent, F.col("last.session_end")).alias("last_ts"), F.when(silent, F.col("last.last_type")).alias("last_type"),
        )
        users = self.keep(users, "restarts")
        for table, start, number in (
            ("flat_sessions", "session_start", "session_number"), ("aware_sessions", "session_start", "session_number"),
            ("viewing_streaks", "streak_start", "viewing_streak_number"),
        ):
            before = self.read(table).join(users.select("user_id", "restart"), "user_id").where(F.col(start) < F.col("restart"))
            before = before.groupBy("user_id").agg(F.max(number).alias(table))
            users = users.join(before, "user_id", "left").withColumn(table, F.coalesce(table, F.lit(0)))
        # The last event before the restart is scanned too and counts once more.
        streak = F.when((F.col("silent") == 1) & sessions.is_content(F.col("last_type")), 1).otherwise(0)
        return self.keep(users.withColumns({
            "flat_sessions": F.col("flat_sessions") - F.col("silent"), "aware_sessions": F.col("aware_sessions") - F.col("silent"),
            "viewing_streaks": F.col("viewing_streaks") - streak,
        }), "touched-users")

    # ------------------------------------------------------------ writing differences

    def splice(self, name: str, old: DataFrame, new: DataFrame) -> DataFrame:
        """Replace ``old`` rows of a table by ``new`` ones; returns the differences, ``net`` 1 for added rows and -1 for removed ones."""
        table = self.tables[name]
        stored = self.read(name)
        columns = [c for c in stored.columns if c != PART]
        sides = new.select(*columns, F.lit(1).alias("net")).unionByName(old.select(*columns, F.lit(-1).alias("net")))
        diff = sides.groupBy(*columns).agg(F.sum("net").alias("net")).where("net != 0").withColumn(PART, table.part())
        return self._put(name, self.keep(diff, name))

    def _put(self, name: str, diff: DataFrame) -> DataFrame:
        """Rewrite the partitions of a table that have differences, given as :meth:`splice` returns them."""
        table = self.tables[name]
        stored = self.read(name)
        user = F.col("user_id") if "user_id" in stored.columns else F.lit(None).cast("string")
        found = diff.groupBy(PART).agg(F.max("net").alias("added"), F.min(user).alias("first"), F.max(user).alias("last")).collect()  # one per day or bucket
        if found:
            # Added rows count as well: they are there already if this batch failed after this table.
            gone = diff.select(*[F.col(k).alias(f"_{k}") for k in table.key])
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in table.key]
            kept = stored.where(F.col(PART).isin([r[PART] for r in found]))
            users = [u for r in found for u in (r["first"], r["last"]) if u is not None]
            if users:
                # Rows of users before the first and after the last one with a difference stay without being looked up.
                near = F.coalesce(user.between(min(users, key=str.encode), max(users, key=str.encode)), F.lit(True))
                kept = kept.where(~near).unionByName(kept.where(near).join(gone, same, "left_anti"))
            else:
                kept = kept.join(gone, same, "left_anti")
            self._replace(name, kept, diff.where("net > 0").select(stored.columns), [r[PART] for r in found if r["added"] < 0])
        return diff

    def _replace(self, name: str, kept: DataFrame, added: DataFrame | None, shrunk: list[int]) -> None:
        """Rewrite partitions with the rows ``kept`` of them and those ``added``; ``shrunk`` ones may be left without any."""
        # Only rows replace a partition, so one that lost its last row is emptied by itself.
        left = {r[0] for r in kept.where(F.col(PART).isin(shrunk)).select(PART).distinct().collect()} if shrunk else set()
        # Rows that stay come from the files of few partitions per task, so they are written where they are read.
        self._write(kept if added is None else kept.unionByName(self._gathered(added)), name)
        for part in set(shrunk) - left:
            kept.drop(PART).limit(0).write.mode("overwrite").parquet(f"{self.path(name)}/{PART}={part}")

    def changed_chains(self, old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Stored and new attribution rows of every impression that an ad event among ``old`` or ``new`` belongs to.

        The links must be up to date.
        """
        ads = old.unionByName(new)
        clicks = self.with_keys("ad_links", ads.where("click_event_id IS NOT NULL").select(F.col("click_event_id").alias("key")), "key")
        impressions = ads.where("event_type = 'ad_impression'").select(F.col("event_id").alias("key")).union(
            ads.unionByName(clicks.select(ads.columns)).where("impression_event_id IS NOT NULL").select("impression_event_id")
        )
        impressions = self.keep(impressions.distinct(), "changed-impressions")
        linked = self.keep(self.with_keys("ad_links", impressions, "key").where("event_type != 'conversion'"), "impressions-and-clicks")
        # A click also lies under its own id; here it is wanted under that of its impression.
        linked = linked.where("event_type = 'ad_impression' OR key = impression_event_id").select(ads.columns).distinct()
        followed = self.with_keys("ad_links", linked.where("event_type = 'ad_click'").select(F.col("event_id").alias("key")), "key")
        chains = model.fact_ad_attribution(linked.unionByName(followed.where("event_type = 'conversion'").select(ads.columns)))
        stored = self.with_keys("fact_ad_attribution", impressions.withColumnRenamed("key", "impression_event_id"), "impression_event_id")
        return stored, chains

    def apply(self, batch: DataFrame) -> DataFrame:
        """Bring all tables up to date with newly arrived bronze rows.

        Afterwards every table equals one built from all rows that ever arrived. A batch that
        was applied before changes nothing. Returns one row per table: ``table_name,
        rows_before, rows_after, rows_added, rows_removed``.
        """
        before = {name: self.read(name).count() for name, t in TABLES.items() if t.job}
        changed = self.changed_events(batch)
        diffs = self._redo(changed) if not changed.isEmpty() else {}
        report = []
        for name, rows in before.items():
            added = removed = 0
            if name in diffs:
                net = diffs[name]
                if TABLES[name].hidden:
                    net = net.groupBy(*[c for c in net.columns if c not in ("net", PART, *TABLES[name].hidden)]).agg(F.sum("net").alias("net"))
                added, removed = (x or 0 for x in net.agg(F.sum(F.greatest("net", F.lit(0))), F.sum(F.greatest(-F.col("net"), F.lit(0)))).first())
            report.append((TABLES[name].job, rows, rows + added - removed, added, removed))
        self.scratch.clear()
        return self.spark.createDataFrame(report, "table_name string, rows_before long, rows_after long, rows_added long, rows_removed long")

    def _redo(self, changed: DataFrame) -> dict[str, DataFrame]:
        users = self._touched_users(changed)
        since = users.agg(day_number(F.min("restart"))).first()[0]

        def stale(name: str, start: str) -> DataFrame:
            rows = self.read(name).where(F.col(PART) >= since).join(users.select("user_id", "restart"), "user_id")
            return rows.where(F.col(start) >= F.col("restart")).drop("restart")

        old = self.keep(stale("aware_events", "ts").drop(PART), "old-timelines")
        added = model.fact_columns(rows_of(changed, "new"))
        past = users.where("silent = 1").select(
            *[{"user_id": F.col("user_id"), "event_id": F.lit(""), "event_type": F.col("last_type"), "ts": F.col("last_ts")}.get(c, F.lit(None)).alias(c) for c in added.columns]
        )
        events = old.select(added.columns).join(changed.where("old IS NOT NULL").select("event_id"), "event_id", "left_anti")
        timelines = self.keep(sessions.scan_timelines(events.unionByName(added).unionByName(past)), "timelines")
        present = timelines.where("event_id != ''")

        def renumbered(rows: DataFrame, number: str, table: str) -> DataFrame:
            return rows.join(users.select("user_id", "restart", "first_change", F.col(table).alias("_before")), "user_id").withColumn(number, F.col(number) + F.col("_before"))

        flat = renumbered(sessions.session_summary(sessions.flat_rows(present), "computed_session_id", "session_number"), "session_number", "flat_sessions")
        flat = flat.withColumn("computed_session_id", sessions.session_id("session_number"))
        aware = renumbered(sessions.aware_rows(present), "session_number_aware", "aware_sessions")
        aware = aware.withColumn("computed_session_id_aware", sessions.session_id("session_number_aware", "_aware_"))
        # Rows before the first change are as they were; the scan doesn't know what came before the first of them.
        same = old.join(users.select("user_id", "first_change"), "user_id").where("ts < first_change").select(old.columns)
        aware = self.keep(aware.where("ts >= first_change").select(old.columns).unionByName(same), "aware-events")
        streaks = renumbered(sessions.streak_summary(timelines), "viewing_streak_number", "viewing_streaks").where("streak_start >= restart")

        # A user's first device and version come from the first event, which may lie before the restart.
        known = self.read("dim_users").join(users.withColumn("sessions", F.col("aware_sessions") + F.col("silent")).where("sessions > 0"), "user_id").select(
            "user_id", F.lit("").alias("event_id"), F.to_timestamp(F.lit("0001-01-01")).alias("ts"), "device_type", "app_version", F.col("sessions").alias("session_number_aware")
        )
        dim_users = model.dim_users(aware.select(known.columns).unionByName(known))
        old_ads, new_ads = (self.keep(model.typed_ad_events(x), "ads") for x in (old, aware))
        old_links = ad_links(old_ads)

        diffs = {
            "flat_sessions": self.splice("flat_sessions", stale("flat_sessions", "session_start"), flat),
            "viewing_streaks": self.splice("viewing_streaks", stale("viewing_streaks", "streak_start"), streaks),
            "dim_users": self.splice("dim_users", self.read("dim_users").join(users, "user_id", "left_semi"), dim_users),
            "fact_sessions": self.splice("fact_sessions", stale("fact_sessions", "session_start"), model.fact_sessions(aware)),
            "fact_content_engagement": self.splice("fact_content_engagement", stale("fact_content_engagement", "play_timestamp"), model.fact_content_engagement(aware)),
            "ad_links": self.splice("ad_links", old_links, ad_links(new_ads)),
        }
        diffs["fact_ad_attribution"] = self.splice("fact_ad_attribution", *self.changed_chains(old_ads, new_ads))
        summary = sessions.session_summary(aware, "computed_session_id_aware", "session_number_aware", _last_type())
        diffs["aware_sessions"] = self.splice("aware_sessions", stale("aware_sessions", "session_start"), summary)
        diffs["dim_date"] = self.splice("dim_date", self.read("dim_date"), _dates(self.read("aware_sessions")))
        diffs["aware_events"] = self.splice("aware_events", old, aware)
        replaced = rows_of(changed, "new").withColumn("net", F.lit(1)).unionByName(rows_of(changed, "old").withColumn("net", F.lit(-1)))
        diffs["events"] = self._put("events", replaced.withColumn(PART, TABLES["events"].part()))
        return diffs

    # ------------------------------------------------------------ erasing users

    def store_bronze(self, bronze: DataFrame) -> None:
        """Keep the raw rows, each with its validation status, beside the tables built from them."""
        tagged = cleaning.validate_events(bronze)
        self.create("bronze", tagged)
        self._write(tagged.withColumn(PART, F.coalesce(id_day("event_id"), F.lit(0))), "bronze")

    def layer_counts(self) -> dict[str, int]:
        """Rows per layer, raw rows and both sides of their validation first."""
        passed = F.count_if(F.col("validation_status") == cleaning.STATUS_PASS)
        rows, valid = self.read("bronze").agg(F.count(F.lit(1)), passed).first()
        names = {"events": "deduped"} | {n: n for n in TABLES if n not in ("events", "ad_links")}
        return {"bronze": rows, "valid": valid, "dead_letter": rows - valid} | {layer: self.read(n).count() for n, layer in names.items()}

    def erase_users(self, user_ids: list[str]) -> None:
        """Erase all rows of some users from the raw rows and everything derived from them.

        Rows without a user are erased with them if they carry a client session of theirs.
        Where an erased row had displaced another user's copy of the same event, that copy comes
        back. Only partitions that held such rows are written anew, and no older version stays.
        """
        bronze = self.read("bronze")
        named = F.coalesce(F.col("user_id").isin(user_ids), F.lit(False))
        nameless = is_blank("user_id") & ~named
        theirs = self.keep(bronze.where(named & ~is_blank("session_id")).select("session_id").distinct(), "their-sessions")
        lost = bronze.where(nameless).join(theirs, "session_id", "left_semi")
        parts = [r[0] for r in bronze.where(named).select(PART).union(lost.select(PART)).distinct().collect()]  # one per day
        if not parts:
            self.scratch.clear()
            return
        old = self.keep(self.read("events").where(named).select(EVENT_COLUMNS), "erased-events")
        # Few ids have copies of several users. They are found by id alone, before whole rows are compared.
        others = bronze.where(F.col(PART).isin(parts) & ~named & (F.col("validation_status") == cleaning.STATUS_PASS))
        shared = others.select(pack_id("event_id").alias("id")).join(old.select(pack_id("event_id").alias("id")), "id", "left_semi")
        shared = self.keep(shared.distinct().select(unpack_id("id").alias("event_id")), "shared-ids")
        changed = self._replaced(old, others.join(shared, "event_id", "left_semi").select(EVENT_COLUMNS))
        if not changed.isEmpty():
            self._redo(changed)
        # Last, so that an erasure that fails before can be run again.
        rows = bronze.where(F.col(PART).isin(parts))
        left = rows.where(nameless).join(theirs, "session_id", "left_anti").select(bronze.columns)
        self._replace("bronze", rows.where(~named & ~nameless).unionByName(left), None, parts)
        self.scratch.clear()
