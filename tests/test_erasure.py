"""Erasing users leaves what a build without their rows gives, and no file that names them."""

import random

from test_refresh import made_up_events, rows_of

from pyspark.sql import functions as F

from clickweave.operators import cleaning
from clickweave.plans.refresh import EVENT_COLUMNS, TABLES, StoredTables
from clickweave.schemas import BRONZE_SCHEMA


def test_erased_users_are_gone_from_every_file(spark, scratch):
    rows = made_up_events(random.Random(11))
    # Rows without a user: one in a session of the erased user, one in another's, one in none.
    rows += [[f"lost-{i}", user, session, *rows[0][3:]] for i, (user, session) in enumerate([(None, "s2"), ("  ", "s1"), (None, None), ("", " ")])]
    theirs = {r[2] for r in rows if r[1] == "u2" and r[2]}
    left = [r for r in rows if r[1] != "u2" and ((r[1] or "").strip() or r[2] not in theirs)]
    assert len(left) < len(rows) - 80
    frame = lambda part: spark.createDataFrame(part, BRONZE_SCHEMA)
    tables, plain = StoredTables(spark, f"{scratch}/tables"), StoredTables(spark, f"{scratch}/plain")
    for stored, part in ((tables, rows), (plain, left)):
        stored.store_bronze(frame(part))
        stored.build(frame(part))
    tables.erase_users(["nobody"])
    tables.erase_users(["u2"])
    for name in ["bronze", *TABLES]:
        assert rows_of(tables, name) == rows_of(plain, name), name
    everything = spark.read.option("recursiveFileLookup", True).option("mergeSchema", True).schema("user_id string").parquet(tables.root)
    assert everything.where("user_id = 'u2'").isEmpty() and not everything.where("user_id = 'u1'").isEmpty()


def test_only_added_rows_are_shuffled_when_a_partition_is_rewritten(spark, scratch, monkeypatch):
    tables = StoredTables(spark, f"{scratch}/rewritten")
    valid = cleaning.split_dead_letter(cleaning.validate_events(spark.createDataFrame(made_up_events(random.Random(3), events=60), BRONZE_SCHEMA)))[0]
    events = tables.keep(cleaning.dedup_events(valid).select(EVENT_COLUMNS), "events")
    tables.create("events", events)
    tables._write(events.withColumn("part", TABLES["events"].part()), "events")
    theirs, gathered, gather = events.where("user_id = 'u2'"), [], tables._gathered
    monkeypatch.setattr(tables, "_gathered", lambda df: gathered.append(df.count()) or gather(df))
    newer = theirs.limit(1).withColumn("device_type", F.lit("phone"))
    tables.splice("events", theirs, newer)
    assert gathered == [1]
    assert tables.read("events").count() == events.where("user_id != 'u2'").count() + 1
