"""Tables kept up to date batch by batch equal those built at once."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from helpers import norm

from clickweave.plans.refresh import TABLES, StoredTables
from clickweave.schemas import BRONZE_SCHEMA, EVENT_TYPES

START = datetime(2026, 3, 2)


def rows_of(tables, name):
    df = tables.read(name).drop("part")
    return sorted((repr(tuple(norm(v) for v in r)) for r in df.collect()))


def uuid7(rng, at):
    ms = int((at - datetime(1970, 1, 1)).total_seconds() * 1000)
    return f"{ms >> 16:08x}-{ms & 0xFFFF:04x}-7{rng.getrandbits(12):03x}-8{rng.getrandbits(12):03x}-{rng.getrandbits(48):012x}"


def made_up_events(rng, users=6, events=500):
    """Invented timelines with silences of all lengths, repeats whose copies differ, and ad chains."""
    rows, ads = [], {"ad_impression": ["missing"], "ad_click": ["missing"]}
    for user in range(users):
        at = START + timedelta(hours=rng.randrange(30))
        for _ in range(events // users):
            at += timedelta(seconds=rng.choice([0, 20, 600, 901, 1800, 1801, 3500, 3601, 40_000]))
            kind = rng.choice(EVENT_TYPES + ("content_play", "ad_impression", "ad_click", "conversion"))
            event_id = rng.choice([uuid7(rng, at), f"plain-{rng.getrandbits(40)}"])
            payload = {"content_id": "c1", "campaign_id": "k", "content_duration_seconds": 90, "watch_duration_seconds": 60, "conversion_value": 1.5}
            payload["impression_event_id"], payload["click_event_id"] = rng.choice(ads["ad_impression"]), rng.choice(ads["ad_click"])
            if kind in ads:
                ads[kind].append(event_id)
            row = [event_id, f"u{user}", f"s{user}", kind, at.isoformat() + "Z", rng.choice(["tv", "web"]), "2.3.0", json.dumps(payload), at]
            rows.append(row)
            if rng.random() < 0.15:
                copy = list(row)
                copy[1] = rng.choice([row[1], "u0", "new"])
                copy[4] = (at + timedelta(seconds=rng.choice([0, -30, -5000, 90_000]))).isoformat() + "Z"
                rows.append(copy)
    rows += [[None, "u1", None, "search", "2026-03-03T00:00:00Z", None, None, None, START], ["x", "u1", None, "search", "soon", None, None, None, START]]
    return rows


@pytest.mark.parametrize("seed", [1])
def test_batches_in_any_order_equal_a_full_build(spark, scratch, seed):
    rng = random.Random(seed)
    rows = made_up_events(rng)
    rows.sort(key=lambda r: r[8] + timedelta(hours=rng.choice([0, 0, 0, 5, 200])))
    frame = lambda part: spark.createDataFrame(part, BRONZE_SCHEMA)
    whole, parts = StoredTables(spark, f"{scratch}/whole"), StoredTables(spark, f"{scratch}/parts")
    whole.build(frame(rows))
    cuts = [0, len(rows) // 2, len(rows) * 3 // 4, len(rows)]
    parts.build(frame(rows[: cuts[1]]))
    for a, b in zip(cuts[1:], cuts[2:]):
        before = {name: rows_of(parts, name) for name in TABLES}
        report = {r.table_name: r for r in parts.apply(frame(rows[a:b])).collect()}
        assert set(report) == {t.job for t in TABLES.values() if t.job}
        for name, table in TABLES.items():
            if table.job:
                line = report[table.job]
                assert (line.rows_before, line.rows_after) == (len(before[name]), len(rows_of(parts, name)))
                if not table.hidden:
                    now = set(rows_of(parts, name))
                    assert (line.rows_added, line.rows_removed) == (len(now - set(before[name])), len(set(before[name]) - now))
    for name in TABLES:
        assert rows_of(parts, name) == rows_of(whole, name), name


def test_a_batch_leaves_other_days_alone_and_applies_once(spark, scratch):
    rng = random.Random(9)
    rows = [r for r in made_up_events(rng) if r[0]]
    late = [r for r in rows if r[8] >= START + timedelta(days=6)]
    tables = StoredTables(spark, f"{scratch}/tables")
    tables.build(spark.createDataFrame([r for r in rows if r not in late], BRONZE_SCHEMA))
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(tables.root).rglob("*.parquet")}
    first = files()
    batch = spark.createDataFrame(late[:40], BRONZE_SCHEMA)
    tables.apply(batch)
    second = files()
    old_days = {p for p in first if p.parts[-3] == "aware_events" and p.parts[-2] <= "part=20260304"}
    assert old_days and all(second.get(p) == first[p] for p in old_days)
    again = tables.apply(batch).collect()
    assert files() == second and all(r.rows_added == r.rows_removed == 0 for r in again)
