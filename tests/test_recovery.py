"""Each repair rule mends a row of its kind and leaves a doubtful one alone."""

from datetime import datetime

from clickweave.operators import cleaning, recovery
from clickweave.schemas import BRONZE_SCHEMA

NOW = datetime(2026, 3, 5)
TIME = "2026-03-05T10:00:00Z"
UUID = "019CBD56-4C80-7abc-8def-0123456789ab"
PLAY = '{"content_id":"c","genre":"g","position_seconds":1,"content_quality":"hd"}'
PAUSE = '{"content_id":"c","position_seconds":1}'


def test_repairs(spark):
    # Invented events: (id, user, client session, type, time, payload), and whether and how each is repaired.
    valid = [("v1", "ann", "s1", "search", TIME, "{}"), ("v2", "ann", "s2", "search", TIME, "{}"), ("v3", "bob", "s2", "search", TIME, "{}")]
    dead = {
        ("d1", None, "s1", "search", TIME, "{}"): ("ann", "search", True),
        ("d2", " ", "s2", "search", TIME, "{}"): (" ", "search", False),
        ("d3", None, None, "search", TIME, "{}"): (None, "search", False),
        ("d4", "cyd", "s1", " Ad-Click ", TIME, "{}"): ("cyd", "ad_click", True),
        ("d5", "cyd", "s1", "clicked", TIME, "{}"): ("cyd", "clicked", False),
        ("d6", "cyd", "s1", None, TIME, PLAY): ("cyd", "content_play", True),
        ("d7", "cyd", "s1", "", TIME, PAUSE): ("cyd", "", False),
        ("d8", "cyd", "s1", None, TIME, "no json"): ("cyd", None, False),
        (UUID, None, "s1", None, "soon", PLAY): ("ann", "content_play", True),
        ("019cbd56-4c80-4abc-8def-0123456789ab", "cyd", "s1", "search", "soon", "{}"): ("cyd", "search", False),
        (None, None, "s1", "search", TIME, "{}"): ("ann", "search", False),
        ("v1", None, "s1", "conversion", TIME, "{}"): ("ann", "conversion", True),
    }
    rows = [(i, u, s, t, at, "tv", "2.3.0", p, NOW) for i, u, s, t, at, p in [*valid, *dead]]
    tagged = cleaning.validate_events(spark.createDataFrame(rows, BRONZE_SCHEMA))
    repaired = recovery.repair_events(tagged)
    found = {(r.event_id, r.properties, r.first_status): (r.user_id, r.event_type, r.validation_status == "PASS") for r in repaired.collect()}
    status = {(r.event_id, r.properties): r.validation_status for r in tagged.where("validation_status != 'PASS'").collect()}
    assert found == {(k[0], k[5], status[k[0], k[5]]): v for k, v in dead.items()}
    assert repaired.where(f"event_id = '{UUID}'").first().ts == datetime.fromtimestamp(int("019CBD564C80", 16) / 1000)

    events = cleaning.dedup_events(cleaning.split_dead_letter(tagged)[0])
    after = recovery.add_recovered(events, repaired).collect()
    assert sorted(r.event_id for r in after) == sorted(["v1", "v2", "v3", "d1", "d4", "d6", UUID])
    assert {r.event_type for r in after if r.event_id == "v1"} == {"search"}
