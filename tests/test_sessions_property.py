"""Flat sessions from the bucketed scan equal a plain loop on random timelines."""

import math

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st

from clickweave.operators import sessions
from test_boundaries import deduped

TIMEOUT = 1800


def _loop(rows):
    """rows: (event_id, user, seconds). Session sizes per user, in time order."""
    out = {}
    for user in sorted({r[1] for r in rows}):
        mine = sorted((r for r in rows if r[1] == user), key=lambda r: (r[2], r[0]))
        sizes, prev = [], None
        for _, _, sec in mine:
            # Gaps are whole-second differences of floored times; a new session needs more than the timeout.
            if prev is None or math.floor(sec) - math.floor(prev) > TIMEOUT:
                sizes.append(0)
            sizes[-1] += 1
            prev = sec
        out[user] = sizes
    return out


gaps = st.one_of(st.sampled_from([0, 1, TIMEOUT - 1, TIMEOUT, TIMEOUT + 1, 0.5, TIMEOUT + 0.7]),
                 st.floats(min_value=0, max_value=3 * TIMEOUT, allow_nan=False).map(lambda g: round(g, 3)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.lists(st.tuples(st.sampled_from(["u", "v", "w"]), gaps), min_size=1, max_size=40),
       bucket=st.sampled_from([60, 600, 3600, 10**9]))
def test_flat_sessions_match_loop(spark, data, bucket):
    clock, rows = {}, []
    for i, (user, gap) in enumerate(data):
        clock[user] = clock.get(user, 0.0) + gap
        rows.append((f"e{i:03d}", user, round(clock[user], 3)))
    d = deduped(spark, [(eid, user, "page_view", sec, {}) for eid, user, sec in rows])
    flat = sessions.sessionize_flat(d, TIMEOUT, bucket_seconds=bucket)
    got = {}
    for r in flat.groupBy("user_id", "session_number").count().orderBy("user_id", "session_number").collect():
        got.setdefault(r.user_id, []).append(r["count"])
    assert got == _loop(rows)


CONTENT = {"content_play", "content_pause", "content_resume", "content_complete", "content_abandon"}
TYPES = ["page_view", "search", "content_play", "content_pause", "content_complete"]


def _aware_loop(rows):
    """rows: (event_id, user, type, seconds). A longer timeout between two content events."""
    out = {}
    for user in sorted({r[1] for r in rows}):
        mine = sorted((r for r in rows if r[1] == user), key=lambda r: (r[3], r[0]))
        sizes, prev = [], None
        for _, _, etype, sec in mine:
            limit = 3600 if prev is not None and etype in CONTENT and prev[0] in CONTENT else TIMEOUT
            if prev is None or math.floor(sec) - math.floor(prev[1]) > limit:
                sizes.append(0)
            sizes[-1] += 1
            prev = (etype, sec)
        out[user] = sizes
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.lists(st.tuples(st.sampled_from(["u", "v"]), st.sampled_from(TYPES), gaps), min_size=1, max_size=40),
       bucket=st.sampled_from([60, 3600, 10**9]))
def test_aware_and_native_sessions_match_loops(spark, data, bucket):
    clock, rows = {}, []
    for i, (user, etype, gap) in enumerate(data):
        clock[user] = clock.get(user, 0.0) + gap
        rows.append((f"e{i:03d}", user, etype, round(clock[user], 3)))
    d = deduped(spark, [(eid, user, etype, sec, {}) for eid, user, etype, sec in rows])
    aware = sessions.sessionize_aware(d, bucket_seconds=bucket)
    got = {}
    for r in aware.groupBy("user_id", "session_number_aware").count().orderBy("user_id", "session_number_aware").collect():
        got.setdefault(r.user_id, []).append(r["count"])
    assert got == _aware_loop(rows)
    native = {}
    for r in sessions.session_window_flat(d, TIMEOUT, bucket).orderBy("user_id", "session_start").collect():
        native.setdefault(r.user_id, []).append(r.event_count)
    assert native == _loop([(eid, user, sec) for eid, user, _, sec in rows])


def _streak_loop(rows, gap=900):
    """Content events per viewing streak, per user, in time order."""
    out = {}
    for user in sorted({r[1] for r in rows}):
        mine = sorted((r for r in rows if r[1] == user), key=lambda r: (r[3], r[0]))
        sizes, prev = [], None
        for _, _, etype, sec in mine:
            if etype in CONTENT:
                if prev is None or prev[0] not in CONTENT or math.floor(sec) - math.floor(prev[1]) > gap:
                    sizes.append(0)
                sizes[-1] += 1
            prev = (etype, sec)
        if sizes:
            out[user] = sizes
    return out


streak_gaps = st.one_of(st.sampled_from([0, 899, 900, 901, 900.6]),
                        st.floats(min_value=0, max_value=2000, allow_nan=False).map(lambda g: round(g, 3)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.lists(st.tuples(st.sampled_from(["u", "v"]), st.sampled_from(TYPES), streak_gaps), min_size=1,
                     max_size=40),
       bucket=st.sampled_from([60, 3600, 10**9]))
def test_viewing_streaks_match_loop(spark, data, bucket):
    clock, rows = {}, []
    for i, (user, etype, gap) in enumerate(data):
        clock[user] = clock.get(user, 0.0) + gap
        rows.append((f"e{i:03d}", user, etype, round(clock[user], 3)))
    d = deduped(spark, [(eid, user, etype, sec, {}) for eid, user, etype, sec in rows])
    got = {}
    for r in sessions.viewing_streaks(d, bucket_seconds=bucket).orderBy("user_id", "viewing_streak_number").collect():
        got.setdefault(r.user_id, []).append(r.content_events)
    assert got == _streak_loop(rows)
