"""Playbacks, retention, search outcomes, nested timeouts and recommendations against plain loops over invented events."""

import json
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from clickweave.operators import playbacks, sessions, similarity

START = datetime(2026, 3, 1, 22, tzinfo=timezone.utc)
KINDS = ["content_play", "content_play", "content_pause", "content_resume", "content_complete", "content_abandon", "page_view"]
SCHEMA = "event_id string, user_id string, session_id string, event_type string, ts timestamp, properties string"
HOUR = timedelta(hours=1)


def percent(part, whole):
    return (Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    out = []
    for i in range(700):
        at = START + timedelta(seconds=rng.randrange(20_000)) + timedelta(microseconds=rng.choice([0, 0, 400_000, 999_999]))
        fields = {"content_id": rng.choice(["a", "b", None]), "position_seconds": rng.choice([None, rng.randrange(1200)])}
        out.append((f"e{i:04}", rng.choice("uvw"), rng.choice([None, "s", "t"]), rng.choice(KINDS), at, json.dumps(fields)))
    # A day later, one title runs for more than three hours without any other event.
    for i, (kind, hours) in enumerate([("content_play", 24), ("content_complete", 27.5)]):
        out.append((f"z{i}", "u", "s", kind, START + hours * HOUR, '{"content_id": "b"}'))
    return out


def plain_playbacks(rows):
    """Lists of (event id, kind, time, position) per playback, with user, session and title."""
    timelines = defaultdict(list)
    for event, user, session, kind, at, text in rows:
        fields = json.loads(text)
        if kind != "page_view" and fields["content_id"]:
            timelines[user, session, fields["content_id"]].append((at, event, kind, fields.get("position_seconds")))
    found = []
    for key, events in timelines.items():
        current = None
        for at, event, kind, position in sorted(events, key=lambda x: x[:2]):
            if kind == "content_play":
                current = []
                found.append((key, current))
            if current is not None:
                current.append((event, kind, at, position))
            if kind in ("content_complete", "content_abandon"):
                current = None
    return found


def seconds(later, earlier):
    return int(later.timestamp()) - int(earlier.timestamp())


def utc(at):
    """Collected timestamps are naive local times."""
    return at.astimezone(timezone.utc)


@pytest.mark.parametrize("bucket", [60, 3600])
def test_playbacks(spark, rows, bucket):
    events = spark.createDataFrame(rows, SCHEMA)
    expected = set()
    for key, events_in in plain_playbacks(rows):
        watched = sum(seconds(b[2], a[2]) for a, b in zip(events_in, events_in[1:]) if a[1] in ("content_play", "content_resume"))
        outcome = {"content_complete": "completed", "content_abandon": "abandoned"}.get(events_in[-1][1], "open")
        positions = [x[3] for x in events_in if x[3] is not None]
        expected.add((events_in[0][0], *key, events_in[0][2], events_in[-1][2], sum(x[1] == "content_pause" for x in events_in),
                      watched, max(positions, default=None), outcome))
    found = playbacks.fact_playbacks(playbacks.viewing_events(events, bucket)).collect()
    assert {(*r[:4], utc(r.started_at), utc(r.ended_at), *r[6:]) for r in found} == expected
    assert len(found) == len(expected)


def test_concurrent_playbacks(spark, rows):
    runs = []
    for _, events in plain_playbacks(rows):
        runs += [(a[2], b[2]) for a, b in zip(events, events[1:]) if a[1] in ("content_play", "content_resume") and a[2] < b[2]]
    expected = {}
    for n in range(40):
        hour = START + n * HOUR
        moments = sorted({hour, *(a for a, _ in runs if hour <= a < hour + HOUR)})
        peak, at = max(((sum(a <= m < b for a, b in runs), m) for m in moments), key=lambda x: (x[0], -x[1].timestamp()))
        total = sum((max(min(b, hour + HOUR) - max(a, hour), timedelta()) for a, b in runs), timedelta())
        if peak:
            expected[hour] = (peak, at, total.total_seconds())
    running = playbacks.running_times(playbacks.viewing_events(spark.createDataFrame(rows, SCHEMA)))
    found = {utc(r.hour_start): (r.peak_playbacks, utc(r.peak_at), r.playback_seconds) for r in playbacks.concurrent_playbacks(running).collect()}
    assert found == expected
    assert found[START + 25 * HOUR] == (1, START + 25 * HOUR, 3600.0)


def test_title_retention(spark):
    views = [("a", "completed", None), ("a", "open", 50), ("a", "open", 49), ("a", "abandoned", None), ("a", "open", 900), ("b", "open", 1), ("x", "open", 5)]
    content = spark.createDataFrame([("a", 100), ("b", 0), ("c", 9)], "content_id string, duration_seconds int")
    found = playbacks.title_retention(spark.createDataFrame(views, "content_id string, outcome string, furthest_position_seconds int"), content)
    reaching = [5, 4, 4, 4, 4, 3, 2, 2, 2, 2, 2]
    assert sorted(map(tuple, found.collect())) == [("a", 10 * k, 5, n, percent(n, 5)) for k, n in enumerate(reaching)]


@pytest.mark.parametrize("bucket", [60, 3600])
def test_sessions_of_longer_timeouts_are_joined_from_short_ones(spark, bucket):
    rng = random.Random(12)
    rows, clock = [], dict.fromkeys("uvw", 0.0)
    for i in range(400):
        user = rng.choice("uvw")
        clock[user] += rng.choice([0, 5, 899.5, 900, 901, 1800, 1800.9, 1801, 3600, 3601, 9000])
        rows.append((f"e{i:03}", user, START + timedelta(seconds=clock[user])))
    found = sessions.timeout_sensitivity(spark.createDataFrame(rows, "event_id string, user_id string, ts timestamp"), bucket_seconds=bucket)
    for r in found.collect():
        sizes, spans = [], []
        for user in "uvw":
            before = None
            for at in sorted(x[2] for x in rows if x[1] == user):
                if before is None or seconds(at, before) > 60 * r.timeout_minutes:
                    sizes.append(0)
                    spans.append(0)
                else:
                    spans[-1] += seconds(at, before)
                sizes[-1] += 1
                before = at
        one = lambda a, b: float((Decimal(a) / b).quantize(Decimal("0.1"), ROUND_HALF_UP))
        assert (r.total_sessions, r.single_event_sessions) == (len(sizes), sizes.count(1))
        assert (r.avg_duration_sec, r.avg_events_per_session) == (one(sum(spans), len(sizes)), one(sum(sizes), len(sizes)))
        assert r.median_duration_sec == sorted(spans)[(len(spans) - 1) // 2]


def test_recommendations_equal_a_plain_loop(spark):
    rng = random.Random(13)
    titles = [f"t{i:02}" for i in range(25)]
    rows = [(f"u{rng.randrange(20)}", rng.choice(titles), rng.randrange(2)) for _ in range(160)] + [("u1", None, 1), ("idle", "t03", 0)]
    offered = titles[:20]
    finished, watched = defaultdict(set), defaultdict(set)
    for user, title, done in rows:
        if title:
            watched[user].add(title)
            if done:
                finished[title].add(user)
    expected = {}
    for user in watched:
        scores = []
        for title in set(offered) - watched[user]:
            mine = [finished[t] for t in finished if user in finished[t]]
            score = sum(len(x & finished[title]) / len(x | finished[title]) for x in mine if finished[title])
            if score > 0:
                scores.append((-round(score, 9), title))
        expected |= {(user, n): (title, -score) for n, (score, title) in enumerate(sorted(scores)[:10], 1)}
    engagement = spark.createDataFrame(rows, "user_id string, content_id string, is_completed int")
    content = spark.createDataFrame([(t,) for t in offered], "content_id string")
    found = {(r.user_id, r.position): (r.content_id, r.score) for r in similarity.recommend(engagement, content).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k][0] == expected[k][0] and abs(found[k][1] - expected[k][1]) < 2e-9 for k in found)


def test_recommendations_count_viewers_of_nearly_everything(spark):
    rng = random.Random(14)
    titles = [f"t{i:02}" for i in range(60)]
    rows = {(f"u{rng.randrange(30)}", rng.choice(titles)) for _ in range(150)}
    rows |= {(user, t) for user, share in (("all", 1), ("most", 0.8), ("half", 0.5)) for t in titles if rng.random() < share} | {("new", "t07")}
    viewers = {t: {u for u, x in rows if x == t} for t in titles}
    expected = set()
    for user in {u for u, _ in rows}:
        mine = [t for t in titles if user in viewers[t]]
        scores = [(-sum(Fraction(len(viewers[t] & viewers[m]), len(viewers[t] | viewers[m])) for m in mine), t) for t in titles if t not in mine]
        scores = sorted((-math.floor(-score * 10**9 + Fraction(1, 2)), t) for score, t in scores if score)
        expected |= {(user, n, t, -score / 10**9) for n, (score, t) in enumerate(scores[:10], 1)}
    engagement = spark.createDataFrame([(*r, 1) for r in rows], "user_id string, content_id string, is_completed int")
    content = spark.createDataFrame([(t,) for t in titles], "content_id string")
    for tile, block in ((256, 8192), (20, 8192), (4, 7)):
        assert set(map(tuple, similarity.recommend(engagement, content, tile=tile, block_titles=block).collect())) == expected


def test_recommendations_do_not_pair_all_titles_of_one_viewer(spark, monkeypatch):
    paired = []
    pairs = similarity.shared_viewers
    monkeypatch.setattr(similarity, "shared_viewers", lambda *args: paired.append(pairs(*args)) or paired[-1])
    rows = [("all", f"t{i:03}", 1) for i in range(300)] + [("one", "t001", 1), ("one", "t002", 1)]
    engagement = spark.createDataFrame(rows, "user_id string, content_id string, is_completed int")
    found = similarity.recommend(engagement, engagement.select("content_id"))
    assert {r.content_id: r.score for r in found.collect()} == {f"t{i:03}": 1.0 for i in (0, *range(3, 12))}
    assert paired[0].count() == 1
