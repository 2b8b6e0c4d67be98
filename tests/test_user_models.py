"""Similar titles against a plain loop, and churn scores against the base rate."""

import math
import random
from itertools import combinations

from clickweave.operators.similarity import co_watched
from clickweave.plans import jobs


def test_similar_titles_equal_a_plain_loop(spark):
    rng = random.Random(7)
    titles = [f"t{i:02}" for i in range(40)]
    rows = [(f"u{rng.randrange(30)}", rng.choice(titles), rng.randrange(2)) for _ in range(500)]
    rows += [("everything", t, 1) for t in titles] + [("u1", None, 1), ("alone", "single", 0)]
    viewers = {}
    for user, title, done in rows:
        if done and title:
            viewers.setdefault(title, set()).add(user)
    similar = {t: [] for t in viewers}
    for a, b in combinations(viewers, 2):
        both = len(viewers[a] & viewers[b])
        for x, y in ((a, b), (b, a)) if both else ():
            similar[x].append((-both / len(viewers[a] | viewers[b]), y, both))
    expected = {(t, n, y, both, -s) for t, found in similar.items() for n, (s, y, both) in enumerate(sorted(found)[:10], 1)}
    engagement = spark.createDataFrame(rows, "user_id string, content_id string, is_completed int")
    for tile in (256, 20, 3):
        assert set(map(tuple, co_watched(engagement, tile=tile).collect())) == expected


def test_churn_scores_beat_the_base_rate(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows = jobs.churn_scores(spark, folder).collect()
    quiet = {0: 0, 1: 0}
    sessions = jobs.fact_sessions(spark, folder).selectExpr(
        "user_id", "session_start < '2026-03-10' AS past", "session_start >= '2026-03-10' AND session_start < '2026-03-13' AS soon"
    )
    for r in sessions.groupBy("user_id").agg({"past": "max", "soon": "max"}).collect():
        if r["max(past)"]:
            quiet[int(not r["max(soon)"])] += 1
    share = quiet[1] / sum(quiet.values())
    loss = lambda p, q: -math.log(p if q else 1 - p)
    mean = lambda values: sum(values) / len(rows)
    assert len(rows) > 100 and all(0 < r.churn_probability < 1 for r in rows)
    assert mean([loss(r.churn_probability, r.went_quiet) for r in rows]) < mean([loss(share, r.went_quiet) for r in rows])
