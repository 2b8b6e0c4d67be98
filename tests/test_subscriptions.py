"""Subscription changes become dated dimension versions, checked against a plain loop."""

import random

from clickweave.operators import model
from clickweave.schemas import SUBSCRIPTION_TIERS
from test_boundaries import T0, deduped

import datetime as dt


def _brute(users, events):
    """users: {user: tier}; events: (event_id, user, type, seconds, props)."""
    out = []
    for user, tier in sorted(users.items()):
        mine = sorted((e for e in events if e[1] == user), key=lambda e: (e[3], e[0]))
        if not mine:
            continue
        versions = [[tier, mine[0][3]]]
        for eid, _, etype, sec, props in mine:
            new = (props or {}).get("new_tier")
            if etype == "subscription_change" and new in SUBSCRIPTION_TIERS and new != versions[-1][0]:
                versions.append([new, sec])
        for i, (t, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            out.append((user, i + 1, t, start, end, 1 if end is None else 0))
    return sorted(out)


def _run(spark, users, events):
    u = spark.createDataFrame([(k, v, "casual") for k, v in users.items()],
                              "user_id string, subscription_tier string, behavioral_archetype string")
    got = model.apply_subscription_changes(u, deduped(spark, events)).collect()
    sec = lambda t: None if t is None else round((t - T0).total_seconds(), 3)
    return sorted((r.user_id, r.version, r.subscription_tier, sec(r.valid_from), sec(r.valid_to), r.is_current)
                  for r in got)


def test_versions_by_hand(spark):
    change = lambda eid, user, sec, tier: (eid, user, "subscription_change", sec, {"new_tier": tier})
    users = {"u": "free", "v": "basic", "w": "premium"}
    events = [
        ("a0", "u", "page_view", 0, {}), change("a1", "u", 10, "premium"), change("a2", "u", 20, "premium"),
        change("a3", "u", 30, "gold"), change("a4", "u", 40, "basic"),
        change("b0", "v", 0, "premium"), change("b2", "v", 50, "basic"), change("b1", "v", 50, "free"),
        ("c0", "w", "search", 5, {}),
    ]
    got = _run(spark, users, events)
    assert got == _brute(users, events)
    assert [r[:3] for r in got if r[0] == "v"] == [("v", 1, "basic"), ("v", 2, "premium"), ("v", 3, "free"),
                                                   ("v", 4, "basic")]


def test_one_heavy_user_across_hours(spark):
    rng = random.Random(3)
    tiers = list(SUBSCRIPTION_TIERS) + ["gold"]
    events = [(f"e{i:04d}", "hot", "subscription_change", rng.randrange(0, 30000), {"new_tier": rng.choice(tiers)})
              for i in range(300)]
    events += [(f"p{i}", f"u{i}", "page_view", i * 700, {}) for i in range(5)]
    users = {"hot": "free", **{f"u{i}": "basic" for i in range(5)}}
    assert _run(spark, users, events) == _brute(users, events)
