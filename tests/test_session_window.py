"""Native session windows give the same flat sessions as the ordinal sessionizer."""

import pytest

from clickweave.operators import sessions
from clickweave.plans.layers import ColdPath
from helpers import spark_rows
from test_boundaries import deduped

COLS = ["user_id", "session_start", "session_end", "event_count", "distinct_event_types", "duration_seconds"]


def _ordinal(d, timeout=1800):
    flat = sessions.sessionize_flat(d, timeout)
    return sessions.session_summary(flat, "computed_session_id", "session_number")


def test_strict_gap_and_whole_seconds(spark):
    d = deduped(spark, [("a", "u", "page_view", 0, {}), ("b", "u", "search", 1800, {}),
                        ("c", "u", "search", 3601, {}), ("d", "v", "page_view", 0.1, {}),
                        ("e", "v", "search", 1800.9, {})])
    got = spark_rows(sessions.session_window_flat(d), COLS)
    assert [(r[0], r[3], r[4]) for r in got] == [("u", 2, 2), ("u", 1, 1), ("v", 2, 2)]
    assert got == spark_rows(_ordinal(d), COLS)


@pytest.mark.parametrize("bucket", [60, 1800, 10**9])
def test_any_bucket_width_matches_ordinal(spark, bucket):
    types = ["page_view", "content_play", "content_pause", "search", "ad_click"]
    rows = [(f"e{i}", f"u{i % 3}", types[i % 5], i * 997 % 40000, {}) for i in range(400)]
    d = deduped(spark, rows)
    got = sessions.session_window_flat(d, bucket_seconds=bucket)
    assert spark_rows(got, COLS) == spark_rows(_ordinal(d), COLS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_match_ordinal(spark, data_root, folder):
    d = ColdPath(spark, str(data_root / folder)).deduped
    assert spark_rows(sessions.session_window_flat(d), COLS) == spark_rows(_ordinal(d), COLS)
