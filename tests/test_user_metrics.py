"""Retention, ad frequency, field counts and catalog repeats on a few invented rows, worked out by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from clickweave.operators import health, metrics, model


def test_retention(spark):
    days = {"a": [1, 1, 2, 5], "b": [1], "c": [1, 2], "d": [2, 3]}
    rows = [(u, date(2026, 3, d)) for u, ds in days.items() for d in ds]
    found = metrics.retention_cohorts(spark.createDataFrame(rows, "user_id string, session_date date"))
    first, second = date(2026, 3, 1), date(2026, 3, 2)
    assert set(map(tuple, found.collect())) == {
        (first, 0, 3, 3, Decimal("100.00")), (first, 1, 3, 2, Decimal("66.67")), (first, 4, 3, 1, Decimal("33.33")),
        (second, 0, 1, 1, Decimal("100.00")), (second, 1, 1, 1, Decimal("100.00")),
    }


def test_ad_frequency(spark):
    at = datetime(2026, 3, 1)
    # (impression, user, campaign, hours, click, conversion); i1 was clicked twice.
    rows = [("i1", "a", "k", 0, "c1", None), ("i1", "a", "k", 0, "c2", "v"), ("i3", "a", "k", 9, None, None), ("i2", "a", "k", 9, "c3", None),
            ("i4", "b", "k", 5, None, None), ("i5", "a", "m", 6, None, None), ("i6", "a", None, 7, None, None)]
    rows = [(i, u, k, at + timedelta(hours=h), c, v) for i, u, k, h, c, v in rows]
    schema = "impression_event_id string, user_id string, campaign_id string, impression_timestamp timestamp, click_event_id string, conversion_event_id string"
    found = metrics.ad_frequency_response(spark.createDataFrame(rows, schema))
    half, whole, none = Decimal("50.00"), Decimal("100.00"), Decimal("0.00")
    assert set(map(tuple, found.collect())) == {
        ("k", 1, 2, 1, 1, half, half), ("k", 2, 1, 1, 0, whole, none), ("k", 3, 1, 0, 0, none, none), ("m", 1, 1, 0, 0, none, none)
    }


def test_fields_by_group(spark):
    rows = spark.createDataFrame([("play", "x", None), ("play", "", None), ("stop", None, 0)], "kind string, a string, b int")
    assert set(map(tuple, health.fields_by_group(rows, "kind", ["a", "b"]).collect())) == {("play", 2, 2, 0), ("stop", 1, 0, 1)}


def test_a_title_delivered_twice_gives_one_and_always_the_same_row(spark):
    rows = [("c1", "B", "drama", "free", 5, 2000), ("c1", "A", "horror", "free", 9, 2001), (None, "C", "drama", "free", 1, 2000)]
    schema = "content_id string, title string, genre string, content_tier string, duration_seconds int, release_year int"
    for order in (rows, rows[::-1]):
        assert list(map(tuple, model.dim_content(spark.createDataFrame(order, schema)).collect())) == [rows[1]]
