"""Time-range filters, previews and catalog helpers on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from clickweave.operators.selection import filter_recent, filter_time, preview
from clickweave.sources.tables import describe_catalog, drop_table


def _times(spark):
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [(i, base + dt.timedelta(minutes=i)) for i in range(0, 20, 5)] + [(99, None)]
    return spark.createDataFrame(rows, "id int, ts timestamp")


def test_filter_time_includes_both_ends(spark):
    got = filter_time(_times(spark), "2026-03-01 12:05:00", "2026-03-01 12:15:00")
    assert sorted(r.id for r in got.collect()) == [5, 10, 15]


def test_filter_recent_excludes_the_lower_edge(spark):
    got = filter_recent(_times(spark), "10 minutes", "2026-03-01 12:15:00")
    assert sorted(r.id for r in got.collect()) == [10, 15]


def test_filter_time_reaches_the_scan(spark, scratch):
    path = f"{scratch}/times"
    _times(spark).write.parquet(path)
    plan = filter_time(spark.read.parquet(path), "2026-03-01 12:05:00", "2026-03-01 12:15:00")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


def test_preview_filters_projects_orders_and_limits(spark):
    got = preview(_times(spark), where=F.col("ts").isNotNull(), cols=["id"], order=[F.desc("id")], n=2)
    assert [r.id for r in got.collect()] == [15, 10]
    assert got.columns == ["id"]


def test_describe_and_drop_table(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS cat_probe LOCATION '{scratch}/cat_probe'")
    spark.sql("CREATE TABLE IF NOT EXISTS cat_probe.t (a int, b string) USING parquet")
    listed = {(r.table_name, r.column_name, r.data_type) for r in describe_catalog(spark, "cat_probe").collect()}
    assert listed == {("t", "a", "int"), ("t", "b", "string")}
    drop_table(spark, "cat_probe.t")
    drop_table(spark, "cat_probe.t")
    assert describe_catalog(spark, "cat_probe").count() == 0
