"""Appending one-row totals (global aggregates) to another DataFrame's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_totals(df: DataFrame, *totals: DataFrame) -> DataFrame:
    """``df`` with the columns of each one-row aggregate in ``totals`` added to every row.

    Each of ``totals`` is a global aggregate (one row). Its columns enter as one scalar
    subquery, evaluated once before the stage that reads ``df``: no join, no pairing of
    rows, and no shuffle of ``df``. An empty total gives nulls.
    """
    cols = [F.col(c) for c in df.columns]
    for t in totals:
        row = t.select(F.struct(*t.columns).alias("__row")).scalar()
        cols += [row.getField(c).alias(c) for c in t.columns]
    return df.select(*cols)
