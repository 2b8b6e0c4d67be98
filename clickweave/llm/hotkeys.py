"""Joining rows to their groups where one group may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it holds more than this share of all rows, so at most 1,000 keys are.
HOT_SHARE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, key: str, count: str) -> DataFrame:
    """Join every row with the one row that ``groups`` has for its ``key``.

    ``count`` names the column of ``groups`` with the key's number of rows; it is dropped. Hot
    keys go to all tasks, where their rows stay in place; the others meet in a shuffle. ``rows``
    is read twice, so it should be a stored table. Rows with a null key drop out.
    """
    total = groups.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) > total * HOT_SHARE
    few = F.broadcast(groups.where(hot).drop(count))
    others = rows.join(F.broadcast(groups.where(hot).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(others.join(groups.where(~hot).drop(count), key))
