"""Event-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full ISO-8601 instant: date, 'T', time to the second, optional 1-9 digit fraction,
# then 'Z' or a +HH:mm / -HH:mm offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Event-time text to a UTC timestamp, or null unless it is a real ISO-8601 instant.

    The shape guard rejects text that Spark's lenient cast would otherwise accept, such as
    a bare year or a time of day; ``try_to_timestamp`` then rejects impossible calendar
    values (Feb 30, hour 24) without raising under ANSI mode.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT), F.try_to_timestamp(t))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch, the fraction dropped (floor for post-1970 times)."""
    return F.unix_seconds(_col(ts))
