"""Calendar buckets computed in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86400
WEEK = 7 * DAY
# 1970-01-01 was a Thursday; the first Monday is four days later.
MONDAY_OFFSET = 4 * DAY


def utc_day_start(ts: Column) -> Column:
    """Start of the UTC calendar day holding ``ts``."""
    secs = F.unix_micros(ts) / F.lit(1_000_000)
    return F.timestamp_seconds(F.floor(secs / DAY) * DAY)


def utc_week_start(ts: Column) -> Column:
    """Monday 00:00 UTC of the week holding ``ts``."""
    secs = F.unix_micros(ts) / F.lit(1_000_000)
    return F.timestamp_seconds(F.floor((secs - MONDAY_OFFSET) / WEEK) * WEEK + MONDAY_OFFSET)
