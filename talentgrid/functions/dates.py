"""Strict date and timestamp parsing for collected postings.

``posted_date`` must be a real calendar date written ``YYYY-MM-DD``;
``fetched_at`` must be an ISO 8601 date-time, where a value without a zone is
UTC and a ``Z`` or ``±HH:MM`` offset is converted to UTC.  Blank values are
null and valid; anything else is invalid.  All parsing is independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentgrid.functions.text import strip_ws

DATE_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_SHAPE = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?"
    "(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
ZONE_SUFFIX = "(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def is_blank(col: Column) -> Column:
    return col.isNull() | (strip_ws(col) == "")


def parse_date(col: Column) -> Column:
    """Typed date, or null when the text is blank or not a real ``YYYY-MM-DD``."""
    shaped = col.rlike(DATE_SHAPE)
    parsed = F.try_to_date(col, "yyyy-MM-dd")
    # Round trip rejects dates the parser would roll over, such as 2026-02-30.
    exact = F.date_format(parsed, "yyyy-MM-dd") == col
    return F.when(shaped & exact, parsed)


def date_ok(col: Column) -> Column:
    return is_blank(col) | parse_date(col).isNotNull()


def parse_instant(col: Column) -> Column:
    """Typed UTC timestamp from ISO 8601 text, or null when blank or malformed."""
    shaped = col.rlike(DATETIME_SHAPE)
    normalized = F.regexp_replace(F.regexp_replace(col, ",", "."), " ", "T")
    with_zone = F.when(normalized.rlike(ZONE_SUFFIX), normalized).otherwise(
        F.concat(normalized, F.lit("Z"))
    )
    return F.when(shaped, with_zone.try_cast("timestamp"))


def instant_ok(col: Column) -> Column:
    return is_blank(col) | parse_instant(col).isNotNull()
