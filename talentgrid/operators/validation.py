"""Validation of collected postings against the posting schema.

A row is valid when its ``source`` is exactly one of the known boards, it has a
non-empty ``source_job_id``, and its two dates are blank or well formed.  Valid
rows are typed, optional text fields default to ``""`` and each gets its
``posting_id`` (``source:source_job_id``).

Two modes handle invalid rows:

* ``strict``: the load fails on the first invalid row (``raise_error`` is
  evaluated on the executors, so nothing is collected to check).
* ``quarantine``: invalid rows are returned apart, each with its list of
  reasons, for the caller to write to a side table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid.functions.dates import date_ok, instant_ok, is_blank, parse_date, parse_instant
from talentgrid.schemas import RAW_FIELDS

# The boards a posting may come from, compared exactly (case and spaces count).
KNOWN_SOURCES = ("104", "cake", "other")
TEXT_DEFAULTED = ("url", "title", "company", "jd_text", "salary_raw", "location", "seniority_raw")
VALID_COLUMNS = ["posting_id"] + RAW_FIELDS

REASONS = ("bad_source", "missing_id", "bad_posted_date", "bad_fetched_at")


def _ensure_raw_columns(raw: DataFrame) -> DataFrame:
    missing = [c for c in RAW_FIELDS if c not in raw.columns]
    if missing:
        raw = raw.withColumns({c: F.lit(None).cast("string") for c in missing})
    return raw.withColumns({c: F.col(c).cast("string") for c in RAW_FIELDS})


def rejection_reasons() -> Column:
    """Array of the rules a raw posting breaks; empty when it is valid."""
    checks = [
        (~F.coalesce(F.col("source").isin(*KNOWN_SOURCES), F.lit(False)), "bad_source"),
        (F.col("source_job_id").isNull() | (F.col("source_job_id") == ""), "missing_id"),
        (~date_ok(F.col("posted_date")), "bad_posted_date"),
        (~instant_ok(F.col("fetched_at")), "bad_fetched_at"),
    ]
    return F.array_compact(F.array(*[F.when(bad, F.lit(reason)) for bad, reason in checks]))


def typed_columns() -> list[Column]:
    """Projection from raw text columns to the valid posting schema."""
    cols = [
        F.concat_ws(":", F.col("source"), F.col("source_job_id")).alias("posting_id"),
        F.col("source"),
        F.col("source_job_id"),
    ]
    for name in RAW_FIELDS[2:]:
        if name == "posted_date":
            cols.append(F.when(~is_blank(F.col(name)), parse_date(F.col(name))).alias(name))
        elif name == "fetched_at":
            cols.append(F.when(~is_blank(F.col(name)), parse_instant(F.col(name))).alias(name))
        else:
            cols.append(F.coalesce(F.col(name), F.lit("")).alias(name))
    return cols


@dataclass
class Validated:
    valid: DataFrame
    rejected: DataFrame


def validate_postings(raw: DataFrame, mode: str = "quarantine", keep: tuple[str, ...] = ()) -> Validated:
    """Split raw postings into typed valid rows and rejected rows with reasons.

    ``keep`` names extra input columns (an event time, a row ordinal) that are
    carried through unchanged.
    """
    if mode not in ("strict", "quarantine"):
        raise ValueError(f"unknown validation mode {mode!r}")
    raw = _ensure_raw_columns(raw)
    checked = raw.withColumn("_reasons", rejection_reasons())
    is_valid = F.size("_reasons") == 0
    extra = [F.col(c) for c in keep]
    if mode == "strict":
        # A filter predicate is never pruned, so every row is checked even when
        # a later step reads only a few columns.
        message = F.concat(
            F.lit("invalid posting "),
            F.coalesce(F.col("source"), F.lit("<null>")),
            F.lit(":"),
            F.coalesce(F.col("source_job_id"), F.lit("<null>")),
            F.lit(": "),
            F.array_join("_reasons", ","),
        )
        guarded = checked.filter(F.when(is_valid, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
        valid = guarded.select(*extra, *typed_columns())
        rejected = checked.filter(F.lit(False)).select(*extra, *RAW_FIELDS, F.col("_reasons").alias("reasons"))
        return Validated(valid, rejected)
    valid = checked.filter(is_valid).select(*extra, *typed_columns())
    rejected = checked.filter(~is_valid).select(*extra, *RAW_FIELDS, F.col("_reasons").alias("reasons"))
    return Validated(valid, rejected)


def rejected_rows(raw: DataFrame, origin: str) -> DataFrame:
    """Invalid postings exactly as stored, with where they come from and all reasons in order.

    ``event_time`` is kept where the input has one.
    """
    time = F.col("event_time") if "event_time" in raw.columns else F.lit(None)
    rejected = validate_postings(raw.withColumn("event_time", time.cast("timestamp")), "quarantine", keep=("event_time",)).rejected
    return rejected.select(F.lit(origin).alias("origin"), "event_time", F.array_sort("reasons").alias("reasons"), *RAW_FIELDS)


def valid_postings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid rows only (quarantine mode without keeping the rejects)."""
    return validate_postings(raw, "quarantine", keep).valid


def validation_report(raw: DataFrame) -> DataFrame:
    """Invalid rows counted per source value (as given) and reason.

    A row breaking several rules counts once under each.  The aggregation is
    partial per partition, so a hot source never lands in one task whole.
    """
    raw = _ensure_raw_columns(raw)
    return (
        raw.select("source", F.explode(rejection_reasons()).alias("reason"))
        .groupBy("source", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
