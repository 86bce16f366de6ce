"""Column expressions and small aggregates that the text operations share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word: a run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: A run of ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"

HASH_BITS = 60


def words_in(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def spread_hash(*cols: Column) -> Column:
    """A hash between 0 and 2**60, equal for equal values on every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("spread"), *cols), 64 - HASH_BITS)


def running_total(rows: DataFrame, value: Column, by: tuple[str, ...], order: tuple[str, ...], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come before, within ``by``.

    The order is that of a hash of ``order``, then of ``order`` itself.  Rows are
    summed by hash range first, and only inside a range are they sorted, so no
    task holds more than about the square root of all rows.
    """
    ranges = max(1, int(rows.count() ** 0.5))
    cut = rows.withColumn("_value", value).withColumn("_range", F.pmod(F.xxhash64(*order), F.lit(ranges)))
    keys = [F.col(c) for c in by]
    sums = cut.groupBy(*by, "_range").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*by, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(starts, [*by, "_range"])
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_value", "_range", "_start", "_inside")
    )
