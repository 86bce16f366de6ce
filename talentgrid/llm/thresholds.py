"""Hash thresholds that select about a given total of every key's rows.

Rows carry a fixed hash.  Their sizes are summed by key and hash bucket; the
running sum over a key's buckets shows in which bucket its budget ends, and only
that bucket is divided further.  A row is selected if its hash lies below its
key's threshold: a filter, with no sort and no window over rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.llm.columns import HASH_BITS
from talentgrid.sources.stage import staged

BUCKET_BITS = 12


def same_key(left: DataFrame, right: DataFrame, key: tuple[str, ...]) -> Column:
    """Equal in all columns of ``key``, null with null; ``right`` has them with a leading underscore."""
    return reduce(and_, [left[c].eqNullSafe(right[f"_{c}"]) for c in key])


def _divide(items: DataFrame, state: DataFrame, key: tuple[str, ...], level: int, nearest: bool) -> DataFrame:
    """Divide each key's current bucket: which part of it fits the rest of the budget, and where that part ends."""
    low = HASH_BITS - BUCKET_BITS * (level + 1)
    keys = [f"_{c}" for c in key]
    inside = F.shiftright("h", low + BUCKET_BITS) == F.col("prefix")
    sums = items.join(state, same_key(items, state, key) & inside).groupBy(*keys, "rest", F.shiftright("h", low).alias("bucket")).agg(F.sum("size").alias("total"))
    sums = sums.withColumn("through", F.sum("total").over(Window.partitionBy(*keys).orderBy("bucket")))
    taken = F.col("through") <= F.col("rest")
    if nearest:
        taken |= F.col("through") - F.col("rest") < F.col("rest") - (F.col("through") - F.col("total"))
    return sums.groupBy(*keys).agg(
        F.coalesce(F.max(F.when(taken, F.col("through"))), F.lit(0)).alias("got"), F.min(F.when(~taken, F.col("bucket"))).alias("boundary")
    )


def hash_thresholds(items: DataFrame, budgets: DataFrame, *key: str) -> DataFrame:
    """For every row of ``budgets`` (``key``, ``budget``): ``threshold`` and ``reached``.

    ``items`` has ``key``, ``h`` (from ``spread_hash``) and ``size``.  ``reached``
    is the total size of the key's items whose ``h`` is below ``threshold``; it
    differs from the budget by less than the items of one second-level bucket.  A
    key without items reaches 0.  Null is a key like any other.
    """
    low = HASH_BITS - 2 * BUCKET_BITS
    keys = [f"_{c}" for c in key]
    state = budgets.select(*[F.col(c).alias(f"_{c}") for c in key], F.col("budget").cast("double").alias("rest"), F.lit(0).cast("long").alias("prefix"))
    first = _divide(items, state, key, 0, False).select(*[F.col(c).alias(f"_{c}") for c in keys], "got", "boundary")
    # A key without a boundary bucket is taken whole: its prefix lies past every hash.
    first = state.join(first, same_key(state, first, tuple(keys)), "left").select(
        *keys,
        (F.col("rest") - F.coalesce("got", F.lit(0))).alias("rest"),
        F.coalesce("boundary", F.lit(1 << BUCKET_BITS)).alias("prefix"),
        F.coalesce("got", F.lit(0)).alias("reached"),
    )
    first = staged(first, "hash_thresholds")
    second = _divide(items, first, key, 1, True).select(*[F.col(c).alias(f"_{c}") for c in keys], "got", "boundary")
    end = F.coalesce("boundary", F.shiftleft(F.col("prefix") + 1, BUCKET_BITS))
    return first.join(second, same_key(first, second, tuple(keys)), "left").select(
        *[F.col(f"_{c}").alias(c) for c in key], F.shiftleft(end, low).alias("threshold"), (F.col("reached") + F.coalesce("got", F.lit(0))).alias("reached")
    )
