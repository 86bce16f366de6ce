"""Exact and approximate medians that stay distributed on skewed groups.

``exact_median`` returns the true median (the mean of the two middle values
for an even count) without gathering a group's values into one task:

1. Count rows per ``(group, value)``; partial aggregation makes repeated
   salaries cheap and spreads a hot group over many reducers.
2. Fold those counts into a log-scale histogram per group (a bounded number of
   buckets) and find, with a cumulative sum over buckets, the bucket holding
   each middle rank.
3. Re-read only the distinct values inside those one or two buckets per group
   and pick the value at the exact rank.

Every window runs over buckets or over one narrow bucket, never over a
group's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of the value; 64 keeps a bucket within ~1.1% of width.
BUCKETS_PER_OCTAVE = 64
_OFFSET = 1_000_000


def log_bucket(v: Column) -> Column:
    """A monotone, bounded-cardinality bucket id for any double."""
    mag = F.floor(F.log2(F.abs(v)) * F.lit(BUCKETS_PER_OCTAVE)) + F.lit(_OFFSET)
    return F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0)).cast("long")


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of non-null ``value`` per ``keys`` (groups without values are absent).

    Null key values form their own group, as in ``groupBy``.
    """
    k = [F.col(c) for c in keys]
    vals = df.select(*k, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")).withColumn("_b", log_bucket(F.col("_v")))
    hist = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    by_bucket = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_group = Window.partitionBy(*keys)
    hist = (
        hist.withColumn("_cum", F.sum("_bc").over(by_bucket))
        .withColumn("_n", F.sum("_bc").over(by_group))
        .withColumn("_before", F.col("_cum") - F.col("_bc"))
    )
    # Middle ranks (1-based): equal for an odd count.
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    targets = hist.select(
        *keys,
        "_b",
        "_before",
        F.explode(
            F.array(
                F.struct(F.lit("lo").alias("which"), lo.cast("long").alias("rank")),
                F.struct(F.lit("hi").alias("which"), hi.cast("long").alias("rank")),
            )
        ).alias("t"),
    ).filter((F.col("t.rank") > F.col("_before")) & (F.col("t.rank") <= F.col("_cum")))
    targets = targets.select(
        *[F.col(c).alias(f"_t_{c}") for c in keys],
        F.col("_b").alias("_t_b"),
        F.col("t.which").alias("which"),
        (F.col("t.rank") - F.col("_before")).alias("_r"),
    )
    # Null-safe key equality, so null groups find their buckets too.
    cond = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in keys] + [F.col("_b") == F.col("_t_b")]
    in_bucket = counts.join(targets, cond, "inner").select(*keys, "_b", "_v", "_c", "which", "_r")
    within = (
        Window.partitionBy(*keys, "_b", "which").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    picked = (
        in_bucket.withColumn("_cum", F.sum("_c").over(within))
        .filter((F.col("_r") > F.col("_cum") - F.col("_c")) & (F.col("_r") <= F.col("_cum")))
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("which") == "lo", F.col("_v"))).alias("_lo"),
            F.max(F.when(F.col("which") == "hi", F.col("_v"))).alias("_hi"),
        )
    )
    return picked.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).alias(out))


def approx_median(df: DataFrame, keys: list[str], value: str, out: str = "approx_median", accuracy: int = 10000):
    """Approximate median via ``percentile_approx``; rank error about n / accuracy."""
    return df.groupBy(*keys).agg(F.percentile_approx(F.col(value).cast("double"), 0.5, accuracy).alias(out))
