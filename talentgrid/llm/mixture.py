"""Mixing sources to target weights by hash thresholds.

Every source gets a share of the whole budget by its weight, at most ``most``
times its own size; what a source cannot take is shared again among the others.
A target of 1.4 times a source's size means every document once and a fixed part
of the documents twice.  That part is chosen by a hash threshold per source, so
applying a mixture is a filter on each row, and a rerun chooses the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.llm.columns import spread_hash, words_in
from talentgrid.llm.thresholds import hash_thresholds, same_key
from talentgrid.sources.stage import staged

WEIGHTS = (5, 2, 1)
#: Size classes of documents: over 4 times the source's mean, over half of it, the rest.  Each is chosen from by a
#: threshold of its own, the largest first, and makes up for what the one before missed.
CLASS_LIMITS = (4.0, 0.5)


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``mean`` for documents with ``source`` and ``size``.

    Sources in code-point order, null last, take the ``weights`` in turn.  The level
    at which each source holds ``weight * level``, but no more than its limit, is
    found from running sums over the sources in the order in which they fill up.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    full = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "limit", F.col("source_size") * F.lit(most)
    )
    every = Window.partitionBy()
    earlier = Window.orderBy((F.col("limit") / F.col("weight")), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    full = (
        full.withColumn("budget", F.sum("source_size").over(every) * F.lit(share))
        .withColumn("limits_before", F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("fills", F.col("limits_before") + F.col("limit") / F.col("weight") * F.col("weight_left") <= F.col("budget"))
    )
    free = F.sum(F.when(~F.col("fills"), F.col("weight"))).over(every)
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("fills"), F.col("limit"))).over(every), F.lit(0.0))
    target = F.when(F.col("fills"), F.col("limit")).otherwise(F.least(F.col("limit"), F.col("weight") * left / free))
    return full.select("source", "source_size", target.alias("target"), "mean")


def _size_class(size: Column, mean: Column) -> Column:
    return reduce(lambda out, i: out.when(size > mean * CLASS_LIMITS[i], i), range(1, len(CLASS_LIMITS)), F.when(size > mean * CLASS_LIMITS[0], 0)).otherwise(
        len(CLASS_LIMITS)
    )


def mixture_plan(sizes: DataFrame, **targets) -> DataFrame:
    """One row per source: ``target``, whole ``repeats``, and a hash ``threshold`` per size class.

    ``sizes`` has ``source``, ``size`` and ``h``; it is read several times, so it
    should be a stored table.
    """
    plan = source_targets(sizes, **targets)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = staged(
        plan.withColumn("repeats", repeats.cast("long")).withColumn("part", F.col("target") - F.col("repeats") * F.col("source_size")),
        "mixture_sources",
    )
    of = plan.select(F.col("source").alias("_source"), "mean")
    classed = sizes.join(of, sizes["source"].eqNullSafe(of["_source"])).select("source", "size", "h", _size_class(F.col("size"), F.col("mean")).alias("class"))
    n = len(CLASS_LIMITS) + 1
    upto = classed.groupBy(F.col("source").alias("_source")).agg(
        *[F.sum(F.when(F.col("class") <= i, F.col("size")).otherwise(0)).alias(f"upto_{i}") for i in range(n)]
    )
    plan = plan.join(upto, same_key(plan, upto, ("source",))).drop("_source").withColumn("got", F.lit(0).cast("long"))
    for i in range(n):
        plan = staged(plan, "mixture_classes")
        wanted = F.when(F.col("source_size") > 0, F.col("part") * F.col(f"upto_{i}") / F.col("source_size")).otherwise(F.lit(0.0))
        cut = hash_thresholds(classed.filter(F.col("class") == i), plan.select("source", (wanted - F.col("got")).alias("budget")), "source")
        cut = cut.select(F.col("source").alias("_source"), F.col("threshold").alias(f"threshold_{i}"), "reached")
        plan = plan.join(cut, same_key(plan, cut, ("source",))).withColumn("got", F.col("got") + F.col("reached")).drop("_source", "reached")
    thresholds = F.array(*[f"threshold_{i}" for i in range(n)])
    return staged(plan.select("source", "source_size", "target", "mean", "repeats", thresholds.alias("thresholds")), "mixture_plan")


def measured(docs: DataFrame, *keep: str) -> DataFrame:
    """``source``, ``size`` (words; null text: 0) and the fixed hash ``h`` of every document."""
    return docs.select(*keep, "source", words_in(F.col("text")).alias("size"), spread_hash(F.col("doc_id"), F.xxhash64("text")).alias("h"))


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join ``rows`` (``source``, ``size``, ``h``) to the plan and add ``copies``, how often the mixture takes the row."""
    plan = plan.withColumnRenamed("source", "_source")
    chosen = F.col("h") < F.element_at("thresholds", _size_class(F.col("size"), F.col("mean")) + 1)
    return (
        rows.join(plan, rows["source"].eqNullSafe(plan["_source"]))
        .withColumn("copies", (F.col("repeats") + chosen.cast("int")).cast("int"))
        .drop("_source", "mean", "repeats", "thresholds")
    )


def mix_sources(docs: DataFrame, **targets) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for every row of ``docs``.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  A null
    source is a source of its own, after all others.  Rows with a null or empty
    text have size 0.  Repeated rows are each counted, and chosen together; rows that
    share only a ``doc_id``, or have none, are chosen one by one.  An empty table gives an empty result.
    """
    sizes = staged(measured(docs, "doc_id"), "document_sizes")
    return with_copies(sizes, mixture_plan(sizes, **targets)).drop("h")


def mixed_documents(docs: DataFrame, **targets) -> DataFrame:
    """The rows of ``docs``, each as often as the mixture takes it, with the columns of ``docs``.

    Only the sizes are stored on the way; texts stay in their partition.
    """
    plan = mixture_plan(staged(measured(docs), "document_sizes"), **targets)
    rows = measured(docs.select(F.struct("*").alias("_row"), "doc_id", "text", "source"), "_row")
    taken = with_copies(rows, plan).filter(F.col("copies") > 0)
    return taken.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_row.*")
