"""Even shards that keep linked documents together.

Documents are linked when they share a ``link`` value, so every group is known from
the start and is placed as a whole.  The large groups, of which there can only be a
few for each shard, go one by one to the fullest shard that has room for them; a
group that fits nowhere is divided among as few shards as possible.  Small groups
follow by size.  Documents without a neighbour can go anywhere, so they come last
and even the shards out.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.columns import running_total, spread_hash
from talentgrid.sources.stage import staged

#: Documents and small groups are placed from the largest down, in these multiples of their mean size; small ones correct what large ones leave uneven.
SIZE_STEPS = (8.0, 1.0, 0.2)
#: A group is large if fewer than so many of its size fill a shard.
LARGE_PARTS = 1000


def _loads(rows: DataFrame, shards: int) -> list[int]:
    """Total size by shard: as many numbers as there are shards."""
    found = {r["shard"]: r["load"] for r in rows.groupBy("shard").agg(F.sum("size").alias("load")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def place_large(groups: list[tuple[int, int]], shards: int, quota: float) -> tuple[list[tuple[int, float, float, int]], list[float]]:
    """Where groups (link, size) go, and what each shard then holds.

    A place is a link, from where to where in the running total of its sizes, and a shard.
    """
    places, loads = [], [0.0] * shards
    for link, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        start = 0.0
        while start < size:
            left = size - start
            fits = [s for s in range(shards) if quota - loads[s] >= left - 1e-6 * quota]
            # Without a shard for all that is left, the emptiest takes as much as it can.
            shard = max(fits, key=lambda s: loads[s]) if fits else min(range(shards), key=lambda s: loads[s])
            taken = left if fits else min(left, quota - loads[shard])
            if taken <= 1e-6 * quota:
                taken = left
            places.append((link, start, start + taken, shard))
            loads[shard] += taken
            start += taken
    return places, loads


def _fill(free: DataFrame, loads: list[float], quota: float) -> tuple[DataFrame, list[float]]:
    """Give each row of ``free`` (``h``, ``doc_id``, ``size``) a ``shard`` where most room is left, the largest ones first."""
    shards = len(loads)
    placed = free.limit(0).withColumn("shard", F.lit(0))
    mean = free.agg(F.avg("size")).first()[0]
    if mean is None:
        return placed, loads
    limits = [float("inf"), *[mean * s for s in SIZE_STEPS], -1.0]
    for above, least in zip(limits, limits[1:], strict=False):
        part = free.filter((F.col("size") <= above) & (F.col("size") > least))
        amount = part.agg(F.sum("size")).first()[0]
        if not amount:
            continue
        rooms = [max(0.0, quota - load) for load in loads]
        ends = [end * amount / (sum(rooms) or 1.0) for end in accumulate(rooms)]
        part = running_total(part, F.col("size"), (), ("h", "doc_id"), "_before")
        middle = F.col("_before") + F.col("size") / 2
        shard = reduce(lambda out, s: F.when(middle < ends[s], s).otherwise(out), reversed(range(shards - 1)), F.lit(shards - 1))
        part = staged(part.withColumn("shard", shard.cast("int")).drop("_before"), "shard_fill")
        loads = [a + b for a, b in zip(loads, _loads(part, shards), strict=True)]
        placed = placed.unionByName(part)
    return placed, loads


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``docs`` (``doc_id``, ``size`` over 0, ``link``; all are kept).

    Shard sizes differ by about one small document, or one small group if all
    documents are linked.  Documents of one ``link`` share a shard unless no shard has
    room for them; then they fill as few shards as possible.  ``slot`` counts a
    shard's documents from 0 without gaps.  A null ``link`` links nothing.  Repeated
    rows are separate documents; those that agree in every column may swap slots.  An
    empty table gives an empty result.
    """
    rows = staged(docs.withColumn("h", spread_hash(F.col("doc_id"))), "shard_documents")
    quota = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    groups = rows.filter("link IS NOT NULL").groupBy("link").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    groups = staged(groups.filter("n > 1").select("link", "size"), "linked_groups")
    is_large = F.col("size") * LARGE_PARTS > quota
    places, loads = place_large([(g["link"], g["size"]) for g in groups.filter(is_large).collect()], shards, quota)

    # Large groups are few: their places go to all rows, and no task gathers a group.
    table = rows.sparkSession.createDataFrame(places, f"_link {docs.schema['link'].dataType.simpleString()}, start double, end double, shard int")
    parts = table.groupBy("_link").agg(F.sort_array(F.collect_list(F.struct("end", "shard"))).alias("_parts"))
    rows = rows.join(F.broadcast(parts), rows["link"] == F.col("_link"), "left").drop("_link")
    whole = rows.filter(F.size("_parts") == 1).withColumn("shard", F.col("_parts")[0]["shard"])
    divided = running_total(rows.filter(F.size("_parts") > 1), F.col("size"), ("link",), ("h", "doc_id"), "_before")
    within = F.filter("_parts", lambda p: p["end"] > F.col("_before") + F.col("size") / 2)
    divided = divided.withColumn("shard", within[0]["shard"]).drop("_before")

    small = groups.filter(~is_large).select(F.col("link").alias("doc_id"), spread_hash(F.col("link")).alias("h"), "size")
    homes, loads = _fill(small, loads, quota)
    homes = homes.select(F.col("doc_id").alias("_link"), "shard")
    others = rows.filter("_parts IS NULL").drop("_parts")
    linked = others.filter("link IS NOT NULL")
    linked = staged(linked.join(homes, linked["link"] == homes["_link"], "left").drop("_link"), "shard_groups")
    alone = linked.filter("shard IS NULL").drop("shard").unionByName(others.filter("link IS NULL"))
    alone, _ = _fill(alone, loads, quota)

    placed = reduce(DataFrame.unionByName, [whole.drop("_parts"), divided.drop("_parts"), linked.filter("shard IS NOT NULL"), alone])
    return running_total(staged(placed, "shard_labels"), F.lit(1), ("shard",), ("h", "doc_id", "size"), "slot").drop("h")
