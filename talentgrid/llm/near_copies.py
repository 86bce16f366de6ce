"""Near copies by a metric-space join under the Jaccard distance of word shingles.

Documents link when their sets of five-word shingles have a similarity of 0.75 or
more, a distance of at most ``RADIUS``.  Most documents are at distance 1 from any
random pivot, so pivots are chosen where documents meet: of all sets that share one
of their rarest shingles, the one with the lowest digest is the pivot, and the
others belong to its region.  Two sets that link always share such a shingle, hence
a region.

Outlines of a few hundred bytes bound the distances from below, so whole sets are
fetched only where documents may link.  Everything within the radius of a pivot is
linked to it and needs no comparison among itself.  What lies outside may link to other outsiders, or, by the triangle
inequality, to documents near the boundary; these windows go on to a join of their
own, with new pivots, until nothing is left outside.  No link between two groups is
missed, and no group of copies is ever compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from talentgrid.llm.columns import words_in
from talentgrid.llm.exact_copies import rows_of
from talentgrid.operators.links import connected
from talentgrid.llm.shingles import as_binary, folded, outline_distances, outlines, read_outlines, set_digests, shingle_sets
from talentgrid.llm.words import groups
from talentgrid.sources.stage import staged

RADIUS = 0.25
#: Shingles found in so many documents of one task are counted as common; at most so many of them order the others.
COMMON_IN_TASK, COMMON_SHINGLES = 4, 1 << 20
#: A task adds up its counts of common shingles whenever it holds so many more.
COMMON_HELD = 500_000
#: Texts are cut into shingles in groups of about so many bytes.
TEXT_BYTES = 1_000_000
#: Size of the bit table that screens documents before their sets are moved.
SCREEN_BITS = 1 << 24
#: Stands for a missing doc_id, after all others.
NO_ID = (1 << 63) - 1
#: What remains of a region is joined in tasks of about so many bytes.
REGION_BYTES = 4_000_000


def _added(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different values, ascending, with the sums of their counts."""
    value, place = np.unique(np.concatenate([v for v, _ in counts]), return_inverse=True)
    return value, np.bincount(place, np.concatenate([c for _, c in counts]), len(value)).astype(np.int64)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one for each shingle that is common in this task."""
    names = ["doc_id", "text_hash", "n_shingles", "node", "common", "outline"]
    often = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        done = 0
        for part in groups(batch["text"], TEXT_BYTES):
            sets, counts = shingle_sets(part)
            ids, same = batch["doc_id"].slice(done, len(part)), batch["text_hash"].slice(done, len(part))
            yield pa.RecordBatch.from_arrays([ids, same, pa.array(counts), pa.array(set_digests(sets, counts)), pa.nulls(len(part), pa.int64()), outlines(sets, counts)], names)
            done += len(part)
            value, count = np.unique(sets, return_counts=True)
            found.append((value[count > 1], count[count > 1]))
            if sum(len(v) for v, _ in found) > COMMON_HELD:
                often, found = _added([often, *found]), []
    value, count = _added([often, *found])
    value, count = value[count >= COMMON_IN_TASK].astype(np.int64), count[count >= COMMON_IN_TASK]
    none = pa.nulls(len(value), pa.int64())
    yield pa.RecordBatch.from_arrays([none, none, pa.array(count), none, pa.array(value), pa.nulls(len(value), pa.binary())], names)


def _common_shingles(summaries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, ascending, and their counts: a table of limited size.

    It only decides which shingles of a set count as rare; any order is right.
    """
    counts = staged(summaries.filter("common IS NOT NULL").groupBy("common").agg(F.sum("n_shingles").alias("n")), "common_shingles")
    least, held = 0, 0
    for row in counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect():
        held += row["count"]
        if held > COMMON_SHINGLES:
            least = 2 ** (row["power"] + 1)
            break
    table = counts.filter(F.col("n") >= least).toPandas()
    value = table["common"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(value)
    return value[order], table["n"].to_numpy(np.int64)[order]


def rarest(sets: np.ndarray, counts: np.ndarray, common: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of every set, so many of its rarest shingles that two sets which link share one of them."""
    need = np.where(counts > 0, counts - (3 * counts + 3) // 4 + 1, 0)
    ends = np.cumsum(counts)
    weight = np.zeros(len(sets), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, sets), len(common) - 1)
        weight = np.where(common[at] == sets, often[at], 0)
    out = np.zeros(len(sets), bool)
    heavy = np.r_[0, np.cumsum(weight > 0)]
    for start, end, n in zip((ends - counts).tolist(), ends.tolist(), need.tolist(), strict=True):
        if heavy[end] == heavy[start]:
            out[start : start + n] = True
        else:
            out[start + np.argsort(weight[start:end], kind="stable")[:n]] = True
    return sets[out], need


def _regions(docs: DataFrame, common: np.ndarray, often: np.ndarray) -> DataFrame:
    """``pivot`` and ``node`` for every set that shares a rare shingle with a pivot."""
    table = docs.sparkSession.sparkContext.broadcast((common, often))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in groups(batch["text"], TEXT_BYTES):
                sets, counts = shingle_sets(part)
                node = set_digests(sets, counts)
                new = np.zeros(len(node), bool)
                for i, x in enumerate(node.tolist()):
                    if x not in seen:
                        seen.add(x)
                        new[i] = True
                sets, counts, node = sets[np.repeat(new, counts)], counts[new], node[new]
                shingles, need = rarest(sets, counts, *table.value)
                yield pa.RecordBatch.from_arrays([pa.array(shingles.astype(np.int64)), pa.array(np.repeat(node, need))], ["shingle", "node"])

    rows = docs.select("text").mapInArrow(rare, "shingle long, node long")
    # One pass over the shingles finds each one's lowest set and tells it to the others.
    lowest = F.min("node").over(Window.partitionBy("shingle"))
    return rows.withColumn("pivot", lowest).filter("pivot != node").select("pivot", "node").distinct()


def _screen(ids: DataFrame) -> np.ndarray:
    """A bit table of fixed size in which the bits of all ``doc_id`` are set."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(SCREEN_BITS))
    words = ids.select(bit.alias("bit")).groupBy(F.expr("bit DIV 32").alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 32 AS int)))").alias("bits"))
    found = words.toPandas()
    table = np.zeros(SCREEN_BITS // 32, np.int64)
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` for the documents ``wanted`` (``node``, ``doc_id``), one for each node."""
    screen = docs.sparkSession.sparkContext.broadcast(_screen(wanted))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch["bit"].to_numpy()
            batch = batch.filter(pa.array((screen.value[bit >> 5] >> (bit & 31)) & 1 == 1))
            done = 0
            for part in groups(batch["text"], TEXT_BYTES):
                sets, counts = shingle_sets(part)
                columns = [batch["doc_id"].slice(done, len(part)), pa.array(set_digests(sets, counts)), as_binary(sets, counts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "shingles"])
                done += len(part)

    rows = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(SCREEN_BITS)).alias("bit"))
    sets = rows.mapInArrow(collect, "doc_id long, node long, shingles binary")
    return sets.join(wanted.select("node", "doc_id"), ["node", "doc_id"], "left_semi").select("node", "shingles").dropDuplicates(["node"])


@F.arrow_udf(DoubleType())
def jaccard_distance(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b, strict=True):
        x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
        out.append(_distances(x, y, np.array([len(y)]))[0])
    return pa.array(out, pa.float64())


def _distances(pivot: np.ndarray, sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Distance of the set ``pivot`` to each of several sets that stand in a row."""
    at = np.minimum(np.searchsorted(pivot, sets), len(pivot) - 1)
    total = np.r_[0, np.cumsum(pivot[at] == sets)]
    ends = np.cumsum(counts)
    common = total[ends] - total[ends - counts]
    return 1 - common / (len(pivot) + counts - common)


class Joined:
    """Groups of nodes that links connect, inside a task."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def root(self, node: int) -> int:
        while (up := self.above.get(node, node)) != node:
            self.above[node] = self.above.get(up, up)
            node = up
        return node

    def add(self, a: int, b: int) -> bool:
        """Connect two nodes; False if they already were."""
        a, b = self.root(a), self.root(b)
        self.above[max(a, b)] = min(a, b)
        return a != b


def join_region(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect exactly the sets which chains of links connect, by one pivot after another.

    Only links that join two groups are returned, so there are fewer than sets.
    """
    joined = Joined()
    links, live = [], np.arange(len(sets))
    pivot = 0
    while len(live) > 1:
        counts = np.array([len(sets[i]) for i in live])
        distance = _distances(sets[pivot], np.concatenate([sets[i] for i in live]), counts)
        near = distance <= RADIUS
        links += [(pivot, i) for i in live[near].tolist() if joined.add(pivot, i)]
        if near.all():
            break
        # Who is near the pivot can only link to an outsider if the triangle inequality allows it.
        window = near & (distance >= distance[~near].min() - RADIUS - 1e-9) & (live != pivot)
        following = int(live[~near][0])
        live, pivot = live[~near | window], following
    return links


@F.arrow_udf(DoubleType())
def least_distance(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(read_outlines(a), read_outlines(b), strict=True):
        size = min(len(x), len(y))
        out.append(float(outline_distances(folded(x, size), folded(y, size))))
    return pa.array(out, pa.float64())


def join_cells(members: DataFrame, contents: DataFrame, join, schema: str) -> DataFrame:
    """Apply ``join`` to the members of each region (``pivot``, ``node``) with their ``contents`` (``node`` and one more column).

    A large region is divided into blocks, and every pair of blocks is a part.  A
    task handles several small parts one after the other.
    """
    content = next(c for c in contents.columns if c != "node")
    lengths = contents.select("node", F.length(content).alias("length"))
    sizes = members.join(lengths, "node").groupBy("pivot").agg(F.sum("length").alias("size"))
    blocks = staged(sizes.withColumn("blocks", F.ceil(F.col("size") / REGION_BYTES).cast("int")), "region_sizes")
    tasks = 1 + (blocks.agg(F.sum(F.col("size") * F.col("blocks"))).first()[0] or 0) // REGION_BYTES
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = members.join(blocks, "pivot").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("pivot", F.least("own", "other"), F.greatest("own", "other"))
    cells = cells.select(*members.columns, cell.alias("cell"), F.pmod(cell, F.lit(tasks)).alias("task")).join(contents, "node")

    def each(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("cell").combine_chunks()
        ends = np.r_[np.flatnonzero(np.diff(rows["cell"].to_numpy())) + 1, len(rows)]
        joined = Joined()  # a link found in one region is not needed from another
        found = [join(rows.slice(a, b - a), joined) for a, b in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist(), strict=True)]
        return pa.concat_tables(found)

    return cells.groupBy("task").applyInArrow(each, schema)


def possible_partners(rows: pa.Table, joined: Joined) -> pa.Table:
    """Who of a region may link to another one there with another ``root``, judged by outlines."""
    root = rows["root"].to_numpy()
    outline = read_outlines(rows["outline"].combine_chunks())
    sizes = np.array([len(x) for x in outline])
    keep = np.zeros(len(outline), bool)
    for size in np.unique(sizes):
        # Sets that link have similar sizes: their outlines are equally long, or one is twice as long.
        own, longer = np.flatnonzero(sizes == size), np.flatnonzero(sizes == 2 * size)
        both = np.r_[own, longer]
        table = np.stack([folded(outline[i], size) for i in both])
        for k in range(min(len(own), len(both) - 1)):
            apart = root[both[k + 1 :]] != root[both[k]]
            if not apart.any():
                continue
            near = apart.copy()
            near[apart] = outline_distances(table[k], table[k + 1 :][apart]) <= RADIUS
            keep[both[k + 1 :][near]] = True
            keep[both[k]] |= near.any()
    return rows.select(["pivot", "node"]).filter(pa.array(keep))


def region_links(rows: pa.Table, joined: Joined) -> pa.Table:
    nodes = rows["node"].to_pylist()
    found = join_region([np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"]])
    new = [(nodes[i], nodes[j]) for i, j in found if joined.add(nodes[i], nodes[j])]
    return pa.table({"a": pa.array([a for a, _ in new], pa.int64()), "b": pa.array([b for _, b in new], pa.int64())})


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id`` (``NO_ID`` for none), ``text_hash``, ``n_shingles``, ``node`` and ``root`` (its group) for every row."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    hashed = docs.select("*", F.xxhash64("text").alias("text_hash"))
    summaries = staged(hashed.mapInArrow(_summaries, "doc_id long, text_hash long, n_shingles long, node long, common long, outline binary"), "shingle_summaries")
    rows = summaries.filter("common IS NULL").select("doc_id", "text_hash", "n_shingles", "node")
    pairs = staged(_regions(docs, *_common_shingles(summaries)), "regions")

    nodes = rows.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    members = pairs.select("node").unionByName(pairs.select(F.col("pivot").alias("node"))).distinct()
    known = summaries.filter("n_shingles > 0 AND common IS NULL").select("node", "outline").join(members, "node", "left_semi")
    known = staged(known.groupBy("node").agg(F.first("outline").alias("outline")), "outlines")

    def sets_of(wanted: DataFrame) -> DataFrame:
        return staged(_sets_of(docs, staged(nodes.join(wanted.distinct(), "node", "left_semi"), "region_members")), "region_sets")

    at_pivot = known.select(F.col("node").alias("pivot"), F.col("outline").alias("pivot_outline"))
    bounds = pairs.join(known, "node").join(at_pivot, "pivot").select("pivot", "node", least_distance("pivot_outline", "outline").alias("distance"))
    bounds = staged(bounds, "pivot_bounds")
    near = F.col("distance") <= RADIUS

    close = bounds.filter(near)
    sets = sets_of(close.select("node").union(close.select("pivot")))
    at_pivot = sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    exact = close.select("pivot", "node").join(sets, "node").join(at_pivot, "pivot")
    exact = exact.select("pivot", "node", jaccard_distance("pivot_shingles", "shingles").alias("distance"))
    measured = staged(exact.unionByName(bounds.filter(~near)), "pivot_distances")
    roots = connected(measured.filter(near).select(F.col("pivot").alias("a"), F.col("node").alias("b")))

    # A region with somebody outside goes on, without those near the pivot whom no outsider can reach,
    # unless links to pivots have connected all of it already.
    outside = measured.filter(~near).groupBy("pivot").agg(F.min("distance").alias("nearest"))
    rest = measured.join(outside, "pivot").filter(~near | (F.col("distance") >= F.col("nearest") - RADIUS - 1e-9)).select("pivot", "node")
    rest = staged(rest.join(roots, "node", "left").select("pivot", "node", F.coalesce("root", "node").alias("root")), "region_rest")
    apart = rest.groupBy("pivot").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high").select("pivot")
    partners = staged(join_cells(rest.join(apart, "pivot", "left_semi"), known, possible_partners, "pivot long, node long").distinct(), "region_partners")
    found = join_cells(partners, sets_of(partners.select("node")), region_links, "a long, b long")

    # The links found last connect whole groups.
    for end in ("a", "b"):
        found = found.join(roots.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    joined = connected(found).select(F.col("node").alias("root"), F.col("root").alias("_joined"))
    grouped = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).join(joined, "root", "left")
    return staged(grouped.withColumn("root", F.coalesce("_joined", "root")).drop("_joined"), "near_copy_groups")


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included.  Null texts and texts without words have no shingles and link with
    nothing.  Repeated rows link like any equal texts.  Rows with a null ``doc_id``
    take part, but name a component only if no other row does.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    grouped = _grouped(docs)
    first = grouped.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first"))
    component = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id"))
    return grouped.join(first, "root", "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_shingles", F.nullif(component, F.lit(NO_ID)).alias("component_id")
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near copies, and all rows without words.

    The row with the smallest ``doc_id`` stays; rows without one come last.  Texts that
    share a ``doc_id`` stay or go by themselves, and of repeated rows one stays.  All
    columns are kept, and an empty table gives an empty result.
    """
    grouped = _grouped(docs).filter("n_shingles > 0")
    keep = grouped.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    keep = keep.select(F.nullif("first.doc_id", F.lit(NO_ID)).alias("_id"), F.col("first.text_hash").alias("_sha"))
    worded = words_in(F.col("text")) > 0
    return rows_of(docs.filter(worded), keep, F.xxhash64("text")).unionByName(docs.filter(~worded))
