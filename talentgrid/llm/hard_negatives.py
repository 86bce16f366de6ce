"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Every row is compared with every anchor, but only through one-bit codes.  Rows whose
certain bounds leave them a chance are scored by their whole-number vectors.  Anchors
are handled in blocks of limited size, so what the tasks are sent does not grow with
the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.llm.sign_codes import Codes, bounds, decoded, encode
from talentgrid.llm.vectors import integer_vectors, stacked
from talentgrid.sources.stage import staged

POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
LEAST, MOST = 30, 90
#: Anchors searched for in one pass over the table; blocks of anchors and rows compared at once.
ANCHORS, ANCHOR_BLOCK, ROW_BLOCK = 1 << 15, 64, 1024
#: Layers of codes; with more, fewer rows need an exact score.
ROW_LAYERS, ANCHOR_LAYERS = 8, 8
#: New rows that gather at least before they are sorted in among the best ones.
WAITING = 1 << 14
NEVER = np.iinfo(np.int64).min


class Wanted(NamedTuple):
    """Anchors, and for each one or more ranges of scores whose ``count`` best rows are wanted."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: Codes
    low: np.ndarray  # anchor, range
    high: np.ndarray
    same_label: bool
    count: int


class Best:
    """The best rows found so far for every anchor and range.

    Sorting takes all of them at once, so it waits until as many new rows have gathered.
    """

    def __init__(self, wanted: Wanted):
        self.count, self.ranges = wanted.count, wanted.low.shape[1]
        self.key, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.least = wanted.low.copy()
        self.new: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, key: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        self.new.append((key, score, row))
        self.waiting += len(key)
        if self.waiting > max(WAITING, len(self.key)):
            self.settle()

    def settle(self) -> None:
        key, score, row = (np.concatenate(c) for c in zip((self.key, self.score, self.id), *self.new, strict=True))
        self.new, self.waiting = [], 0
        order = np.lexsort((row, -score, key))
        key, score, row = key[order], score[order], row[order]
        rank = np.arange(len(key)) - np.searchsorted(key, key)
        full = rank == self.count - 1
        self.least.ravel()[key[full]] = score[full]
        kept = rank < self.count
        self.key, self.score, self.id = key[kept], score[kept], row[kept]


def _part(codes: Codes, rows) -> Codes:
    return Codes(*(c[rows] for c in codes))


def compare(wanted: Wanted, decoded_anchors: np.ndarray, best: Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codes: Codes) -> None:
    """Add to ``best`` what a block of rows offers to all anchors."""
    decoded_rows = decoded(codes, vectors.shape[1])
    for start in range(0, len(wanted.ids), ANCHOR_BLOCK):
        block = slice(start, start + ANCHOR_BLOCK)
        # From the lowest to the highest end of all ranges that are not empty; each is told apart by exact scores.
        some = wanted.low[block] <= wanted.high[block]
        low = np.where(some, best.least[block], -NEVER - 1).min(1)[:, None]
        high = np.where(some, wanted.high[block], NEVER).max(1)[:, None]
        score, error = bounds(_part(wanted.codes, block), codes, decoded_anchors[block], decoded_rows)
        chance = (score + error >= low) & (score - error <= high)
        chance &= (wanted.labels[block, None] == labels) == wanted.same_label
        anchor, row = np.nonzero(chance)
        anchor += start
        if wanted.same_label:
            other = wanted.ids[anchor] != ids[row]
            anchor, row = anchor[other], row[other]
        exact = np.einsum("ij,ij->i", wanted.vectors[anchor].astype(np.int64), vectors[row])
        inside = (exact >= low[anchor - start, 0]) & (exact <= high[anchor - start, 0])
        anchor, row, exact = anchor[inside], row[inside], exact[inside]
        for k in range(best.ranges):
            good = (exact >= best.least[anchor, k]) & (exact <= wanted.high[anchor, k])
            if good.any():
                best.add(anchor[good] * best.ranges + k, exact[good], ids[row[good]])


def code_index(embeddings: DataFrame) -> DataFrame:
    """A written table of all usable rows with their labels, whole-number vectors and codes."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes = encode(stacked(batch["x"]).astype(np.float64), ROW_LAYERS)
                lengths = np.c_[codes.scales, codes.coded, codes.rest, codes.length]
                bits = codes.bits.reshape(len(batch), -1).view(np.int64)
                more = [pa.FixedSizeListArray.from_arrays(pa.array(c.ravel()), c.shape[1]).cast(pa.list_(t)) for c, t in ((bits, pa.int64()), (lengths, pa.float64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "bits", "lengths"])

    rows = integer_vectors(embeddings.filter("vec_id IS NOT NULL AND label IS NOT NULL"), F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"))
    # A table in one file can arrive in one task, which would then do the whole search.
    rows = rows.repartition(max(rows.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism))
    return staged(rows.mapInArrow(each, "vec_id long, label long, x array<int>, bits array<long>, lengths array<double>"), "code_index")


def _search(index: DataFrame, wanted: Wanted) -> DataFrame:
    """``anchor`` (its place), ``range``, ``vec_id``, ``score`` and ``rank`` of the best rows for every anchor and range."""
    shared = index.sparkSession.sparkContext.broadcast(wanted)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        best = Best(wanted)
        decoded_anchors = decoded(wanted.codes, wanted.vectors.shape[1])
        for batch in batches:
            for start in range(0, len(batch), ROW_BLOCK):
                part = batch.slice(start, ROW_BLOCK)
                bits = stacked(part["bits"]).view(np.uint64).reshape(len(part), ROW_LAYERS, -1)
                lengths = part["lengths"].flatten().to_numpy().reshape(len(part), -1)
                codes = Codes(bits, lengths[:, :ROW_LAYERS], *lengths[:, ROW_LAYERS:].T)
                compare(wanted, decoded_anchors, best, part["vec_id"].to_numpy(), part["label"].to_numpy(), stacked(part["x"]), codes)
        best.settle()
        yield pa.RecordBatch.from_pydict({"anchor": best.key // best.ranges, "range": best.key % best.ranges, "vec_id": best.id, "score": best.score})

    found = index.mapInArrow(each, "anchor long, range long, vec_id long, score long")
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted.count)


def best_rows(index: DataFrame, wanted: Wanted) -> DataFrame:
    """The same as ``_search``; a part of the table is searched first and sets floors for the rest.

    Each task may offer ``count`` rows to every anchor.  With the floors, all tasks
    together offer about as many as the square root of their number.
    """
    tasks = index.rdd.getNumPartitions()
    share = math.isqrt(tasks) + 1
    part = index.filter(F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0).coalesce(max(1, tasks // share))
    floors = _search(part, wanted).filter(F.col("rank") == wanted.count).select("anchor", "range", "score").toArrow()
    low = wanted.low.copy()
    low[floors["anchor"].to_numpy(), floors["range"].to_numpy()] = floors["score"].to_numpy()
    return _search(index, wanted._replace(low=low))


def hard_negatives(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """Up to ten hard negatives for every anchor and each of its five best positives.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition
    on ``vec_id``.  Entries count in steps of 1/256, rounded down, and a score is the
    inner product of two such vectors.  Higher scores come first, then smaller ids.
    Positives are the best rows of the anchor's label.  Negatives have another label and
    30 to 90 % of the positive's score, so a positive with a negative score has none.

    Returned are ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without id, label or a whole finite
    vector take no part.  Repeated rows are found as often as they occur, but only
    one row for each id, the lowest by label and vector, is an anchor.  An empty
    table gives no rows.  Other columns are ignored.
    """
    index = code_index(embeddings)
    anchors = index.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row"))
    anchors = staged(anchors.select("vec_id", "row.label", "row.x"), "anchors")
    passes = -(-anchors.count() // ANCHORS)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    out = index.sparkSession.createDataFrame([], schema)
    for number in range(passes):
        rows = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow().combine_chunks()
        if not len(rows):
            continue
        vectors = stacked(rows["x"].chunk(0))
        low = np.full((len(rows), 1), NEVER)
        codes = encode(vectors.astype(np.float64), ANCHOR_LAYERS)
        wanted = Wanted(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors.astype(np.int32), codes, low, ~low, True, POSITIVES)
        positives = best_rows(index, wanted).toArrow()
        at = positives["anchor"].to_numpy(), positives["rank"].to_numpy() - 1
        score, ids = np.full((len(rows), POSITIVES), -1), np.zeros((len(rows), POSITIVES), np.int64)
        score[at], ids[at] = positives["score"].to_numpy(), positives["vec_id"].to_numpy()
        # Without a positive, or with a negative score, the range is empty.
        negatives = best_rows(index, wanted._replace(low=-(-LEAST * score // 100), high=MOST * score // 100, same_label=False, count=NEGATIVES))
        known = pa.table({"anchor": at[0], "range": at[1].astype(np.int64), "anchor_id": wanted.ids[at[0]], "positive_id": ids[at], "positive_score": score[at]})
        named = negatives.join(index.sparkSession.createDataFrame(known), ["anchor", "range"])
        out = out.unionByName(named.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return out
