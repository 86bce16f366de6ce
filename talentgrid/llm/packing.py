"""Packing documents into sequences in their order, by dynamic programming.

The documents' ids stand in a row in the order of ``doc_id``.  Where to cut the row
into sequences is chosen to minimise padding plus a penalty for every cut inside a
document: small at the end of a sentence, larger elsewhere.  The best way to reach a
cut extends the best way to one of the cuts at most a sequence before it, and a
monotone queue holds the minimum over that window.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.llm.encoding import encoded_groups, encoder

SEQUENCE = 2048
#: Penalties in tokens of padding for a cut after a sentence, and for one elsewhere inside a document.
AFTER_SENTENCE, INSIDE_SENTENCE = 4, 64
#: Where no sentence ends for so many tokens, cuts are possible at this distance.
FREE_CUTS = 128
#: Ids that are cut at once; the last sequence is left open and continues with the next ids.
BLOCK = 500_000
SENTENCE_MARKS = (".", "!", "?", "。", "！", "？")
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def possible_cuts(total: int, doc_ends: np.ndarray, sentence_ends: np.ndarray, free_cuts: int = FREE_CUTS) -> tuple[np.ndarray, np.ndarray]:
    """Positions from 0 to ``total`` where a sequence may end, and the penalty of each."""
    fixed = np.unique(np.r_[0, doc_ends, sentence_ends, total])
    gaps = np.diff(fixed)
    extra = (gaps - 1) // free_cuts
    step = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    free = np.repeat(fixed[:-1], extra) + step * free_cuts
    cuts = np.union1d(fixed, free)
    penalty = np.full(len(cuts), INSIDE_SENTENCE)
    penalty[np.isin(cuts, sentence_ends)] = AFTER_SENTENCE
    penalty[np.isin(cuts, np.r_[0, doc_ends, total])] = 0
    return cuts, penalty


def best_cuts(cuts: np.ndarray, penalty: np.ndarray, length: int) -> np.ndarray:
    """The cuts, first and last included, that cost the least padding and penalties."""
    at, cost = cuts.tolist(), penalty.tolist()
    came = [0] * len(at)
    window = deque([(0, 0, 0)])  # (cost so far + position, index, position), the least first
    for j in range(1, len(at)):
        here = at[j]
        while window[0][2] < here - length:
            window.popleft()
        best, came[j], _ = window[0]
        value = best + length + cost[j]  # the cost so far plus the position: padding is length - (here - before)
        while window and window[-1][0] >= value:
            window.pop()
        window.append((value, j, here))
    path = [len(at) - 1]
    while path[-1]:
        path.append(came[path[-1]])
    return cuts[path[::-1]]


class Packer:
    """Cuts a stream of documents into sequences, a block at a time."""

    def __init__(self, length: int, first_id: int, sentence_ids: np.ndarray):
        self.length, self.sequence, self.sentence_ids = length, first_id, sentence_ids
        self.ids = np.zeros(0, np.uint32)
        # Of the documents in the block: id, place in the block, ids before that place, and all ids.
        self.docs = [pa.array([], pa.int64()), *[np.zeros(0, np.int64)] * 3]

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        at = len(self.ids) + np.cumsum(counts) - counts
        new = (at, np.zeros(len(counts), np.int64), counts)
        self.docs = [pa.concat_arrays([self.docs[0], doc_ids]), *[np.r_[a, b] for a, b in zip(self.docs[1:], new, strict=True)]]
        self.ids = np.r_[self.ids, ids]
        if len(self.ids) >= BLOCK:
            yield self._cut(False)

    def close(self) -> Iterator[pa.RecordBatch]:
        if len(self.ids):
            yield self._cut(True)

    def _cut(self, final: bool) -> pa.RecordBatch:
        doc, at, before, size = self.docs
        total = len(self.ids)
        sentence_ends = np.flatnonzero(np.isin(self.ids, self.sentence_ids)) + 1
        cuts = best_cuts(*possible_cuts(total, at[1:], sentence_ends, min(FREE_CUTS, self.length)), self.length)
        if not final:
            cuts = cuts[:-1]
        done = int(cuts[-1])
        starts = np.union1d(cuts[:-1], at[at < done])
        ends = np.r_[starts[1:], done]
        own = np.searchsorted(at, starts, side="right") - 1
        sequence = np.searchsorted(cuts, starts, side="right") - 1
        offsets = np.r_[starts, done].astype(np.int32) * 4
        ids = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(self.ids[:done].astype("<u4"))])
        columns = [doc.take(pa.array(own)), before[own] + starts - at[own], ends - starts, ids, size[own], self.sequence + sequence, starts - cuts[sequence]]
        self.sequence += len(cuts) - 1
        left = int(np.searchsorted(at + size - before, done, side="right"))  # the first document with ids left
        moved = np.maximum(0, done - at[left:])
        self.docs = [doc.slice(left), at[left:] + moved - done, before[left:] + moved, size[left:]]
        self.ids = self.ids[done:]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in PIECES.split(", ")])


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE, by_word: bool = False, repeats_apart: bool = False) -> DataFrame:
    """The pieces of all documents (``doc_id``, ``text``): which ids stand where in which sequence.

    Returns ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``ids`` (little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` (ascending
    with ``doc_id``, not without gaps) and ``offset`` in the sequence.  Every text
    ends with ``end_id``; null texts are empty and consist of it alone.  Rows with a
    null ``doc_id`` come first.  Repeated rows are packed one after the other, or, with
    ``repeats_apart``, a document's second row after the first rows of its task.  Other
    columns are ignored, and an empty table gives no pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, counts = encoder(tokenizer, by_word).encode(pa.array(SENTENCE_MARKS))
        packer = Packer(length, TaskContext.get().partitionId() << 32, marks[np.cumsum(counts) - 1])
        for batch in batches:
            done = 0
            for ids, counts in encoded_groups(batch["text"], tokenizer, by_word, end_id):
                yield from packer.add(batch["doc_id"].slice(done, len(counts)), ids, counts)
                done += len(counts)
        yield from packer.close()

    ranges = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").repartitionByRange("doc_id")
    if repeats_apart:
        # All rows of a document are in one range already, so numbering them moves nothing.
        number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
        ordered = ranges.withColumn("_number", number).sortWithinPartitions("_number", "doc_id")
    else:
        ordered = ranges.sortWithinPartitions("doc_id")
    return ordered.mapInArrow(cut, PIECES)
