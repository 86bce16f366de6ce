"""Removes every long string that also occurs further up in the corpus.

Each window of ``length`` bytes belongs to the smallest hash among its shorter
strings (its mark), so equal windows share a mark wherever they stand.  Neighbouring
windows with one mark form a passage.  Passages whose mark stands at one place in the whole
corpus cannot repeat and never leave their document.  The others meet by mark, as
64-bit digests: of equal passages the first one stays.  Only where different passages
share a mark, the first of each kind follows with its bytes, and a run-length
compressed suffix index finds the windows that start further up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.run_index import SEPARATOR, RunIndex, eight_bytes
from talentgrid.llm.shingles import mixed
from talentgrid.llm.words import groups
from talentgrid.sources.stage import staged

LENGTH = 100
#: Marks are hashes of so many bytes.
MARK_BYTES = 24
#: Size of the bit tables that tell which marks occur more than once, and which passages are compared by their bytes.
SCREEN_BITS = 1 << 27
#: Texts are cut, and passages indexed, in groups of about so many bytes.
GROUP_BYTES, INDEX_BYTES = 100_000, 1_000_000
#: Passages that a task remembers to settle their copies at once.
REMEMBERED = 30_000
#: Stands for a missing doc_id, after all others.
NO_ID = (1 << 63) - 1
NO_MARK = np.uint64(0xFFFFFFFFFFFFFFFF)
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _sliding(choose: np.ufunc, values: np.ndarray, wide: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over every stretch of ``wide`` values, by stretches of doubled length."""
    reach = 1
    while reach * 2 <= wide:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    return choose(values[: len(values) - wide + reach], values[wide - reach :])


def window_marks(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all short strings, and the mark of every window of texts that end at ``ends``."""
    windows = len(data) - length + 1
    if windows < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    words, size = eight_bytes(data), min(MARK_BYTES, length)
    count = len(data) - size + 1
    hashes = words[:count] if size >= 8 else words[:count] >> np.uint64(64 - 8 * size)
    for at in range(8, size, 8):
        at = min(at, size - 8)
        hashes = hashes * SPREAD
        hashes ^= hashes >> np.uint64(32)
        hashes += words[at : at + count]
    hashes = hashes * SPREAD
    hashes ^= hashes >> np.uint64(32)
    hashes *= SPREAD
    low = _sliding(np.minimum, hashes, length - size + 1)
    crossing = np.add.outer(ends[:-1], np.arange(1 - length, 0)).ravel()
    low[crossing[(crossing >= 0) & (crossing < windows)]] = NO_MARK
    return hashes, low


def found_marks(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """The mark of some window for every place where it stands."""
    hashes, low = window_marks(data, ends, length)
    if not len(low):
        return low
    around = np.zeros(len(hashes) - len(low), np.uint64)
    highest = _sliding(np.maximum, np.concatenate([around, np.where(low == NO_MARK, 0, low), around]), len(around) + 1)
    return hashes[hashes == highest]


def passages(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mark, first window and number of windows of every passage in texts that end at ``ends``."""
    _, low = window_marks(data, ends, length)
    first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]][: len(low)])
    count = np.diff(np.r_[first, len(low)])
    real = low[first] != NO_MARK
    return low[first[real]], first[real], count[real]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row as bytes, and where each ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets[1:] - offsets[0]


def _bit_table(hashes: DataFrame) -> np.ndarray:
    """A bit table of fixed size in which the bits of all values of ``hash`` are set."""
    bit = F.shiftrightunsigned("hash", 64 - int(np.log2(SCREEN_BITS)))
    words = hashes.select(bit.alias("bit")).groupBy(F.expr("bit DIV 64").alias("word"))
    found = words.agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int)))").alias("bits")).toArrow()
    table = np.zeros(SCREEN_BITS // 64, np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint64)
    return table


def _in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - int(np.log2(SCREEN_BITS)))
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _repeated_marks(docs: DataFrame, length: int) -> np.ndarray:
    """The bit table of all marks that stand at several places."""

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch["text"], GROUP_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(found_marks(*_bytes_of(part), length).astype(np.int64))], ["mark"])

    several = docs.select("text").mapInArrow(marks, "mark long").groupBy("mark").count().filter("count > 1")
    return _bit_table(several.select(F.col("mark").alias("hash")))


def _place_hash(ids: np.ndarray, ties: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mixed(ids.astype(np.uint64) + mixed(ties.astype(np.uint64) + mixed(start.astype(np.uint64))))


def _placed_passages(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """For groups of texts: their bytes, where each passage begins there, and its mark, id, tie, start and windows as columns."""
    for batch in batches:
        done = 0
        for part in groups(batch["text"], GROUP_BYTES):
            data, ends = _bytes_of(part)
            mark, first, count = passages(data, ends, length)
            doc = np.searchsorted(ends, first, side="right")
            ids, ties = (batch[c].to_numpy()[done + doc] for c in ("id", "tie"))
            done += len(part)
            yield data.tobytes(), first, np.stack([mark.astype(np.int64), ids, ties, first - np.r_[0, ends][doc], count])


def _digests(docs: DataFrame, length: int) -> DataFrame:
    """Every passage whose mark occurs elsewhere, with a digest; without one if it is known to repeat as a whole.

    ``inside`` tells whether a passage may repeat windows of its own.
    """
    screen = docs.sparkSession.sparkContext.broadcast(_repeated_marks(docs, length))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[int, int, int]] = {}
        for data, first, columns in _placed_passages(batches, length):
            several = _in_table(screen.value, columns[0].astype(np.uint64))
            first, (mark, ids, ties, start, count) = first[several], columns[:, several]
            if not len(first):
                continue
            found, inside = [], np.zeros(len(first), bool)
            places = zip(ids.tolist(), ties.tolist(), start.tolist(), strict=True)
            for i, (place, a, windows) in enumerate(zip(places, first.tolist(), count.tolist(), strict=True)):
                passage = data[a : a + windows + length - 1]
                value = xxhash.xxh3_64_intdigest(passage)
                earlier = seen.get(value)
                if earlier is None or place <= earlier:
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    seen[value] = place
                    found.append(value)
                    inside[i] = _may_repeat_inside(passage, windows)
                else:
                    found.append(None)
            value = pa.array(found, pa.uint64())
            settled = value.is_null().to_numpy(zero_copy_only=False)
            # Settled passages meet nobody, so they go to any task, and neighbours go as one.
            mark = np.where(settled, _place_hash(ids, ties, start).astype(np.int64), mark)
            follows = settled[1:] & settled[:-1] & (first[1:] == first[:-1] + count[:-1]) & (start[1:] > 0)
            own = np.flatnonzero(np.r_[True, ~follows])
            columns = [mark[own], ids[own], ties[own], start[own], np.add.reduceat(count, own), inside[own]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), value.take(pa.array(own)).view(pa.int64())], ["mark", "id", "tie", "start", "windows", "inside", "digest"])

    return docs.mapInArrow(digest, "mark long, id long, tie long, start long, windows long, inside boolean, digest long")


def compared_digests(rows: pa.Table, length: int) -> pa.Table:
    """Of all passages with their marks: those that repeat as a whole, and with a ``hash`` of their place those whose bytes are needed."""
    rows = rows.sort_by([(c, "ascending") for c in ("mark", "digest", "id", "tie", "start")])
    mark, ids, ties, start, windows = (rows[c].to_numpy() for c in ("mark", "id", "tie", "start", "windows"))
    settled = rows["digest"].is_null().to_numpy()
    digest = pc.fill_null(rows["digest"], 0).to_numpy()
    kind = np.r_[True, (mark[1:] != mark[:-1]) | (digest[1:] != digest[:-1]) | settled[1:]][: len(mark)]
    leader = np.maximum.accumulate(np.where(kind, np.arange(len(mark)), 0))
    # A row that stands at the same place as the first one is a repeated row, not a repeated passage.
    again = settled | (ids != ids[leader]) | (ties != ties[leader]) | (start != start[leader])
    _, group = np.unique(mark, return_inverse=True)
    several = np.bincount(group, kind & ~settled)[group] > 1
    needed = kind & ~settled & (several | rows["inside"].to_numpy())
    own = np.flatnonzero(again | needed)
    place = pa.array(_place_hash(ids, ties, start)[own].astype(np.int64), mask=~needed[own])
    return pa.table({"id": ids[own], "tie": ties[own], "start": start[own], "end": (start + windows)[own] + length - 1, "hash": place})


def _different_passages(docs: DataFrame, needed: DataFrame, length: int) -> DataFrame:
    """The passages at the places ``needed`` (``hash``) with their bytes, and by chance a few more."""
    screen = docs.sparkSession.sparkContext.broadcast(_bit_table(needed))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, first, columns in _placed_passages(batches, length):
            wanted = _in_table(screen.value, _place_hash(*columns[1:4]))
            first, columns = first[wanted], columns[:, wanted]
            texts = [data[a:b] for a, b in zip(first.tolist(), (first + columns[4] + length - 1).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(texts, pa.binary())], ["mark", "id", "tie", "start", "windows", "passage"])

    return docs.mapInArrow(cut, "mark long, id long, tie long, start long, windows long, passage binary")


def _may_repeat_inside(passage: bytes, windows: int) -> bool:
    """Whether what all windows of a passage share stands in it once more; without that, no two of them are equal."""
    length = len(passage) - windows + 1
    return windows > 1 and (windows > length or passage.find(passage[windows - 1 : length], windows) >= 0)


def repeated_windows(rows: pa.Table, length: int) -> pa.Table:
    """The bytes of these passages in strings that start further up, among all passages with their marks."""
    rows = rows.sort_by([("id", "ascending"), ("tie", "ascending"), ("start", "ascending")])
    first: dict[bytes, int] = {}
    known = np.array([first.setdefault(text, i) for i, text in enumerate(rows["passage"].to_pylist())], np.int64)
    ids, ties, start, windows = (rows[c].to_numpy() for c in ("id", "tie", "start", "windows"))
    # A row that stands at the same place as the first one is a repeated row, not a repeated passage.
    again = (ids != ids[known]) | (ties != ties[known]) | (start != start[known])

    # Passages that differ under one mark stand in a row, in order of their places, each with a separator.
    own = np.fromiter(first.values(), np.int64, len(first))
    _, mark, several = np.unique(rows["mark"].to_numpy()[own], return_inverse=True, return_counts=True)
    differ = (several[mark] > 1) | np.fromiter(map(_may_repeat_inside, first, windows[own].tolist()), bool, len(own))
    own = own[differ]
    data = np.frombuffer(b"".join(text + SEPARATOR for text in compress(first, differ)), np.uint8)
    begin = np.cumsum(windows[own] + length) - windows[own] - length
    step = np.zeros(len(data) + 1, np.int64)
    step[begin] = 1
    step[begin + windows[own]] = -1
    repeated = RunIndex(data).repeats(length) & (np.cumsum(step)[:-1] == 1) if len(data) else np.zeros(0, bool)
    edges = np.flatnonzero(np.diff(np.r_[False, repeated, False]))
    left, right = edges[::2], edges[1::2]
    passage = np.searchsorted(begin, left, side="right") - 1
    row, moved = own[passage], start[own][passage] - begin[passage]

    whole = rows.filter(pa.array(again))
    ends = whole["start"].to_numpy() + whole["windows"].to_numpy() + length - 1
    return pa.table(
        {
            "id": np.r_[ids[row], whole["id"].to_numpy()],
            "tie": np.r_[ties[row], whole["tie"].to_numpy()],
            "start": np.r_[left + moved, whole["start"].to_numpy()],
            "end": np.r_[right + moved + length - 1, ends],
        }
    )


def _at_marks(rows: DataFrame, compare: Callable[[pa.Table, int], pa.Table], length: int, schema: str) -> DataFrame:
    """Apply ``compare`` to the rows of several marks at a time, each with all its rows."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < INDEX_BYTES:
                continue
            table = pa.Table.from_batches(held)
            mark = table["mark"].to_numpy()
            whole = int(np.searchsorted(mark, mark[-1]))  # the last mark may go on in the next batch
            yield from compare(table.slice(0, whole), length).to_batches()
            held = table.slice(whole).to_batches()
            size = sum(b.nbytes for b in held)
        if held:
            yield from compare(pa.Table.from_batches(held), length).to_batches()

    return rows.repartition("mark").sortWithinPartitions("mark").mapInArrow(join, schema)


def _repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``id``, ``tie``, ``start`` and ``end`` of all stretches to remove; they may overlap."""
    span = "id long, tie long, start long, end long"
    compared = staged(_at_marks(_digests(docs, length), compared_digests, length, f"{span}, hash long"), "repeated_passages")
    different = _different_passages(docs, compared.filter("hash IS NOT NULL").select("hash"), length)
    return compared.filter("hash IS NULL").drop("hash").unionByName(_at_marks(different, repeated_windows, length, span))


def _without(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, list[dict[str, int]]]:
    """``text`` without the bytes in ``spans``, and what was removed as separate runs."""
    runs: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1]["end"]:
            runs[-1]["end"] = max(runs[-1]["end"], end)
        else:
            runs.append({"start": start, "end": end})
    edges = [0, *(x for run in runs for x in (run["start"], run["end"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), runs


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (runs of bytes) and ``kept`` (the other bytes) for every row of ``docs``.

    A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a
    document with a smaller ``doc_id``, or further up in the same text.  Overlapping
    strings count, and none crosses the end of a text.  A cut may fall inside a
    character, so ``kept`` is binary.

    Null texts are empty, and texts shorter than ``length`` stay whole.  Rows without a
    ``doc_id`` come after all others.  Texts that share a ``doc_id`` have an order of
    their own, and repeated rows count as one document with one result.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("tie"), text.alias("text"))
    spans = _repeated_spans(docs, length).groupBy("id", "tie").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                texts = part["text"].cast(pa.binary()).to_pylist()
                spans = [[(s["start"], s["end"]) for s in x or ()] for x in part["spans"].to_pylist()]
                kept, runs = zip(*map(_without, texts, spans), strict=True)
                sizes = pa.array([len(t) for t in texts], pa.int64())
                removed = pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                yield pa.RecordBatch.from_arrays([part["id"], sizes, removed, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    out = docs.join(spans, ["id", "tie"], "left").select("id", "text", "spans")
    out = out.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
