"""Sets of five-word shingles as sorted 64-bit hashes, inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from talentgrid.llm.words import numbered_words

WIDTH = 5
#: The fewest counts in the outline of a set; larger sets have one for two to four shingles.
OUTLINE = 128
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of every text, ascending, and how many each text has.

    Letters A to Z count as lower case.  A text with fewer than five words has its
    whole word sequence as one shingle, and one without words has none.
    """
    codes, counts, known = numbered_words(pc.ascii_lower(texts))
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, known.to_pylist()), np.uint64, len(known))[codes]
    width = np.minimum(counts, WIDTH)
    sets = np.where(counts > 0, counts - width + 1, 0)
    ends = np.cumsum(sets)
    first = np.repeat(np.cumsum(counts) - counts, sets) + np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sets, sets)
    width = np.repeat(width, sets)
    value = width.astype(np.uint64)
    for k in range(WIDTH):
        inside = width > k
        value = mixed(value * _STEP + np.where(inside, words[np.where(inside, first + k, 0)], np.uint64(0))) if len(words) else value
    keep = np.ones(len(value), bool)
    for start, end in zip((ends - sets).tolist(), ends.tolist(), strict=True):
        value[start:end].sort()
        if end > start:
            keep[start + 1 : end] = value[start + 1 : end] != value[start : end - 1]
    kept = np.r_[0, np.cumsum(keep)]
    return value[keep], kept[ends] - kept[ends - sets]


def set_digests(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    total = np.r_[np.uint64(0), np.cumsum(mixed(sets + _STEP), dtype=np.uint64)]
    ends = np.cumsum(counts)
    return mixed(total[ends] - total[ends - counts] + counts.astype(np.uint64)).astype(np.int64)


def as_binary(sets: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.r_[0, np.cumsum(counts)].astype(np.int32) * 8
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(sets))])


def outlines(sets: np.ndarray, counts: np.ndarray) -> pa.Array:
    """For every set, how many of its shingles fall into each part of all hashes, in order.

    Two sets are never closer than their outlines: merging shingles can only add to
    what they share and take from what they have together.
    """
    bits = np.maximum(int(np.log2(OUTLINE)), np.log2(np.maximum(counts, 2)).astype(np.int64) - 1)
    sizes = 1 << bits
    ends = np.cumsum(sizes)
    place = (sets >> np.repeat((64 - bits).astype(np.uint64), counts)).astype(np.int64) + np.repeat(ends - sizes, counts)
    table = np.bincount(place, minlength=int(sizes.sum())).astype(np.uint16)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(np.r_[0, ends].astype(np.int32) * 2), pa.py_buffer(table)])


def read_outlines(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint16).astype(np.int32) for x in column]


def folded(outline: np.ndarray, size: int) -> np.ndarray:
    """The outline with fewer counts, each the sum of neighbours."""
    return outline if len(outline) == size else outline.reshape(size, -1).sum(1)


def outline_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The Jaccard distance of equally long outlines: at most that of their sets."""
    return 1 - np.minimum(a, b).sum(-1) / np.maximum(1, np.maximum(a, b).sum(-1))
