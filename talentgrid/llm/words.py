"""Splitting batches of texts into numbered words, inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in groups of about so many bytes; a longer text is a group of its own.
GROUP_BYTES = 4_000_000


def groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of at most about ``size`` bytes with nulls as empty texts."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        start = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, start + size, side="right")))
        yield pc.fill_null(texts.slice(first, last - first), "")
        first = last


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number of every word in order, how many words each text has, and the words by number.

    A word is a run of characters other than ASCII white space.
    """
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    codes, words = coded.indices.to_numpy(), coded.dictionary
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0  # white space at an end of a text leaves an empty string
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    real = full[codes] if len(codes) else np.zeros(0, bool)
    text = np.repeat(np.arange(len(texts)), counts)
    return codes[real], np.bincount(text[real], minlength=len(texts)).astype(np.int64), words
