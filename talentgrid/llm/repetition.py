"""Rejecting texts that repeat themselves, by suffix arrays.

The suffixes of a text's word sequence are sorted, which brings repeated passages
together.  The longest common prefixes of neighbours in that order form intervals
of suffixes that share a passage; the innermost interval around a suffix gives the
longest passage that starts there and occurs again.  The union of these spans is
the union of all maximal repeated passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.words import groups, numbered_words

#: Repeated windows of this many words count against a text, at most 20 % of its words.
WINDOW, WINDOW_PERCENT = 5, 20
#: Passages of this many words or more may cover so many percent of the words, and be so long at most.
PASSAGE, PASSAGE_PERCENT, LONGEST = 10, 15, 100
LEAST_WORDS = 10
SYMBOLS = r"[#*$%&|<>]"
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_passage_words", "longest_repeat")


def _ranked(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorting order, where in it the equal keys of each element begin, and whether there are several."""
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
    size = np.diff(np.r_[starts, len(key)])
    return order, np.repeat(starts, size), np.repeat(size > 1, size)


def longest_repeats(words: np.ndarray, counts: np.ndarray, least: int) -> np.ndarray:
    """For each word: how long the longest passage is that starts there and occurs again in the same text.

    ``words`` numbers the words of several texts in a row, ``counts`` of them in
    each.  Passages shorter than ``least`` count as 0.  Suffixes are sorted by
    prefix doubling, and those with a unique prefix leave the sort early.
    """
    n = len(words)
    out = np.zeros(n, np.int64)
    if n < 2:
        return out
    end = np.repeat(np.cumsum(counts), counts)
    text = np.repeat(np.arange(len(counts)), counts)
    order, starts, several = _ranked(text * (int(words.max()) + 1) + words)
    rank = np.empty(n, np.int64)
    rank[order] = starts
    live = np.sort(order[several])
    levels, width, sharing = [rank.astype(np.int32)], 1, live
    while len(live):
        then = live + width
        inside = then < end[live]
        key = rank[live] * (n + 1) + np.where(inside, rank[np.where(inside, then, 0)] + 1, 0)
        order, starts, several = _ranked(key)
        live = live[order]
        old = rank[live]
        bucket = np.maximum.accumulate(np.where(np.r_[True, np.diff(old) != 0], np.arange(len(live)), 0))
        rank[live] = old + starts - bucket
        live = np.sort(live[several])
        width *= 2
        levels.append(rank.astype(np.int32))
        if width < least:
            sharing = live
    # Suffixes that share fewer than `width` words with any other are left out: their neighbours are, too.
    a = sharing[np.argsort(rank[sharing])]
    a, b = a[:-1], a[1:]
    common = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        x, y = a + common, b + common
        inside = (x < end[a]) & (y < end[b])
        x, y = np.where(inside, x, 0), np.where(inside, y, 0)
        common += np.where(inside & (levels[k][x] == levels[k][y]), 1 << k, 0)
    common[common < least] = 0
    np.maximum.at(out, a, common)
    np.maximum.at(out, b, common)
    return out


def covered(spans: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text: how many words lie in a span; ``spans`` gives the length of the one that starts at each word."""
    at = np.flatnonzero(spans)
    change = np.bincount(at, minlength=len(spans) + 1) - np.bincount(at + spans[at], minlength=len(spans) + 1)
    return per_text(np.cumsum(change)[: len(spans)] > 0, counts)


def per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    end = np.cumsum(counts)
    return total[end] - total[end - counts]


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """For each text: lines with a word that equal an earlier line."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten().dictionary_encode()
    real = pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy(zero_copy_only=False) > 0
    codes = lines.indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    text, codes = text[real[codes]], codes[real[codes]]
    different = np.unique(text * (len(real) + 1) + codes) // (len(real) + 1)
    return np.bincount(text, minlength=len(texts)) - np.bincount(different, minlength=len(texts))


def measure(texts: pa.Array) -> pa.StructArray:
    """The ``FIELDS`` of every text; a null text has no words."""
    parts = []
    for part in groups(texts):
        words, counts, known = numbered_words(part)
        chars = pc.utf8_length(known).to_numpy(zero_copy_only=False).astype(np.int64)
        repeats = longest_repeats(words, counts, WINDOW)
        passages = np.where(repeats >= PASSAGE, repeats, 0)
        longest = np.zeros(len(part), np.int64)
        np.maximum.at(longest, np.repeat(np.arange(len(part)), counts), repeats)
        symbols = pc.count_substring_regex(part, SYMBOLS).to_numpy(zero_copy_only=False)
        values = (counts, per_text(chars[words], counts), symbols, _repeated_lines(part), covered(repeats, counts), covered(passages, counts), longest)
        parts.append(pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in values], FIELDS))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(f, pa.int64()) for f in FIELDS]))


def repetition_measures(text: Column) -> Column:
    """A struct of ``FIELDS``, computed text by text."""

    @F.arrow_udf(", ".join(f"{f} long" for f in FIELDS))
    def measures(texts: pa.Array) -> pa.Array:
        return measure(texts)

    return measures(text)


def _verdict(m: Column) -> tuple[Column, Column]:
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > WINDOW_PERCENT * m["n_words"])
    passes = (100 * m["n_passage_words"] <= PASSAGE_PERCENT * m["n_words"]) & (m["longest_repeat"] <= LONGEST)
    return failed, ~failed & passes


def repetition_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    A text fails the base rules if it has under 10 words or more than 20 % of them
    in repeated five-word windows.  The suffix array further limits longer
    repeated passages: their share of the text, and the longest one.  Null and
    empty texts have no words and fail.  Every row is judged by itself, repeated
    ones alike; other columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select("doc_id", repetition_measures(F.col("text")).alias("m"))
    failed, kept = _verdict(F.col("m"))
    return rows.select("doc_id", "m.*", failed.alias("base_failed"), kept.alias("kept"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the repetition rules keep, with all their columns."""
    rows = docs.select(F.struct("*").alias("_row"), repetition_measures(F.col("text")).alias("_m"))
    return rows.filter(_verdict(F.col("_m"))[1]).select("_row.*")
