import random
import re

import numpy as np
import pyarrow as pa

from talentgrid.llm.repetition import clean_documents, longest_repeats, measure, repetition_report
from tests.llm.rows import clashing, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_comparison(words):
    """The longest passage from each word that occurs again, by trying all pairs."""
    out = [0] * len(words)
    for i in range(len(words)):
        for j in range(len(words)):
            k = 0
            while i != j and max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            out[i] = max(out[i], k)
    return out


def test_longest_repeats_equal_pairwise_comparison():
    rng = random.Random(4)
    for case in range(60):
        texts = [[rng.randrange(rng.choice([1, 2, 5, 30])) for _ in range(rng.choice([0, 1, 2, 9, 40]))] for _ in range(5)]
        if case % 3 == 0:
            texts[2] = texts[1] * 3
        got = longest_repeats(np.array(sum(texts, []), np.int64), np.array([len(t) for t in texts]), 1 + case % 6)
        want = [k if k >= 1 + case % 6 else 0 for t in texts for k in by_comparison(t)]
        assert got.tolist() == want


def base_counts(text):
    words = WORD.findall(text or "")
    lines = (text or "").split("\n")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    dup = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")), "n_dup_lines": dup, "n_repeat_words": len(inside)}


def texts():
    rng = random.Random(8)
    out = [None, "", " ", "\n\n", "a", "a\n a\na\n\xa0\n\xa0", "x\x85y\x1cz a", "é# ü*|<", "tag " * 500]
    for _ in range(60):
        n = rng.choice([5, 30, 200])
        out.append("".join(rng.choice(["on", "the", "hill", "ñandú", "b", "c#"]) + rng.choice([" ", " ", "\n", "  ", "\t"]) for _ in range(n)))
    return out


def test_counts_equal_plain_loops():
    got = measure(pa.array(texts(), pa.string())).to_pylist()
    for text, row in zip(texts(), got, strict=True):
        assert {k: row[k] for k in base_counts(text)} == base_counts(text), text


def test_verdicts(spark):
    rng = random.Random(6)

    def prose(n):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    passage = prose(120)
    rows = [(1, prose(300)), (2, "too short"), (3, None), (4, prose(40) + " " + prose(12) * 1), (5, f"{passage} {prose(1500)} {passage}"), (6, "again and again " * 40)]
    rows += [(7, prose(20_000)), (1, prose(300))]
    docs = clashing(documents(spark, rows))
    found = {(r["doc_id"], r["base_failed"], r["kept"]) for r in repetition_report(docs).collect()}
    assert found == {(1, False, True), (2, True, False), (3, True, False), (4, False, True), (5, False, False), (6, True, False), (7, False, True)}
    kept = clean_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 1, 4, 7]
    assert repetition_report(documents(spark, [])).count() == 0
