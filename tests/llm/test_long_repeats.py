import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from talentgrid.llm import jobs, long_repeats
from talentgrid.llm.long_repeats import compared_digests, passages, remove_repeats
from talentgrid.llm.run_index import SEPARATOR, RunIndex, eight_bytes, suffix_order
from talentgrid.sources.tables import read_table
from tests.llm.rows import clashing, documents


def expected(rows, length):
    """What stays of each text, by remembering every string of ``length`` bytes in order."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = True
            seen.add(data[i : i + length])
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).tolist()
        out[doc_id] = (len(data), list(zip(edges[::2], edges[1::2], strict=True)), bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def found(df):
    return {r.doc_id: (r.n_bytes, [(s.start, s.end) for s in r.removed], bytes(r.kept)) for r in df.collect()}


@pytest.mark.parametrize("seed", range(30))
def test_index_finds_repeats_like_a_set(seed):
    rng = random.Random(seed)
    letters = rng.choice([b"a", b"ab", b"abcd\x00"])
    text = b"".join(bytes(rng.choices(letters, k=rng.randint(0, 60))) + SEPARATOR for _ in range(rng.randint(1, 6)))
    data, length = np.frombuffer(text, np.uint8), rng.choice([1, 3, 9, 20])
    assert suffix_order(data, eight_bytes(data)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    repeated, seen = RunIndex(data).repeats(length), set()
    for i in range(len(text) - length + 1):
        assert repeated[i] == (text[i : i + length] in seen)
        seen.add(text[i : i + length])


def test_index_of_a_repetitive_text_is_small():
    data = np.frombuffer(b"a line that many documents share\n" * 2000 + SEPARATOR, np.uint8)
    assert len(RunIndex(data).start) < 100


def test_passages_cover_every_window_once():
    texts = [b"short", bytes(random.Random(3).choices(b"abc ", k=900)), b"", b"x" * 300]
    mark, first, count = passages(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]), 100)
    windows = [p for a, n in zip(first.tolist(), count.tolist(), strict=True) for p in range(a, a + n)]
    assert windows == [5 + p for p in range(801)] + [905 + p for p in range(201)]


def test_bytes_are_needed_only_where_passages_differ():
    # mark, digest, id, whether windows may repeat inside; one row stands there twice
    rows = [(1, 5, 9, False), (1, 5, 3, False), (1, 5, 3, False), (2, 6, 4, False), (2, 8, 2, False), (2, 6, 1, False), (3, 7, 8, True), (4, None, 5, False), (6, 7, 6, False)]
    mark, digest, ids, inside = (list(c) for c in zip(*rows, strict=True))
    same = pa.array([0] * len(rows), pa.int64())
    table = pa.table({"mark": mark, "id": ids, "tie": same, "start": same, "windows": pa.array([10] * len(rows), pa.int64()), "inside": inside, "digest": pa.array(digest, pa.int64())})
    found = compared_digests(table, 100).to_pylist()
    assert sorted(r["id"] for r in found if r["hash"] is None) == [4, 5, 9]
    assert sorted(r["id"] for r in found if r["hash"] is not None) == [1, 2, 8]
    assert {(r["start"], r["end"]) for r in found} == {(0, 109)}


def test_removes_what_starts_earlier(spark, monkeypatch):
    rng = random.Random(5)
    shared = ["".join(rng.choices("abcdefgh äßλ語", k=rng.randint(60, 400))) for _ in range(12)]
    rows = []
    for doc_id in range(80):
        parts = ["".join(rng.choices("abcdefgh ", k=rng.randint(0, 200)))]
        for _ in range(rng.randint(0, 4)):
            text = rng.choice(shared)
            parts += [text[rng.randint(0, 30) : len(text) - rng.randint(0, 30)], rng.choice(["", " ", "zz"])]
        rows.append((doc_id * 3, "".join(parts)))
    rows += [(1, "a" * 5000), (4, "a" * 99), (5, "a" * 100), (7, ""), (8, None), (10, rows[-1][1]), (11, "ab" * 3000)]
    monkeypatch.setattr(long_repeats, "INDEX_BYTES", 5000)
    monkeypatch.setattr(long_repeats, "REMEMBERED", 20)
    assert found(remove_repeats(clashing(documents(spark, rows)))) == expected(rows, 100)
    assert found(remove_repeats(documents(spark, rows), 30)) == expected(rows, 30)


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    text = "".join(random.Random(8).choices("abcdefgh ", k=300))
    rows = remove_repeats(documents(spark, [(None, text), (2, text), (2, text)])).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in rows) == [(0, 0), (2, 300), (2, 300)]
    assert remove_repeats(documents(spark, [])).count() == 0


def test_stored_documents(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in read_table(spark, sf0001, "documents").collect()]
    want = {d: (n, sum(b - a for a, b in s), len(s), hashlib.sha256(k).hexdigest()) for d, (n, s, k) in expected(docs, 100).items()}
    assert {r[0]: tuple(r)[1:] for r in jobs.long_repeats(spark, sf0001).collect()} == want
