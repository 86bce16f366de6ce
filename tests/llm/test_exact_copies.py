import hashlib
import random
import re

from pyspark.sql import functions as F

from talentgrid.llm.exact_copies import chunk_id, chunks_of, find_copies, without_copies
from tests.llm.rows import clashing, documents


def rows():
    rng = random.Random(2)
    words = ["tall", "green", "river.", "stone;", "of", "light"]
    long = " ".join(rng.choice(words) for _ in range(9000))
    out = [(10, long), (4, long.replace(" ", "\n\t")), (11, long[:-1]), (12, "x" * 20000), (13, "x" * 20000), (14, "x" * 20001)]
    out += [(20, None), (21, ""), (22, " "), (23, "\n \n"), (24, " a"), (25, "a"), (26, "a b"), (27, "a b"), (28, "a b "), (29, "a  b ")]
    return out + [(40 + i, "same text here") for i in range(60)]


def test_groups_equal_normalised_texts(spark):
    data = rows()
    groups = {}
    for i, t in data:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in find_copies(clashing(documents(spark, data)).repartition(4)).collect()} == want


def test_chunks_rebuild_the_text(spark):
    docs = documents(spark, rows()).filter("text IS NOT NULL")
    assert docs.filter(F.array_join(chunks_of(F.col("text")), "") != F.col("text")).count() == 0


def test_identifiers_that_collide_are_replaced(spark):
    def weak(chunk, seed):
        return F.array(F.length(chunk).cast("long")) if seed < 2 else chunk_id(chunk, seed)

    docs = documents(spark, [(1, "abc"), (2, "abd"), (3, "abc")])
    assert {(r["doc_id"], r["keep_id"]) for r in find_copies(docs, weak).collect()} == {(1, 1), (2, 2), (3, 1)}


def test_repeated_rows_leave_one(spark):
    docs = clashing(documents(spark, [(1, "a b"), (1, "a b"), (1, "a  b"), (1, "other"), (2, "a b"), (None, "null id"), (None, "null id"), (3, None)]))
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r["doc_id"]), (r["text"] or "").replace("  ", " ")) for r in kept.collect()) == [("1", "a b"), ("1", "other"), ("3", ""), ("None", "null id")]
    found = find_copies(docs)
    assert found.filter("kept").count() == 4 and found.count() == 8


def test_empty_table(spark):
    assert find_copies(documents(spark, [])).count() == 0
    assert without_copies(documents(spark, [])).count() == 0
