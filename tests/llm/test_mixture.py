import random

import pytest
from pyspark.sql import functions as F

from talentgrid.llm.mixture import mix_sources, mixed_documents, source_targets
from tests.llm.rows import clashing, documents


def shared_by_rounds(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Targets by sharing what is left again and again, in code-point order with null last."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, target = share * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full
    return target


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(5)
    for n in (1, 2, 7, 12):
        sizes = {f"s{i}": rng.randrange(1, 1000) for i in range(n)} | ({None: 40} if n % 2 else {})
        rows = spark.createDataFrame([(s, v) for s, v in sizes.items()], "source string, size long")
        got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
        assert got == pytest.approx(shared_by_rounds(sizes))


def test_mixture_comes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(1) * 5 % 900)), rng.choice(["a", "a", "a", "b", "é", None])) for i in range(600)]
    rows += [(601, None, "b"), (602, "", "c"), (None, "one two", "a"), (5, rows[5][1], rows[5][2])]
    docs = clashing(documents(spark, rows))
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    for source in {r["source"] for r in got}:
        mine = [r for r in got if r["source"] == source]
        assert sum(r["size"] for r in mine) == mine[0]["source_size"]
        assert abs(sum(r["size"] * r["copies"] for r in mine) - mine[0]["target"]) <= 0.02 * mine[0]["source_size"] + 3
        assert all(0 <= r["copies"] <= 2 for r in mine)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    taken = mixed_documents(docs)
    assert taken.columns == docs.columns
    assert taken.count() == sum(r["copies"] for r in got)
    counts = {r["doc_id"]: r["count"] for r in taken.filter("doc_id > 5").groupBy("doc_id").agg(F.count("*").alias("count")).collect()}
    assert counts == {r["doc_id"]: r["copies"] for r in got if r["doc_id"] and r["doc_id"] > 5 and r["copies"]}


def test_empty_table(spark):
    docs = documents(spark, [])
    assert mix_sources(docs).count() == 0
    assert mixed_documents(docs).columns == docs.columns


def test_rows_without_an_id_are_chosen_one_by_one(spark):
    from talentgrid.llm.mixture import mix_sources
    from tests.llm.rows import documents

    rows = mix_sources(documents(spark, [(None, f"word {i}") for i in range(400)])).collect()
    taken = sum(r["size"] * r["copies"] for r in rows)
    assert abs(taken - rows[0]["target"]) < 0.05 * rows[0]["target"]
