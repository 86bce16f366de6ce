"""The whole corpus pipeline on small made-up documents."""

import random

from corpus_pipeline import run
from tests.llm.rows import documents


def stored(spark, rows, folder):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_pipeline_keeps_one_of_each_text_and_packs_it_whole(spark, tmp_path):
    rng = random.Random(11)

    def prose(n):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    clean = [(i, prose(rng.randint(40, 300)), rng.choice(["web", "books", None])) for i in range(60)]
    copies = [(100 + i, clean[i][1].replace(" ", "  "), "web") for i in range(5)]
    near = [(200 + i, clean[i][1] + " end", "web") for i in range(10, 15)]
    repetitive = [(300, "the same words again and again " * 40, "web"), (301, "short", "web"), (302, None, "web"), (None, "", None)]
    pieces = run(spark, stored(spark, clean + copies + near + repetitive, tmp_path)).collect()
    ids = {p["doc_id"] for p in pieces}
    assert ids and ids <= {i for i, *_ in clean}
    taken = {}
    for p in pieces:
        taken[p["doc_id"]] = taken.get(p["doc_id"], 0) + p["length"]
    size = {p["doc_id"]: p["doc_tokens"] for p in pieces}
    assert all(taken[i] in (size[i], 2 * size[i]) for i in ids)


def test_pipeline_of_an_empty_table(spark, tmp_path):
    assert run(spark, stored(spark, [], tmp_path)).count() == 0
