import os
import zlib

from talentgrid.llm.toxicity import score_toxicity
from tests.llm.rows import clashing, documents


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    found = score_toxicity(docs, labels)
    rows = found.join(labels, "doc_id").collect()
    assert found.count() == docs.count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r["held_out"]]
    toxic, clean = [r for r in held if r["toxic"]], [r for r in held if not r["toxic"]]
    assert sum(r["predicted"] for r in toxic) >= 0.65 * len(toxic)
    assert sum(r["predicted"] for r in clean) <= 0.02 * len(clean)


def test_odd_rows(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None), (3, 0)], "doc_id long, toxic int")
    rows = [(i, "you awful fool " * 3 if i % 2 else "a quiet river bank") for i in range(40)]
    docs = clashing(documents(spark, [*rows, rows[1], (50, None), (51, ""), (None, "x"), (52, "fool " * 30_000)]))
    got = score_toxicity(docs, labels).collect()
    assert len(got) == 45 and all(0 <= r["score"] <= 1 for r in got)
    assert all(r["predicted"] == r["doc_id"] % 2 for r in got if r["doc_id"] is not None and r["doc_id"] < 40)
    assert {r["score"] for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(documents(spark, []), labels).count() == 0
