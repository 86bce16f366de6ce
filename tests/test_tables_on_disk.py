"""What runs leave behind: rejects, catalog tables, logs and snapshots, and reading them again."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from talentgrid import runs
from talentgrid.operators.validation import validate_postings
from talentgrid.plans import batch
from talentgrid.schemas import PUBLISHED, RAW_FIELDS, RAW_POSTING
from talentgrid.sources import postings_io


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def stored(row, reasons, *first):
    return (*first, tuple(sorted(reasons)), *(row[c] for c in RAW_FIELDS))


def test_published_tables_agree_and_keep_their_types(spark, sf001, tmp_path):
    rows = runs.published_marts_reload(spark, sf001, str(tmp_path / "first"), "published_test").collect()
    assert len(rows) > 5 and all(r.consistent for r in rows)
    assert [r.n_premium for r in rows if r.role == "other"] == [None]
    flat = Counter(map(tuple, runs.flat_postings(spark, sf001).collect()))
    tables = postings_io.published_tables(spark, "published_test")
    assert Counter(map(tuple, tables["flat_postings"].collect())) == flat
    assert all([(f.name, f.dataType) for f in tables[n].schema] == [(f.name, f.dataType) for f in s] for n, s in PUBLISHED.items())


def test_batch_run_replaces_published_tables(spark, sf0001, sf001, tmp_path):
    runs.published_marts_reload(spark, sf001, str(tmp_path / "old"), "replaced_test")
    runs.batch_marts_run(spark, sf0001, str(tmp_path / "new"), database="replaced_test")
    tables = postings_io.published_tables(spark, "replaced_test")
    assert tables["flat_postings"].count() == runs.posting_validation(spark, sf0001, rejected_path=str(tmp_path / "rejected")).count()
    assert all(r.consistent for r in batch.reconcile(tables).collect())
    spark.sql("DROP TABLE replaced_test.ai_salary_premium")
    with pytest.raises(ValueError, match="ai_salary_premium"):
        postings_io.published_tables(spark, "replaced_test")


# Made-up postings with everything that a text format may spoil.
TEXTS = ['commas, "quotes"', "line\nbreak\r\n", "資料工程師", "", None, "tab\t\\ back\\slash", "emoji 🙂"]


@pytest.fixture
def batch_rows(spark):
    return spark.createDataFrame([("104", f"id{i}", None, t, t, t, None, "", None, "3年", None) for i, t in enumerate(TEXTS)], RAW_POSTING)


def test_event_log_and_snapshot_round_trip(spark, batch_rows, tmp_path):
    log, clock = str(tmp_path / "log"), dt.datetime(2026, 3, 4, 5, 6, 7, 89)
    assert postings_io.replay_events(spark, log).count() == 0
    for _ in range(2):
        postings_io.append_events(batch_rows, log, F.lit(clock))
    want = Counter(map(tuple, batch_rows.collect()))
    replayed = postings_io.replay_events(spark, log)
    assert Counter(tuple(r)[1:] for r in replayed.collect()) == want + want
    assert {r.event_time for r in replayed.collect()} == {clock}
    for _ in range(2):
        postings_io.export_raw(batch_rows, str(tmp_path / "snapshot"))
    assert Counter(map(tuple, postings_io.scan_postings(spark, str(tmp_path / "snapshot"), "jsonl").collect())) == want


def test_json_array_and_lines_with_numbers_and_missing_fields(spark, tmp_path):
    rows = [{"source": "104", "source_job_id": 123, "title": "工程師\n二"}, {"source": "cake", "source_job_id": "a/b", "extra": 1}]
    (tmp_path / "a.json").write_text(json.dumps(rows, indent=1))
    (tmp_path / "a.jsonl").write_text("\n".join(json.dumps(r) for r in rows) + "\n")
    for fmt in ("json", "jsonl"):
        got = postings_io.scan_postings(spark, str(tmp_path / f"a.{fmt}"), fmt)
        assert got.columns == RAW_FIELDS
        assert [(r.source, r.source_job_id, r.title) for r in got.collect()] == [("104", "123", "工程師\n二"), ("cake", "a/b", None)]
        assert validate_postings(got).valid.count() == 2


def test_collections_are_stamped_with_the_clock(spark, sf0001, tmp_path):
    clock = dt.datetime(2026, 2, 3, 4, 5, 6)
    postings = runs.board_payload_collection(spark, sf0001, str(tmp_path / "board"), clock)
    assert {r.fetched_at for r in postings.select("fetched_at").distinct().collect()} == {clock}
    pages = runs.page_collection(spark, sf0001, str(tmp_path / "pages"), clock)
    for name, df in (("board", postings), ("pages", pages)):
        logged = postings_io.replay_events(spark, str(tmp_path / name / "events"))
        assert logged.count() == df.count() > 0
        assert {r.event_time for r in logged.select("event_time").distinct().collect()} == {clock}
