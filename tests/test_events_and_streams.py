"""Event-log reductions, the upsert sink and the continuous jobs."""

import os
import tempfile
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from talentgrid import runs
from talentgrid.corpus import CorpusJobs
from talentgrid.operators.enrich import flatten_postings
from talentgrid.sources.postings_io import stream_table
from talentgrid.sources.upsert import PostingStateTable
from talentgrid.streaming import jobs as streams


@pytest.fixture(scope="module")
def events_rows(sf001):
    return pq.read_table(os.path.join(sf001, "posting_events.parquet")).to_pylist()


def test_upsert_table_without_batches_is_empty(spark):
    assert PostingStateTable(spark, tempfile.mkdtemp(prefix="upsert-new-")).read().count() == 0


def _split_events(spark, sf001, n_files):
    d = tempfile.mkdtemp(prefix="events-split-")
    events = spark.read.parquet(os.path.join(sf001, "posting_events.parquet"))
    parts = events.withColumn("_f", F.pmod(F.xxhash64("event_time", "posting"), F.lit(n_files)))
    for i in range(n_files):
        parts.filter(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(f"{d}/w{i}")
        (name,) = [f for f in os.listdir(f"{d}/w{i}") if f.endswith(".parquet")]
        os.rename(f"{d}/w{i}/{name}", f"{d}/part-{i}.parquet")
    return d, events.schema


def test_stream_equals_batch_across_restart(spark, sf001):
    d, schema = _split_events(spark, sf001, 4)
    live = tempfile.mkdtemp(prefix="events-live-")
    c = CorpusJobs(spark, sf001)
    paths = streams.StreamPaths(tempfile.mkdtemp(prefix="stream-append-"))
    # First two files, stop, then the rest arrive and the job restarts.
    for i in (0, 1):
        os.rename(f"{d}/part-{i}.parquet", f"{live}/part-{i}.parquet")
    streams.normalized_append(stream_table(spark, live, schema, 1), c.enricher, paths)
    for i in (2, 3):
        os.rename(f"{d}/part-{i}.parquet", f"{live}/part-{i}.parquet")
    streams.normalized_append(stream_table(spark, live, schema, 1), c.enricher, paths)
    got = spark.read.parquet(paths.output).select("event_time", "posting_id", "role", "skill_ids", "monthly_point")
    batch = flatten_postings(c.enricher.normalize(c.event_postings(), keep=("event_time",)), keep=("event_time",))
    want = batch.select("event_time", "posting_id", "role", "skill_ids", "monthly_point")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_marts_refresh_starts_with_a_batch_without_valid_events(spark, sf0001):
    events = spark.read.parquet(os.path.join(sf0001, "posting_events.parquet"))
    files = tempfile.mkdtemp(prefix="events-invalid-")
    no_source = events.withColumn("posting", F.col("posting").withField("source", F.lit(None).cast("string")))
    no_source.coalesce(1).write.mode("append").parquet(files)
    c = CorpusJobs(spark, sf0001)
    paths = streams.StreamPaths(tempfile.mkdtemp(prefix="stream-marts-"))
    streams.marts_refresh(stream_table(spark, files, events.schema, 1), c.enricher, c.roles, paths)
    assert spark.read.parquet(paths.table("role_skill_demand")).count() == 0


def test_streaming_penetration_equals_batch(spark, sf001):
    got = {r.role: (r.n_postings, r.ai_inflected) for r in runs.streaming_role_penetration(spark, sf001).collect()}
    c = CorpusJobs(spark, sf001)
    flat = flatten_postings(c.enricher.normalize(c.event_postings(), keep=("event_time",)))
    want = {
        r.role: (r.n, r.a)
        for r in flat.groupBy("role").agg(F.count(F.lit(1)).alias("n"), F.count_if("ai_inflected").alias("a")).collect()
    }
    assert got == want


def test_streaming_marts_equal_batch(spark, sf001):
    got = {(r.role, r.skill_id): r["count"] for r in runs.streaming_marts_refresh(spark, sf001).collect()}
    c = CorpusJobs(spark, sf001)
    norm = c.enricher.normalize(c.event_postings(), keep=("event_time",))
    facts = norm.select("role", F.explode("skills").alias("s")).groupBy("role", "s.skill_id").count()
    want = {(r.role, r.skill_id): r["count"] for r in facts.collect()}
    assert got == want


def test_window_counts_match_batch(spark, sf001):
    got = {(r.window_start, r.role, r.skill_id): (r.n_events, r.role_events) for r in runs.streaming_window_skill_counts(spark, sf001).collect()}
    c = CorpusJobs(spark, sf001)
    norm = c.enricher.normalize(c.event_postings(), keep=("event_time",)).withColumn(
        "w", F.date_trunc("day", F.col("event_time"))
    )
    totals = {(r.w, r.role): r["count"] for r in norm.groupBy("w", "role").count().collect()}
    facts = norm.select("w", "role", F.explode("skills").alias("s")).groupBy("w", "role", "s.skill_id").count()
    want = {(r.w, r.role, r.skill_id): (r["count"], totals[(r.w, r.role)]) for r in facts.collect()}
    assert got == want


def test_streaming_latest_equals_batch_latest(spark, sf001):
    batch = {
        r.posting_id: (r.event_time, r.title or "", r.company or "", r.salary_raw or "", r.jd_text or "")
        for r in runs.latest_postings(spark, sf001).collect()
    }
    streamed = {
        r.posting_id: (r.event_time, r.title, r.company, r.salary_raw, r.jd_text)
        for r in runs.streaming_latest_postings(spark, sf001).collect()
    }
    assert streamed == batch
