"""Continuous jobs over the posting event stream.

All of them read the event log with Structured Streaming, keep progress in a
checkpoint folder, and write to sinks that make a restart lose and repeat
nothing:

* append-only fact tables use the file sink (exactly-once by its own log);
* the current-postings table is upserted per micro-batch through
  ``PostingStateTable``, whose ledger makes a replayed epoch a no-op;
* windowed and per-role aggregates keep their state in the state store and
  rewrite their (small) result table after each micro-batch.

Enrichment is the same row-local projection as in batch, so a stream's
output equals the batch result over the same events however the stream is
split into micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.functions.time import utc_day_start
from talentgrid.operators import marts as mart_ops
from talentgrid.operators.enrich import Enricher, explode_posting_skills, flat_columns
from talentgrid.operators.events import first_sightings, raw_content
from talentgrid.operators.validation import validate_postings
from talentgrid.sources.upsert import PostingStateTable

ALL_EVENTS = "\u0000all"


@dataclass
class StreamPaths:
    """Output table and checkpoint folder of one continuous job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def _run(writer, available_now: bool = True, processing_time: str | None = None):
    """Start a stream; with ``available_now`` process what is there and stop."""
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def valid_event_postings(events: DataFrame) -> DataFrame:
    """Valid postings of an event stream, with ``event_time`` and raw content kept."""
    flat = events.select("event_time", "posting.*").withColumn("_raw", raw_content())
    return validate_postings(flat, "quarantine", keep=("event_time", "_raw")).valid


def normalized_append(events: DataFrame, enricher: Enricher, paths: StreamPaths, available_now: bool = True):
    """Append one flat row per valid event (with its ``event_time``) to a Parquet fact table."""
    normalized = enricher.normalize(valid_event_postings(events), keep=("event_time",))
    rows = normalized.select(*flat_columns(("event_time",)), F.size("skills").alias("skill_count"))
    writer = rows.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint).option("path", paths.output)
    return _run(writer.outputMode("append"), available_now)


def latest_postings_upsert(events: DataFrame, table: PostingStateTable, paths: StreamPaths, available_now: bool = True):
    """Upsert every micro-batch into the current-postings table keyed by ``posting_id``."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        table.merge(valid_event_postings(batch), f"epoch-{epoch_id}")

    writer = events.writeStream.foreachBatch(merge).option("checkpointLocation", paths.checkpoint)
    return _run(writer, available_now)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def window_skill_counts(events: DataFrame, enricher: Enricher, paths: StreamPaths, available_now: bool = True):
    """Skill mentions per role in daily UTC windows, late events included.

    One streaming aggregation: each event contributes one row per tagged skill
    plus one ``all events`` row, so the role totals come from the same state.
    No watermark is set, so no late event is ever dropped; the state is
    bounded by days x roles x skills.
    """
    normalized = enricher.normalize(valid_event_postings(events), keep=("event_time",))
    keys = normalized.select(
        utc_day_start(F.col("event_time")).alias("window_start"),
        "role",
        F.explode(F.concat(F.transform("skills", lambda s: s["skill_id"]), F.array(F.lit(ALL_EVENTS)))).alias("skill_id"),
    )
    counts = keys.groupBy("window_start", "role", "skill_id").agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(paths.output))
        .option("checkpointLocation", paths.checkpoint)
    )
    return _run(writer, available_now)


def read_window_skill_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    counts = spark.read.parquet(paths.output)
    totals = counts.filter(F.col("skill_id") == ALL_EVENTS).select(
        "window_start", "role", F.col("n").alias("role_events")
    )
    return (
        counts.filter(F.col("skill_id") != ALL_EVENTS)
        .join(totals, ["window_start", "role"], "left")
        .select("window_start", "role", "skill_id", F.col("n").alias("n_events"), "role_events")
    )


def collect_sightings(events: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Append every valid sighting of the stream to a Parquet table."""
    writer = valid_event_postings(events).select("posting_id", "event_time", "_raw").writeStream.format("parquet")
    writer = writer.option("checkpointLocation", paths.checkpoint).option("path", paths.output)
    return _run(writer.outputMode("append"), available_now)


def read_first_sightings(spark: SparkSession, paths: StreamPaths, horizon: timedelta = timedelta(days=7)) -> DataFrame:
    """The sightings collected so far without repeats within ``horizon``.

    They are picked on reading, since a late event may be earlier than one that
    was already there.  So the result doesn't depend on how the stream was cut.
    """
    return first_sightings(spark.read.parquet(paths.output), horizon)


def role_penetration(events: DataFrame, enricher: Enricher, paths: StreamPaths, available_now: bool = True):
    """Per-role posting and AI-inflected counts, kept current in the state store."""
    normalized = enricher.normalize(valid_event_postings(events), keep=("event_time",))
    counts = normalized.groupBy("role").agg(
        F.count(F.lit(1)).alias("n_postings"), F.count_if(F.col("ai_inflected")).alias("ai_inflected")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(paths.output))
        .option("checkpointLocation", paths.checkpoint)
    )
    return _run(writer, available_now)


def read_role_penetration(spark: SparkSession, paths: StreamPaths, roles: DataFrame) -> DataFrame:
    counts = spark.read.parquet(paths.output).withColumn(
        "ai_inflected_share", F.col("ai_inflected") / F.col("n_postings")
    )
    return mart_ops.with_role_labels(counts.select("role", "n_postings", "ai_inflected", "ai_inflected_share"), roles)


def marts_refresh(events: DataFrame, enricher: Enricher, roles: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Append normalized rows to a fact table and refresh the three marts after each batch.

    Each micro-batch writes its rows into its own ``epoch=`` partition, so a
    replayed epoch overwrites itself instead of adding rows twice.  The marts
    are then recomputed from the whole fact table and overwritten.
    """
    normalized = enricher.normalize(valid_event_postings(events), keep=("event_time",))
    facts_path = paths.table("facts")
    spark = events.sparkSession

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("epoch").parquet(facts_path)
        # A batch without valid events writes no file that a schema could be read from.
        facts = spark.read.schema(batch.schema).parquet(facts_path)
        flat = facts.select(*flat_columns(), F.size("skills").alias("skill_count"))
        posting_skills = explode_posting_skills(facts)
        mart_ops.role_ai_penetration(flat, roles).write.mode("overwrite").parquet(paths.table("role_ai_penetration"))
        mart_ops.ai_premium(flat, roles).write.mode("overwrite").parquet(paths.table("ai_salary_premium"))
        mart_ops.role_skill_demand(flat, posting_skills, roles).write.mode("overwrite").parquet(
            paths.table("role_skill_demand")
        )

    writer = normalized.writeStream.foreachBatch(refresh).option("checkpointLocation", paths.checkpoint)
    return _run(writer, available_now)
