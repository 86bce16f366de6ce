"""A persistent table of every posting's versions and the time each was in force.

The table keeps the distinct sightings of all batches.  A batch that arrives adds its
own sightings and restates the versions of the postings it names; all others keep
theirs.  Late sightings therefore split, extend or renumber versions just as if
they had come in order, and a batch that comes again changes nothing.
"""

from __future__ import annotations

import time
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentgrid.functions.time import utc_day_start
from talentgrid.operators.events import retyped
from talentgrid.schemas import RAW_POSTING
from talentgrid.sources.postings_io import path_exists
from talentgrid.sources.stage import staged

SIGHTINGS = T.StructType([T.StructField("posting_id", T.StringType()), T.StructField("event_time", T.TimestampType()), T.StructField("_raw", RAW_POSTING)])
CONTENT = ["url", "title", "company", "jd_text", "salary_raw", "location", "posted_date", "seniority_raw"]


def posting_versions(sightings: DataFrame) -> DataFrame:
    """Versions from sightings (``posting_id``, ``event_time``, ``_raw``): unbroken runs of equal content.

    Of several sightings at one time the one with the greatest raw content counts.
    ``fetched_at`` is no part of the content.

    A posting may hold a large share of all sightings, so runs are numbered within each
    UTC day first, and one row per posting and day joins the days.  Texts stay out of
    this; every version picks up its own at the end.
    """
    winners = sightings.groupBy("posting_id", "event_time").agg(F.max("_raw").alias("_raw"))
    typed = retyped(winners, "_raw", keep=("event_time",))
    digest = F.sha2(F.to_json(F.struct(*CONTENT), {"ignoreNullFields": "false"}), 256)
    typed = staged(typed.select("posting_id", "event_time", digest.alias("_content"), *CONTENT), "sightings")

    in_day = Window.partitionBy("posting_id", "_day").orderBy("event_time")
    turn = F.coalesce((F.lag("_content").over(in_day) != F.col("_content")).cast("int"), F.lit(0))
    times = typed.select("posting_id", "event_time", "_content", utc_day_start(F.col("event_time")).alias("_day")).withColumn("_turn", turn)
    days = times.groupBy("posting_id", "_day").agg(
        F.min_by("_content", "event_time").alias("_first"), F.max_by("_content", "event_time").alias("_last"), F.sum("_turn").alias("_turns")
    )
    by_day = Window.partitionBy("posting_id").orderBy("_day")
    begins = F.coalesce((F.lag("_last").over(by_day) != F.col("_first")).cast("int"), F.lit(1))
    earlier = F.coalesce(F.sum("_turns").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.withColumn("_begins", begins).withColumn("_base", earlier + F.sum("_begins").over(by_day)).select("posting_id", "_day", "_base")

    numbered = times.withColumn("_run", F.sum("_turn").over(in_day)).join(days, ["posting_id", "_day"])
    versions = numbered.groupBy("posting_id", (F.col("_base") + F.col("_run")).cast("int").alias("version")).agg(
        F.min("event_time").alias("event_time"), F.count(F.lit(1)).alias("n_sightings")
    )
    following = versions.select("posting_id", (F.col("version") - 1).alias("version"), F.col("event_time").alias("valid_to"))
    return (
        versions.join(following, ["posting_id", "version"], "left")
        .join(typed, ["posting_id", "event_time"])
        .select("posting_id", "version", F.col("event_time").alias("valid_from"), "valid_to", "n_sightings", *CONTENT)
    )


class PostingHistory:
    """The table below ``path``.  Batches are merged by one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.sightings_path, self.versions_path = f"{path.rstrip('/')}/sightings", f"{path.rstrip('/')}/versions"

    def read(self) -> DataFrame:
        """All versions in force at some time, each posting as it was last restated."""
        if not path_exists(self.spark, self.versions_path):
            return posting_versions(self.spark.createDataFrame([], SIGHTINGS))
        stated = self.spark.read.parquet(self.versions_path).drop("batch_id")
        last = stated.groupBy("posting_id").agg(F.max("_stated").alias("_stated"))
        return stated.join(last, ["posting_id", "_stated"], "left_semi").drop("_stated")

    def merge(self, valid_events: DataFrame, batch_id: str) -> bool:
        """Add a batch of valid events; returns False if it was added before.

        A merge that was cut short can be repeated: sightings count once however often
        they are stored, and each attempt restates its postings anew.
        """
        folder = f"batch_id={quote(batch_id, safe='')}"
        if path_exists(self.spark, f"{self.versions_path}/{folder}/_SUCCESS"):
            return False
        valid_events.select(*SIGHTINGS.names).distinct().write.mode("append").parquet(f"{self.sightings_path}/{folder}")
        named = self.spark.read.schema(SIGHTINGS).parquet(f"{self.sightings_path}/{folder}").select("posting_id").distinct()
        known = self.spark.read.schema(SIGHTINGS).parquet(self.sightings_path)
        restated = posting_versions(known.join(named, "posting_id", "left_semi").select(*SIGHTINGS.names))
        restated.withColumn("_stated", F.lit(time.time_ns())).write.mode("append").parquet(f"{self.versions_path}/{folder}")
        return True
