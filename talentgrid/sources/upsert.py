"""An upsert sink for the current-postings table, keyed by ``posting_id``.

The table holds mergeable per-posting state (newest version, first and last
sighting, sighting count).  A merge reduces its batch to one row per posting
and appends these under the batch's own id; no other batch's rows are read or
written, so a merge costs as much as its batch, however large the table is.
Reading merges the batches.  The state aggregates are associative and
commutative, so batches may arrive in any split and any order.

A batch whose folder is marked complete is skipped when it comes again.  A
batch that was lost on its way is written again beside what is left of the
first attempt, and readers count each of its postings once.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentgrid.operators.events import merge_states, posting_state
from talentgrid.schemas import RAW_POSTING
from talentgrid.sources.postings_io import path_exists

STATE_SCHEMA = T.StructType(
    [
        T.StructField("posting_id", T.StringType()),
        T.StructField(
            "latest",
            T.StructType([T.StructField("t", T.TimestampType()), T.StructField("raw", RAW_POSTING)]),
        ),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("n_sightings", T.LongType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


class PostingStateTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def state_path(self) -> str:
        return f"{self.path}/state"

    def batch_path(self, batch_id: str) -> str:
        return f"{self.state_path}/batch_id={quote(batch_id, safe='')}"

    def read(self) -> DataFrame:
        """The merged state, one row per posting id."""
        if not path_exists(self.spark, self.state_path):
            return self.spark.createDataFrame([], STATE_SCHEMA).drop("batch_id")
        states = self.spark.read.schema(STATE_SCHEMA).parquet(self.state_path)
        # One shuffle serves both steps: a posting has at most one row per batch and attempt.
        attempts = states.repartition("posting_id").groupBy("posting_id", "batch_id")
        once = attempts.agg(*[F.max(c).alias(c) for c in ("latest", "last_seen", "n_sightings")], F.min("first_seen").alias("first_seen"))
        return merge_states(once)

    def merge(self, valid_events: DataFrame, batch_id: str) -> bool:
        """Merge one batch of valid events; returns False when it was merged before."""
        path = self.batch_path(batch_id)
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            return False
        posting_state(valid_events).write.mode("append").parquet(path)
        return True
