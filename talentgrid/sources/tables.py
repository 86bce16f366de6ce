"""Reading the stored tables of a job-market corpus.

A corpus folder holds one Parquet dataset per table (``<root>/<name>.parquet``),
either a single file or a directory of part files.  Readers never infer a
schema for text formats and always keep file order observable through an
explicit ordinal where a table's row order carries meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table of the corpus at ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_ordered(spark: SparkSession, root: str, name: str, ordinal: str = "file_ord") -> DataFrame:
    """Read a small dimension table whose row order is significant.

    Spark may read large files first, so the order is that of the file names and
    of the rows inside each file.
    """
    place = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return read_table(spark, root, name).select("*", place.alias(ordinal))


class Corpus:
    """Lazy handles on the tables of one corpus folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def raw_postings(self) -> DataFrame:
        return self.table("raw_postings")

    @property
    def posting_events(self) -> DataFrame:
        return self.table("posting_events")

    @property
    def skill_taxonomy(self) -> DataFrame:
        return read_ordered(self.spark, self.root, "skill_taxonomy")

    @property
    def skill_facets(self) -> DataFrame:
        return self.table("skill_facets")

    @property
    def role_prototypes(self) -> DataFrame:
        return self.table("role_prototypes")

    @property
    def syllabi(self) -> DataFrame:
        return self.table("syllabi")

    @property
    def role_labels(self) -> DataFrame:
        return self.table("role_labels")

    @property
    def search_responses(self) -> DataFrame:
        return self.table("search_responses")

    @property
    def detail_responses(self) -> DataFrame:
        return self.table("detail_responses")

    @property
    def stored_pages(self) -> DataFrame:
        return self.table("stored_pages")

    @property
    def url_lines(self) -> DataFrame:
        return read_ordered(self.spark, self.root, "url_lines", "line_ord")


def spread(df: DataFrame) -> DataFrame:
    """Spread a table over at least the cluster's default parallelism.

    Text enrichment is CPU-bound per row.  A small input stored as one Parquet
    row group arrives as a single partition, which would tag on one core; such
    inputs get a round-robin repartition.  Large inputs already have many
    splits and pass through without a shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
