"""Intermediate tables written once and read back by later stages.

Enrichment is the expensive, row-local part of every report; the marts only
need a few of its columns.  Writing the normalized postings once as Parquet
in the shared work folder (``spark.checkpoint.dir``) lets every downstream
aggregation read just the columns it uses, cuts the lineage so a lost
executor re-reads a file instead of re-tagging text, and keeps the analyzed
plans small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from talentgrid.session import work_dir


def write_stage(df: DataFrame, name: str) -> str:
    """Write ``df`` as a fresh Parquet table under the work folder; returns its path."""
    path = f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}.parquet"
    df.write.mode("errorifexists").parquet(path)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a fresh Parquet table under the work folder and read it back."""
    return df.sparkSession.read.parquet(write_stage(df, name))
