"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it kept, written as a Parquet table in the
shared work folder, and all but the last return whole documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentgrid.llm.exact_copies import without_copies
from talentgrid.llm.jobs import packed_documents
from talentgrid.llm.mixture import mixed_documents
from talentgrid.llm.near_copies import without_near_copies
from talentgrid.llm.repetition import clean_documents
from talentgrid.sources.stage import staged
from talentgrid.sources.tables import read_table


def keep_clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that are too short or mostly repeat themselves."""
    return clean_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group linked by word-shingle similarity."""
    return without_near_copies(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take every source's documents as often as its target weight asks."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents' tokens into full sequences."""
    return packed_documents(docs, repeats_apart=True)


STAGES = [
    ("quality rules", keep_clean),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of the corpus folder ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, root)
