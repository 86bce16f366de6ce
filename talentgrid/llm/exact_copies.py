"""Exact copies by recipes of content-defined chunks.

A text, with white space reduced to single spaces, is cut where its own content
says so.  Every chunk gets an identifier, and the different chunks of the corpus
are compared once to verify that no two of them share one.  A document becomes
the ordered list of its chunks' identifiers.  Lists are equal exactly if the
texts are, and comparing them moves a few numbers instead of a long document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.columns import SPACE
from talentgrid.sources.stage import staged

#: A chunk ends at the first end of a sentence after 512 characters, and has 4,096 at most.
CHUNK = r"(?s).{512,4096}?(?<=[.!?;:] )|.{1,4096}"


def normal_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def chunks_of(text: Column) -> Column:
    """All chunks of a text in order; together they are the whole text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column, seed: int) -> Column:
    """128 bits as two numbers."""
    return F.array(F.xxhash64(F.lit(2 * seed), chunk), F.xxhash64(F.lit(2 * seed + 1), chunk))


def verified_seed(docs: DataFrame, identify=chunk_id) -> int:
    """The first seed whose identifiers tell all chunks of ``docs`` (``text``) apart."""
    for seed in range(100):
        chunks = docs.select(F.explode(chunks_of(normal_text(F.col("text")))).alias("chunk"))
        distinct = chunks.select(identify(F.col("chunk"), seed).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().filter("count > 1").isEmpty():
            return seed
    raise ValueError("no seed tells all chunks apart: the identifier function is too narrow")


def find_copies(docs: DataFrame, identify=chunk_id) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``; other columns are ignored): its group of equal texts.

    Returns ``doc_id``, ``keep_id`` (the group's smallest ``doc_id``), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text).  A null text counts as
    empty, and all empty texts are one group.  Of rows that repeat the smallest
    ``doc_id`` one is kept.  A null ``doc_id`` comes after all others.  An empty
    table gives an empty result.
    """
    seed = verified_seed(docs, identify)
    text = normal_text(F.col("text"))
    ids = F.flatten(F.transform(chunks_of(text), lambda c: identify(c, seed)))
    recipes = staged(
        docs.select("doc_id", ids.alias("recipe"), F.sha2(text, 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row")), "recipes"
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    groups = recipes.groupBy("recipe").agg(first.alias("first"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps, with all their columns."""
    keep = find_copies(docs).filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    return rows_of(docs, keep, F.sha2(normal_text(F.col("text")), 256))


def rows_of(docs: DataFrame, keep: DataFrame, digest: Column) -> DataFrame:
    """One row of ``docs`` for each row of ``keep`` (``_id`` and ``_sha``, the row's ``digest``)."""
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_doc"), digest.alias("_digest"))
    often = staged(rows.groupBy("_doc", "_digest").count().filter("count > 1").select(F.col("_doc").alias("_many"), F.col("_digest").alias("_many_sha")), "repeated_rows")
    kept = rows.join(keep, rows["_doc"].eqNullSafe(keep["_id"]) & (rows["_digest"] == keep["_sha"]), "left_semi")
    repeats = kept["_doc"].eqNullSafe(often["_many"]) & (kept["_digest"] == often["_many_sha"])
    single = kept.join(often, repeats, "left_anti").select("_row.*")
    if often.isEmpty():
        return single
    one = kept.join(often, repeats, "left_semi").groupBy("_doc", "_digest").agg(F.first("_row").alias("_row")).select("_row.*")
    return single.unionByName(one)
