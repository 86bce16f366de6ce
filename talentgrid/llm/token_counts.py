"""Token counts from a cache of content digests.

A count depends on the tokenizer and the text alone, so it is stored under a digest
of both.  Texts whose digest is known are never encoded again; of the others, each
different one is encoded once and its count appended to the cache.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.llm.encoding import encoded_groups
from talentgrid.llm.exact_copies import normal_text

CACHE_SCHEMA = "version string, digest string, n_tokens long"


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer file; a changed tokenizer gets counts of its own."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def read_cache(spark: SparkSession, cache: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, by_word: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``docs`` (``doc_id``, ``text``).

    ``cache`` is a folder of Parquet files in shared storage, made when missing.
    ``by_word`` is for tokenizers that drop white space: texts that differ only in
    it then share a count, and each word is encoded once.  A null text is empty.
    Repeated rows are returned as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    text = F.coalesce(F.col("text"), F.lit(""))
    content = normal_text(text) if by_word else text

    def known() -> DataFrame:
        # Two runs at the same time may both have added a text.
        return read_cache(spark, cache).filter(F.col("version") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [n for _, part in encoded_groups(batch["content"], tokenizer, by_word) for n in part]
            yield pa.RecordBatch.from_arrays([pa.array([version] * len(counts), pa.string()), batch["digest"], pa.array(counts, pa.int64())], ["version", "digest", "n_tokens"])

    texts = docs.select(F.sha2(content, 256).alias("digest"), content.alias("content"))
    misses = texts.distinct().join(known(), "digest", "left_anti")
    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(content, 256).alias("digest"))
    return rows.join(known(), "digest").select("doc_id", "n_bytes", "n_tokens")
