"""The operations of this package over the documents of a corpus folder."""

from __future__ import annotations

import hashlib
import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.llm.exact_copies import find_copies
from talentgrid.llm.long_repeats import remove_repeats
from talentgrid.llm.mixture import mix_sources
from talentgrid.llm.near_copies import near_copies
from talentgrid.llm.packing import pack
from talentgrid.llm.repetition import repetition_report
from talentgrid.llm.sequence_files import read_documents, write_sequences
from talentgrid.llm.shards import balanced_shards
from talentgrid.llm.surrogates import surrogate_rows
from talentgrid.llm.token_counts import count_tokens
from talentgrid.llm.toxicity import score_toxicity
from talentgrid.llm.whitening import whiten
from talentgrid.session import work_dir
from talentgrid.sources.tables import read_table

SHARDS = 8
#: The vocabulary, in the folder that TOKENIZER_DIR names, and the id that ends a document.
#: It drops white space, so its words can be encoded one by one.
TOKENIZER, END_ID = "word_bpe_49k.json", 1
TOKEN_LIMIT = 2048


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word, line and repetition counts of each document, and whether it is clean enough to keep."""
    return repetition_report(read_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document; counts are kept in the shared work folder for later runs over the same corpus."""
    cache = f"{work_dir(spark)}/token_counts/{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    counts = count_tokens(read_table(spark, root, "documents"), tokenizer_file(), cache, by_word=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def sequence_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to sequence files and read every document back from them."""
    folder = f"{work_dir(spark)}/sequences/{uuid.uuid4().hex}"
    files = write_sequences(read_table(spark, root, "documents"), folder, tokenizer_file(), END_ID, by_word=True)
    return read_documents(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(docs: DataFrame, repeats_apart: bool = False) -> DataFrame:
    """The documents' token ids in sequences of 2,048, with little padding and few cuts inside sentences."""
    return pack(docs, tokenizer_file(), END_ID, by_word=True, repeats_apart=repeats_apart)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = packed_documents(read_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mixture at target weights takes."""
    mix = mix_sources(read_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one that stays."""
    return find_copies(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of nearly equal bytes that keep equal texts together."""
    text = F.col("text")
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("link"),
    )
    placed = balanced_shards(docs, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near copies, named by its smallest id."""
    return near_copies(read_table(spark, root, "documents"))


def surrogate_texts(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced.

    The environment variable SURROGATE_KEY holds the key that makes surrogates the
    same from run to run; without it, each run uses a key of its own.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    rows = surrogate_rows(read_table(spark, root, "documents"), key)
    return rows.select("row.doc_id", "row.text", "n_entities")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a classifier learned from the labelled ones."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def long_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document when strings of 100 bytes that occur earlier are removed."""
    left = remove_repeats(read_table(spark, root, "documents"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    return left.select("doc_id", "n_bytes", removed, F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four leading whitened components of each embedding."""
    return whiten(read_table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
