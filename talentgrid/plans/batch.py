"""The batch run: a posting batch in, fact tables and the three marts out.

    scan -> validate -> normalize (one narrow stage) -> write facts once
         -> three small aggregations over the written facts -> publish

The normalized facts are written before any mart reads them, so each mart
scans only the Parquet columns it needs and a lost executor re-reads a file
rather than re-tagging descriptions.  Every output is overwritten, so
re-running the same batch reproduces the same files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.operators import marts
from talentgrid.operators.enrich import Enricher, explode_posting_skills, flatten_postings
from talentgrid.operators.dimensions import role_dim
from talentgrid.operators.validation import validate_postings
from talentgrid.schemas import FLAT_POSTING
from talentgrid.sources import postings_io
from talentgrid.sources.tables import spread


#: Catalog database of the published tables.
DATABASE = "talentgrid"


@dataclass
class BatchOutputs:
    flat: DataFrame
    posting_skills: DataFrame
    marts: dict[str, DataFrame]
    rejected_path: str | None


def run_batch(
    raw: DataFrame,
    taxonomy: DataFrame,
    facets: DataFrame,
    prototypes: DataFrame,
    out_root: str,
    mode: str = "quarantine",
    database: str = DATABASE,
) -> BatchOutputs:
    """Validate, normalize, write the facts and publish the marts under ``out_root``.

    The flat postings and the three marts also become tables of the catalog's
    ``database``.  ``mode="strict"`` fails the run on the first invalid row; ``"quarantine"``
    writes invalid rows with their reasons to ``<out_root>/quarantine``.
    """
    spark = raw.sparkSession
    checked = validate_postings(spread(raw), mode)
    rejected_path = None
    if mode == "quarantine":
        rejected_path = f"{out_root}/quarantine"
        checked.rejected.write.mode("overwrite").parquet(rejected_path)
    enricher = Enricher.from_tables(taxonomy, facets, prototypes)
    normalized_path = f"{out_root}/normalized_nested"
    enricher.normalize(checked.valid).write.mode("overwrite").parquet(normalized_path)
    normalized = spark.read.parquet(normalized_path)
    flat = flatten_postings(normalized)
    facts = explode_posting_skills(normalized)
    postings_io.write_lake(flat, facts, out_root)
    flat_w = spark.read.parquet(f"{out_root}/normalized_postings")
    facts_w = spark.read.parquet(f"{out_root}/posting_skills")
    published = publish(flat_w, facts_w, role_dim(prototypes), out_root, database)
    return BatchOutputs(flat_w, facts_w, {name: published[name] for name in published if name != "flat_postings"}, rejected_path)


def publish(flat: DataFrame, facts: DataFrame, roles: DataFrame, out_root: str, database: str = DATABASE) -> dict[str, DataFrame]:
    """Publish flat postings and the three marts in the catalog, and reload them from there."""
    postings_io.publish_tables(
        {
            "flat_postings": flat.select(*FLAT_POSTING.names),
            "role_ai_penetration": marts.role_ai_penetration(flat, roles),
            "ai_salary_premium": marts.ai_premium(flat, roles),
            "role_skill_demand": marts.role_skill_demand(flat, facts, roles),
        },
        out_root,
        database,
    )
    return postings_io.published_tables(flat.sparkSession, database)


def reconcile(tables: dict[str, DataFrame]) -> DataFrame:
    """Whether the published tables agree on the number of postings and skills of each role.

    The unscored role has no pay premium, so ``n_premium`` is null there.
    """
    skills = F.when(F.col("skill_ids") != "", F.size(F.split("skill_ids", ","))).otherwise(0)
    flat = tables["flat_postings"].groupBy("role").agg(F.count(F.lit(1)).alias("n_postings"), F.sum(skills).cast("long").alias("n_skills"))
    penetration = tables["role_ai_penetration"].select("role", F.col("n_postings").alias("n_penetration"))
    premium = tables["ai_salary_premium"].groupBy("role").agg(F.sum("n").alias("n_premium"))
    demand = tables["role_skill_demand"].groupBy("role").agg(F.sum("count").alias("_demand"))
    joined = flat.join(penetration, "role", "left").join(premium, "role", "left").join(demand, "role", "left")
    joined = joined.withColumn("n_demand", F.coalesce("_demand", F.lit(0)))
    same_premium = (F.col("role") == marts.UNSCORED_ROLE) | (F.col("n_postings") == F.coalesce("n_premium", F.lit(-1)))
    same = (F.col("n_postings") == F.coalesce("n_penetration", F.lit(-1))) & same_premium & (F.col("n_skills") == F.col("n_demand"))
    return joined.select("role", "n_postings", "n_penetration", "n_premium", "n_skills", "n_demand", same.alias("consistent"))


def run_batch_from_files(
    spark: SparkSession,
    input_path: str,
    fmt: str,
    taxonomy: DataFrame,
    facets: DataFrame,
    prototypes: DataFrame,
    out_root: str,
    mode: str = "quarantine",
) -> BatchOutputs:
    """``run_batch`` over a posting file read with the declared all-string schema."""
    return run_batch(postings_io.scan_postings(spark, input_path, fmt), taxonomy, facets, prototypes, out_root, mode)
