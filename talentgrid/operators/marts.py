"""The three published marts: AI penetration, AI pay premium and skill demand.

Each mart is a single grouped aggregation over the flat postings (or the
posting-skill facts), partially aggregated on the map side, so its shuffle
carries one row per group and partition rather than one per posting.  Role
labels and display order come from the role dimension through a join that
Spark broadcasts once the tiny aggregate's size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.operators.quantiles import exact_median

UNSCORED_ROLE = "other"
AI_GROUP = "ai_inflected"
NON_AI_GROUP = "non_ai"
LAST = 1 << 30


def with_role_labels(mart: DataFrame, roles: DataFrame, order_by: list | None = None) -> DataFrame:
    """Add ``role_label`` (the role's own id when unknown) and sort in display order.

    Unknown roles sort last.  ``order_by`` adds tie-breaking sort columns.
    """
    labels = roles.select(F.col("role").alias("_lrole"), F.col("role_label").alias("_label"), F.col("display_order").alias("_disp"))
    joined = mart.join(labels, mart["role"] == labels["_lrole"], "left")
    cols = [c for c in mart.columns]
    out = joined.select(*[mart[c] for c in cols], F.coalesce("_label", mart["role"]).alias("role_label"), "_disp")
    sort = [F.coalesce("_disp", F.lit(LAST)), F.col("role")] + (order_by or [])
    return out.orderBy(*sort).drop("_disp")


def role_ai_penetration(flat: DataFrame, roles: DataFrame) -> DataFrame:
    """Per role, postings, AI-inflected postings and their share (rows, not ids)."""
    agg = flat.groupBy("role").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count_if(F.col("ai_inflected")).alias("ai_inflected"),
    )
    agg = agg.withColumn("ai_inflected_share", F.col("ai_inflected") / F.col("n_postings"))
    return with_role_labels(agg, roles)


def ai_group(col: str = "ai_inflected"):
    return F.when(F.col(col), F.lit(AI_GROUP)).otherwise(F.lit(NON_AI_GROUP))


def ai_premium(flat: DataFrame, roles: DataFrame) -> DataFrame:
    """Per role (except the unscored one) and AI group: rows, salaried rows,
    exact median monthly pay over salaried rows, and mean skill count."""
    base = flat.filter(F.col("role") != UNSCORED_ROLE).withColumn("group", ai_group())
    if "skill_count" not in base.columns:
        base = base.withColumn(
            "skill_count",
            F.when(F.col("skill_ids") == "", F.lit(0)).otherwise(F.size(F.split("skill_ids", ","))),
        )
    counts = base.groupBy("role", "group").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("salary_known")).alias("n_salary_known"),
        F.avg("skill_count").cast("double").alias("mean_skill_count"),
    )
    salaried = base.filter(F.col("salary_known") & F.col("monthly_point").isNotNull())
    medians = exact_median(salaried, ["role", "group"], "monthly_point", "median_monthly_ntd")
    out = counts.join(medians, ["role", "group"], "left").select(
        "role", "group", "n", "n_salary_known", "median_monthly_ntd", "mean_skill_count"
    )
    return with_role_labels(out, roles, [F.col("group")])


def role_skill_demand(flat: DataFrame, facts: DataFrame, roles: DataFrame) -> DataFrame:
    """Per role and skill: fact rows and their share of all the role's postings.

    The denominator counts every posting row of the role, including those with
    no skills.
    """
    totals = flat.groupBy(F.col("role").alias("_trole")).agg(F.count(F.lit(1)).alias("_total"))
    counts = facts.groupBy("role", "skill_id").agg(
        F.first("name").alias("name"),
        F.first("facet").alias("facet"),
        F.first("ai_era").alias("ai_era"),
        F.count(F.lit(1)).alias("count"),
    )
    out = counts.join(totals, counts["role"] == totals["_trole"], "left").select(
        "role",
        "skill_id",
        "name",
        "facet",
        "ai_era",
        "count",
        (F.col("count") / F.coalesce(F.col("_total"), F.lit(1))).alias("pct_of_role"),
    )
    return with_role_labels(out, roles, [F.col("count").desc(), F.col("name"), F.col("skill_id")])
