"""Answers drawn from the marts: premium comparisons, rankings and curriculum gaps.

The reference questions ("what does an AI skill add to a data engineer's pay?",
"which skills should this course teach?") are answered for every role and
every syllabus at once.  Inputs are the small marts, so every step here works
on at most a few thousand rows; the heavy lifting happened in the marts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.operators.marts import AI_GROUP, NON_AI_GROUP, UNSCORED_ROLE

DEFAULT_FOCUS_ROLE = "data_engineer"
PREMIUM_BAND = 5.0
MIN_SAMPLE = 10
TOP_K = 15
N_FOUNDATIONAL = 10
N_AI = 5
SHOWCASE_K = 6
SKILLS_SHORT_CHARS = 80
NO_GAP = "—"


def analysis_roles(roles: DataFrame) -> DataFrame:
    return roles.filter(F.col("role") != UNSCORED_ROLE)


def premium_pivot(premium: DataFrame, roles: DataFrame) -> DataFrame:
    """AI and non-AI medians and salaried sample sizes side by side, every analysis role."""
    wide = premium.groupBy("role").agg(
        F.max(F.when(F.col("group") == AI_GROUP, F.col("median_monthly_ntd"))).alias("ai_median"),
        F.max(F.when(F.col("group") == NON_AI_GROUP, F.col("median_monthly_ntd"))).alias("non_ai_median"),
        F.max(F.when(F.col("group") == AI_GROUP, F.col("n_salary_known"))).alias("ai_n"),
        F.max(F.when(F.col("group") == NON_AI_GROUP, F.col("n_salary_known"))).alias("non_ai_n"),
    )
    base = analysis_roles(roles).select("role", "role_label", "display_order")
    return (
        base.join(wide, "role", "left")
        .select(
            "role",
            "role_label",
            "ai_median",
            "non_ai_median",
            F.coalesce("ai_n", F.lit(0)).cast("long").alias("ai_n"),
            F.coalesce("non_ai_n", F.lit(0)).cast("long").alias("non_ai_n"),
            "display_order",
        )
        .orderBy("display_order")
        .drop("display_order")
    )


def premium_delta(pivot: DataFrame, band: float = PREMIUM_BAND, min_n: int = MIN_SAMPLE) -> DataFrame:
    """Percent gap of AI over non-AI median pay, a verdict and a small-sample flag."""
    ai, non = F.col("ai_median"), F.col("non_ai_median")
    both = ai.isNotNull() & non.isNotNull()
    delta = F.when(both & (non != 0), (ai - non) / non * F.lit(100.0))
    verdict = (
        F.when(ai.isNotNull() & non.isNull(), F.lit("ai_only"))
        .when(ai.isNull() & non.isNotNull(), F.lit("non_ai_only"))
        .when(ai.isNull() & non.isNull(), F.lit("no_data"))
        .when(F.col("delta_pct") > band, F.lit("premium"))
        .when(F.col("delta_pct") < -band, F.lit("trails"))
        .otherwise(F.lit("flat"))
    )
    small = F.when(both, F.least("ai_n", "non_ai_n") < F.lit(min_n))
    return pivot.withColumn("delta_pct", delta).select(
        "role", "ai_median", "non_ai_median", "delta_pct", verdict.alias("verdict"), small.alias("small_sample")
    )


def _trunc(col: Column) -> Column:
    return F.when(col >= 0, F.floor(col)).otherwise(F.ceil(col)).cast("decimal(38,0)")


def money(col: Column) -> Column:
    return F.concat(F.lit("NT$"), F.format_number(_trunc(col), 0))


def role_headline(penetration: DataFrame, pivot: DataFrame) -> DataFrame:
    """Size, AI share, medians and a one-line summary per analysis role."""
    pen = penetration.select(
        F.col("role").alias("_prole"), "n_postings", F.col("ai_inflected_share").alias("ai_share")
    )
    base = pivot.join(pen, pivot["role"] == pen["_prole"], "left")
    ai, non = F.col("ai_median"), F.col("non_ai_median")
    share_pct = F.format_string("%d%%", F.bround(F.col("ai_share") * 100, 0).cast("long"))
    share_text = F.when(F.col("ai_share").isNull(), F.lit("no postings")).otherwise(
        F.concat(share_pct, F.lit(" of postings ask for an AI-era skill"))
    )
    pay = (
        F.when(ai.isNotNull() & non.isNotNull(), F.concat(F.lit("median pay "), money(ai), F.lit(" with AI skills vs "), money(non), F.lit(" without")))
        .when(ai.isNotNull(), F.concat(F.lit("median pay "), money(ai), F.lit(" with AI skills; no salaried non-AI postings")))
        .when(non.isNotNull(), F.concat(F.lit("median pay "), money(non), F.lit(" without AI skills; no salaried AI postings")))
        .otherwise(F.lit("no salary data"))
    )
    headline = F.concat(F.col("role_label"), F.lit(": "), share_text, F.lit("; "), pay, F.lit("."))
    return base.select(
        "role",
        "role_label",
        F.coalesce("n_postings", F.lit(0)).cast("long").alias("n_postings"),
        "ai_share",
        "ai_median",
        "non_ai_median",
        ai.isNotNull().alias("has_ai_salary"),
        non.isNotNull().alias("has_non_ai_salary"),
        headline.alias("headline"),
    )


def source_counts(valid: DataFrame) -> DataFrame:
    """Postings per source plus a total row (source null, ``is_total`` true)."""
    per = valid.groupBy("source").agg(F.count(F.lit(1)).alias("n_postings"))
    # The total is summed from the per-source counts, not from the postings again.
    total = per.agg(F.sum("n_postings").alias("n_postings")).select(
        F.lit(None).cast("string").alias("source"), F.lit(True).alias("is_total"), F.coalesce("n_postings", F.lit(0)).cast("long").alias("n_postings")
    )
    return (
        per.select("source", F.lit(False).alias("is_total"), "n_postings")
        .unionByName(total)
        .orderBy(F.col("is_total"), F.col("n_postings").desc(), F.col("source"))
    )


def available_roles(flat: DataFrame, roles: DataFrame) -> DataFrame:
    """Analysis roles with postings, in display order, one marked as the default."""
    present = analysis_roles(roles).join(flat.select("role").distinct(), "role", "left_semi")
    first = Window.orderBy("display_order", "role")
    ranked = present.withColumn("_rank", F.row_number().over(first)).withColumn(
        "_has_default", F.max(F.col("role") == F.lit(DEFAULT_FOCUS_ROLE)).over(Window.partitionBy())
    )
    is_default = F.when(F.col("_has_default"), F.col("role") == F.lit(DEFAULT_FOCUS_ROLE)).otherwise(F.col("_rank") == 1)
    return ranked.select("role", "role_label", "display_order", is_default.alias("is_default")).orderBy("display_order")


def penetration_context(penetration: DataFrame, roles: DataFrame, focus: str = DEFAULT_FOCUS_ROLE) -> DataFrame:
    """AI share in percent for the analysis roles, with the focus role flagged."""
    keep = analysis_roles(roles).select("role")
    return penetration.join(keep, "role", "left_semi").select(
        "role",
        "role_label",
        "n_postings",
        (F.col("ai_inflected_share") * 100).alias("ai_share_pct"),
        (F.col("role") == F.lit(focus)).alias("is_focus"),
    )


def _rank_skills(partition: list[str]) -> Window:
    return Window.partitionBy(*partition).orderBy(F.col("count").desc(), F.col("name"), F.col("skill_id"))


def top_skills(demand: DataFrame, k: int = TOP_K, role: str | None = None) -> DataFrame:
    """Most-demanded skills per role with percent and an AI-era/Foundational label."""
    if role is not None:
        demand = demand.filter(F.col("role") == F.lit(role))
    ranked = demand.withColumn("rank", F.row_number().over(_rank_skills(["role"]))).filter(F.col("rank") <= k)
    return ranked.select(
        "role",
        "rank",
        "skill_id",
        "name",
        "count",
        (F.col("pct_of_role") * 100).alias("pct"),
        F.when(F.col("ai_era"), F.lit("AI-era")).otherwise(F.lit("Foundational")).alias("kind"),
    )


def top_skills_stratified(
    demand: DataFrame, n_foundational: int = N_FOUNDATIONAL, n_ai: int = N_AI, role: str | None = None
) -> DataFrame:
    """Per role, the top foundational skills together with the top AI-era skills."""
    if role is not None:
        demand = demand.filter(F.col("role") == F.lit(role))
    stratum = F.when(F.col("ai_era"), F.lit("ai_era")).otherwise(F.lit("foundational"))
    ranked = demand.withColumn("stratum", stratum).withColumn("rank", F.row_number().over(_rank_skills(["role", "stratum"])))
    keep = F.when(F.col("stratum") == "ai_era", F.col("rank") <= n_ai).otherwise(F.col("rank") <= n_foundational)
    return ranked.filter(keep).select("role", "stratum", "rank", "skill_id", "name", "count", "pct_of_role")


def showcase_postings(flat: DataFrame, k: int = SHOWCASE_K) -> DataFrame:
    """Example postings per role: AI first, then salaried, then best paid.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so only ``k`` rows per role and partition are exchanged even
    when one role holds most postings.
    """
    order = Window.partitionBy("role").orderBy(
        F.col("ai_inflected").desc_nulls_last(),
        F.col("salary_known").desc_nulls_last(),
        F.col("monthly_point").desc_nulls_last(),
        F.col("posting_id").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
    )
    ranked = flat.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    pay = F.when(F.col("monthly_point").isNull(), F.lit(NO_GAP)).otherwise(money(F.col("monthly_point")))
    return ranked.select(
        "role",
        "rank",
        "posting_id",
        "title",
        "company",
        F.upper("source").alias("source_upper"),
        "ai_inflected",
        pay.alias("pay"),
        F.substring(F.coalesce("skill_names", F.lit("")), 1, SKILLS_SHORT_CHARS).alias("skills_short"),
    )


def curriculum_gap(stratified: DataFrame, syllabi: DataFrame) -> DataFrame:
    """Each syllabus's target-role top skills, flagged taught or not (exact id match)."""
    heads = syllabi.select("syllabus_id", "target_role").distinct()
    taught = syllabi.filter(F.col("skill_id").isNotNull()).select(
        F.col("syllabus_id").alias("_sid"), F.col("skill_id").alias("_taught")
    )
    rows = heads.join(stratified, heads["target_role"] == stratified["role"], "inner")
    flagged = rows.join(
        taught, (rows["syllabus_id"] == taught["_sid"]) & (rows["skill_id"] == taught["_taught"]), "left"
    )
    return flagged.select(
        "syllabus_id",
        "target_role",
        "stratum",
        "rank",
        "skill_id",
        "name",
        "pct_of_role",
        F.col("_taught").isNotNull().alias("taught"),
    )


def curriculum_gap_summary(gap: DataFrame, syllabi: DataFrame) -> DataFrame:
    """Per syllabus: taught totals, coverage per stratum and the biggest untaught AI skill."""
    meta = syllabi.groupBy("syllabus_id").agg(
        F.first("provider").alias("provider"),
        F.first("program").alias("program"),
        F.first("target_role").alias("target_role"),
        F.first("n_taught_total").alias("n_taught_total"),
    )
    is_ai = F.col("stratum") == "ai_era"
    untaught_ai = ~F.col("taught") & is_ai
    label = F.concat(
        F.col("name"), F.lit(" ("), F.bround(F.col("pct_of_role") * 100, 0).cast("long").cast("string"), F.lit("%)")
    )
    summary = gap.groupBy("syllabus_id").agg(
        F.count_if(~is_ai & F.col("taught")).alias("foundational_taught"),
        F.count_if(~is_ai).alias("foundational_total"),
        F.count_if(is_ai & F.col("taught")).alias("ai_era_taught"),
        F.count_if(is_ai).alias("ai_era_total"),
        F.min_by(F.when(untaught_ai, label), F.when(untaught_ai, F.col("rank"))).alias("_gap"),
    )
    return summary.join(meta, "syllabus_id", "inner").select(
        "syllabus_id",
        "provider",
        "program",
        "target_role",
        F.col("n_taught_total").cast("long").alias("n_taught_total"),
        "foundational_taught",
        "foundational_total",
        "ai_era_taught",
        "ai_era_total",
        F.coalesce("_gap", F.lit(NO_GAP)).alias("biggest_uncovered_ai"),
    )
