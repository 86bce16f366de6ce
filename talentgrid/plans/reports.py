"""Report bundles: the role brief and the figure tables, for every role at once.

Each bundle builds the marts once from the staged facts and derives all its
tables from them; ``write_to`` publishes every table of the bundle as
Parquet so a dashboard or a figure script reads finished data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.operators import insights, marts
from talentgrid.operators.dimensions import syllabus_dim


@dataclass
class Bundle:
    main: DataFrame
    tables: dict[str, DataFrame]

    def write_to(self, root: str) -> None:
        for name, df in self.tables.items():
            df.write.mode("overwrite").parquet(f"{root}/{name}")


def role_brief(flat: DataFrame, facts: DataFrame, valid: DataFrame, roles: DataFrame) -> Bundle:
    """Headline and premium callout per analysis role, with the brief's other tables."""
    penetration = marts.role_ai_penetration(flat, roles)
    pivot = insights.premium_pivot(marts.ai_premium(flat, roles), roles)
    delta = insights.premium_delta(pivot).select(F.col("role").alias("_drole"), "delta_pct", "verdict", "small_sample")
    headline = insights.role_headline(penetration, pivot)
    main = headline.join(delta, headline["role"] == delta["_drole"], "left").select(
        "role",
        "role_label",
        "n_postings",
        "ai_share",
        "ai_median",
        "non_ai_median",
        "delta_pct",
        "verdict",
        "small_sample",
        "headline",
    )
    demand = marts.role_skill_demand(flat, facts, roles)
    tables = {
        "role_brief": main,
        "top_skills": insights.top_skills(demand, insights.TOP_K),
        "showcase_postings": insights.showcase_postings(flat, insights.SHOWCASE_K),
        "penetration_context": insights.penetration_context(penetration, roles),
        "source_counts": insights.source_counts(valid),
    }
    return Bundle(main, tables)


def figure_tables(flat: DataFrame, facts: DataFrame, roles: DataFrame, syllabi: DataFrame) -> Bundle:
    """Data behind the report figures; missing medians stay null, never 0."""
    penetration = marts.role_ai_penetration(flat, roles)
    pivot = insights.premium_pivot(marts.ai_premium(flat, roles), roles)
    stratified = insights.top_skills_stratified(marts.role_skill_demand(flat, facts, roles))
    syl = syllabus_dim(syllabi)
    gap = insights.curriculum_gap(stratified, syl)
    tables = {
        "curriculum_gap": gap,
        "penetration_context": insights.penetration_context(penetration, roles),
        "premium_pivot": pivot,
        "top_skills_stratified": stratified,
        "curriculum_gap_summary": insights.curriculum_gap_summary(gap, syl),
    }
    return Bundle(gap, tables)
