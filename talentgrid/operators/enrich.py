"""Posting enrichment: skills, profile, role, pay and experience.

Every step is a row-local projection built from native expressions, so the
whole normalization is one narrow stage: no shuffle, no Python worker, and the
same code serves batch tables and streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid.functions.matching import RoleScorer, SkillMatcher, posting_text
from talentgrid.functions.pay import monthly_point, salary_struct, seniority_years
from talentgrid.operators.dimensions import role_dim, skill_dim


@dataclass
class Enricher:
    """The compiled skill matcher and role scorer for one set of dimensions."""

    matcher: SkillMatcher
    roles: RoleScorer

    @classmethod
    def from_tables(
        cls,
        taxonomy: DataFrame,
        facets: DataFrame,
        prototypes: DataFrame,
        floor: float = 2.0,
    ) -> "Enricher":
        return cls(
            SkillMatcher.from_dimension(skill_dim(taxonomy, facets)),
            RoleScorer.from_dimension(role_dim(prototypes), floor=floor),
        )

    # -- single steps ------------------------------------------------------
    def tag_skills(self, df: DataFrame) -> DataFrame:
        """Add ``skills`` (sorted array of skill structs) from title and description."""
        with_text = df.withColumn("_text", posting_text(F.col("title"), F.col("jd_text")))
        return with_text.withColumn("skills", F.expr(self.matcher.skills_sql("_text"))).drop("_text")

    def skill_profile(self, df: DataFrame) -> DataFrame:
        """Add ``ai_inflected``, distinct ascending ``facets_present`` and ``skill_count``."""
        return df.withColumns(
            {
                "ai_inflected": F.coalesce(F.exists("skills", lambda s: s["ai_era"]), F.lit(False)),
                "facets_present": F.array_sort(F.array_distinct(F.transform("skills", lambda s: s["facet"]))),
                "skill_count": F.size("skills"),
            }
        )

    def role_scores(self, df: DataFrame) -> DataFrame:
        """Add ``role_scores`` (one struct per scored role)."""
        ids = F.transform("skills", lambda s: s["skill_id"])
        lower_title = F.lower(F.coalesce(F.col("title"), F.lit("")))
        return df.withColumn("role_scores", self.roles.scores(ids, lower_title))

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``role``, ``role_score`` and ``in_cluster`` from ``role_scores``."""
        best = self.roles.best(F.col("role_scores"))
        role, score = self.roles.classify(best)
        return df.withColumn("_best", best).withColumns({"role": role, "role_score": score}).withColumn(
            "in_cluster", self.roles.in_cluster(F.col("role"))
        ).drop("_best")

    # -- composed ------------------------------------------------------------
    def normalize(self, valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Nested normalized postings, one row per valid posting row.

        Two projections: the first runs the tagger once, the second derives
        profile, role, pay and experience from its ``skills`` column.  ``keep``
        carries extra columns (an event time) through unchanged.
        """
        passthrough = [*keep, "posting_id", "source", "title", "company", "salary_raw", "seniority_raw", "posted_date"]
        # The lowered text is its own projection so every pattern reads one
        # computed value instead of re-lowering the description per skill.
        with_text = valid.select(*passthrough, posting_text(F.col("title"), F.col("jd_text")).alias("_text"))
        tagged = with_text.select(*passthrough, F.expr(self.matcher.skills_sql("_text")).alias("skills"))
        ids = F.transform("skills", lambda s: s["skill_id"])
        lower_title = F.lower(F.coalesce(F.col("title"), F.lit("")))
        best = self.roles.best(self.roles.scores(ids, lower_title))
        scored = tagged.select("*", best.alias("_best"))
        role, _ = self.roles.classify(F.col("_best"))
        return scored.select(
            *[F.col(c) for c in keep],
            "posting_id",
            "source",
            "title",
            "company",
            role.alias("role"),
            "skills",
            F.array_sort(F.array_distinct(F.transform("skills", lambda s: s["facet"]))).alias("facets_present"),
            F.coalesce(F.exists("skills", lambda s: s["ai_era"]), F.lit(False)).alias("ai_inflected"),
            salary_struct(F.col("salary_raw")).alias("salary"),
            seniority_years(F.col("seniority_raw")).alias("seniority_years"),
            "posted_date",
        )


def flat_columns(prefix_keep: tuple[str, ...] = ()) -> list[Column]:
    """Projection from a normalized posting to its flat row."""
    return [
        *[F.col(c) for c in prefix_keep],
        F.col("posting_id"),
        F.col("source"),
        F.col("title"),
        F.col("company"),
        F.col("role"),
        F.col("ai_inflected"),
        F.col("seniority_years"),
        F.col("posted_date"),
        F.array_join(F.transform("skills", lambda s: s["skill_id"]), ",").alias("skill_ids"),
        F.array_join(F.transform("skills", lambda s: s["name"]), ", ").alias("skill_names"),
        F.array_join(F.transform("skills", lambda s: s["facet"].cast("string")), ",").alias("facets_present"),
        F.col("salary.salary_known").alias("salary_known"),
        F.col("salary.period").alias("salary_period"),
        F.col("salary.monthly_min").alias("monthly_min"),
        F.col("salary.monthly_max").alias("monthly_max"),
        monthly_point(F.col("salary.monthly_min"), F.col("salary.monthly_max")).alias("monthly_point"),
    ]


def flatten_postings(normalized: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One wide row per normalized posting: joined skill strings, lifted pay fields."""
    return normalized.select(*flat_columns(keep))


def flatten_with_count(normalized: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat rows plus ``skill_count``, which several marts average."""
    return normalized.select(*flat_columns(keep), F.size("skills").alias("skill_count"))


def explode_posting_skills(normalized: DataFrame) -> DataFrame:
    """One row per posting row and tagged skill; postings without skills give none.

    ``explode_outer`` followed by a null filter keeps the tagger evaluated once:
    a plain ``explode`` lets the optimizer copy the whole skill array into a
    pushed-down ``size > 0`` filter, re-running every pattern.
    """
    return (
        normalized.select("posting_id", "role", F.explode_outer("skills").alias("s"))
        .filter(F.col("s").isNotNull())
        .select(
            "posting_id",
            "role",
            F.col("s.skill_id").alias("skill_id"),
            F.col("s.name").alias("name"),
            F.col("s.facet").alias("facet"),
            F.col("s.ai_era").alias("ai_era"),
        )
    )
