"""Dimension tables: skills, aliases, roles and syllabi.

These are small, configuration-sized tables.  They are built with DataFrame
operations; the tagger and role scorer later compile them into column
expressions (see ``talentgrid.functions.matching``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.functions.text import HAN_REGEX, WHITESPACE_CLASS, strip_ws

DEFAULT_TARGET_ROLE = "data_engineer"
UNSCORED_ROLE = "other"


def skill_dim(taxonomy: DataFrame, facets: DataFrame, facet: int | None = None) -> DataFrame:
    """Effective skill dimension, one row per ``skill_id``.

    When an id repeats, the last row in table order wins (``taxonomy`` carries a
    ``file_ord`` ordinal).  ``ai_era`` is the skill's own flag, else its facet's,
    else false.  ``first_ord`` keeps the position where the id first appeared,
    which orders otherwise tied skills.
    """
    if "file_ord" not in taxonomy.columns:
        taxonomy = taxonomy.withColumn("file_ord", F.monotonically_increasing_id())
    latest = taxonomy.groupBy("skill_id").agg(
        F.max_by(
            F.struct("name", "facet", F.col("ai_era").alias("own_ai_era"), "aliases", "require_context"),
            F.col("file_ord"),
        ).alias("s"),
        F.min("file_ord").alias("first_ord"),
    )
    facet_flags = facets.select(F.col("facet").alias("f_facet"), F.col("ai_era").alias("facet_ai_era"))
    out = latest.join(facet_flags, F.col("s.facet") == F.col("f_facet"), "left").select(
        "skill_id",
        F.col("s.name").alias("name"),
        F.col("s.facet").cast("int").alias("facet"),
        F.coalesce(F.col("s.own_ai_era"), F.col("facet_ai_era"), F.lit(False)).alias("ai_era"),
        F.col("s.aliases").alias("aliases"),
        F.coalesce(F.col("s.require_context"), F.lit(False)).alias("require_context"),
        "first_ord",
    )
    if facet is not None:
        out = out.filter(F.col("facet") == F.lit(facet))
    return out


def alias_table(skills: DataFrame) -> DataFrame:
    """Match aliases, one row per skill and distinct trimmed, lower-cased alias.

    ``is_han`` aliases (holding a CJK ideograph) match as plain substrings;
    the rest match only between non-alphanumeric neighbours.  ``gated`` is the
    skill's ``require_context``.
    """
    return (
        skills.select(
            "skill_id",
            F.explode(F.coalesce("aliases", F.array().cast("array<string>"))).alias("raw_alias"),
            F.col("require_context").alias("gated"),
        )
        .select(
            "skill_id",
            F.lower(strip_ws(F.col("raw_alias"))).alias("alias"),
            "gated",
        )
        .filter(F.col("alias") != "")
        .dropDuplicates(["skill_id", "alias"])
        .select("skill_id", "alias", F.col("alias").rlike(HAN_REGEX).alias("is_han"), "gated")
    )


def role_dim(prototypes: DataFrame) -> DataFrame:
    """Role prototypes with lower-cased title keywords, in file (priority) order."""
    return prototypes.select(
        "role",
        "in_cluster",
        F.transform(F.coalesce("title_keywords", F.array().cast("array<string>")), lambda k: F.lower(k)).alias(
            "title_keywords"
        ),
        F.coalesce("core_skills", F.array().cast("array<string>")).alias("core_skills"),
        F.coalesce("supporting_skills", F.array().cast("array<string>")).alias("supporting_skills"),
        "priority",
        "display_order",
        "role_label",
    )


def role_skill_weights(prototypes: DataFrame) -> DataFrame:
    """One weighted row per role and skill: 2 for core, 1 for supporting, 3 for both."""
    core = prototypes.select("role", F.explode_outer(F.array_distinct("core_skills")).alias("skill_id")).select(
        "role", "skill_id", F.lit(2).alias("w")
    )
    support = prototypes.select(
        "role", F.explode_outer(F.array_distinct("supporting_skills")).alias("skill_id")
    ).select("role", "skill_id", F.lit(1).alias("w"))
    return (
        core.unionByName(support)
        .filter(F.col("skill_id").isNotNull())
        .groupBy("role", "skill_id")
        .agg(F.sum("w").cast("int").alias("weight"))
    )


def syllabus_dim(syllabi: DataFrame) -> DataFrame:
    """Distinct taught entries per syllabus, as stored, with the target role.

    A syllabus that teaches nothing keeps one row with a null ``skill_id``.
    """
    taught = F.array_distinct(F.coalesce("taught", F.array().cast("array<string>")))
    return syllabi.select(
        "syllabus_id",
        "provider",
        "program",
        F.coalesce("target_role", F.lit(DEFAULT_TARGET_ROLE)).alias("target_role"),
        F.explode_outer(taught).alias("skill_id"),
        F.size(taught).cast("long").alias("n_taught_total"),
    )


# Reference SQL (DuckDB, over the stored tables as views) stating what the
# dimension builders return; the tests compare each builder with it.

# White space as stripped by ``strip_ws``; the class is valid RE2 as written.
_WS = WHITESPACE_CLASS

EFFECTIVE_SKILLS_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER () AS file_ord FROM skill_taxonomy
), latest AS (
  SELECT * FROM numbered
  QUALIFY row_number() OVER (PARTITION BY skill_id ORDER BY file_ord DESC) = 1
)
SELECT l.skill_id, l.name, CAST(l.facet AS INTEGER) AS facet,
       COALESCE(l.ai_era, f.ai_era, false) AS ai_era,
       l.aliases,
       COALESCE(l.require_context, false) AS require_context
FROM latest l LEFT JOIN skill_facets f ON l.facet = f.facet
"""

MATCH_ALIASES_SQL = f"""
WITH skills AS ({EFFECTIVE_SKILLS_SQL}),
exploded AS (
  SELECT skill_id, lower(regexp_replace(unnest(aliases), '^{_WS}+|{_WS}+$', '', 'g')) AS alias,
         require_context AS gated
  FROM skills
)
SELECT DISTINCT skill_id, alias, regexp_matches(alias, '[\\x{{4E00}}-\\x{{9FFF}}]') AS is_han, gated
FROM exploded WHERE alias <> ''
"""

ROLE_PROTOTYPES_SQL = """
SELECT role, in_cluster, list_transform(title_keywords, lambda k: lower(k)) AS title_keywords,
       core_skills, supporting_skills, priority, display_order, role_label
FROM role_prototypes
"""

ROLE_SKILL_WEIGHTS_SQL = """
WITH core AS (SELECT DISTINCT role, unnest(core_skills) AS skill_id FROM role_prototypes),
support AS (SELECT DISTINCT role, unnest(supporting_skills) AS skill_id FROM role_prototypes),
weighted AS (
  SELECT role, skill_id, 2 AS w FROM core
  UNION ALL
  SELECT role, skill_id, 1 AS w FROM support
)
SELECT role, skill_id, CAST(sum(w) AS INTEGER) AS weight
FROM weighted WHERE skill_id IS NOT NULL
GROUP BY role, skill_id
"""

SYLLABUS_SKILLS_SQL = """
WITH s AS (
  SELECT syllabus_id, provider, program, COALESCE(target_role, 'data_engineer') AS target_role,
         list_distinct(COALESCE(taught, [])) AS taught
  FROM syllabi
)
SELECT syllabus_id, provider, program, target_role,
       unnest(CASE WHEN len(taught) = 0 THEN [NULL::VARCHAR] ELSE taught END) AS skill_id,
       CAST(len(taught) AS BIGINT) AS n_taught_total
FROM s
"""
