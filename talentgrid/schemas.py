"""Declared schemas for every table the engine reads or writes.

Nothing is inferred: input readers pass these schemas explicitly so a JSON or
CSV batch with a missing column still yields a typed DataFrame.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_FIELDS = [
    "source",
    "source_job_id",
    "url",
    "title",
    "company",
    "jd_text",
    "salary_raw",
    "location",
    "posted_date",
    "seniority_raw",
    "fetched_at",
]

# A posting as a collector stores it: every field is text until validated.
RAW_POSTING = T.StructType([T.StructField(name, T.StringType()) for name in RAW_FIELDS])

# One append-only sighting of a posting.
POSTING_EVENT = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("posting", RAW_POSTING),
    ]
)

SKILL = T.StructType(
    [
        T.StructField("skill_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("facet", T.IntegerType()),
        T.StructField("ai_era", T.BooleanType()),
    ]
)

SALARY = T.StructType(
    [
        T.StructField("raw", T.StringType()),
        T.StructField("salary_known", T.BooleanType()),
        T.StructField("period", T.StringType()),
        T.StructField("amount_min", T.DoubleType()),
        T.StructField("amount_max", T.DoubleType()),
        T.StructField("monthly_min", T.DoubleType()),
        T.StructField("monthly_max", T.DoubleType()),
    ]
)

# Valid, typed posting produced by validation.
VALID_POSTING = T.StructType(
    [
        T.StructField("posting_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("source_job_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("jd_text", T.StringType()),
        T.StructField("salary_raw", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("posted_date", T.DateType()),
        T.StructField("seniority_raw", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

FLAT_POSTING_COLUMNS = [
    "posting_id",
    "source",
    "title",
    "company",
    "role",
    "ai_inflected",
    "seniority_years",
    "posted_date",
    "skill_ids",
    "skill_names",
    "facets_present",
    "salary_known",
    "salary_period",
    "monthly_min",
    "monthly_max",
    "monthly_point",
]

POSTING_SKILL_COLUMNS = ["posting_id", "role", "skill_id", "name", "facet", "ai_era"]

SKILL_TAXONOMY = T.StructType(
    [
        T.StructField("skill_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("facet", T.IntegerType()),
        T.StructField("ai_era", T.BooleanType()),
        T.StructField("aliases", T.ArrayType(T.StringType())),
        T.StructField("require_context", T.BooleanType()),
    ]
)

SKILL_FACETS = T.StructType(
    [
        T.StructField("facet", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("ai_era", T.BooleanType()),
    ]
)

ROLE_PROTOTYPES = T.StructType(
    [
        T.StructField("role", T.StringType()),
        T.StructField("in_cluster", T.BooleanType()),
        T.StructField("title_keywords", T.ArrayType(T.StringType())),
        T.StructField("core_skills", T.ArrayType(T.StringType())),
        T.StructField("supporting_skills", T.ArrayType(T.StringType())),
        T.StructField("priority", T.IntegerType()),
        T.StructField("display_order", T.IntegerType()),
        T.StructField("role_label", T.StringType()),
    ]
)

SYLLABI = T.StructType(
    [
        T.StructField("syllabus_id", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("program", T.StringType()),
        T.StructField("target_role", T.StringType()),
        T.StructField("taught", T.ArrayType(T.StringType())),
        T.StructField("untracked", T.ArrayType(T.StringType())),
    ]
)


def _columns(**kinds: str) -> T.StructType:
    schema = T.StructType()
    for name, kind in kinds.items():
        schema.add(name, kind)
    return schema


FLAT_POSTING = _columns(
    posting_id="string", source="string", title="string", company="string", role="string", ai_inflected="boolean",
    seniority_years="integer", posted_date="date", skill_ids="string", skill_names="string",
    facets_present="string", salary_known="boolean", salary_period="string", monthly_min="double",
    monthly_max="double", monthly_point="double"
)

# The tables that a batch run publishes in the catalog.
PUBLISHED = {
    "flat_postings": FLAT_POSTING,
    "role_ai_penetration": _columns(
        role="string", n_postings="long", ai_inflected="long", ai_inflected_share="double", role_label="string"
    ),
    "ai_salary_premium": _columns(
        role="string", group="string", n="long", n_salary_known="long", median_monthly_ntd="double",
        mean_skill_count="double", role_label="string"
    ),
    "role_skill_demand": _columns(
        role="string", skill_id="string", name="string", facet="integer", ai_era="boolean", count="long",
        pct_of_role="double", role_label="string"
    ),
}
