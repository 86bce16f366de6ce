"""Corpus analytics beyond the three marts.

Skill pairs and bundles are generated inside each posting's own skill array
(bounded by the taxonomy, never pairs of postings), and every count is a
partially aggregated ``groupBy``.  Medians use ``quantiles.exact_median``, so a
role holding a third of the corpus is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.functions.matching import SkillMatcher, alias_regex, posting_text
from talentgrid.operators.marts import ai_group
from talentgrid.operators.quantiles import approx_median, exact_median

MIN_SUPPORT = 0.05


def corpus_summary(flat: DataFrame, roles: DataFrame) -> DataFrame:
    """AI share and salary coverage for cluster vs control roles and per source.

    Both groupings come from one ``GROUPING SETS`` aggregation: one scan, one
    shuffle of partial aggregates.
    """
    cluster_roles = roles.filter(F.col("in_cluster") & (F.col("role") != "other")).select(
        F.col("role").alias("_crole")
    )
    tagged = flat.join(cluster_roles, flat["role"] == cluster_roles["_crole"], "left").withColumn(
        "cluster_group",
        F.when(F.col("_crole").isNotNull(), F.lit("cluster"))
        .when(F.col("role") == "backend", F.lit("control"))
        .when(F.col("role") == "other", F.lit("off_cluster"))
        .otherwise(F.lit("off_cluster")),
    )
    agg = (
        tagged.groupingSets([["cluster_group"], ["source"]], "cluster_group", "source")
        .agg(
            F.count(F.lit(1)).alias("n_postings"),
            F.count_if(F.col("ai_inflected")).alias("n_ai"),
            F.count_if(F.col("salary_known")).alias("n_salary_known"),
            F.grouping_id().alias("_gid"),
        )
    )
    # grouping_id: bit set for each column aggregated away (cluster_group is bit 1).
    dim = F.when(F.col("_gid") == 1, F.lit("cluster_group")).otherwise(F.lit("source"))
    value = F.when(F.col("_gid") == 1, F.col("cluster_group")).otherwise(F.col("source"))
    return agg.select(
        dim.alias("dimension"),
        value.alias("value"),
        "n_postings",
        "n_ai",
        (F.col("n_ai") / F.col("n_postings")).alias("ai_share"),
        "n_salary_known",
        (F.col("n_salary_known") / F.col("n_postings")).alias("salary_coverage"),
    )


def source_role_mix(flat: DataFrame) -> DataFrame:
    """Postings per source and role, with the role's share of the source."""
    counts = flat.groupBy("source", "role").agg(F.count(F.lit(1)).alias("n_postings"))
    per_source = Window.partitionBy("source")
    return counts.withColumn("share_of_source", F.col("n_postings") / F.sum("n_postings").over(per_source))


def taxonomy_coverage(flat: DataFrame) -> DataFrame:
    """Share of postings the dictionary tags with nothing, per source and role."""
    skill_count = F.when(F.col("skill_ids") == "", F.lit(0)).otherwise(F.size(F.split("skill_ids", ",")))
    return (
        flat.groupBy("source", "role")
        .agg(
            F.count(F.lit(1)).alias("n_postings"),
            F.count_if(F.col("skill_ids") == "").alias("n_untagged"),
            F.avg(skill_count).cast("double").alias("mean_skills"),
        )
        .withColumn("untagged_share", F.col("n_untagged") / F.col("n_postings"))
        .select("source", "role", "n_postings", "n_untagged", "untagged_share", "mean_skills")
    )


def skill_cooccurrence(normalized: DataFrame) -> DataFrame:
    """Postings pairing each AI-era skill with each foundational skill, per role.

    Pairs are formed inside one posting's skill array (at most the taxonomy's
    size squared per posting), then counted with a partially aggregated
    ``groupBy``.
    """
    pairs = normalized.select(
        "role",
        F.filter("skills", lambda s: s["ai_era"]).alias("ai"),
        F.filter("skills", lambda s: ~s["ai_era"]).alias("fd"),
    )
    ai_counts = pairs.select("role", F.explode("ai").alias("a")).groupBy(
        F.col("role").alias("_r"), F.col("a.skill_id").alias("_a")
    ).agg(F.count(F.lit(1)).alias("_n_ai"))
    exploded = pairs.select(
        "role",
        F.explode(
            F.flatten(F.transform("ai", lambda a: F.transform("fd", lambda f: F.struct(a["skill_id"].alias("a"), f["skill_id"].alias("f")))))
        ).alias("p"),
    )
    counts = exploded.groupBy("role", F.col("p.a").alias("ai_skill_id"), F.col("p.f").alias("foundational_skill_id")).agg(
        F.count(F.lit(1)).alias("n_postings")
    )
    return counts.join(
        ai_counts, (counts["role"] == ai_counts["_r"]) & (counts["ai_skill_id"] == ai_counts["_a"]), "left"
    ).select(
        "role", "ai_skill_id", "foundational_skill_id", "n_postings", (F.col("n_postings") / F.col("_n_ai")).alias("share_of_ai")
    )


def skill_bundle_mining(normalized: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent skill sets of size two and three per role (Apriori, two levels).

    Only skills that are themselves frequent in the role can be in a frequent
    bundle, so each posting's array is first cut to those skills; pairs and
    triples are then generated inside that short array and counted.
    """
    def item(s):
        return F.struct(s["skill_id"].alias("skill_id"), s["ai_era"].alias("ai_era"))

    base = normalized.select("role", F.array_sort(F.transform("skills", item)).alias("items"))
    totals = base.groupBy("role").agg(F.count(F.lit(1)).alias("_total"))
    singles = (
        base.select("role", F.explode("items").alias("it"))
        .groupBy("role", "it")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(totals, "role")
        .filter(F.col("n") >= F.lit(min_support) * F.col("_total"))
        .groupBy("role")
        .agg(F.collect_set("it").alias("frequent"))
    )
    # One row per role holding its frequent skills: bounded by the taxonomy size.
    cut = base.join(singles, "role", "inner").select(
        "role", F.array_sort(F.array_intersect("items", "frequent")).alias("items")
    )
    n = F.size("items")
    idx = F.sequence(F.lit(1), n)

    def at(i):
        return F.element_at("items", i)

    pairs = F.flatten(
        F.transform(idx, lambda i: F.transform(F.filter(idx, lambda j: j > i), lambda j: F.array(at(i), at(j))))
    )
    triples = F.flatten(
        F.transform(
            idx,
            lambda i: F.flatten(
                F.transform(
                    F.filter(idx, lambda j: j > i),
                    lambda j: F.transform(F.filter(idx, lambda k: k > j), lambda k: F.array(at(i), at(j), at(k))),
                )
            ),
        )
    )
    bundles = cut.filter(n >= 2).select("role", F.explode(F.concat(pairs, triples)).alias("bundle"))
    counts = bundles.groupBy("role", "bundle").agg(F.count(F.lit(1)).alias("n_postings")).join(totals, "role")
    out = counts.withColumn("support", F.col("n_postings") / F.col("_total")).filter(F.col("support") >= F.lit(min_support))
    return out.select(
        "role",
        F.transform("bundle", lambda b: b["skill_id"]).alias("bundle"),
        F.size("bundle").alias("size"),
        "n_postings",
        "support",
        F.exists("bundle", lambda b: b["ai_era"]).alias("has_ai"),
    )


def skill_salary_median(normalized: DataFrame) -> DataFrame:
    """Exact median monthly pay of the postings asking for each skill, per role.

    Each fact row carries its own posting row's pay (both come from the same
    normalized row), so repeated posting ids never mix their pay.
    """
    point = F.coalesce(
        (F.col("salary.monthly_min") + F.col("salary.monthly_max")) / 2, F.col("salary.monthly_min"), F.col("salary.monthly_max")
    )
    facts = (
        normalized.select("role", F.col("salary.salary_known").alias("salary_known"), point.alias("monthly_point"), F.explode_outer("skills").alias("s"))
        .filter(F.col("s").isNotNull())
        .select("role", F.col("s.skill_id").alias("skill_id"), "salary_known", "monthly_point")
    )
    counts = facts.groupBy("role", "skill_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("salary_known")).alias("n_salary_known")
    )
    salaried = facts.filter(F.col("salary_known") & F.col("monthly_point").isNotNull())
    med = exact_median(salaried, ["role", "skill_id"], "monthly_point", "median_monthly_ntd")
    return counts.join(med, ["role", "skill_id"], "left")


def seniority_salary_curve(flat: DataFrame) -> DataFrame:
    """Exact median monthly pay by role, AI group and required years."""
    base = flat.filter(F.col("salary_known")).withColumn("group", ai_group())
    counts = base.groupBy("role", "group", "seniority_years").agg(F.count(F.lit(1)).alias("n"))
    med = exact_median(base, ["role", "group", "seniority_years"], "monthly_point", "median_monthly_ntd")
    cond = [
        counts["role"] == med["role"],
        counts["group"] == med["group"],
        counts["seniority_years"].eqNullSafe(med["seniority_years"]),
    ]
    return counts.join(med, cond, "left").select(
        counts["role"], counts["group"], counts["seniority_years"], counts["n"], med["median_monthly_ntd"]
    )


def salary_median_approx(flat: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median pay per role and AI group (rank error about n / accuracy)."""
    base = flat.filter(F.col("role") != "other").withColumn("group", ai_group())
    counts = base.groupBy("role", "group").agg(F.count_if(F.col("salary_known")).alias("n_salary_known"))
    salaried = base.filter(F.col("salary_known") & F.col("monthly_point").isNotNull())
    med = approx_median(salaried, ["role", "group"], "monthly_point", "approx_median", accuracy)
    return counts.join(med, ["role", "group"], "left")


def alias_hit_counts(valid: DataFrame, matcher: SkillMatcher) -> DataFrame:
    """Postings each alias matches, without the context gate, aliases with no hit included.

    One global aggregation of one counter per alias: partial sums per
    partition, a single tiny final merge, then an unpivot to rows.
    """
    pairs = matcher.alias_pairs()
    text = posting_text(F.col("title"), F.col("jd_text"))
    tagged = valid.select(text.alias("_t"))
    sums = [
        F.sum(F.when((F.instr("_t", alias) > 0) & F.col("_t").rlike(alias_regex(alias)), 1).otherwise(0)).alias(f"c{i}")
        for i, (_, alias) in enumerate(pairs)
    ]
    if not pairs:
        return valid.sparkSession.createDataFrame([], "skill_id string, alias string, n_postings bigint")
    agg = tagged.agg(*sums)
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(sid).alias("skill_id"), F.lit(alias).alias("alias"), F.col(f"c{i}").cast("long").alias("n_postings"))
                for i, (sid, alias) in enumerate(pairs)
            ]
        )
    )
    return agg.select(stacked)


def gated_skill_rejections(valid: DataFrame, matcher: SkillMatcher) -> DataFrame:
    """Postings where a context-gated skill is mentioned but dropped for lack of a cue."""
    text = posting_text(F.col("title"), F.col("jd_text"))
    specs = matcher.gated_specs()
    if not specs:
        return valid.sparkSession.createDataFrame([], "posting_id string, skill_id string, n_mentions bigint")
    base = valid.select("posting_id", text.alias("_t"))
    entries = [
        F.when(
            matcher.plain_hit(s, F.col("_t")) & ~F.col("_t").rlike(matcher.context_pattern(s)),
            F.struct(
                F.lit(s.skill_id).alias("skill_id"),
                F.size(F.regexp_extract_all(F.col("_t"), F.lit(f"({matcher.mention_pattern(s)})"), 1)).cast("long").alias("n_mentions"),
            ),
        )
        for s in specs
    ]
    return base.select("posting_id", F.explode(F.array_compact(F.array(*entries))).alias("r")).select(
        "posting_id", "r.skill_id", "r.n_mentions"
    )
