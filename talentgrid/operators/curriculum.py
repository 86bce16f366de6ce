"""Which skills a training course should add first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.sources.stage import staged

ADDITIONS = 5


def curriculum_additions(normalized: DataFrame, syllabi: DataFrame, additions: int = ADDITIONS) -> DataFrame:
    """The skills that let a syllabus's graduates meet all demands of the most postings, one after the other.

    Each step adds the skill that completes the most postings of the target role.  Of
    several, the one named by more incomplete postings comes first, then the smaller
    id.  Steps end once all postings are complete.  Postings without skills are left
    out, and so are syllabi without postings.

    Postings are counted by role and set of skills once.  All steps work on these
    counts, which grow with the variety of postings and not with their number.
    ``normalized`` holds normalized postings and ``syllabi`` one row per syllabus and taught
    skill.
    """
    ids = F.array_sort(F.array_distinct(F.transform("skills", lambda s: s["skill_id"])))
    sets = normalized.select("role", ids.alias("ids")).filter(F.size("ids") > 0).groupBy("role", "ids").agg(F.count(F.lit(1)).alias("n"))
    taught = syllabi.groupBy("syllabus_id", "target_role").agg(F.collect_set("skill_id").alias("taught"))
    demand = taught.join(sets, taught["target_role"] == sets["role"]).select("syllabus_id", F.array_except("ids", "taught").alias("missing"), "n")
    # Sets that lack the same skills are one from here on.
    demand = staged(demand.groupBy("syllabus_id", "missing").agg(F.sum("n").alias("n")), "curriculum_demand")
    totals = demand.groupBy("syllabus_id").agg(F.sum("n").alias("total"))
    steps = []
    for number in range(1, additions + 1):
        lacking = demand.withColumn("size", F.size("missing")).select("syllabus_id", "n", "size", F.explode("missing").alias("skill_id"))
        gains = lacking.groupBy("syllabus_id", "skill_id").agg(F.sum(F.when(F.col("size") == 1, F.col("n")).otherwise(0)).alias("gain"), F.sum("n").alias("named"))
        order = Window.partitionBy("syllabus_id").orderBy(F.desc("gain"), F.desc("named"), "skill_id")
        best = gains.withColumn("_place", F.row_number().over(order)).filter("_place = 1").select("syllabus_id", "skill_id", "gain")
        best = staged(best.withColumn("step", F.lit(number)), "curriculum_step")
        steps.append(best)
        added = best.select("syllabus_id", "skill_id")
        rest = demand.join(added, "syllabus_id", "left").withColumn("missing", F.coalesce(F.array_remove("missing", F.col("skill_id")), "missing"))
        demand = staged(rest.groupBy("syllabus_id", "missing").agg(F.sum("n").alias("n")), "curriculum_demand")
    chosen = reduce(DataFrame.unionByName, steps).join(totals, "syllabus_id")
    # What was complete at the end, less what later steps completed.
    done = demand.filter(F.size("missing") == 0).select("syllabus_id", F.col("n").alias("done"))
    later = Window.partitionBy("syllabus_id").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    served = F.coalesce("done", F.lit(0)) - F.coalesce(F.sum("gain").over(later), F.lit(0))
    out = chosen.join(done, "syllabus_id", "left").withColumn("n_served", served)
    return out.select("syllabus_id", "step", "skill_id", F.col("gain").alias("n_newly_served"), "n_served", (F.col("n_served") / F.col("total")).alias("served_share"))
