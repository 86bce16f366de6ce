"""What each skill adds to pay when role, seniority and the other skills stay the same."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Monthly pay below this is a misread unit.
LEAST_PAY = 10_000
SMALL_SAMPLE = 10


def normal_equations(postings: DataFrame) -> DataFrame:
    """Sums of products of all pairs of features, and of each feature with log pay.

    ``postings`` has ``features`` (distinct names) and ``y``.  Postings with the same
    features are added up first.  The result has one row for each pair that occurs
    (``a`` <= ``b``), so its size depends on the number of features alone.
    """
    alike = postings.groupBy("features").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"))
    a = alike.select("features", "n", "y", F.explode("features").alias("a"))
    pairs = a.select("a", "n", "y", F.explode("features").alias("b")).filter("a <= b")
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("y").alias("y"))


def skill_pay_effects(flat: DataFrame) -> DataFrame:
    """Pay factor of every skill from a penalized least-squares fit of log pay.

    The model adds up a base, one coefficient for each tagged skill, one for the role
    and one for the years of experience, where every value, null too, has its own.
    The coefficients minimize the squared errors plus their own squares, the base
    excepted.  Spark sums the normal equations; the driver solves them once, and their
    size is that of the skill, role and seniority vocabularies.

    ``flat`` holds flat postings; those without known pay or below ``LEAST_PAY`` are left
    out.  Without any posting left the result is empty.
    """
    skills = F.filter(F.array_distinct(F.split("skill_ids", ",")), lambda s: s != "")
    features = F.concat(
        F.array(F.lit("base"), F.concat(F.lit("role:"), "role"), F.concat(F.lit("years:"), F.coalesce(F.col("seniority_years").cast("string"), F.lit("")))),
        F.transform(skills, lambda s: F.concat(F.lit("skill:"), s)),
    )
    paid = flat.filter(F.col("salary_known") & (F.col("monthly_point") >= LEAST_PAY))
    sums = normal_equations(paid.select(F.array_sort(features).alias("features"), F.log("monthly_point").alias("y"))).collect()
    names = sorted({r.a for r in sums})
    place = {name: i for i, name in enumerate(names)}
    products, with_pay = np.zeros((len(names), len(names))), np.zeros(len(names))
    for r in sums:
        i, j = place[r.a], place[r.b]
        products[i, j] = products[j, i] = r.n
        if i == j:
            with_pay[i] = r.y
    penalty = np.diag([0.0 if name == "base" else 1.0 for name in names])
    fitted = np.linalg.solve(products + penalty, with_pay) if names else with_pay
    rows = [
        (name.removeprefix("skill:"), int(products[i, i]), float(np.exp(fitted[i])), bool(products[i, i] < SMALL_SAMPLE))
        for name, i in place.items()
        if name.startswith("skill:")
    ]
    return flat.sparkSession.createDataFrame(rows, "skill_id string, n_postings long, pay_factor double, small_sample boolean")
