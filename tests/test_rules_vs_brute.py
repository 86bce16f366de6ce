"""Whole-table comparisons of the posting rules with brute-force row loops."""

import os
import statistics

import pytest
from pyspark.sql import functions as F

from talentgrid import runs
from talentgrid.functions.pay import salary_struct

DATASETS = ["sf0.01", "odd"]


def _r(v):
    return round(v, 6) if isinstance(v, float) else v


@pytest.fixture(scope="module", params=DATASETS)
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def pay_by_text(spark, root):
    """Known pay and monthly point of each text; test_rules_edge_cases checks the rules on worked examples."""
    return {r.salary_raw or "": (r.salary_known, r.monthly_point) for r in runs.salary_normalization(spark, root).collect()}


# Forms of pay as the boards write them, with monthly bounds worked out by hand.
STORED_PAY = {
    "月薪 {}~{} 元": ("{:,}", 1),
    "{} ~ {} TWD / 月": ("{:,}", 1),
    "年薪 {}~{} 元": ("{:,}", 12),
    "{} ~ {} TWD / 年": ("{}", 12),
}


@pytest.mark.parametrize("form", STORED_PAY)
def test_pay_ranges(spark, form):
    number, months = STORED_PAY[form]
    pairs = [(480000, 600000), (960000, 1200000), (600000, 480000)]
    texts = spark.createDataFrame([(i, form.format(number.format(a), number.format(b))) for i, (a, b) in enumerate(pairs)], "i int, t string")
    got = texts.select("i", salary_struct(F.col("t")).alias("s")).orderBy("i").collect()
    assert [(r.s.salary_known, r.s.amount_min, r.s.amount_max, r.s.monthly_min, r.s.monthly_max) for r in got] == [(True, a, b, a / months, b / months) for a, b in pairs]
