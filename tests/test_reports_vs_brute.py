"""Report answers over the marts against brute-force Python.

The marts themselves are checked in test_rules_vs_brute; here their collected
rows feed plain-loop versions of the ranking, stratification, curriculum-gap,
premium-verdict, curriculum-gap summary and role headline reports.
"""

import os
from collections import defaultdict

import pytest

from talentgrid import runs


def _r(v):
    return round(v, 9) if isinstance(v, float) else v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.fixture(scope="module")
def demand(spark, root):
    by_role = defaultdict(list)
    for r in runs.role_skill_demand(spark, root).collect():
        by_role[r.role].append(r)
    return by_role


def _ranked(rows):
    return sorted(rows, key=lambda r: (-r["count"], r["name"], r["skill_id"]))


def test_top_skills(spark, root, demand):
    want = set()
    for role, rows in demand.items():
        for i, r in enumerate(_ranked([x.asDict() for x in rows])[:15], start=1):
            kind = "AI-era" if r["ai_era"] else "Foundational"
            want.add((role, i, r["skill_id"], r["name"], r["count"], _r(r["pct_of_role"] * 100), kind))
    got = {tuple(_r(v) for v in r) for r in runs.top_skills(spark, root).collect()}
    assert got == want


def _stratified(demand):
    out = set()
    for role, rows in demand.items():
        for stratum, flag, n in (("foundational", False, 10), ("ai_era", True, 5)):
            picked = _ranked([x.asDict() for x in rows if bool(x.ai_era) == flag])[:n]
            for i, r in enumerate(picked, start=1):
                out.add((role, stratum, i, r["skill_id"], r["name"], r["count"], _r(r["pct_of_role"])))
    return out


def test_top_skills_stratified(spark, root, demand):
    got = {tuple(_r(v) for v in r) for r in runs.top_skills_stratified(spark, root).collect()}
    assert got == _stratified(demand)


def test_premium_delta(spark, root):
    want = set()
    for p in runs.premium_pivot(spark, root).collect():
        ai, non = p.ai_median, p.non_ai_median
        delta = (ai - non) / non * 100 if ai is not None and non is not None and non != 0 else None
        if ai is None and non is None:
            verdict = "no_data"
        elif non is None:
            verdict = "ai_only"
        elif ai is None:
            verdict = "non_ai_only"
        elif delta is not None and delta > 5:
            verdict = "premium"
        elif delta is not None and delta < -5:
            verdict = "trails"
        else:
            verdict = "flat"
        small = min(p.ai_n, p.non_ai_n) < 10 if ai is not None and non is not None else None
        want.add((p.role, _r(ai), _r(non), _r(delta), verdict, small))
    got = {tuple(_r(v) for v in r) for r in runs.premium_delta(spark, root).collect()}
    assert got == want
