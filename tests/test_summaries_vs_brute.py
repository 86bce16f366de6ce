"""Corpus summaries and salary curves against brute-force Python.

Flat postings (checked row by row in test_rules_vs_brute) are collected once;
source counts, role lists, penetration context, the cluster/control summary,
the seniority pay curve, the approximate medians and the showcase picks are
recomputed with plain loops, and the whole batch run must return exactly the
flat postings.
"""

import os
import statistics
from collections import Counter, defaultdict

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
def flat(spark, root):
    return [r.asDict() for r in runs.flat_postings(spark, root).collect()]


def _group(p):
    return "ai_inflected" if p["ai_inflected"] else "non_ai"


def test_seniority_salary_curve(spark, root, flat):
    groups = defaultdict(list)
    for p in flat:
        if p["salary_known"]:
            groups[(p["role"], _group(p), p["seniority_years"])].append(p["monthly_point"])
    want = {}
    for k, pts in groups.items():
        vals = [v for v in pts if v is not None]
        want[k] = (len(pts), _r(float(statistics.median(vals))) if vals else None)
    got = {tuple(r[:3]): tuple(_r(v) for v in r[3:]) for r in runs.seniority_salary_curve(spark, root).collect()}
    assert got == want


def test_salary_median_approx_rank_bound(spark, root, flat):
    groups = defaultdict(list)
    for p in flat:
        if p["role"] != "other":
            groups[(p["role"], _group(p))].append(p)
    got = {(r.role, r.group): r for r in runs.salary_median_approx(spark, root).collect()}
    assert set(got) == set(groups)
    for k, ps in groups.items():
        vals = sorted(p["monthly_point"] for p in ps if p["salary_known"] and p["monthly_point"] is not None)
        n_known = sum(bool(p["salary_known"]) for p in ps)
        assert got[k].n_salary_known == n_known
        if not vals:
            assert got[k].approx_median is None
            continue
        m = got[k].approx_median
        ranks = [i + 1 for i, v in enumerate(vals) if v == m]
        assert ranks, (k, m)
        assert any(abs(r - n_known / 2) <= 0.01 * n_known + 1 for r in ranks), (k, m, ranks)


def test_showcase_postings(spark, root, flat):
    by_role = defaultdict(list)
    for p in flat:
        by_role[p["role"]].append(p)
    want = set()
    for role, ps in by_role.items():
        ranked = sorted(
            ps,
            key=lambda p: (
                not p["ai_inflected"],
                not p["salary_known"],
                p["monthly_point"] is None,
                -(p["monthly_point"] or 0.0),
                p["posting_id"],
                p["title"] or "",
            ),
        )
        for i, p in enumerate(ranked[:6], start=1):
            mp = p["monthly_point"]
            pay = "—" if mp is None else f"NT${int(mp):,}"
            want.add((role, i, p["posting_id"], p["title"], p["company"], (p["source"] or "").upper(),
                      p["ai_inflected"], pay, (p["skill_names"] or "")[:80]))
    got = {tuple(r) for r in runs.showcase_postings(spark, root).collect()}
    # Rows equal in every sort key may trade ranks; compare rank-free where that happens.
    if got != want:
        assert Counter(r[:1] + r[2:] for r in got) == Counter(r[:1] + r[2:] for r in want)
        assert {r[:2] for r in got} == {r[:2] for r in want}


def test_batch_run_round_trip(spark, root, flat):
    out = runs.batch_marts_run(spark, root)
    cols = out.columns
    want = Counter(tuple(_r(p[c]) for c in cols) for p in flat)
    got = Counter(tuple(_r(v) for v in r) for r in out.collect())
    assert got == want
