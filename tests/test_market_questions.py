"""Fill times, pay effects, curriculum additions and posting histories against plain loops."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from talentgrid import runs
from talentgrid.operators.curriculum import curriculum_additions
from talentgrid.operators.lifetimes import role_fill_time
from talentgrid.operators.pay_effects import skill_pay_effects

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def naive(row):
    return tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in row)


def survival(rows):
    """Share still open after each duration, from (days, ended) of every posting."""
    share, out = 1.0, {}
    for day in sorted({d for d, _ in rows}):
        share *= 1 - sum(d == day and e for d, e in rows) / sum(d >= day for d, _ in rows)
        out[day] = share
    return out


def test_fill_times(spark, sf001):
    latest = {r.posting_id: r for r in runs.posting_lifetime(spark, sf001).collect()}
    end = max(r.last_seen for r in latest.values())
    e = runs.CorpusJobs(spark, sf001).enricher
    roles = {r.posting_id: r.role for r in e.classify(e.role_scores(e.tag_skills(runs.latest_postings(spark, sf001)))).collect()}
    by_role = {}
    for posting, r in latest.items():
        by_role.setdefault(roles[posting], []).append((r.days_advertised, end - r.last_seen >= dt.timedelta(days=14)))
    got = {r.role: r for r in runs.role_fill_time(spark, sf001).collect()}
    assert got.keys() == by_role.keys()
    for role, rows in by_role.items():
        share = survival(rows)
        assert (got[role].n_postings, got[role].n_ended) == (len(rows), sum(e for _, e in rows))
        assert got[role].median_days == min((d for d, s in share.items() if s <= 0.5 + 1e-9), default=None)
        assert got[role].open_after_30 == pytest.approx([1.0, *(s for d, s in share.items() if d <= 30)][-1])


def test_fill_time_of_a_worked_example(spark):
    end = dt.datetime(2026, 6, 1)
    # Ended after 5, 10 and 10 days; open since 8 and 40 days: 4/5 after 5 days, then a third of that after 10.
    rows = [("a", 5, 60), ("b", 10, 60), ("c", 10, 14), ("d", 8, 13), ("e", 40, 0)]
    lifetimes = spark.createDataFrame([(p, end - dt.timedelta(days=ago), days) for p, days, ago in rows], "posting_id string, last_seen timestamp, days_advertised int")
    roles = spark.createDataFrame([(p, "analyst") for p, *_ in rows], "posting_id string, role string")
    r = role_fill_time(lifetimes, roles).first()
    assert (r.n_postings, r.n_ended, r.median_days) == (5, 3, 10) and r.open_after_30 == pytest.approx(4 / 15)


def test_pay_effects(spark, root):
    rows = [r for r in runs.flat_postings(spark, root).collect() if r.salary_known and r.monthly_point and r.monthly_point >= 10000]
    sets = [{("skill", s) for s in r.skill_ids.split(",") if s} | {("role", r.role), ("years", r.seniority_years)} for r in rows]
    names = sorted(set().union(*sets), key=str)
    # Plain least squares over one row per posting, with one more row for each penalty.
    x = np.array([[1.0, *(n in s for n in names)] for s in sets] + [[0.0, *(n == m for m in names)] for n in names])
    y = np.r_[np.log([r.monthly_point for r in rows]), np.zeros(len(names))]
    fit = np.linalg.lstsq(x, y, rcond=None)[0][1:]
    want = {n[1]: (sum(n in s for s in sets), f) for n, f in zip(names, np.exp(fit), strict=True) if n[0] == "skill"}
    got = {r.skill_id: r for r in runs.skill_pay_effects(spark, root).collect()}
    assert got.keys() == want.keys()
    for skill, (n, factor) in want.items():
        assert got[skill].n_postings == n and got[skill].pay_factor == pytest.approx(factor, rel=1e-9) and got[skill].small_sample == (n < 10)
    assert skill_pay_effects(runs.flat_postings(spark, root).filter("false")).count() == 0


def additions(postings, taught):
    """The greedy choice, posting by posting."""
    taught, out = set(taught), []
    for step in range(1, 6):
        open_ = [p - taught for p in postings if p - taught]
        if not open_:
            break
        skill = min(set().union(*open_), key=lambda s: (-sum(p == {s} for p in open_), -sum(s in p for p in open_), s))
        taught.add(skill)
        done = sum(p <= taught for p in postings)
        out.append((step, skill, sum(p == {skill} for p in open_), done, round(done / len(postings), 9)))
    return out


def test_curriculum_additions_end_when_all_postings_are_served(spark):
    normalized = spark.createDataFrame([("r", [("a",), ("b",)]), ("r", [("b",)]), ("r", [])], "role string, skills array<struct<skill_id: string>>")
    syllabi = spark.createDataFrame([("s", "r", "a"), ("t", "r", None), ("u", "none", "a")], "syllabus_id string, target_role string, skill_id string")
    got = sorted(tuple(r) for r in curriculum_additions(normalized, syllabi).collect())
    assert got == [("s", 1, "b", 2, 2, 1.0), ("t", 1, "b", 1, 1, 0.5), ("t", 2, "a", 1, 2, 1.0)]
