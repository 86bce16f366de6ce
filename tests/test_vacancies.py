"""Groups of postings for one vacancy against comparing every pair."""

import itertools
import os
import random
from collections import defaultdict

import pytest

from talentgrid import runs

SCHEMA = "posting_id string, source string, company string, jd_text string"


def grouped(rows):
    """posting_id -> (vacancy_id, postings, sources), by comparing all pairs of a company."""
    root = {r[0]: r[0] for r in rows}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    companies = defaultdict(list)
    for posting, _, company, text in rows:
        name, text = " ".join((company or "").lower().split()), "".join((text or "").lower().split())
        if name and text:
            companies[name].append((posting, {text[i : i + 5] for i in range(max(len(text) - 4, 1))}))
    for members in companies.values():
        for (p, a), (q, b) in itertools.combinations(members, 2):
            if 5 * len(a & b) >= 4 * len(a | b):
                low, high = sorted((top(p), top(q)))
                root[high] = low
    groups = defaultdict(list)
    for r in rows:
        groups[top(r[0])].append(r[1])
    return {r[0]: (top(r[0]), len(groups[top(r[0])]), len(set(groups[top(r[0])]))) for r in rows}


def found(table):
    rows = table.collect()
    assert len({r.posting_id for r in rows}) == len(rows)
    return {r.posting_id: (r.vacancy_id, r.n_postings, r.n_sources) for r in rows}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_postings(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    latest = runs.latest_postings(spark, root).select("posting_id", "source", "company", "jd_text")
    assert found(runs.duplicate_vacancies(spark, root)) == grouped([tuple(r) for r in latest.collect()])
