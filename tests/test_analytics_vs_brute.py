"""Corpus analytics and role models against brute-force Python over whole tables.

The normalized postings (themselves checked row by row in test_rules_vs_brute)
are collected once; every report is then recomputed with plain loops and
compared with the Spark result, as are prototype similarity and the
nearest-prototype clustering.  The learned classifier is checked by held-out
accuracy on withheld reviewer labels.
"""

import math
import os
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from talentgrid import runs
from talentgrid.corpus import CorpusJobs
from talentgrid.operators import role_models


def _r(v):
    return round(v, 9) if isinstance(v, float) else v


def _rows(df, key_len):
    out = {}
    for r in df.collect():
        t = tuple(tuple(v) if isinstance(v, list) else v for v in r)
        assert t[:key_len] not in out, t[:key_len]
        out[t[:key_len]] = tuple(_r(v) for v in t[key_len:])
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.fixture(scope="module")
def postings(spark, root):
    rows = CorpusJobs(spark, root).normalized_lazy().collect()
    out = []
    for r in rows:
        lo, hi = r.salary.monthly_min, r.salary.monthly_max
        point = (lo + hi) / 2 if lo is not None and hi is not None else (lo if lo is not None else hi)
        out.append(
            {
                "posting_id": r.posting_id,
                "source": r.source,
                "role": r.role,
                "skills": [(s.skill_id, bool(s.ai_era)) for s in r.skills],
                "salary_known": r.salary.salary_known,
                "point": point,
            }
        )
    return out


def test_source_role_mix(spark, root, postings):
    per = Counter((p["source"], p["role"]) for p in postings)
    per_source = Counter(p["source"] for p in postings)
    want = {k: (n, _r(n / per_source[k[0]])) for k, n in per.items()}
    assert _rows(runs.source_role_mix(spark, root), 2) == want


def test_taxonomy_coverage(spark, root, postings):
    groups = defaultdict(list)
    for p in postings:
        groups[(p["source"], p["role"])].append(len(p["skills"]))
    want = {}
    for k, counts in groups.items():
        untagged = sum(1 for c in counts if c == 0)
        want[k] = (len(counts), untagged, _r(untagged / len(counts)), _r(sum(counts) / len(counts)))
    assert _rows(runs.taxonomy_coverage(spark, root), 2) == want


def test_skill_cooccurrence(spark, root, postings):
    pairs, with_ai = Counter(), Counter()
    for p in postings:
        ai = [s for s, a in p["skills"] if a]
        base = [s for s, a in p["skills"] if not a]
        for a in ai:
            with_ai[(p["role"], a)] += 1
            for b in base:
                pairs[(p["role"], a, b)] += 1
    want = {k: (n, _r(n / with_ai[k[:2]])) for k, n in pairs.items()}
    assert _rows(runs.skill_cooccurrence(spark, root), 3) == want


def test_skill_bundle_mining(spark, root, postings):
    role_rows, bundles, ai_ids = Counter(), Counter(), set()
    for p in postings:
        role_rows[p["role"]] += 1
        ids = sorted({s for s, _ in p["skills"]})
        ai_ids.update(s for s, a in p["skills"] if a)
        for size in (2, 3):
            for combo in combinations(ids, size):
                bundles[(p["role"], combo)] += 1
    want = {}
    for (role, combo), n in bundles.items():
        support = n / role_rows[role]
        if support >= 0.05:
            want[(role, combo)] = (len(combo), n, _r(support), any(s in ai_ids for s in combo))
    assert _rows(runs.skill_bundle_mining(spark, root), 2) == want


def test_skill_salary_median(spark, root, postings):
    groups = defaultdict(list)
    for p in postings:
        for s, _ in p["skills"]:
            groups[(p["role"], s)].append(p)
    want = {}
    for k, ps in groups.items():
        known = [p for p in ps if p["salary_known"]]
        pts = [p["point"] for p in known if p["point"] is not None]
        want[k] = (len(ps), len(known), _r(float(statistics.median(pts))) if pts else None)
    assert _rows(runs.skill_salary_median(spark, root), 2) == want


def test_prototype_similarity(spark, root):
    tagged = runs.skill_tagging(spark, root).collect()
    weights = defaultdict(dict)
    for r in runs.role_skill_weights(spark, root).collect():
        weights[r.role][r.skill_id] = r.weight
    roles = [r.role for r in runs.role_dimension(spark, root).collect() if r.role != "other"]
    want = Counter()
    for t in tagged:
        ids = {s.skill_id for s in t.skills}
        for role in roles:
            w = weights.get(role, {})
            norm = math.sqrt(len(ids)) * math.sqrt(sum(v * v for v in w.values()))
            sim = None if not ids or norm == 0 else sum(w.get(s, 0) for s in ids) / norm
            want[(t.posting_id, role, _r(sim))] += 1
    got = Counter((r.posting_id, r.role, _r(r.similarity)) for r in runs.prototype_similarity(spark, root).collect())
    assert got == want


def test_learned_classifier_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    if not os.path.isdir(root):
        root = os.path.join(data_dir, "sf0.01")
    c = CorpusJobs(spark, root)
    tagged = c.enricher.tag_skills(c.valid)
    features = role_models.with_title_text(role_models.classifier_features(tagged, c.enricher.roles)).select(
        "posting_id", "rule_features", "skill_text", "title_text"
    )
    labelled = role_models.labelled_examples(features, c.tables.role_labels).cache()
    train, held = labelled.randomSplit([0.8, 0.2], seed=7)
    model = role_models.train_role_classifier(train)
    predicted = role_models.predict_roles(model, held.drop("role"))
    scored = predicted.join(held.select("posting_id", "role"), "posting_id")
    n, hits = scored.select(F.count(F.lit(1)), F.sum((F.col("predicted_role") == F.col("role")).cast("int"))).first()
    labelled.unpersist()
    assert n >= 5
    assert hits / n >= 0.8, (hits, n)


def _cos(ids, vec):
    norm = math.sqrt(math.fsum(v * v for v in vec.values()))
    if not ids or norm == 0:
        return None
    return sum(vec.get(s, 0.0) for s in ids) / (math.sqrt(len(ids)) * norm)


def test_prototype_role_clustering(spark, root):
    rows = [(t.posting_id, [s.skill_id for s in t.skills]) for t in runs.skill_tagging(spark, root).collect()]
    protos = [p for p in runs.role_dimension(spark, root).collect() if p.role != "other"]
    priority = {p.role: p.priority for p in protos}
    centres = {p.role: {} for p in protos}
    for r in runs.role_skill_weights(spark, root).collect():
        if r.role in centres:
            centres[r.role][r.skill_id] = float(r.weight)
    vectors = [ids for _, ids in rows if ids]

    def assign(cs):
        out = []
        for ids in vectors:
            sims = [((_cos(ids, v) if _cos(ids, v) is not None else -1.0), -priority[r], r) for r, v in cs.items()]
            out.append(max(sims)[2])
        return out

    previous, rounds = None, 0
    for t in range(1, 21):
        rounds = t
        current = assign(centres)
        if previous is not None and current == previous:
            break
        if t == 20:
            break
        members = {}
        for ids, role in zip(vectors, current):
            members.setdefault(role, []).append(ids)
        for role, group in members.items():
            counts = Counter(s for ids in group for s in ids)
            centres[role] = {s: k / len(group) for s, k in counts.items()}
        previous = current

    got = runs.prototype_role_clustering(spark, root).collect()
    assert {r.rounds for r in got} == {rounds}
    assert Counter(r.posting_id for r in got) == Counter(pid for pid, _ in rows)
    want = Counter()
    for pid, ids in rows:
        if not ids:
            want[(pid, None, None)] += 1
            continue
        sim, _, role = max(
            ((_cos(ids, v) if _cos(ids, v) is not None else -1.0), -priority[r], r) for r, v in centres.items()
        )
        want[(pid, role, _r(sim))] += 1
    assert Counter((r.posting_id, r.cluster_role, _r(r.similarity)) for r in got) == want
