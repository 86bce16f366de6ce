import random
import re

import numpy as np
import pytest

from talentgrid.llm import near_copies as module
from talentgrid.operators.links import connected
from talentgrid.llm.near_copies import join_region, near_copies, without_near_copies
from talentgrid.llm.shingles import folded, outline_distances, outlines, read_outlines
from tests.llm.rows import clashing, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = tuple(WORD.findall(text))
    return {words[i : i + 5] for i in range(max(1, len(words) - 4))} if words else set()


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def links_of(sets):
    ids = sorted(sets)
    return [(a, b) for k, a in enumerate(ids) for b in ids[k + 1 :] if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]


def rows(seed):
    rng = random.Random(seed)

    def prose(n):
        return [f"w{rng.randrange(300)}" for _ in range(n)]

    out, passage = [], prose(40)
    for _ in range(12):  # chains of edits, so that ends of a group are far apart
        words = prose(rng.choice([6, 20, 60, 200]))
        for _ in range(rng.choice([1, 3, 8])):
            words = list(words)
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = rng.choice(["new", "Word", "ÉTÉ"])
            out.append(" ".join(words))
    out += [" ".join([*prose(rng.choice([3, 8, 14])), *passage, *prose(rng.choice([2, 5, 12]))]) for _ in range(60)]
    out += [None, "", " \n", "one", "ONE", "one two", "one  two", "One two three four", "a b c d e", "A b\tc d E", *out[:5], out[3].upper()]
    rng.shuffle(out)
    return list(enumerate(out, 100))


@pytest.mark.parametrize("region_bytes", [4_000_000, 6_000])
def test_components_equal_pairwise_comparison(spark, monkeypatch, region_bytes):
    monkeypatch.setattr(module, "REGION_BYTES", region_bytes)
    data = rows(region_bytes)
    sets = {i: shingles(t) for i, t in data}
    want = components(sets, links_of(sets))
    docs = clashing(documents(spark, data)).repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_region_join_connects_what_pairs_connect():
    rng = random.Random(2)
    for _ in range(80):
        base = rng.sample(range(1000), 40)
        sets = {i: set(rng.sample(base, rng.randrange(20, 40))) | set(rng.sample(range(1000), rng.randrange(6))) for i in range(25)}
        found = join_region([np.array(sorted(s), np.uint64) for s in sets.values()])
        assert components(sets, found) == components(sets, links_of(sets))


def test_a_group_of_near_copies_needs_few_links():
    rng = random.Random(6)
    base = rng.sample(range(10000), 400)
    sets = [np.array(sorted(set(base) - set(rng.sample(base, 30)) | {20000 + i}), np.uint64) for i in range(300)]
    assert len(join_region(sets)) == len(sets) - 1


def test_other_texts_of_a_dropped_id_stay(spark):
    text = " ".join(map(str, range(50)))
    rows = [(1, text), (2, text + " more"), (2, "a text of its own that nobody else has"), (5, text), (None, "without an id but with words"), (None, text)]
    kept = without_near_copies(documents(spark, rows)).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept) == sorted((str(i), t) for i, t in (rows[0], rows[2], rows[4]))


def test_outlines_bound_the_distance():
    rng = random.Random(7)
    for _ in range(50):
        a = {rng.getrandbits(64) for _ in range(rng.randrange(1, 4000))}
        b = set(rng.sample(sorted(a), len(a) * 9 // 10)) | {rng.getrandbits(64) for _ in range(rng.randrange(50))}
        x, y = (read_outlines(outlines(np.array(sorted(s), np.uint64), np.array([len(s)])))[0] for s in (a, b))
        x, y = (folded(o, min(len(x), len(y))) for o in (x, y))
        assert outline_distances(x, y) <= 1 - len(a & b) / len(a | b) + 1e-12


def test_connected_groups(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    want = components({x for e in links for x in e}, links)
    got = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: r for i, r in want.items() if any(i in e and e[0] != e[1] for e in links)}


def test_odd_rows(spark):
    text = " ".join(map(str, range(50)))
    docs = clashing(documents(spark, [(7, text), (7, text), (None, text), (3, text + " end"), (4, None), (None, None)]))
    found = sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in near_copies(docs).collect())
    assert found == [("3", 47, "3"), ("4", 0, "4"), ("7", 46, "3"), ("7", 46, "3"), ("None", 0, "None"), ("None", 46, "3")]
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept.filter("text IS NOT NULL").collect()) == [("3", text + " end")]
    assert sorted(str(r["doc_id"]) for r in kept.filter("text IS NULL").collect()) == ["4", "None"]
    assert near_copies(documents(spark, [])).count() == 0
