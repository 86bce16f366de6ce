import random

import pytest

from talentgrid.llm.shards import balanced_shards


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, size long, link long, note string")


def check(got, n, shards=8):
    assert len(got) == n
    by = {s: [r for r in got if r["shard"] == s] for s in range(shards)}
    assert sum(map(len, by.values())) == n
    for mine in by.values():
        assert sorted(r["slot"] for r in mine) == list(range(len(mine)))
    return [sum(r["size"] for r in mine) for mine in by.values()]


def test_linked_documents_share_a_shard(spark):
    rng = random.Random(1)
    rows = [(i, rng.randrange(1, 400), i % 40 if i < 400 else None, "n") for i in range(3000)]
    got = balanced_shards(table(spark, rows)).collect()
    sizes = check(got, 3000)
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes) / 8
    homes = {}
    for r in got:
        if r["link"] is not None:
            homes.setdefault(r["link"], set()).add(r["shard"])
    assert all(len(h) == 1 for h in homes.values())


def test_a_link_with_a_third_of_all_rows_fills_few_shards(spark):
    rows = [(i, 50, 1 if i < 1000 else i, "n") for i in range(3000)]
    got = balanced_shards(table(spark, rows)).collect()
    sizes = check(got, 3000)
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 8
    held = sorted((sum(r["link"] == 1 for r in got if r["shard"] == s) for s in range(8)), reverse=True)
    assert held[0] + held[1] >= 700


def test_odd_rows(spark):
    assert balanced_shards(table(spark, [])).count() == 0
    rows = [(None, 1, None, "n"), (1, 5, 7, "n"), (1, 5, 7, "n"), (2, 100000, None, None)]
    check(balanced_shards(table(spark, rows)).collect(), 4)
    check(balanced_shards(table(spark, [(i, 1, 3, "n") for i in range(100)])).collect(), 100)


@pytest.mark.parametrize("copies", [2, 20, 300])
def test_groups_stay_whole_if_all_documents_are_linked(spark, copies):
    rng = random.Random(2)
    rows = [(i, 50 + rng.randrange(50), i // copies, "n") for i in range(6000)]
    got = balanced_shards(table(spark, rows)).collect()
    sizes = check(got, 6000)
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes) / 8
    homes = {}
    for r in got:
        homes.setdefault(r["link"], set()).add(r["shard"])
    # Even shards leave at most one group at the border of each.
    assert sum(len(h) > 1 for h in homes.values()) < 8
