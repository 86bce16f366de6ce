import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentgrid.llm import hard_negatives as module
from talentgrid.llm.hard_negatives import hard_negatives
from talentgrid.llm.sign_codes import bounds, decoded, encode
from tests.llm.rows import clashing

SCHEMA = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("label", T.IntegerType()), T.StructField("embedding", T.ArrayType(T.FloatType()))])


@pytest.mark.parametrize("width", [1, 3, 64, 100])
def test_bounds_hold_and_narrow_with_layers(width):
    rng = np.random.default_rng(width)
    a, b = rng.standard_normal((20, width)), np.r_[rng.standard_normal((50, width)), np.zeros((1, width))]
    spread = []
    for layers in (1, 4):
        codes = encode(a, 8), encode(b, layers)
        estimate, error = bounds(*codes, *(decoded(c, width) for c in codes))
        assert (np.abs(estimate - a @ b.T) <= error).all()
        spread.append(error[:, :-1].mean())
    assert width == 1 or spread[1] < spread[0] / 2


def expected(rows, is_anchor):
    """All pairs scored in a plain loop."""
    usable = [(i, y, [math.floor(256 * c) for c in v]) for i, y, v in rows if i is not None and y is not None and v and all(c is not None and math.isfinite(c) for c in v)]
    anchors = {}
    for i, y, x in sorted(usable):
        if is_anchor(i):
            anchors.setdefault(i, (y, x))
    out = []
    for a, (label, vector) in anchors.items():
        scored = sorted((-sum(p * q for p, q in zip(vector, x, strict=True)), i, y) for i, y, x in usable)
        for p, positive in [(-s, i) for s, i, y in scored if y == label and i != a][:5]:
            close = [(-s, i) for s, i, y in scored if y != label and 30 * p <= -100 * s <= 90 * p][:10]
            out += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(close, 1)]
    return sorted(out)


@pytest.mark.parametrize("anchors", [1 << 15, 7])
def test_finds_what_a_plain_loop_finds(spark, monkeypatch, anchors):
    monkeypatch.setattr(module, "ANCHORS", anchors)
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [rng.gauss(c, 0.7) for c in rng.choice(centres)]) for i in range(600)]
    rows += [(700 + i, rng.randrange(3), rows[5][2]) for i in range(60)]  # ties
    rows += [rows[20], rows[20], (40, 2, rows[9][2]), (None, 1, rows[3][2]), (801, None, rows[3][2]), (802, 1, None), (803, 1, []), (804, 1, [float("nan")] * 12), (805, 1, [None] * 12)]
    df = clashing(spark.createDataFrame(rows, SCHEMA)).repartition(7)
    got = sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 20 == 0).collect()))
    want = expected(rows, lambda i: i % 20 == 0)
    assert len(want) > 500 and got == want


def test_sorting_waits_for_new_rows(monkeypatch):
    """Sorting all rows found so far for every block of anchors would grow with the third power of the table."""
    monkeypatch.setattr(module, "WAITING", 1 << 18)
    rng = np.random.default_rng(2)
    n = 20_000
    vectors, ids, labels = rng.integers(-300, 300, (n, 16)), np.arange(n), rng.integers(0, 5, n)
    codes = encode(vectors[:640].astype(float), 8)
    low = np.full((640, 1), module.NEVER)
    wanted = module.Wanted(ids[:640], labels[:640], vectors[:640], codes, low, ~low, True, 5)
    best, sorts = module.Best(wanted), []
    settle = module.Best.settle
    monkeypatch.setattr(module.Best, "settle", lambda self: (sorts.append(1), settle(self)))
    for start in range(0, n, 2000):
        rows = slice(start, start + 2000)
        module.compare(wanted, decoded(codes, 16), best, ids[rows], labels[rows], vectors[rows], encode(vectors[rows].astype(float), 4))
    best.settle()
    assert len(best.key) == 640 * 5 and len(sorts) <= 10
    score = np.where((labels == labels[7]) & (ids != 7), vectors @ vectors[7], -(1 << 40))
    assert best.id[best.key == 7].tolist() == np.lexsort((ids, -score))[:5].tolist()


def test_without_rows_or_positives(spark):
    always = F.col("vec_id") >= 0
    assert hard_negatives(spark.createDataFrame([], SCHEMA), always).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, 0, [1.0]), (2, 1, [0.5])], SCHEMA), always).count() == 0
    assert [tuple(r) for r in hard_negatives(spark.createDataFrame([(1, 0, [1.0]), (2, 1, [0.5]), (3, 0, [1.0])], SCHEMA), F.col("vec_id") == 1).collect()] == [(1, 3, 1, 2, 65536, 32768)]
