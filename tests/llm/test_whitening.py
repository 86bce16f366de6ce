import math

import numpy as np
import pytest
from pyspark.sql import types as T

from talentgrid.llm.spectrum import count_above, leading
from talentgrid.llm.whitening import whiten
from talentgrid.sources.tables import read_table
from tests.llm.rows import clashing

SCHEMA = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())), T.StructField("label", T.IntegerType())])


def symmetric(rng, values):
    axes, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    return (axes * values) @ axes.T


@pytest.mark.parametrize("seed", range(40))
def test_spectrum_equals_a_full_decomposition(seed):
    rng = np.random.default_rng(seed)
    values = np.sort(rng.choice([0, 1, 1, 2, 3.5, 1e-3, 7, 7.000001], rng.integers(1, 12)))[::-1]
    matrix, shift = symmetric(rng, values), rng.uniform(0.5, 7.5)
    assert count_above(matrix, shift) == (values > shift).sum()
    found, axes = leading(matrix, 4)
    want = values[values > 1e-9][:4]
    assert np.allclose(found, want, rtol=0, atol=1e-11)
    assert np.abs(axes @ axes.T - np.eye(len(want))).max(initial=0) < 1e-12
    assert np.abs(axes @ matrix - found[:, None] * axes).max(initial=0) < 1e-11


def expected(rows):
    """Mean, covariance and components of all different vectors, by a full decomposition."""
    kept = [(i, [math.floor(256 * c) for c in v]) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in kept}), float)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    sums = [int(s) for s in fit.sum(0)]
    out = {}
    for i, x in kept:
        deviation = sum((len(fit) * a - s) ** 2 for a, s in zip(x, sums, strict=True))
        white = (np.array(x) - fit.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        out[i] = (len(fit), deviation, white, values[::-1][:4] / values.sum())
    return out


def test_stored_embeddings_with_odd_rows(spark, sf001):
    stored = [(r.vec_id, r.embedding) for r in read_table(spark, sf001, "embeddings").collect()]
    odd = [(9001, None), (9002, []), (9003, [float("nan")] * 64), (9004, [None] + [0.5] * 63), (9005, [math.inf] * 64)]
    rows = stored + odd + [(9006, stored[0][1]), (None, stored[1][1])]
    df = clashing(spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA))
    want, got, signs = expected(rows), {}, {}
    for r in whiten(df).collect():
        got.setdefault(r.vec_id, {})[r.component] = r
    assert got.keys() == want.keys()
    for i, (n, deviation, white, explained) in want.items():
        assert sorted(got[i]) == [1, 2, 3, 4]
        for k, r in got[i].items():
            sign = signs.setdefault(k, np.sign(r.whitened * white[k - 1]))
            assert (r.n, int(r.deviation)) == (n, deviation)
            assert r.whitened == pytest.approx(sign * white[k - 1], abs=1e-9) and r.explained == pytest.approx(explained[k - 1], rel=1e-9)
            assert r.identity_error < 1e-9


def test_vectors_without_variance_give_no_components(spark):
    def count(rows):
        return whiten(spark.createDataFrame(rows, SCHEMA)).count()

    assert count([]) == count([(1, [0.5, 1.0], 0)]) == count([(1, [0.5, 1.0], 0), (2, [0.5, 1.0], 0)]) == 0
    assert count([(1, [0.5, 1.0], 0), (2, [0.5, 2.0], 0)]) == 2
