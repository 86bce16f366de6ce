"""Whitened embeddings: the leading principal components, each scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.spectrum import leading
from talentgrid.llm.vectors import integer_vectors, stacked
from talentgrid.sources.stage import staged

COMPONENTS = 4
#: Sums of products are exact while they stay below this.
EXACT = 2**53


def _summed(vectors: DataFrame, each, size: int, kind: str = "long") -> np.ndarray:
    """The sum, over all rows of ``vectors``, of the ``size`` numbers that ``each`` gives for a block of rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = each(stacked(batch["x"]))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "part"])

    rows = vectors.mapInArrow(partial, f"place long, part {kind}").groupBy("place").agg(F.sum("part").alias("part")).toArrow().sort_by("place")
    return rows["part"].to_numpy()


def fitted(vectors: DataFrame, count: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, float]:
    """Number of different vectors, their sums, leading eigenvalues and vectors, shares of the variance, and the error.

    The covariance is summed in whole numbers around the rounded mean, so it is exact
    and the same on every run.  Only sums by dimension and by pair of dimensions reach
    the driver.  The error is the largest entry by which the whitened vectors'
    covariance differs from the identity.
    """
    distinct = staged(vectors.select("x").distinct(), "distinct_vectors")
    n = distinct.count()
    if not n:
        return 0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
    width = distinct.select(F.size("x")).first()[0]

    def sums(x: np.ndarray) -> np.ndarray:
        return x.sum(0)

    total = _summed(distinct, sums, width)
    centre = (2 * total + n) // (2 * n)

    def centred_products(x: np.ndarray) -> np.ndarray:
        x = x - centre
        exact = float(np.abs(x).max()) ** 2 * len(x) < EXACT
        return (x.astype(np.float64).T @ x.astype(np.float64)).astype(np.int64).ravel() if exact else (x.T @ x).ravel()

    squares = _summed(distinct, centred_products, width * width).reshape(width, width)
    # What the rounded mean left: n * squares - beside * beside', over n * n, in whole numbers up to the division.
    beside = [int(t) - n * int(c) for t, c in zip(total, centre, strict=True)]
    exact = [[n * int(squares[i, j]) - beside[i] * beside[j] for j in range(width)] for i in range(width)]
    covariance = np.array([[value / (n * n) for value in row] for row in exact])
    values, axes = leading(covariance, count)
    if not len(values):
        return n, total, values, axes, values, 0.0
    offset, scaled = (total - n * centre) / n, axes / np.sqrt(values)[:, None]

    def products(x: np.ndarray) -> np.ndarray:
        white = ((x - centre) - offset) @ scaled.T
        return np.r_[white.sum(0), (white.T @ white).ravel()]

    k = len(values)
    moments = _summed(distinct, products, k + k * k, "double") / n
    error = np.abs(moments[k:].reshape(k, k) - np.outer(moments[:k], moments[:k]) - np.eye(k)).max()
    return n, total, values, axes, values / np.trace(covariance), float(error)


def whiten(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """One row for each usable row of ``embeddings`` (``vec_id``, ``embedding``) and component.

    Entries count in steps of 1/256, rounded down.  The components are unit eigenvectors
    of the covariance of all different vectors, numbered from 1 by falling variance.
    ``whitened`` is the row's centred projection over the component's standard
    deviation, ``explained`` the component's share of the variance, ``n`` the number of
    different vectors, ``deviation`` n squared times the row's squared distance from
    the mean, and ``identity_error`` how far the whitened vectors are from unit covariance.

    Rows whose vector is null or empty or holds a null, infinite or undefined entry are
    left out.  Repeated vectors count once for the fit, but every row is returned; so
    are rows without a ``vec_id``.  Components without variance are left out: equal
    vectors, a single one or an empty table give no rows.  Vectors of different
    lengths are an error.  Other columns are ignored.
    """
    vectors = integer_vectors(embeddings, "vec_id")
    n, total, values, axes, explained, error = fitted(vectors, count)
    squares = sum(int(t) ** 2 for t in total)
    scaled = axes / np.sqrt(values)[:, None] if len(values) else axes

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not len(values):
                continue
            x = stacked(batch["x"])
            white = (x - total / n) @ scaled.T
            k = len(values)
            columns = {
                "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), k))),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "own": np.repeat((x * x).sum(1), k),
                "mean": np.repeat(x @ total, k),
                "whitened": white.ravel(),
                "explained": np.tile(explained, len(x)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    out = vectors.mapInArrow(project, f"vec_id {id_type}, component int, own long, mean long, whitened double, explained double")
    # The squared distance, multiplied out; decimals hold it where a long no longer can.
    whole = "decimal(38,0)"
    distance = F.lit(n).cast(whole) * (F.lit(n).cast(whole) * F.col("own") - F.col("mean").cast(whole) * 2) + F.lit(str(squares)).cast(whole)
    return out.select("vec_id", "component", F.lit(n).cast("long").alias("n"), distance.cast(whole).alias("deviation"), "whitened", "explained", F.lit(error).alias("identity_error"))
