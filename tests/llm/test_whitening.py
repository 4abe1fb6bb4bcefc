"""Sums of products are exact and components have unit variance."""

import math

import numpy as np
import pytest

from ordercraft.llm import whitening


@pytest.mark.parametrize("high, rows", [(1, 1), (200, 130), (2 ** 40, 70)])
def test_products_equal_whole_number_arithmetic(high, rows):
    values = np.random.default_rng(3).integers(0, high, (rows, 5))
    exact = values.astype(object)
    assert (whitening.cross_products(values) == exact.T @ exact).all()


def test_components(spark):
    seeded = np.random.default_rng(5)
    mixed = (seeded.normal(size=(700, 6)) @ seeded.normal(size=(6, 6)) + 3).astype(np.float32)
    mixed = np.concatenate([mixed, mixed[:40]])
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(mixed)]
    odd = [(-1, None, 1), (-2, [1.0] * 5 + [None], 1), (-3, [math.inf] * 6, 1), (-4, [math.nan] * 6, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n int").repartition(5)
    out = whitening.whiten(vectors, components=4).toPandas()
    x = np.floor(64 * mixed.astype(np.float64)).astype(np.int64)
    n, total = len(x), x.sum(axis=0)
    assert len(out) == 4 * n and set(out["n"]) == {n} and set(out["component"]) == {1, 2, 3, 4}
    own = out[out["component"] == 1].set_index("vec_id")["deviation"]
    assert [int(own[i]) for i in range(n)] == ((n * x - total) ** 2).sum(axis=1).tolist()
    white = out.pivot(index="vec_id", columns="component", values="whitened").loc[range(n)].to_numpy()
    assert abs(white.T @ white / n - np.eye(4)).max() < 1e-9 and out["identity_error"].max() < 1e-9
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - total / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(abs(white), abs(expected), atol=1e-8)
    assert np.allclose(out.groupby("component")["explained"].first(), values[::-1][:4] / values.sum())


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0])], schema)).collect()
    assert [(r["component"], round(abs(r["whitened"]), 9), r["explained"]) for r in line] == [(1, 1.0, 1.0)] * 2
