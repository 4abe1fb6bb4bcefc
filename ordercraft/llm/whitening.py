"""Whitening of embedding vectors with an exact covariance.

Vectors become integers. Each dimension's values, shifted to start at zero, are cut into
bit planes, and a plane's bits of 64 rows share a word. The sum of products of two
dimensions is then the number of common bits of each pair of planes, weighted by the
planes' places. All sums are whole numbers, so the order in which tasks add them does not
matter, and they are centred exactly before the eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scaled(vectors: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * entry)`` of vectors of one length, a row each."""
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(values) and abs(values).max() >= 2 ** 62:
        raise ValueError("a vector's entry is too large")
    return values.astype(np.int64).reshape(len(vectors), -1)


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of the products of each two columns of whole numbers from 0."""
    rows, columns = values.shape
    bits = max(1, int(values.max()).bit_length())
    planes = np.zeros((bits, columns, -(-rows // 64) * 8), np.uint8)
    for b in range(bits):
        planes[b, :, :-(-rows // 8)] = np.packbits((values.T >> b & 1).astype(np.uint8), axis=1)
    words = planes.view(np.uint64)
    places = np.array([1 << b for b in range(bits)], object)
    out = np.zeros((columns, columns), object)
    for b in range(bits):
        for i in range(columns):
            common = np.bitwise_count(words & words[b, i]).sum(axis=2, dtype=np.int64)
            out[i] += (places[:, None] * common).sum(axis=0) << b
    return out


def _sums(vectors: DataFrame, scale: int) -> DataFrame:
    """``(i, j, total)``: sums of products of columns i and j; column -1 is constantly one."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                values = scaled(batch["vector"], scale)
                low, rows = values.min(axis=0).astype(object), len(values)
                shifted = values - values.min(axis=0)
                once = shifted.sum(axis=0, dtype=object)
                products = cross_products(shifted) + np.outer(low, once) + np.outer(once, low) + rows * np.outer(low, low)
                plain = once + rows * low
                total = total + np.block([[np.array([[rows]], object), plain[None]], [plain[:, None], products]])
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.record_batch([pa.array(i - 1), pa.array(j - 1),
                                   pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))],
                                  ["i", "j", "total"])

    return vectors.mapInArrow(add, "i long, j long, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))


def principal_axes(n: int, sums: np.ndarray, products: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Projections to unit variance, each one's share of the variance, and the largest error of their covariance."""
    covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    varied = values > len(covariance) * np.finfo(float).eps * max(values[0], 0)
    axes = vectors[:, varied] / np.sqrt(values[varied])
    error = abs(axes.T @ covariance @ axes - np.eye(axes.shape[1])).max(initial=0.0)
    return axes, values[varied] / max(np.trace(covariance), np.finfo(float).tiny), float(error)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64, id_col: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """Up to ``components`` principal components of each vector, all of unit variance.

    ``(id, component, n, deviation, whitened, explained, identity_error)``: the component's
    number by falling variance, the number of vectors, the vector's squared distance from the
    mean times the square of n (exact, in units of 1 / ``scale``), the projection, the component's share of
    the total variance, and how far the covariance of all projections is from the identity.

    Vectors that are null or hold a null or an entry that isn't finite are left out. The
    others must have one length. Repeated rows count each time and other columns are
    ignored. Components without variance are left out, so a table of equal vectors, like
    an empty one, gives no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vector")).where(usable(F.col("vector")))
    total = {(r["i"], r["j"]): int(r["total"]) for r in _sums(rows, scale).collect()}  # grows with dimensions only
    n, size = total.get((-1, -1), 0), max((j for _, j in total), default=-1) + 1
    sums = np.array([total[-1, j] for j in range(size)], object)
    products = np.array([[total[min(i, j), max(i, j)] for j in range(size)] for i in range(size)], object)
    axes, shares, error = principal_axes(n, sums, products, components) if size else (np.zeros((0, 0)), [], 0.0)
    mean, rest = (sums // n, sums % n) if n else (sums, sums)

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            from_mean = scaled(batch, scale) - mean.astype(np.int64)
            high = int(abs(from_mean).max(initial=0))
            kind = np.int64 if high * max(high, n) * size < 2 ** 62 else object
            exact = from_mean.astype(kind)
            squares, mixed = (exact * exact).sum(axis=1), (exact * rest.astype(kind)).sum(axis=1)
            deviation = n * n * squares.astype(object) - 2 * n * mixed.astype(object) + int((rest * rest).sum())
            white = (from_mean - (rest / n).astype(np.float64)) @ axes
            ends = np.arange(len(batch) + 1, dtype=np.int32) * axes.shape[1]
            yield pa.StructArray.from_arrays(
                [pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))], ["deviation", "whitened"])

    found = F.arrow_udf(project, "deviation decimal(38,0), whitened array<double>")
    return (rows.withColumn("found", found("vector"))
            .select("id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(F.lit([float(s) for s in shares]).cast("array<double>"), F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error")))
