"""Gapless row positions within groups, for row orders given by a uniform hash."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BITS = 60
BUCKET_ROWS = 50_000


def hash_key(*columns: Column | str) -> Column:
    """A 60-bit hash of ``columns``, never negative; leaves room for a class above it."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def bucket_of(key: Column | str, rows: int) -> Column:
    """The slice of ``key`` that holds about ``BUCKET_ROWS`` of ``rows`` rows; slices keep the order."""
    bits = max(0, math.ceil(math.log2(max(1, rows) / BUCKET_ROWS)))
    return F.shiftright(key, KEY_BITS - bits)


def positions(df: DataFrame, group: str, key: str, rows: int, name: str) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2, … by ``key`` within each ``group``.

    ``key`` is a ``hash_key``, or one plus a class times ``2 ** KEY_BITS``. Slices of
    the key are numbered apart and shifted by what earlier slices hold, so a group
    with most of the rows is still many tasks. Rows with equal keys get their
    positions in any order.
    """
    df = df.withColumn("_slice", bucket_of(key, rows))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(group, "_slice").count()
               .select(F.col(group).alias("_g"), F.col("_slice").alias("_s"),
                       F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")))
    within = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(key))
    return (df.withColumn("_at", within)
            .join(offsets, (F.col(group) == F.col("_g")) & (F.col("_slice") == F.col("_s")))
            .withColumn(name, (F.col("_offset") + F.col("_at") - 1).cast("bigint"))
            .drop("_g", "_s", "_slice", "_offset", "_at"))
