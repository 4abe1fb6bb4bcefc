"""Distributed row numbers and ranks equal Spark's single-task windows."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordercraft.functions import ordering


@pytest.fixture(params=["100", "2"])
def sampled(request, spark):
    """Rows that range partitioning samples per task; with few, each run finds other boundaries."""
    name = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(name, request.param)
    yield
    spark.conf.unset(name)


def sample_rows(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # a third of the rows in one hot group, NULL groups and NULL values, many ties
        group = "hot" if i % 3 == 0 else rnd.choice(["a", "b", None])
        value = None if i % 17 == 0 else Decimal(rnd.randint(0, 40)) / 4
        rows.append((i, group, value))
    return rows


def test_row_numbers_and_running_sums(spark, sampled):
    df = spark.createDataFrame(sample_rows(), "id bigint, g string, v decimal(10,2)").repartition(7)
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    got = ordering.row_numbers(df, order, ["g"], "rn", weight="v", running="run")
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select("id", F.row_number().over(w).alias("rn"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    assert sorted(got.select("id", "rn", "run").collect()) == sorted(want.collect())
    glob = ordering.row_numbers(df, order, (), "rn")
    assert sorted(r[0] for r in glob.select("rn").collect()) == list(range(1, 3001))


def test_rank_and_dense_rank(spark, sampled):
    df = spark.createDataFrame(sample_rows(), "id bigint, g string, v decimal(10,2)")
    got = ordering.dense_rank(ordering.rank(df, "v", True, ["g"], "r"), "v", True, (), "d")
    want = df.select("id",
                     F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first())).alias("r"),
                     F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_first())).alias("d"))
    assert sorted(got.select("id", "r", "d").collect()) == sorted(want.collect())
