"""Mining, sketches and fitted models: exact where the result is exact, within
their tolerance or against held-out data where it is not."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from stored_tables import data_dir, duck
from ordercraft import jobs
from ordercraft.plans import mining, models
from ordercraft.plans import mining_sql as sql
from ordercraft.sources.tables import read_tables


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_pair_affinity_matches_sql(spark, sf):
    root = data_dir(sf)
    expected = duck(root).execute(sql.PRODUCT_PAIR_AFFINITY).fetchall()
    assert_same_rows(rows_of_spark(jobs.product_pair_affinity(spark, root)), expected)


@pytest.mark.parametrize("size", [1, 3])
def test_pair_affinity_in_small_blocks(spark, monkeypatch, size):
    t = read_tables(spark, data_dir("sf0.01"), ("sales_orders",))
    expected = rows_of_spark(mining.product_pair_affinity(t))
    monkeypatch.setattr(mining, "BLOCK_PRODUCTS", size)
    assert_same_rows(rows_of_spark(mining.product_pair_affinity(t)), expected)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_frequent_itemsets_brute_force(spark, sf):
    root = data_dir(sf)
    baskets = [frozenset(r[0]) for r in
               mining.sub_category_baskets(read_tables(spark, root)).select("items").collect()]
    n = len(baskets)
    counts = Counter()
    for b in baskets:
        items = sorted(b)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    expected = [(list(c), len(c), v, v / n) for c, v in counts.items() if v >= 0.01 * n]
    assert_same_rows(rows_of_spark(jobs.frequent_itemsets(spark, root)), expected)


def test_approx_distinct_within_tolerance(spark):
    root = data_dir("sf0.01")
    got = {r["month"]: r for r in jobs.approx_distinct_customers_by_month(spark, root).collect()}
    exact = duck(root).execute(
        "SELECT date_trunc('month', order_date)::DATE, count(DISTINCT customer_id), count(*) "
        "FROM sales_orders GROUP BY 1").fetchall()
    assert len(exact) == len(got)
    for month, distinct, lines in exact:
        assert got[month]["exact_lines"] == lines
        assert abs(got[month]["approx_customers"] - distinct) <= 0.05 * distinct


def test_approx_percentiles_within_rank_tolerance(spark):
    root = data_dir("sf0.01")
    got = {r["category"]: r for r in jobs.approx_sales_percentiles_by_category(spark, root).collect()}
    rows = duck(root).execute(
        "SELECT p.category, o.sales FROM sales_orders o JOIN products p ON o.product_id = p.product_id "
        "WHERE o.sales IS NOT NULL").fetchall()
    by_cat = {}
    for c, s in rows:
        by_cat.setdefault(c, []).append(s)
    for c, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[c]["lines"] == n
        tol = math.ceil(0.01 * n)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            v = got[c][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_approx_top_products(spark):
    root = data_dir("sf0.01")
    got = {r["product_id"]: r["approx_qty"] for r in
           jobs.approx_top_products_by_quantity(spark, root).collect()}
    rows = duck(root).execute(
        "SELECT product_id, sum(quantity) FROM sales_orders WHERE product_id IS NOT NULL "
        "AND quantity IS NOT NULL GROUP BY 1").fetchall()
    total = sum(q for _, q in rows)
    for pid, q in rows:
        if q >= 0.005 * total:
            assert pid in got and abs(got[pid] - q) <= 0.02 * q
        elif q < 0.004 * total:
            assert pid not in got


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_regression_matches_sql(spark, sf):
    root = data_dir(sf)
    expected = duck(root).execute(sql.DISCOUNT_MARGIN_REGRESSION).fetchall()
    got = rows_of_spark(jobs.discount_margin_regression(spark, root))
    assert_same_rows([tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in got],
                     [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in expected])


def test_kmeans_segments_separate_customers(spark):
    root = data_dir("sf0.01")
    seg = jobs.customer_kmeans_segments(spark, root)
    rows = seg.collect()
    buyers = read_tables(spark, root).sales_orders.join(
        read_tables(spark, root).customers.select("customer_id"), "customer_id").select(
        "customer_id").distinct().count()
    assert len(rows) == buyers
    assert {r["segment"] for r in rows} == {0, 1, 2, 3}
    # segments are numbered by mean monetary value
    means = seg.groupBy("segment").agg(F.avg("monetary").alias("m")).orderBy("segment").collect()
    assert [r["m"] for r in means] == sorted(r["m"] for r in means)
    # clustering explains most of the variance of the scaled features
    import numpy as np
    x = np.array([[r["recency_days"], math.log1p(r["frequency"]), math.log1p(max(r["monetary"], 0))]
                  for r in rows])
    z = (x - x.mean(0)) / x.std(0)
    labels = np.array([r["segment"] for r in rows])
    within = sum(((z[labels == k] - z[labels == k].mean(0)) ** 2).sum() for k in range(4))
    assert within < 0.6 * (z ** 2).sum()


def test_forecast_beats_mean_on_held_out_months(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    monthly = models.monthly_region_sales(t)
    cut = dt.date(2024, 7, 1)
    history = monthly.where(F.col("month") < F.lit(cut))
    forecast = models.monthly_sales_forecast(t, horizon=6, history=history).collect()
    actual = {(r["region_name"], r["month"]): r["sales"] for r in monthly.where(F.col("month") >= F.lit(cut)).collect()}
    means = {r[0]: r[1] for r in history.groupBy("region_name").agg(F.avg("sales")).collect()}
    err_model = err_mean = 0.0
    for r in forecast:
        a = actual.get((r["region_name"], r["month"]), 0.0)
        err_model += abs(r["forecast_sales"] - a)
        err_mean += abs(means[r["region_name"]] - a)
    assert len(forecast) == 6 * len(means)
    assert err_model < err_mean
