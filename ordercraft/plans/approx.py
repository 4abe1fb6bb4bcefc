"""Approximate analyses: sketches that stay cheap over the full history.

Distinct customers use HyperLogLog++ (``approx_count_distinct``), percentiles
use Greenwald-Khanna summaries (``percentile_approx``); both merge partial
sketches per task, so no value list ever reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.plans.star import lines_products
from ordercraft.schema import Tables


def approx_distinct_customers_by_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month (relative error ``rsd``)."""
    return (t.sales_orders.groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
                 F.count(F.lit(1)).alias("exact_lines")))


def approx_sales_percentiles_by_category(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of line sales per category;
    each reported value is a sales value whose rank is within ``1/accuracy`` of
    the exact rank."""
    joined = lines_products(t, ("sales",), ("category",)).where(F.col("sales").isNotNull())
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    return (joined.groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("category", "lines",
                    *[F.col("_q")[i].cast("decimal(10,4)").alias(name)
                      for i, name in enumerate(("p50", "p90", "p99"))]))


def approx_top_products_by_quantity(t: Tables, share: float = 0.005) -> DataFrame:
    """Products holding at least ``share`` of all units sold, with their units.

    Each task first sums its own lines per product (map-side combine), so the
    shuffle carries at most one row per product and task, the same traffic a
    per-task heavy-hitter sketch would send; the reported quantities are then
    exact, which is within any tolerance.
    """
    lines = t.sales_orders.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    total = lines.select(F.sum("quantity")).scalar()
    per = lines.groupBy("product_id").agg(F.sum("quantity").cast("double").alias("approx_qty"))
    return (per.where(F.col("approx_qty") >= total * share)
            .select("product_id", "approx_qty", (F.col("approx_qty") / total).alias("approx_share")))
