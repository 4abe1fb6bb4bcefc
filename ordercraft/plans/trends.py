"""Analyses of change: customers who stay away, and why a category's sales moved."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.schema import Tables


def customer_churn_risk(t: Tables, as_of: dt.date) -> DataFrame:
    """Customers whose time since the last order exceeds their usual gap between order days.

    The usual gap is the mean over the customer's distinct order dates, so it takes
    two of them; both sides are compared as whole numbers, before any division.
    """
    span = F.date_diff("last_order", "first_order")
    since = F.date_diff(F.lit(as_of), "last_order")
    late = (t.sales_orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.countDistinct("order_date").alias("order_days"), F.min("order_date").alias("first_order"),
                 F.max("order_date").alias("last_order"))
            .where((F.col("order_days") >= 2) & (since * (F.col("order_days") - 1) > span))
            .withColumn("usual_gap_days", span / (F.col("order_days") - 1))
            .withColumn("days_since_last", since))
    return (late.join(t.customers.select("customer_id", "customer_name"), "customer_id", "left")
            .select("customer_id", "customer_name", "order_days", "last_order", "usual_gap_days", "days_since_last",
                    (F.col("days_since_last") / F.col("usual_gap_days")).alias("overdue_ratio")))


def sales_change_drivers(t: Tables) -> DataFrame:
    """Each category's change in sales over a year, split into volume, price and assortment.

    A product sold in both years would have made its old sales times the growth in
    quantity at the old price: what that adds is volume, the rest price. Products
    sold in one of the years only are assortment.
    """
    yearly = (t.sales_orders.where(F.col("sales").isNotNull() & F.col("quantity").isNotNull())
              .groupBy("product_id", F.year("order_date").alias("sold"))
              .agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity")))
    # Each product year counts once as the year itself and once as the year before the next.
    sides = yearly.withColumn("after", F.explode(F.array(F.lit(0), F.lit(1))))
    now, before = F.col("after") == 0, F.col("after") == 1
    nothing = F.lit(0).cast("decimal(20,4)")
    pairs = (sides.groupBy("product_id", (F.col("sold") + F.col("after")).alias("year"))
             .agg(F.coalesce(F.max(F.when(now, F.col("sales"))), nothing).alias("s1"),
                  F.coalesce(F.max(F.when(before, F.col("sales"))), nothing).alias("s0"),
                  F.max(F.when(now, F.col("quantity"))).alias("q1"),
                  F.max(F.when(before, F.col("quantity"))).alias("q0"))
             .join(t.products.select("product_id", "category"), "product_id"))
    kept = (F.col("q0") > 0) & (F.col("q1") > 0)
    at_old_price = F.when(kept, (F.col("s0") * F.col("q1").cast("decimal(12,0)")).cast("decimal(28,4)")
                          / F.col("q0").cast("decimal(10,0)"))

    def total(effect):
        return F.round(F.coalesce(F.sum(effect), F.lit(0)), 2).cast("decimal(20,2)")

    return (pairs.withColumn("expected", at_old_price).withColumn("kept", F.coalesce(kept, F.lit(False)))
            .groupBy("category", "year")
            .agg(F.count("q1").alias("sold_now"), F.count("q0").alias("sold_before"),
                 total(F.col("s1") - F.col("s0")).alias("sales_change"),
                 total(F.when(F.col("kept"), F.col("expected") - F.col("s0"))).alias("volume_effect"),
                 total(F.when(F.col("kept"), F.col("s1") - F.col("expected"))).alias("price_effect"),
                 total(F.when(~F.col("kept"), F.col("s1") - F.col("s0"))).alias("assortment_effect"))
            .where((F.col("sold_now") > 0) & (F.col("sold_before") > 0)).drop("sold_now", "sold_before"))
