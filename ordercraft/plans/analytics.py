"""Order, customer and product analyses beyond the standard reports.

Each analysis aggregates first and orders later: windows run over per-group
results (one row per customer, month or value), never over raw lines, and
global orderings use ``functions.ordering`` instead of a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions import labels, money, ordering
from ordercraft.plans.star import (lines_customers_regions, lines_products,
                                   star_lines)
from ordercraft.schema import Tables


def order_totals(t: Tables) -> DataFrame:
    """One row per order: date, customer, line count, quantity, sales and profit."""
    return (t.sales_orders.groupBy("order_id")
            .agg(F.min("order_date").alias("order_date"),
                 F.min("customer_id").alias("customer_id"),
                 F.countDistinct("customer_id").alias("customers"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("total_qty"),
                 F.sum("sales").cast("decimal(20,4)").alias("total_sales"),
                 F.sum("profit").cast("decimal(20,4)").alias("total_profit")))


def basket_size_distribution(t: Tables) -> DataFrame:
    """Orders by number of lines, with their share of all orders and their sales."""
    per_order = (t.sales_orders.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("basket_size"), F.sum("sales").alias("_s")))
    sizes = (per_order.groupBy("basket_size")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("_s").alias("_s")))
    # One row per basket size: a handful of rows.
    all_orders = F.sum("orders").over(Window.partitionBy())
    return sizes.select("basket_size", "orders",
                        money.pct(F.col("orders"), all_orders, 0, 0).alias("share_pct"),
                        money.money(F.col("_s")).alias("total_sales"))


def ship_delay_by_mode(t: Tables) -> DataFrame:
    """Days from order to shipment per ship mode, negative delays included."""
    delay = F.datediff("ship_date", "order_date")
    return (t.sales_orders.groupBy("ship_mode")
            .agg(F.count(delay).alias("lines"),
                 (F.sum(delay).cast("double") / F.count(delay)).alias("avg_days"),
                 F.min(delay).cast("int").alias("min_days"),
                 F.max(delay).cast("int").alias("max_days"),
                 F.count(F.when(delay < 0, 1)).alias("negative_lines"),
                 F.count(F.when(F.col("ship_date").isNull(), 1)).alias("unshipped_lines")))


def customer_cohort_retention(t: Tables) -> DataFrame:
    """Share of each first-purchase-month cohort active in each later month."""
    active = (t.sales_orders.where(F.col("customer_id").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("month"))
              .distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("month", "cohort_month").cast("int")
    activity = (active.join(cohorts, "customer_id")
                .groupBy("cohort_month", since.alias("months_since"))
                .agg(F.count(F.lit(1)).alias("active_customers")))
    return (activity.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_customers", "cohort_size",
                    money.pct(F.col("active_customers"), F.col("cohort_size"), 0, 0)
                    .alias("retention_pct")))


def repeat_purchase_intervals(t: Tables) -> DataFrame:
    """Return frequency of customers who order on two or more days.

    The gap window is partitioned by customer over distinct order dates, so
    even the largest customer has at most one row per calendar day.
    """
    lines = t.sales_orders.where(F.col("customer_id").isNotNull())
    days = lines.select("customer_id", "order_date").distinct()
    gap = F.datediff("order_date", F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")))
    per_day = (days.withColumn("_gap", gap).groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("order_days"),
                    F.min("order_date").alias("first_order"),
                    F.max("order_date").alias("last_order"),
                    F.max("_gap").cast("int").alias("max_gap_days")))
    orders = lines.groupBy("customer_id").agg(F.countDistinct("order_id").alias("orders"))
    avg_gap = (F.datediff("last_order", "first_order").cast("double")
               / (F.col("order_days") - 1))
    return (per_day.where(F.col("order_days") >= 2).join(orders, "customer_id")
            .select("customer_id", "order_days", "orders", "first_order", "last_order",
                    avg_gap.alias("avg_gap_days"), "max_gap_days"))


def pareto_customers(t: Tables, share: int = 80) -> DataFrame:
    """The top customers, by exact sales, up to the first reaching ``share`` percent."""
    totals = (t.sales_orders.where(F.col("customer_id").isNotNull() & F.col("sales").isNotNull())
              .groupBy("customer_id").agg(F.sum("sales").cast("decimal(20,4)").alias("total_sales")))
    ranked = ordering.row_numbers(
        totals, [F.col("total_sales").desc(), F.col("customer_id").asc()],
        name="position", weight="total_sales", running="_running")
    grand = ranked.select(F.sum("total_sales")).scalar()
    reached = F.col("_running") * 100 >= grand * share
    first = ranked.where(reached).select(F.min("position")).scalar()
    return (ranked.where(F.col("position") <= F.coalesce(first, F.col("position")))
            .select("customer_id", "position", "total_sales",
                    (F.col("_running").cast("double") / grand.cast("double") * 100)
                    .alias("cum_share_pct")))


def discount_band_profitability(t: Tables) -> DataFrame:
    """Sales, profit, loss-making lines and margin at each discount value."""
    g = (t.sales_orders.groupBy("discount")
         .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("_s"),
              F.sum("profit").alias("_p"), F.count(F.when(F.col("profit") < 0, 1)).alias("loss_lines")))
    return g.select("discount", "lines", money.money(F.col("_s")).alias("total_sales"),
                    money.money(F.col("_p")).alias("total_profit"), "loss_lines",
                    money.pct(F.col("_p"), F.col("_s"), 4, 4).alias("margin_pct"))


def loss_making_products(t: Tables) -> DataFrame:
    """Products whose exact profit sum is negative, grouped by product id."""
    joined = lines_products(t, ("sales", "profit", "quantity", "discount"),
                            ("product_name", "category"))
    g = (joined.groupBy("product_id", "product_name", "category")
         .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("total_qty"),
              F.sum("sales").alias("_s"), F.sum("profit").alias("_p"),
              F.sum("discount").alias("_d"), F.count("discount").alias("_nd")))
    return (g.where(F.col("_p") < 0)
            .select("product_id", "product_name", "category", "lines", "total_qty",
                    money.money(F.col("_s")).alias("total_sales"),
                    money.money(F.col("_p")).alias("total_profit"),
                    money.mean(F.col("_d"), F.col("_nd"), 2, 3, 10).alias("avg_discount")))


def rolling_90day_sales(t: Tables, days: int = 90) -> DataFrame:
    """Trailing ``days``-day sales per region for every day the region has lines.

    Lines are summed per (region, day) first; the range window then runs over
    at most one row per calendar day and region.
    """
    joined = lines_customers_regions(t, ("order_date", "sales"))
    daily = (joined.groupBy("region_name", "order_date")
             .agg(F.sum("sales").alias("day_sales")))
    day_no = F.datediff("order_date", F.lit("1970-01-01"))
    w = (Window.partitionBy("region_name").orderBy(day_no)
         .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select("region_name", "order_date",
                        F.col("day_sales").cast("decimal(20,4)").alias("day_sales"),
                        F.sum("day_sales").over(w).cast("decimal(20,4)").alias("rolling_sales"))


def moving_average_monthly_sales(t: Tables) -> DataFrame:
    """Monthly sales over every calendar month from first to last, gaps as 0,
    with a three-month moving average."""
    o = t.sales_orders
    monthly = (o.groupBy(F.trunc("order_date", "month").alias("month"))
               .agg(F.sum("sales").alias("_s")))
    bounds = o.agg(F.trunc(F.min("order_date"), "month").alias("lo"),
                   F.trunc(F.max("order_date"), "month").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = (spine.join(monthly, "month", "left")
              .select("month", F.coalesce(F.col("_s"), F.lit(0)).cast("decimal(20,4)")
                      .alias("monthly_sales")))
    # One row per calendar month: the window input stays small.
    w = Window.orderBy("month").rowsBetween(-2, Window.currentRow)
    return filled.select("month", "monthly_sales",
                         money.mean(F.sum("monthly_sales").over(w), F.count("monthly_sales").over(w),
                                    4, 2).alias("moving_avg_3m"))


def top_products_per_region_year(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products per region and year, ties included."""
    joined = star_lines(t, ("order_date", "sales"), (), ("product_name",))
    g = (joined.groupBy("region_name", F.year("order_date").alias("year"), "product_id",
                        "product_name")
         .agg(F.sum("sales").alias("_s"))
         .where(F.col("_s").isNotNull()))
    return (ordering.best(g, "_s", n, ["region_name", "year"], "rank_in_group")
            .select("region_name", "year", "product_id", "product_name",
                    money.money(F.col("_s")).alias("total_sales"), "rank_in_group"))


def sales_quantiles_by_category(t: Tables) -> DataFrame:
    """Exact 50th, 90th and 99th percentile of line sales per category.

    The p-quantile is the value at position ceil(p * n) of the sorted sales.
    Sales are first counted per (category, value); running counts over those
    distinct values, ordered by range slices, locate each position.
    """
    joined = lines_products(t, ("sales",), ("category",)).where(F.col("sales").isNotNull())
    counts = joined.groupBy("category", "sales").agg(F.count(F.lit(1)).alias("_c"))
    ranked = ordering.row_numbers(counts, [F.col("sales").asc()], ["category"], "_pos",
                                  weight="_c", running="_upto")
    sizes = ranked.groupBy("category").agg(F.sum("_c").alias("lines"))
    sizes = sizes.withColumnRenamed("category", "_cat")
    j = ranked.join(sizes, ranked["category"].eqNullSafe(sizes["_cat"])).drop("_cat")
    aggs = []
    for p in (50, 90, 99):
        k = F.floor((F.col("lines") * p + 99) / 100)
        hit = (F.col("_upto") >= k) & (F.col("_upto") - F.col("_c") < k)
        aggs.append(F.max(F.when(hit, F.col("sales"))).alias(f"p{p}"))
    return (j.groupBy("category").agg(F.max("lines").cast("bigint").alias("lines"), *aggs))


def line_outliers_by_sub_category(t: Tables, sigmas: int = 3) -> DataFrame:
    """Lines whose sales exceed their sub-category's mean by ``sigmas`` population
    standard deviations."""
    joined = lines_products(t, ("row_id", "sales"), ("sub_category",)).where(
        F.col("sales").isNotNull())
    x = F.col("sales").cast("double")
    stats = (joined.groupBy("sub_category")
             .agg(F.avg(x).alias("_mean"), F.stddev_pop(x).alias("_std"))
             .withColumnRenamed("sub_category", "_subcat"))
    # One row per sub-category: adaptive execution sees its measured size and
    # broadcasts it, so lines are not shuffled by a key with few values.
    j = joined.join(stats, joined["sub_category"].eqNullSafe(stats["_subcat"]))
    return (j.where((F.col("_std") > 0) & (x > F.col("_mean") + sigmas * F.col("_std")))
            .select("row_id", "sub_category", "sales",
                    ((x - F.col("_mean")) / F.col("_std")).alias("z_score")))


def customer_value_migration(t: Tables) -> DataFrame:
    """Each customer's yearly value segment and whether it moved from the year before."""
    yearly = (t.sales_orders.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id", F.year("order_date").alias("year"))
              .agg(money.money(F.sum("sales")).alias("yearly_sales"))
              .withColumn("value_segment", labels.value_segment(F.col("yearly_sales"))))
    prev = yearly.select(F.col("customer_id").alias("_c"), (F.col("year") + 1).alias("_y"),
                         F.col("value_segment").alias("prev_segment"))
    j = yearly.join(prev, (yearly.customer_id == prev._c) & (yearly.year == prev._y), "left")
    changed = F.coalesce(F.col("prev_segment") != F.col("value_segment"), F.lit(False))
    return j.select("customer_id", "year", "yearly_sales", "value_segment", "prev_segment",
                    changed.alias("changed"))


def _ntile(position: F.Column, n: F.Column, buckets: int) -> F.Column:
    """ntile(buckets) of a 1-based position among n rows: sizes differ by at most
    one, larger buckets first."""
    q = (n / buckets).cast("long")
    r = n % buckets
    big = r * (q + 1)
    return F.when(position <= big, ((position - 1) / (q + 1)).cast("long") + 1) \
        .otherwise(r + ((position - big - 1) / q).cast("long") + 1).cast("int")


def rfm_quintile_scores(t: Tables) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 and their combined cell."""
    joined = t.sales_orders.select("customer_id", "order_id", "order_date", "sales").join(
        t.customers.select("customer_id"), "customer_id", "inner")
    per = (joined.groupBy("customer_id")
           .agg(F.max("order_date").alias("_r"), F.countDistinct("order_id").alias("_f"),
                F.sum("sales").alias("_m")))
    per = ordering.materialize(per)
    n = per.count()
    for measure, score in (("_r", "r_score"), ("_f", "f_score"), ("_m", "m_score")):
        per = ordering.row_numbers(
            per, [F.col(measure).asc_nulls_first(), F.col("customer_id").asc()], name="_pos")
        per = per.withColumn(score, _ntile(F.col("_pos"), F.lit(n), 5)).drop("_pos")
    cell = F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                    F.col("m_score").cast("string"))
    return per.select("customer_id", "r_score", "f_score", "m_score", cell.alias("rfm_cell"))


def customer_lifetime_summary(t: Tables) -> DataFrame:
    """Lifetime profile per customer, with the category of its largest sales."""
    lines = t.sales_orders.where(F.col("customer_id").isNotNull())
    base = (lines.groupBy("customer_id")
            .agg(F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
                 F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("product_id").alias("products"),
                 F.sum("sales").cast("decimal(20,4)").alias("total_sales"),
                 F.sum("profit").cast("decimal(20,4)").alias("total_profit")))
    per_cat = (lines_products(t, ("customer_id", "sales"), ("category",), lines=lines)
               .where(F.col("category").isNotNull())
               .groupBy("customer_id", "category").agg(F.sum("sales").alias("_s")))
    best = per_cat.groupBy("customer_id").agg(F.min_by(
        "category", F.struct(F.col("_s").isNull(), -F.col("_s"), F.col("category"))
    ).alias("top_category"))
    return base.join(best, "customer_id", "left")


def sub_category_margin_trend(t: Tables) -> DataFrame:
    """Quarterly lines, sales and margin per sub-category."""
    joined = lines_products(t, ("order_date", "sales", "profit"), ("sub_category",))
    g = (joined.groupBy("sub_category", F.trunc("order_date", "quarter").alias("quarter"))
         .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("_s"),
              F.sum("profit").alias("_p")))
    return g.select("sub_category", "quarter", "lines", money.money(F.col("_s")).alias("total_sales"),
                    money.pct(F.col("_p"), F.col("_s"), 4, 4).alias("margin_pct"))
