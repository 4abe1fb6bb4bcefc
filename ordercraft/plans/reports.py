"""The sales reports over the star tables.

Every money total is an exact decimal sum; rounding to 2 places happens where
each report says, half away from zero. Sorts spell out NULL placement: NULLs
last ascending, first descending, so NULL totals lead a descending ranking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions import labels, money, ordering
from ordercraft.plans.star import lines_customers_regions, lines_products, star_lines
from ordercraft.schema import Tables


def customers_preview(t: Tables, n: int = 10) -> DataFrame:
    """The first ``n`` customers by ``customer_id``: a top-k, not a full sort."""
    return t.customers.orderBy(F.col("customer_id").asc()).limit(n)


def busiest_customer(t: Tables) -> str | None:
    """The customer id with the most lines (ties: the smallest id)."""
    row = (t.sales_orders.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").count()
           .orderBy(F.col("count").desc(), F.col("customer_id").asc())
           .limit(1).collect())
    return row[0]["customer_id"] if row else None


def customer_orders(t: Tables, customer_id: str) -> DataFrame:
    """One customer's lines with product name and category (lines without a
    matching product are left out). The filter reaches the Parquet scan."""
    o = t.sales_orders.where(F.col("customer_id") == F.lit(customer_id))
    return (lines_products(t, ("order_id", "order_date", "sales", "profit"),
                           ("product_name", "category"), lines=o)
            .select("order_id", "order_date", "product_name", "category", "sales", "profit"))


def _line_with_names(t: Tables, lines: DataFrame) -> DataFrame:
    c = t.customers.select("customer_id", "customer_name")
    p = t.products.select("product_id", "product_name")
    return (lines.join(c, "customer_id", "inner").join(p, "product_id", "inner"))


def top_order_lines(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` largest lines by sales (NULL sales first), ties by ``row_id``."""
    o = t.sales_orders.select("row_id", "order_id", "customer_id", "product_id", "sales", "profit")
    return (_line_with_names(t, o)
            .orderBy(F.col("sales").desc_nulls_first(), F.col("row_id").asc())
            .limit(n)
            .select("order_id", "customer_name", "product_name", "sales", "profit"))


def customer_rank(t: Tables) -> DataFrame:
    """Customer totals by (name, segment, region), ranked in the region and overall.

    Both ranks use the unrounded sum; namesakes in one segment and region merge.
    The ranks are computed over range-partitioned slices (``functions.ordering``)
    so neither a large region nor the global order runs in one task.
    """
    joined = lines_customers_regions(t, ("sales", "profit"), ("customer_name", "segment"))
    totals = ordering.materialize(
        joined.groupBy("customer_name", "segment", "region_name")
        .agg(F.sum("sales").alias("_sales"), F.sum("profit").alias("_profit")))
    ranked = ordering.rank(totals, "_sales", True, ["region_name"], "sales_rank_in_region", stored=True)
    ranked = ordering.dense_rank(ranked, "_sales", True, (), "overall_rank", stored=True)
    return (ranked.select(
        "customer_name", "segment", "region_name",
        money.money(F.col("_sales")).alias("total_sales"),
        money.money(F.col("_profit")).alias("total_profit"),
        "sales_rank_in_region", "overall_rank")
        .orderBy(F.col("region_name").asc_nulls_last(), F.col("sales_rank_in_region").asc()))


def _monthly(t: Tables) -> DataFrame:
    return (t.sales_orders.groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.sum("sales").alias("_sales")))


# The month windows below have no partition key: their input is one row per
# calendar month, a few hundred rows however large the fact table grows.
def _by_month() -> Window:
    return Window.orderBy("month")


def monthly_running_total(t: Tables) -> DataFrame:
    """Monthly sales and the running total, both rounded after summing exactly."""
    m = _monthly(t)
    running = F.sum("_sales").over(_by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (m.select("month", money.money(F.col("_sales")).alias("monthly_sales"),
                     money.money(running).alias("running_total"))
            .orderBy("month"))


def mom_growth(t: Tables) -> DataFrame:
    """Growth over the latest earlier month with data, on rounded monthly totals."""
    m = _monthly(t).select("month", money.money(F.col("_sales")).alias("total_sales"))
    m = m.withColumn("prev_month_sales", F.lag("total_sales").over(_by_month()))
    growth = money.pct(F.col("total_sales") - F.col("prev_month_sales"),
                       F.col("prev_month_sales"), 2, 2)
    return m.withColumn("growth_pct", growth).orderBy("month")


def top_products_per_category(t: Tables, n: int = 3) -> DataFrame:
    """Best products per category by rounded sales, ties included."""
    joined = lines_products(t, ("sales", "profit", "quantity"),
                            ("category", "sub_category", "product_name"))
    totals = (joined.groupBy("category", "sub_category", "product_name")
              .agg(money.money(F.sum("sales")).alias("total_sales"),
                   money.money(F.sum("profit")).alias("total_profit"),
                   F.sum("quantity").cast("bigint").alias("total_qty")))
    return (ordering.best(totals, "total_sales", n, ["category"], "rank_in_category")
            .orderBy(F.col("category").asc_nulls_last(), F.col("rank_in_category").asc()))


def customer_rfm(t: Tables, as_of: dt.date) -> DataFrame:
    """Recency, frequency, monetary value and their labels per customer with lines."""
    joined = t.sales_orders.select("customer_id", "order_id", "order_date", "sales").join(
        t.customers.select("customer_id", "customer_name", "segment"), "customer_id", "inner")
    agg = (joined.groupBy("customer_id", "customer_name", "segment")
           .agg(F.max("order_date").alias("last_order_date"),
                F.countDistinct("order_id").alias("frequency"),
                money.money(F.sum("sales")).alias("monetary")))
    recency = F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int")
    return (agg.withColumn("recency_days", recency)
            .withColumn("recency_segment", labels.recency_segment(F.col("recency_days")))
            .withColumn("value_segment", labels.value_segment(F.col("monetary")))
            .orderBy(F.col("monetary").desc_nulls_first(), F.col("customer_id")))


def above_average_lines(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` largest lines whose sales exceed the exact mean of all lines.

    ``sales > sum / count`` is tested as ``sales * count > sum`` so nothing is
    rounded; both totals come from one aggregation of the lines, run first.
    """
    o = t.sales_orders
    total, count = o.agg(F.sum("sales"), F.count("sales")).first()
    if not count:
        return _line_with_names(t, o.limit(0)).select(
            "order_id", "customer_name", "product_name", "sales", "profit")
    above = o.where(F.col("sales") * F.lit(count) > F.lit(total)).select(
        "row_id", "order_id", "customer_id", "product_id", "sales", "profit")
    return (_line_with_names(t, above)
            .orderBy(F.col("sales").desc_nulls_first(), F.col("row_id").asc())
            .limit(n)
            .select("order_id", "customer_name", "product_name", "sales", "profit"))


def profit_bands(t: Tables) -> DataFrame:
    """Every line with its profit band; a projection, no shuffle."""
    return t.sales_orders.select(
        "order_id", "sales", "profit", "discount",
        labels.profit_category(F.col("profit")).alias("profit_category"))


def region_category_rollup(t: Tables) -> DataFrame:
    """Totals by region and category, region subtotals and a grand total.

    One all-NULL row is added to the joined lines so that the grand total
    exists even when no line qualifies; groups made only of that row are
    dropped again.
    """
    joined = star_lines(t, ("sales", "profit"), (), ("category",)) \
        .select("region_name", "category", "sales", "profit", F.lit(1).alias("_real"))
    spark = joined.sparkSession
    seed = spark.range(1).select(
        F.lit(None).cast("string").alias("region_name"), F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("decimal(10,4)").alias("sales"), F.lit(None).cast("decimal(10,4)").alias("profit"),
        F.lit(0).alias("_real"))
    rolled = (joined.unionByName(seed).rollup("region_name", "category")
              .agg(money.money(F.sum("sales")).alias("total_sales"),
                   money.money(F.sum("profit")).alias("total_profit"),
                   F.sum("_real").alias("_real"),
                   F.grouping_id().cast("int").alias("rollup_level")))
    return (rolled.where((F.col("_real") > 0) | (F.col("rollup_level") == 3))
            .drop("_real")
            .orderBy(F.col("region_name").asc_nulls_last(), F.col("category").asc_nulls_last(),
                     F.col("rollup_level")))


def sales_report(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Orders, quantity, sales, profit and mean discount by region and category
    for an inclusive date range; computed afresh on every call."""
    o = t.sales_orders.where(F.col("order_date").between(F.lit(start), F.lit(end)))
    joined = star_lines(t, ("order_id", "quantity", "sales", "profit", "discount"), (),
                        ("category",), lines=o)
    agg = (joined.groupBy("region_name", "category")
           .agg(F.countDistinct("order_id").alias("total_orders"),
                F.sum("quantity").cast("bigint").alias("total_qty"),
                money.money(F.sum("sales")).alias("total_sales"),
                money.money(F.sum("profit")).alias("total_profit"),
                F.sum("discount").alias("_disc"), F.count("discount").alias("_ndisc")))
    return (agg.withColumn("avg_discount",
                           money.mean(F.col("_disc"), F.col("_ndisc"), 2, 3, 10))
            .drop("_disc", "_ndisc")
            .orderBy(F.col("total_sales").desc_nulls_first(), "region_name", "category"))


def line_margin() -> Column:
    """Profit in percent of sales; NULL for lines without profit, without sales or with sales of 0."""
    return F.when((F.col("sales") != 0) & F.col("profit").isNotNull(), F.col("profit") / F.col("sales") * 100)


def kpi_dashboard(t: Tables) -> DataFrame:
    """KPIs by region, category and year, with the mean of per-line margins."""
    joined = star_lines(t, ("order_id", "order_date", "sales", "profit"), (), ("category",))
    margin = line_margin()
    return (joined.groupBy("region_name", "category", F.year("order_date").alias("year"))
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 F.countDistinct("customer_id").alias("unique_customers"),
                 money.money(F.sum("sales")).alias("total_sales"),
                 money.money(F.sum("profit")).alias("total_profit"),
                 F.round(F.avg(margin), 2).cast("double").alias("avg_profit_margin_pct")))


def top_customers(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` customer names with the highest unrounded total sales."""
    joined = t.sales_orders.select("customer_id", "sales").join(
        t.customers.select("customer_id", "customer_name"), "customer_id", "inner")
    return (joined.groupBy("customer_name")
            .agg(F.sum("sales").cast("decimal(20,4)").alias("total_sales"))
            .orderBy(F.col("total_sales").desc_nulls_first(), F.col("customer_name").asc())
            .limit(n))


def yoy_growth_by_region_category(t: Tables) -> DataFrame:
    """Sales growth over the same region and category in the calendar year before."""
    joined = star_lines(t, ("order_date", "sales"), (), ("category",))
    yearly = (joined.groupBy("region_name", "category", F.year("order_date").alias("year"))
              .agg(money.money(F.sum("sales")).alias("total_sales")))
    prev = yearly.select(F.col("region_name").alias("_r"), F.col("category").alias("_c"),
                         (F.col("year") + 1).alias("_y"), F.col("total_sales").alias("prev_year_sales"))
    cond = ((yearly.region_name == prev._r) & yearly.category.eqNullSafe(prev._c)
            & (yearly.year == prev._y))
    out = yearly.join(prev, cond, "left").drop("_r", "_c", "_y")
    return out.withColumn("growth_pct", money.pct(F.col("total_sales") - F.col("prev_year_sales"),
                                                  F.col("prev_year_sales"), 2, 2))


def region_segment_mix(t: Tables) -> DataFrame:
    """Each region's sales split by customer segment."""
    joined = lines_customers_regions(t, ("sales",), ("segment",))
    g = (joined.groupBy("region_name", "segment")
         .agg(F.countDistinct("customer_id").alias("customers"), F.sum("sales").alias("_s")))
    # One row per (region, segment): the window input is tiny.
    region_total = F.sum("_s").over(Window.partitionBy("region_name"))
    return g.select("region_name", "segment", "customers",
                    money.money(F.col("_s")).alias("total_sales"),
                    money.pct(F.col("_s"), region_total, 4, 4).alias("share_pct"))


def region_share_by_month(t: Tables) -> DataFrame:
    """Each region's share of the month's sales of all joined lines."""
    joined = lines_customers_regions(t, ("order_date", "sales"))
    g = (joined.groupBy(F.trunc("order_date", "month").alias("month"), "region_name")
         .agg(F.sum("sales").alias("_s")))
    month_total = F.sum("_s").over(Window.partitionBy("month"))
    return g.select("month", "region_name", money.money(F.col("_s")).alias("total_sales"),
                    money.pct(F.col("_s"), month_total, 4, 4).alias("share_pct"))


def weekday_sales_pattern(t: Tables) -> DataFrame:
    """Lines, orders and sales by ISO weekday (1 Monday … 7 Sunday) and category."""
    joined = lines_products(t, ("order_id", "order_date", "sales"), ("category",))
    iso_weekday = ((F.dayofweek("order_date") + 5) % 7 + 1).cast("int")
    g = (joined.groupBy(iso_weekday.alias("weekday"), "category")
         .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"),
              F.sum("sales").alias("_s"), F.count("sales").alias("_n")))
    return g.select("weekday", "category", "lines", "orders",
                    money.money(F.col("_s")).alias("total_sales"),
                    money.mean(F.col("_s"), F.col("_n"), 4, 2).alias("avg_line_sales"))


def customer_sales(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines and total sales of every customer, also of those without lines.

    Tables in equal buckets by customer are joined and summed where they lie.
    """
    joined = customers.select("customer_id", "customer_name").join(
        lines.select("customer_id", "row_id", "sales"), "customer_id", "left")
    return (joined.groupBy("customer_id", "customer_name")
            .agg(F.count("row_id").alias("lines"), money.money(F.sum("sales")).alias("total_sales")))
