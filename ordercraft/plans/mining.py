"""Association analysis of order baskets.

Product pairs: a pair needs to share at least two orders, so products in fewer
than two orders are dropped first. Each order then joins to itself in blocks of
products, whatever its size, and the pairs are counted by aggregation.

Itemsets of sub-categories use Spark ML's parallel FP-Growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.ordering import materialize
from ordercraft.plans.star import lines_products
from ordercraft.schema import Tables


BLOCK_PRODUCTS = 64


def _pairs_within_orders(basket: DataFrame) -> DataFrame:
    """``(product_a, product_b)`` with a < b for each order that holds both.

    The products of an order are divided into blocks of about ``BLOCK_PRODUCTS``, and
    two blocks meet under a key of their own, so a large order is many small joins.
    """
    sizes = basket.groupBy("order_id").agg(F.ceil(F.count("*") / BLOCK_PRODUCTS).cast("int").alias("blocks"))
    placed = (basket.join(sizes, "order_id")
              .withColumn("own", F.pmod(F.hash("product_id"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    a = placed.select("order_id", F.col("own").alias("i"), F.col("other").alias("j"),
                      F.col("product_id").alias("product_a"))
    b = placed.select("order_id", F.col("other").alias("i"), F.col("own").alias("j"),
                      F.col("product_id").alias("product_b"))
    return a.join(b, ["order_id", "i", "j"]).where("product_a < product_b").select("product_a", "product_b")


def product_pair_affinity(t: Tables, min_orders: int = 2) -> DataFrame:
    """Support, confidence and lift of product pairs bought together in at
    least ``min_orders`` orders."""
    basket = materialize(t.sales_orders.where(F.col("product_id").isNotNull())
                         .select("order_id", "product_id").distinct())
    orders = basket.select(F.countDistinct("order_id")).first()[0]
    per_product = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = per_product.where(F.col("n") >= min_orders).select("product_id")
    pairs = _pairs_within_orders(basket.join(frequent, "product_id", "left_semi"))
    counted = (pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("together"))
               .where(F.col("together") >= min_orders))
    na = per_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("_na"))
    nb = per_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("_nb"))
    together = F.col("together").cast("double")
    return (counted.join(na, "product_a").join(nb, "product_b")
            .select("product_a", "product_b", "together",
                    (together / F.lit(orders)).alias("support"),
                    (together / F.col("_na")).alias("confidence_ab"),
                    (together / F.col("_nb")).alias("confidence_ba"),
                    (together * F.lit(orders) / (F.col("_na") * F.col("_nb"))).alias("lift")))


def sub_category_baskets(t: Tables) -> DataFrame:
    """One row per order with the distinct sub-categories of its joined lines;
    a basket is bounded by the number of sub-categories."""
    joined = lines_products(t, ("order_id",), ("sub_category",)).where(F.col("sub_category").isNotNull())
    return joined.groupBy("order_id").agg(F.collect_set("sub_category").alias("items"))


def frequent_itemsets(t: Tables, min_support: float = 0.01) -> DataFrame:
    """Sub-category sets contained in at least ``min_support`` of the baskets."""
    baskets = sub_category_baskets(t)
    n = baskets.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("orders"),
        (F.col("freq") / F.lit(n)).cast("double").alias("support"))
