"""How late changes restate the sales figures of the KPI dashboard's cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.ordering import materialize
from ordercraft.operators.changes import replay_changes
from ordercraft.operators.customers import upsert_customers
from ordercraft.schema import Tables

AMOUNTS = ["sales_before", "sales_after", "added_sales", "removed_sales", "edited_sales", "moved_sales", "profit_change"]
SIDE = ["customer_id", "product_id", "order_date", "sales", "profit"]


def _region_of(customers: DataFrame, regions: DataFrame, side: str) -> DataFrame:
    """Each customer's region name on one side, for customers that have one."""
    return (customers.join(regions.select("region_id", "region_name"), "region_id")
            .select("customer_id", F.col("region_name").alias(f"{side}_region")))


def _side(side: str) -> Column:
    """A line's cell and amounts on one side; the cell is NULL for lines outside the dashboard."""
    cell = F.struct(F.col(f"{side}_region").alias("region_name"), F.col(f"{side}_product.category").alias("category"),
                    F.year(f"{side}_date").alias("year"))
    return F.struct(F.when(F.col(f"{side}_region").isNotNull() & F.col(f"{side}_product").isNotNull(), cell).alias("cell"),
                    F.col(f"{side}_here").isNotNull().alias("exists"),
                    *[F.coalesce(F.col(f"{side}_{c}").cast("decimal(20,4)"), F.lit(0).cast("decimal(20,4)")).alias(c)
                      for c in ("sales", "profit")]).alias(side)


def kpi_restatements(t: Tables, updates: DataFrame, feed: DataFrame) -> DataFrame:
    """Per (region_name, category, year): sales before and after both feeds, and what makes the difference.

    Lines that the feed changes are paired with what they were. All other lines are read
    once, with the region their customer had and has.
    """
    changed = materialize(replay_changes(t.sales_orders, feed).changed)
    old_region = _region_of(t.customers, t.regions, "old")
    new_region = _region_of(upsert_customers(t.customers, updates), t.regions, "new")
    products = t.products.select("product_id", F.struct("category").alias("product"))

    both = old_region.join(new_region, "customer_id", "full")
    same = (t.sales_orders.join(changed.select("row_id"), "row_id", "left_anti").select(*SIDE)
            .join(both, "customer_id", "left").join(products, "product_id", "left"))
    same = same.select(*[F.col(c).alias(f"{side}_{a}") for side in ("old", "new")
                         for a, c in (("date", "order_date"), ("sales", "sales"), ("profit", "profit"), ("product", "product"))],
                       "old_region", "new_region", F.lit(True).alias("old_here"), F.lit(True).alias("new_here"))

    def sided(lines: DataFrame, side: str, region: DataFrame) -> DataFrame:
        lines = lines.select("row_id", *SIDE).join(region, "customer_id", "left").join(products, "product_id", "left")
        return lines.select("row_id", F.col("order_date").alias(f"{side}_date"), F.col("sales").alias(f"{side}_sales"),
                            F.col("profit").alias(f"{side}_profit"), F.col("product").alias(f"{side}_product"), f"{side}_region",
                            F.lit(True).alias(f"{side}_here"))

    before = t.sales_orders.join(changed.select("row_id"), "row_id", "left_semi")
    pairs = sided(before, "old", old_region).join(sided(changed.where("not _deleted"), "new", new_region), "row_id", "full")
    lines = same.unionByName(pairs.drop("row_id")).select(_side("old"), _side("new"))

    stays = F.col("old.cell").eqNullSafe(F.col("new.cell"))
    old, new, none = F.col("old.sales"), F.col("new.sales"), F.lit(0).cast("decimal(20,4)")

    def part(cell: str, profit: Column, **amounts: Column) -> Column:
        amounts["profit_change"] = profit
        return F.struct(F.col(cell).alias("cell"),
                        *[amounts.get(a, none).cast("decimal(20,4)").alias(a) for a in AMOUNTS])

    kept = part("new.cell", F.col("new.profit") - F.col("old.profit"), sales_before=old, sales_after=new, edited_sales=new - old)
    left = part("old.cell", -F.col("old.profit"), sales_before=old,
                removed_sales=F.when(F.col("new.exists"), none).otherwise(-old),
                moved_sales=F.when(F.col("new.exists"), -old).otherwise(none))
    came = part("new.cell", F.col("new.profit"), sales_after=new,
                added_sales=F.when(F.col("old.exists"), none).otherwise(new),
                moved_sales=F.when(F.col("old.exists"), new).otherwise(none))
    parts = lines.select(F.explode(F.when(stays, F.array(kept)).otherwise(F.array(left, came))).alias("p")).select("p.*")
    return (parts.where(F.col("cell").isNotNull()).groupBy("cell")
            .agg(*[F.sum(a).cast("decimal(20,4)").alias(a) for a in AMOUNTS]).select("cell.*", *AMOUNTS))
