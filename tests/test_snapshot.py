"""A snapshot refreshed by changed lines equals one built from all lines."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from ordercraft.plans import reports, snapshot
from ordercraft.schema import STAR_TABLES, Tables
from ordercraft.sources.store import DELETED, TableStore
from small_tables import small_tables


def check(store):
    t = Tables(**{name: store.read(name) for name in STAR_TABLES})
    assert_same_rows(rows_of_spark(snapshot.refresh_kpi(store)), rows_of_spark(reports.kpi_dashboard(t)))


def test_snapshot_follows_edits(spark, monkeypatch):
    t = small_tables(spark)
    store = TableStore(spark, tempfile.mkdtemp(prefix="ordercraft-kpi-"))
    store.publish({name: t.get(name) for name in STAR_TABLES})
    check(store)

    # From here on a full aggregation would be an error.
    rebuild = snapshot._publish_all
    monkeypatch.setattr(snapshot, "_publish_all", None)
    lines, customers, products = t.sales_orders, t.customers, t.products
    edits = [
        # An order keeps one of its two lines, a line moves to another year, and one loses its sales.
        {"sales_orders": (["row_id"], lines.where("row_id in (1, 4, 5)")
                          .withColumn("order_date", F.when(F.col("row_id") == 4, F.lit("2022-05-05").cast("date"))
                                      .otherwise(F.col("order_date")))
                          .withColumn("sales", F.when(F.col("row_id") != 5, F.col("sales")))
                          .withColumn(DELETED, F.col("row_id") == 1))},
        # A customer moves to another region and one gets its first; a product loses its category.
        {"customers": (["customer_id"], customers.where("customer_id in ('c1', 'c5')").withColumn("region_id", F.lit(2).cast("long"))),
         "products": (["product_id"], products.where("product_id = 'p2'").withColumn("category", F.lit(None).cast("string")))},
        # A region is renamed, and the missing customer of a line arrives with its product.
        {"regions": (["region_id"], t.regions.where("region_id = 2").withColumn("region_name", F.lit("North"))),
         "customers": (["customer_id"], customers.where("customer_id = 'c3'").withColumn("customer_id", F.lit("c9"))),
         "products": (["product_id"], products.where("product_id = 'p1'").withColumn("product_id", F.lit("p9")))},
    ]
    for changes in edits:
        store.publish(changes=changes)
        check(store)
    new = lines.where("row_id = 2").withColumn("row_id", F.lit(99).cast("long")).withColumn("profit", F.lit(Decimal("7.7700")).cast("decimal(10,4)"))
    store.publish(appends={"sales_orders": [store.write_part("sales_orders", new, "more")]})
    check(store)
    version = store.current_version()
    check(store)
    assert store.current_version() == version  # nothing to do, nothing written

    monkeypatch.setattr(snapshot, "_publish_all", rebuild)
    store.publish({"sales_orders": lines.where("row_id < 3")})
    check(store)
