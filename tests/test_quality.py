"""Constraint checks on hand-built rows, and the CSV export reader."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from compare import assert_same_rows, rows_of_spark
from stored_tables import data_dir
from ordercraft.operators import quality
from ordercraft.schema import CUSTOMERS, PRODUCTS, REGIONS, SALES_ORDERS, Tables
from ordercraft.sources.export import read_export_csv, write_export_csv
from ordercraft.sources.tables import read_table


def test_star_constraints_find_injected_faults(spark):
    d = dt.date(2024, 5, 1)
    regions = spark.createDataFrame([(1, "West", "United States"), (2, "West", "United States")],
                                    REGIONS)
    # Made-up customers and lines with one fault each, for the test.
    customers = spark.createDataFrame([
        ("C-1", "Ana", "Consumer", "City", "ST", "05408", 1),
        ("C-2", "Bo", "Retail", "City", "ST", "1234567890123", 9),   # bad segment, long postal, no region 9
        ("C-3", "Cy", None, None, None, None, None),                  # NULLs pass
    ], CUSTOMERS)
    products = spark.createDataFrame([("P-1", "Desk", "Furniture", "Tables"),
                                      ("P-1", "Desk 2", "Furniture", "Tables")], PRODUCTS)
    lines = spark.createDataFrame([
        (1, "SO-1", d, d, "Same Day", "C-1", "P-1", Decimal("1.0000"), 1, Decimal("0.00"), Decimal("0.1000")),
        (2, "SO-2", d, d, "Drone", "C-9", "P-1", None, None, None, None),       # bad mode, orphan customer
        (3, "SO-3-" + "x" * 20, d, None, None, None, None, None, None, None, None),  # long order id
    ], SALES_ORDERS)
    t = Tables(regions, customers, products, lines)
    got = {(r["table_name"], r["rule"], r["column_name"], r["row_key"])
           for r in quality.star_constraint_violations(t).collect()}
    assert got == {
        ("regions", "unique", "region_name", "West"),
        ("customers", "domain", "segment", "C-2"),
        ("customers", "length", "postal_code", "C-2"),
        ("customers", "foreign_key", "region_id", "C-2"),
        ("products", "unique", "product_id", "P-1"),
        ("sales_orders", "domain", "ship_mode", "2"),
        ("sales_orders", "foreign_key", "customer_id", "2"),
        ("sales_orders", "length", "order_id", "3"),
    }


def test_star_constraints_on_given_tables(spark):
    from ordercraft import jobs
    rows = jobs.star_constraint_violations(spark, data_dir("sf0.01")).collect()
    rules = {(r["table_name"], r["rule"]) for r in rows}
    # customer and product ids that match no row are the only breaks promised
    assert rules <= {("sales_orders", "foreign_key"), ("customers", "foreign_key")}


def test_export_csv_round_trip(spark):
    export = read_table(spark, data_dir("sf0.01"), "order_export")
    folder = os.path.join(tempfile.mkdtemp(prefix="ordercraft-csv-"), "export")
    write_export_csv(export, folder)
    # Small splits put several blocks in each file, so line numbers cross blocks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        back = read_export_csv(spark, folder)
        rows = back.select("line_no", "source_file", "row_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # CSV cannot tell an empty cell from a missing one; both read back as NULL.
    from pyspark.sql import functions as F
    from ordercraft.sources.export import FILE_COLUMNS
    norm = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in FILE_COLUMNS]
    assert_same_rows(rows_of_spark(back.select("source_file", *norm)),
                     rows_of_spark(export.select("source_file", *norm)))
    assert sorted(r["line_no"] for r in rows) == list(range(1, len(rows) + 1))
    got = [(r["source_file"], r["row_id"]) for r in sorted(rows, key=lambda r: r["line_no"])]
    src = [(r["source_file"], r["row_id"]) for r in
           export.orderBy("source_file", "line_no").select("source_file", "row_id").collect()]
    assert got == src
