"""Offered export lines, undone edits, trends and flat files on hand-worked rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from ordercraft.operators import audit, offered, quality
from ordercraft.plans import trends
from ordercraft.sources.export import EXPORT_TEXT_SCHEMA, FILE_COLUMNS
from small_tables import small_tables

GOOD = {"order_id": "o", "order_date": "1/5/2023", "ship_date": "1/5/2023", "ship_mode": "First Class",
        "customer_id": "c1", "product_id": "p1", "sales": "100", "quantity": "1", "discount": "0.1", "profit": "20"}


def export_of(spark, *lines):
    rows = [(i, "orders_2023_01.csv", *[{**GOOD, **line}.get(c) for c in FILE_COLUMNS]) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, EXPORT_TEXT_SCHEMA)


def test_offered_lines_are_checked_in_order(spark):
    export = export_of(spark, {"row_id": "1"}, {"row_id": "20", "ship_mode": "Drone"}, {"row_id": "20"}, {"row_id": "20"},
                       {"row_id": None, "customer_id": None}, {"row_id": "x", "order_id": ""},
                       {"row_id": "21", "product_id": "p9", "sales": "1,0"}, {"row_id": "22", "order_id": "o" * 21},
                       {"row_id": "23", "customer_id": None, "customer_name": "n" * 60})
    got = {r["line_no"]: (r["inserted"], r["broken_rules"])
           for r in offered.check_offered_lines(small_tables(spark), export).collect()}
    assert got == {1: (False, ["duplicate_key"]), 2: (False, ["domain"]), 3: (True, []), 4: (False, ["duplicate_key"]),
                   5: (False, ["not_null"]), 6: (False, ["not_null", "type"]), 7: (False, ["foreign_key", "type"]),
                   8: (False, ["length"]), 9: (True, [])}


def test_differences_use_the_first_line_of_each_row_id(spark):
    same = {"order_id": "o1", "discount": "0.10"}
    export = export_of(spark, {"row_id": "1", **same}, {"row_id": "1", "order_id": "later"},
                       {"row_id": "2", **same, "product_id": "p3", "sales": "50.0", "profit": "bad"},
                       {"row_id": "3", "order_id": "O2", "order_date": "2/10/2023", "ship_date": "", "customer_id": "c2",
                        "product_id": "p2", "sales": "50", "profit": "0"}, {"row_id": "99"})
    lines = small_tables(spark).sales_orders
    got = {tuple(r) for r in offered.loaded_line_differences(lines, export).collect()}
    assert got == {(2, "profit", 3, "bad"), (3, "order_id", 4, "O2"), (3, "ship_date", 4, None)}


def test_file_profile_counts_each_cell_once(spark):
    export = export_of(spark, {"row_id": "1", "city": "c" * 51, "sales": ""}, {"row_id": "x", "city": " ", "sales": "1e3"})
    got = {r["column_name"]: tuple(r)[2:] for r in quality.export_file_profile(export).collect()}
    assert len(got) == len(FILE_COLUMNS)
    assert got["city"] == (2, 0.0, 0.5, 0.0)
    assert got["sales"] == (2, 0.5, 0.0, 0.5)
    assert got["country"] == (2, 1.0, 0.0, 0.0)
    assert got["row_id"] == (2, 0.0, 0.0, 0.5)


def test_only_edits_nobody_followed_are_undone(spark):
    at = dt.datetime(2024, 1, 1)
    log = [(1, 1, "10", "11", "1", "2", at, "ana"), (2, 1, "11", "12", "2", "3", at, "bot"),
           (3, 1, "12", "100", "3", "20", at, "bot"), (4, 2, "1", "50", "0", "-5", at, "bot"),
           (5, 2, "50", "50", "-5", "-5", at, "ana"), (6, 3, "50", "50", "7", "0", at, "bot"),
           (7, 6, "5", None, None, None, at, "bot"), (8, 77, "5", "6", "1", "1", at, "bot")]
    log = spark.createDataFrame([(i, r, *[v and D(v) for v in vals], t, who) for i, r, *vals, t, who in log],
                                "log_id long, row_id long, old_sales decimal(10,4), new_sales decimal(10,4), "
                                "old_profit decimal(10,4), new_profit decimal(10,4), changed_at timestamp_ntz, changed_by string")
    lines, edits = audit.undo_account_edits(small_tables(spark).sales_orders, log, "bot")
    values = {r["row_id"]: (r["sales"], r["profit"]) for r in lines.collect()}
    assert len(values) == 8
    assert (values[1], values[2], values[3], values[6]) == ((D(11), D(2)), (D(50), D(-5)), (D(50), D(7)), (D(5), None))
    assert {tuple(r) for r in edits.collect()} == {(1, D(100), D(11), D(20), D(2)), (6, None, D(5), None, None)}


def test_churn_risk_compares_with_the_own_gap(spark):
    t = small_tables(spark)
    got = trends.customer_churn_risk(t, dt.date(2025, 1, 1)).collect()
    # c3 ordered on 2023-02-11 and 2024-01-01: 324 days apart, 366 days ago.
    assert [tuple(r)[:6] for r in got] == [("c3", "Bo", 2, dt.date(2024, 1, 1), 324.0, 366)]
    assert got[0]["overdue_ratio"] == pytest.approx(366 / 324)
    assert trends.customer_churn_risk(t, dt.date(2024, 11, 20)).count() == 0


def test_sales_change_is_split_in_full(spark):
    t = small_tables(spark)
    day = {2022: dt.date(2022, 5, 1), 2023: dt.date(2023, 5, 1)}
    sold = [("p1", 2022, "30", 3), ("p1", 2023, "55", 5), ("p2", 2023, "7", 1), ("p3", 2022, "9", 1), ("p1", 2023, None, 9)]
    lines = spark.createDataFrame([(i, p, day[y], s and D(s), q) for i, (p, y, s, q) in enumerate(sold)],
                                  "row_id long, product_id string, order_date date, sales decimal(10,4), quantity int")
    got = trends.sales_change_drivers(t.with_table("sales_orders", lines)).collect()
    # Desks: 3 at 10 became 5 at 11; lamps are new. Phones were not sold in 2023.
    assert [tuple(r) for r in got] == [("Furniture", 2023, D("32.00"), D("20.00"), D("5.00"), D("7.00"))]
