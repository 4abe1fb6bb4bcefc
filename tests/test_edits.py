"""Edits of stored tables: rules, audit rows, roll-back, and layers of changed rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordercraft.operators.edits import BrokenRules, Delete, Insert, RollBack, Savepoint, Update, apply_edits
from ordercraft.schema import SALES_AUDIT_LOG
from ordercraft.sources import store as stores
from ordercraft.sources.store import TableStore
from small_tables import small_tables

NOW = dt.datetime(2025, 1, 2, 3, 4)
STAR = ["regions", "customers", "products", "sales_orders"]


@pytest.fixture
def store(spark):
    t = small_tables(spark)
    lines = t.sales_orders.where("row_id < 8")  # the last line refers to no customer and no product
    out = TableStore(spark, tempfile.mkdtemp(prefix="ordercraft-edits-"))
    out.publish({**{n: t.get(n) for n in STAR[:3]}, "sales_orders": lines, "sales_audit_log": spark.createDataFrame([], SALES_AUDIT_LOG)})
    return out


def rows(store, table):
    return sorted(map(tuple, store.read(table).collect()), key=str)


def test_update_writes_its_rows_and_logs_sales(store):
    before = {r[0]: r for r in rows(store, "sales_orders")}
    apply_edits(store, [Update("sales_orders", F.col("customer_id") == "c1", {"sales": F.col("sales") * 2, "profit": F.col("sales")}),
                        Update("sales_orders", F.col("row_id") == 3, {"profit": F.lit(7)})], NOW, "tester")
    after = {r[0]: r for r in rows(store, "sales_orders")}
    assert {i for i in before if before[i] != after[i]} == {1, 2, 3}
    assert after[1][7] == 200 and after[1][10] == 100  # both read the old sales
    log = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7]) for r in rows(store, "sales_audit_log")]
    assert log == [(1, 1, Decimal(100), Decimal(200), Decimal(20), Decimal(100), NOW, "tester"),
                   (2, 2, Decimal(50), Decimal(100), Decimal(-5), Decimal(50), NOW, "tester")]
    layers = store.manifest()["tables"]["sales_orders"]["layers"]
    assert [store.spark.read.parquet(*layer["paths"]).count() for layer in layers] == [2, 1]


@pytest.mark.parametrize("step, rule", [
    (lambda s: Update("customers", F.col("customer_id") == "c1", {"segment": F.lit("Nobody")}), "domain"),
    (lambda s: Update("customers", F.lit(True), {"customer_name": F.lit(None)}), "not_null"),
    (lambda s: Update("customers", F.col("customer_id") == "c1", {"region_id": F.lit(9)}), "foreign_key"),
    (lambda s: Update("sales_orders", F.col("row_id") == 1, {"order_id": F.lit("o" * 21)}), "length"),
    (lambda s: Update("sales_orders", F.col("row_id") == 1, {"row_id": F.lit(2)}), "duplicate_key"),
    (lambda s: Update("regions", F.lit(True), {"region_name": F.lit("North")}), "unique"),
    (lambda s: Update("customers", F.col("customer_id") == "c1", {"customer_id": F.lit("c11")}), "still_referenced"),
    (lambda s: Delete("customers", F.col("customer_id") == "c1"), "still_referenced"),
    (lambda s: Insert("regions", s.createDataFrame([(7, "East")], "region_id long, region_name string")), "duplicate_key"),
    (lambda s: Insert("regions", s.createDataFrame([(7, "N"), (7, "S")], "region_id long, region_name string")), "unique"),
])
def test_broken_rules_leave_every_table(spark, store, step, rule):
    before = {n: rows(store, n) for n in STAR}
    with pytest.raises(BrokenRules) as refused:
        apply_edits(store, [Update("sales_orders", F.lit(True), {"sales": F.lit(1)}), step(spark)])
    assert {v["rule"] for v in refused.value.examples} == {rule}
    assert {n: rows(store, n) for n in STAR} == before and store.current_version() == 1


def test_steps_see_each_other_and_roll_back(spark, store):
    before = rows(store, "sales_orders")
    region = spark.createDataFrame([(3, "North")], "region_id long, region_name string")
    apply_edits(store, [
        Insert("regions", region),
        Update("customers", F.col("customer_id") == "c5", {"region_id": F.lit(3)}),
        Savepoint("moved"),
        Delete("sales_orders", lambda t: F.col("customer_id").isin(t.customers.where("region_id = 3").select("customer_id"))),
        Delete("customers", F.col("customer_id") == "c5"),
        RollBack("moved"),
        Delete("sales_orders", F.col("sales") < 60),
        Update("sales_orders", F.col("row_id") == 1, {"row_id": F.lit(2)})])
    assert (3, "North", "United States") in rows(store, "regions")
    assert dict((r[0], r[6]) for r in rows(store, "customers"))["c5"] == 3
    # Lines 2 and 3 are deleted, the unknown sales of line 6 are kept, and line 1 took the free number.
    assert [r[0] for r in rows(store, "sales_orders")] == [2, 4, 5, 6, 7]
    assert rows(store, "sales_orders")[0][1:] == before[0][1:]


def test_layers_are_merged(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "MAX_LAYERS", 2)
    for i in range(5):
        apply_edits(store, [Update("sales_orders", F.col("row_id") == 1 + i % 2, {"quantity": F.lit(10 + i)})])
    assert {r[0]: r[8] for r in rows(store, "sales_orders")} == {1: 14, 2: 13, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1}
    assert len(store.manifest()["tables"]["sales_orders"].get("layers", [])) <= 2
    assert store.remove_outdated() == [] and store.versions() == [6]
    assert {r[0]: r[8] for r in rows(store, "sales_orders")}[2] == 13


def test_parts_after_changes(spark, store):
    line = store.read("sales_orders").where("row_id = 1")
    kept = spark.createDataFrame(line.collect(), line.schema)
    apply_edits(store, [Delete("sales_orders", F.col("row_id") == 1)])
    assert store.read("sales_orders").count() == 6
    store.publish(appends={"sales_orders": [store.write_part("sales_orders", kept, "again")]})
    store.publish(appends={"sales_orders": [store.write_part("sales_orders", kept.withColumn("row_id", F.lit(99).cast("long")), "new")]})
    assert [r[0] for r in rows(store, "sales_orders")] == [1, 2, 3, 4, 5, 6, 7, 99]
