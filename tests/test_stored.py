"""Stored results: KPI snapshot, reporting run, line layout, star loads."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from stored_tables import data_dir
from ordercraft import jobs
from ordercraft.operators import layout, load, quality
from ordercraft.plans import publish, reports
from ordercraft.sources.store import TableStore
from ordercraft.sources.tables import read_table, read_tables


def fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"ordercraft-{name}-")


def test_materialize_kpi_is_a_snapshot(spark):
    root = data_dir("sf0.01")
    t = read_tables(spark, root)
    store = TableStore(spark, fresh("kpi"))
    first = publish.materialize_kpi(t, store)
    assert_same_rows(rows_of_spark(first), rows_of_spark(reports.kpi_dashboard(t)))
    smaller = t.with_table("sales_orders", t.sales_orders.where(F.year("order_date") == 2023))
    # the stored rows do not follow the tables until the job runs again
    assert_same_rows(rows_of_spark(store.read("kpi_dashboard")), rows_of_spark(first))
    second = publish.materialize_kpi(smaller, store)
    assert {r["year"] for r in second.collect()} == {2023}
    assert store.current_version() == 2


def test_reporting_run_counts(spark):
    root = data_dir("sf0.01")
    counts = {r[0]: r[1] for r in jobs.reporting_run(spark, root).collect()}
    t = read_tables(spark, root)
    assert counts["customer_rank"] == reports.customer_rank(t).count()
    assert counts["profit_bands"] == t.sales_orders.count()
    assert counts["materialize_kpi"] == counts["kpi_dashboard"]
    assert len(counts) == 12


def test_sales_layout_round_trip_and_pruning(spark):
    root = data_dir("odd")
    lines = read_table(spark, root, "sales_orders")
    path = os.path.join(fresh("layout"), "sales_orders")
    layout.write_sales_layout(lines, path)
    back = layout.read_sales_layout(spark, path)
    assert_same_rows(rows_of_spark(back), rows_of_spark(layout.with_order_year(lines)))
    one_year = back.where(F.col("order_year") == 2023)
    one_year.collect()
    scan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in scan and "(order_year#" in scan
    years = lines.select(F.year("order_date")).distinct().count()
    assert len(os.listdir(path)) >= years  # one folder per year (plus the success marker)


def test_equal_buckets_join_in_place(spark):
    t = read_tables(spark, data_dir("odd"))
    found = jobs.bucketed_customer_sales(spark, data_dir("odd"))
    assert_same_rows(rows_of_spark(found), rows_of_spark(reports.customer_sales(t.customers, t.sales_orders)))
    folder = fresh("buckets")
    layout.write_customer_buckets(t.sales_orders, t.customers, "lines_by_customer", "customers_by_customer", folder, 8)
    lines, customers = spark.table("lines_by_customer"), spark.table("customers_by_customer")
    # Small tables would be sent to all tasks instead.
    joined = reports.customer_sales(customers.hint("merge"), lines)
    joined.collect()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    one = lines.where(F.col("customer_id") == t.customers.first()["customer_id"])
    shown = {"spark.sql.maxMetadataStringLength": "10000", "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    for name, value in shown.items():  # so that the plan names the buckets it reads
        spark.conf.set(name, value)
    plan = one._jdf.queryExecution().executedPlan().toString()
    for name in shown:
        spark.conf.unset(name)
    assert "SelectedBucketsCount: 1 out of 8" in plan


def test_load_star_publishes_all_or_nothing(spark):
    export = read_table(spark, data_dir("sf0.01"), "order_export")
    store = TableStore(spark, fresh("star"))
    result = load.load_star(export, store)
    assert not result.published and result.violations.count() > 0
    assert {r[0]: r[1] for r in result.status.select("table_name", "row_count").collect()} == {
        "regions": 0, "customers": 0, "products": 0, "sales_orders": 0}
    assert not store.current_version()
    from ordercraft.operators.quality import valid_lines
    clean = valid_lines(export)
    store.publish({"sales_audit_log": read_table(spark, data_dir("sf0.001"), "sales_audit_log")})
    assert not load.load_star(export, store, reset=True).published and store.read("sales_audit_log").count() > 0
    ok = load.load_star(clean, store, reset=True)
    assert ok.published and store.read("sales_audit_log").count() == 0
    first = {n: rows_of_spark(store.read(n)) for n in ("regions", "customers", "products", "sales_orders")}
    load.load_star(clean, store)
    assert not load.load_star(export, store).published  # the tables stay as they were
    for n, rows in first.items():
        assert_same_rows(rows_of_spark(store.read(n)), rows)


def test_incremental_load_resumes(spark):
    root = data_dir("sf0.01")
    export = read_table(spark, root, "order_export")
    files = sorted(r[0] for r in export.select("source_file").distinct().collect())
    one_go = TableStore(spark, fresh("inc1"))
    load.initial_tables(read_tables(spark, root), one_go)
    all_counts = load.incremental_load(export, one_go, fresh("q1"))
    stepped = TableStore(spark, fresh("inc2"))
    load.initial_tables(read_tables(spark, root), stepped)
    load.incremental_load(export, stepped, fresh("q2"), files=files[:20])
    step_counts = load.incremental_load(export, stepped, fresh("q2"))
    again = load.incremental_load(export, stepped, fresh("q2"))
    assert_same_rows(rows_of_spark(step_counts), rows_of_spark(all_counts))
    assert_same_rows(rows_of_spark(again), rows_of_spark(all_counts))
    for n in ("regions", "customers", "products", "sales_orders"):
        assert_same_rows(rows_of_spark(stepped.read(n)), rows_of_spark(one_go.read(n)))


def test_incremental_load_of_escaped_names_and_parts(spark):
    root = data_dir("sf0.001")
    export = read_table(spark, root, "order_export").withColumn(
        "source_file", F.concat(F.lit("shop#1: "), F.crc32(F.col("source_file").cast("binary")) % 2))
    whole, parts = TableStore(spark, fresh("inc3")), TableStore(spark, fresh("inc4"))
    for store in (whole, parts):
        load.initial_tables(read_tables(spark, root), store)
    before = whole.read("sales_orders").count()
    counts = load.incremental_load(export, whole, fresh("q3"))
    inserted = counts.agg(F.sum("lines_inserted")).first()[0]
    assert inserted > 0 and whole.read("sales_orders").count() == before + inserted
    # each file lands in two parts; the second delivery of a part changes nothing
    for batch in (0, 1, 1):
        load.incremental_load(export.where(F.col("line_no") % 2 == batch), parts, fresh("q4"), batch=f"b{batch}")
    keys = [sorted(r[0] for r in s.read("sales_orders").select("row_id").collect()) for s in (whole, parts)]
    assert keys[0] == keys[1]


@pytest.mark.parametrize("way", ["quarantine", "incremental"])
def test_a_load_checks_lines_once(spark, monkeypatch, way):
    checks, typed = [], quality.typed_with_text
    monkeypatch.setattr(quality, "typed_with_text", lambda export: checks.append(1) or typed(export))
    root, base = data_dir("odd"), tempfile.mkdtemp(prefix="ordercraft-once-")
    export, store = read_table(spark, root, "order_export").limit(50), TableStore(spark, f"{base}/store")
    if way == "quarantine":
        load.load_with_quarantine(export, store, f"{base}/quarantine")
    else:
        load.initial_tables(read_tables(spark, root), store)
        load.incremental_load(export, store, f"{base}/quarantine")
    assert checks == [1]
