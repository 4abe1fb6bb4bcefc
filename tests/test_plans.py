"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from stored_tables import data_dir
from ordercraft import jobs
from ordercraft.operators.customers import customer_identity_groups
from ordercraft.sources.store import TableStore
from ordercraft.sources.tables import read_tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_does_not_sort_everything(spark):
    plan = plan_of(jobs.top_order_lines(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_date_range_reaches_the_scan(spark):
    plan = plan_of(jobs.sales_report(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2023-01-01)" in plan
    # only the needed columns are read from the line table
    assert "ReadSchema: struct<order_id:string,order_date:date,customer_id:string,product_id:string" in plan


def test_single_customer_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.customer_orders(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id," in plan


@pytest.mark.parametrize("name", ["customer_rank", "kpi_dashboard", "region_category_rollup",
                                  "sales_report", "monthly_running_total", "customer_rfm",
                                  "order_totals", "pareto_customers", "conform_export"])
def test_reports_run_without_python_udfs(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_failed_publish_leaves_current_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="ordercraft-store-"))
    t = read_tables(spark, data_dir("sf0.001"), ("regions",))
    store.publish({"regions": t.regions})
    # A table whose write fails part-way: the division raises under ANSI mode.
    broken = t.regions.select((F.col("region_id") / F.lit(0)).alias("boom"))
    with pytest.raises(Exception):
        store.publish({"regions": t.regions, "broken": broken})
    assert store.current_version() == 1 and not store.has("broken")
    assert store.read("regions").count() == t.regions.count()


def test_identity_groups_are_joined_without_a_broadcast(spark):
    people = [(f"c{i}", f"Name {i // 2}", None, None) for i in range(20)]
    groups = customer_identity_groups(spark.createDataFrame(
        people, "customer_id string, customer_name string, postal_code string, city string"))
    assert {(r["group_id"], r["group_size"]) for r in groups.collect()} == {(f"c{i}", 2) for i in range(0, 20, 2)}
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()
