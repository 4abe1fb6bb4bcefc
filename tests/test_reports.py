"""Reports on small made-up tables worked out by hand, and analyses against their reference SQL."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from compare import assert_same_rows, rows_of_spark
from ordercraft import jobs
from ordercraft.plans import analytics_sql as asql
from ordercraft.plans import reports
from small_tables import d, small_tables
from stored_tables import data_dir, duck

CASES = {
    "order_totals": (jobs.order_totals, asql.ORDER_TOTALS),
    "basket_size_distribution": (jobs.basket_size_distribution, asql.BASKET_SIZE_DISTRIBUTION),
    "ship_delay_by_mode": (jobs.ship_delay_by_mode, asql.SHIP_DELAY_BY_MODE),
    "customer_cohort_retention": (jobs.customer_cohort_retention, asql.CUSTOMER_COHORT_RETENTION),
    "repeat_purchase_intervals": (jobs.repeat_purchase_intervals, asql.REPEAT_PURCHASE_INTERVALS),
    "pareto_customers": (jobs.pareto_customers, asql.PARETO_CUSTOMERS),
    "discount_band_profitability": (jobs.discount_band_profitability, asql.DISCOUNT_BAND_PROFITABILITY),
    "loss_making_products": (jobs.loss_making_products, asql.LOSS_MAKING_PRODUCTS),
    "rolling_90day_sales": (jobs.rolling_90day_sales, asql.ROLLING_90DAY_SALES),
    "moving_average_monthly_sales": (jobs.moving_average_monthly_sales, asql.MOVING_AVERAGE_MONTHLY_SALES),
    "top_products_per_region_year": (jobs.top_products_per_region_year, asql.TOP_PRODUCTS_PER_REGION_YEAR),
    "sales_quantiles_by_category": (jobs.sales_quantiles_by_category, asql.SALES_QUANTILES_BY_CATEGORY),
    "line_outliers_by_sub_category": (jobs.line_outliers_by_sub_category, asql.LINE_OUTLIERS_BY_SUB_CATEGORY),
    "customer_value_migration": (jobs.customer_value_migration, asql.CUSTOMER_VALUE_MIGRATION),
    "rfm_quintile_scores": (jobs.rfm_quintile_scores, asql.RFM_QUINTILE_SCORES),
    "customer_lifetime_summary": (jobs.customer_lifetime_summary, asql.CUSTOMER_LIFETIME_SUMMARY),
    "sub_category_margin_trend": (jobs.sub_category_margin_trend, asql.SUB_CATEGORY_MARGIN_TREND),
}




@pytest.fixture(scope="module")
def tables(spark):
    return small_tables(spark)


JAN, FEB, NEXT, MAR = d("2023-01-01"), d("2023-02-01"), d("2024-01-01"), d("2024-03-01")
EXPECTED = {
    # namesakes in one region and segment count as one; a missing total ranks first
    "customer_rank": (reports.customer_rank, [
        ("Ann", "Consumer", "East", D(200), D(15), 1, 3), ("Cy", None, "West", None, None, 1, 1),
        ("Bo", "Corporate", "West", D(500), D(90), 2, 2)]),
    "monthly_running_total": (reports.monthly_running_total, [
        (JAN, D(150), D(150)), (FEB, D(350), D(500)), (NEXT, D(1199), D(1699)), (MAR, D(10), D(1709))]),
    "mom_growth": (reports.mom_growth, [
        (JAN, D(150), None, None), (FEB, D(350), D(150), D("133.33")), (NEXT, D(1199), D(350), D("242.57")),
        (MAR, D(10), D(1199), D("-99.17"))]),
    "top_products_per_category": (reports.top_products_per_category, [
        ("Furniture", "Sub", "Desk", D(1299), D(81), 3, 1), ("Furniture", "Sub", "Lamp", D(50), D(0), 2, 2),
        ("Technology", "Sub", "Phone", D(350), D(25), 2, 1)]),
    "customer_rfm": (lambda t: reports.customer_rfm(t, MAR), [
        ("c4", "Cy", None, d("2024-01-02"), 1, None, 59, "Warm", "Low Value"),
        ("c5", "Di", "Consumer", d("2024-01-03"), 1, D(999), 58, "Warm", "Low Value"),
        ("c3", "Bo", "Corporate", NEXT, 2, D(500), 60, "Warm", "Low Value"),
        ("c1", "Ann", "Consumer", d("2023-01-05"), 1, D(150), 421, "Inactive", "Low Value"),
        ("c2", "Ann", "Consumer", d("2023-02-10"), 1, D(50), 385, "Inactive", "Low Value")]),
    # the mean over all seven known sales is 244.14
    "above_average_lines": (reports.above_average_lines, [
        ("o6", "Di", "Desk", D(999), D(1)), ("o3", "Bo", "Phone", D(300), D(30))]),
    "region_category_rollup": (reports.region_category_rollup, [
        ("East", "Furniture", D(150), D(20), 0), ("East", "Technology", D(50), D(-5), 0), ("East", None, D(200), D(15), 1),
        ("West", "Furniture", D(200), D(60), 0), ("West", "Technology", D(300), D(30), 0), ("West", None, D(500), D(90), 1),
        (None, None, D(700), D(105), 3)]),
    "sales_report": (lambda t: reports.sales_report(t, JAN, d("2023-12-31")), [
        ("West", "Technology", 1, 1, D(300), D(30), D("0.1")), ("East", "Furniture", 2, 2, D(150), D(20), D("0.1")),
        ("East", "Technology", 1, 1, D(50), D(-5), D("0.1"))]),
    # a margin is the mean of the lines' own margins: 20 % and 0 % in the East
    "kpi_dashboard": (reports.kpi_dashboard, [
        ("East", "Technology", 2023, 1, 1, D(50), D(-5), -10.0), ("West", "Technology", 2023, 1, 1, D(300), D(30), 10.0),
        ("East", "Furniture", 2023, 2, 2, D(150), D(20), 10.0), ("West", "Furniture", 2024, 2, 2, D(200), D(60), 30.0)]),
    "top_customers": (reports.top_customers, [
        ("Cy", None), ("Di", D(999)), ("Bo", D(500)), ("Ann", D(200))]),
    "yoy_growth_by_region_category": (reports.yoy_growth_by_region_category, [
        ("West", "Technology", 2023, D(300), None, None), ("East", "Technology", 2023, D(50), None, None),
        ("East", "Furniture", 2023, D(150), None, None), ("West", "Furniture", 2024, D(200), None, None)]),
    "region_segment_mix": (reports.region_segment_mix, [
        ("East", "Consumer", 2, D(200), D(100)), ("West", None, 1, None, None), ("West", "Corporate", 1, D(500), D(100))]),
    "region_share_by_month": (reports.region_share_by_month, [
        (JAN, "East", D(150), D(100)), (FEB, "East", D(50), D("14.29")), (FEB, "West", D(300), D("85.71")),
        (NEXT, "West", D(200), D(100))]),
    "weekday_sales_pattern": (reports.weekday_sales_pattern, [
        (4, "Furniture", 1, 1, D(100), D(100)), (4, "Technology", 1, 1, D(50), D(50)), (6, "Technology", 1, 1, D(300), D(300)),
        (5, "Furniture", 1, 1, D(50), D(50)), (3, "Furniture", 1, 1, D(999), D(999)), (2, "Furniture", 1, 1, None, None),
        (1, "Furniture", 1, 1, D(200), D(200))]),
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_worked_out_by_hand(tables, name):
    report, expected = EXPECTED[name]
    assert_same_rows(rows_of_spark(report(tables)), expected)


def test_profit_bands(tables):
    bands = {r["order_id"] + str(r["profit"]): r["profit_category"] for r in reports.profit_bands(tables).collect()}
    assert bands["o1-5.0000"] == "Loss" and bands["o20.0000"] == "Break Even" and bands["o120.0000"] == "Low Profit"


def test_ordered_previews(tables):
    assert [r["sales"] for r in reports.top_order_lines(tables, 3).collect()] == [None, D(999), D(300)]
    assert reports.customers_preview(tables, 2).count() == 2
    assert {r["order_id"] for r in reports.customer_orders(tables, "c3").collect()} == {"o3", "o4"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, sf):
    job, query = CASES[name]
    root = data_dir(sf)
    df = job(spark, root)
    expected = duck(root).execute(query).fetchall()
    assert_same_rows(rows_of_spark(df), expected, df.columns)
