"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet table per name (``sales_orders.parquet`` and so
on). Each job reads what it needs, applies the project's standard parameters
and calls the operator or report that does the work; jobs that store results
write under the session's work folder (``ordercraft.session.job_dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ordercraft.operators import (audit, changes, checked, customers, flat, layout, load, offered, quality, refresh,
                                  repair)
from ordercraft.plans import analytics, approx, mining, models, publish, recommend, reports, restatements, trends
from ordercraft.schema import STAR_TABLES
from ordercraft.session import job_dir
from ordercraft.sources import export as export_source
from ordercraft.sources.store import TableStore
from ordercraft.sources.tables import read_table, read_tables

RFM_AS_OF = dt.date(2025, 1, 1)
REPORT_START = dt.date(2023, 1, 1)
REPORT_END = dt.date(2023, 12, 31)


def customers_preview(spark: SparkSession, root: str) -> DataFrame:
    return reports.customers_preview(read_tables(spark, root, ("customers",)))


def customer_orders(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("customers", "products", "sales_orders"))
    return reports.customer_orders(t, reports.busiest_customer(t))


def top_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_order_lines(read_tables(spark, root))


def customer_rank(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_rank(read_tables(spark, root))


def monthly_running_total(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_running_total(read_tables(spark, root, ("sales_orders",)))


def mom_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.mom_growth(read_tables(spark, root, ("sales_orders",)))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products_per_category(read_tables(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_rfm(read_tables(spark, root), RFM_AS_OF)


def above_average_lines(spark: SparkSession, root: str) -> DataFrame:
    return reports.above_average_lines(read_tables(spark, root))


def profit_bands(spark: SparkSession, root: str) -> DataFrame:
    return reports.profit_bands(read_tables(spark, root, ("sales_orders",)))


def region_category_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_category_rollup(read_tables(spark, root))


def sales_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_report(read_tables(spark, root), REPORT_START, REPORT_END)


def kpi_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_dashboard(read_tables(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers(read_tables(spark, root))


def yoy_growth_by_region_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.yoy_growth_by_region_category(read_tables(spark, root))


def region_segment_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_segment_mix(read_tables(spark, root))


def region_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_share_by_month(read_tables(spark, root))


def weekday_sales_pattern(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_sales_pattern(read_tables(spark, root))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_totals(read_tables(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.basket_size_distribution(read_tables(spark, root))


def ship_delay_by_mode(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ship_delay_by_mode(read_tables(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_cohort_retention(read_tables(spark, root))


def repeat_purchase_intervals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeat_purchase_intervals(read_tables(spark, root))


def pareto_customers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.pareto_customers(read_tables(spark, root))


def discount_band_profitability(spark: SparkSession, root: str) -> DataFrame:
    return analytics.discount_band_profitability(read_tables(spark, root))


def loss_making_products(spark: SparkSession, root: str) -> DataFrame:
    return analytics.loss_making_products(read_tables(spark, root))


def rolling_90day_sales(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_90day_sales(read_tables(spark, root))


def moving_average_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return analytics.moving_average_monthly_sales(read_tables(spark, root))


def top_products_per_region_year(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_products_per_region_year(read_tables(spark, root))


def sales_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sales_quantiles_by_category(read_tables(spark, root))


def line_outliers_by_sub_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.line_outliers_by_sub_category(read_tables(spark, root))


def customer_value_migration(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_value_migration(read_tables(spark, root))


def rfm_quintile_scores(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rfm_quintile_scores(read_tables(spark, root))


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_lifetime_summary(read_tables(spark, root))


def sub_category_margin_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sub_category_margin_trend(read_tables(spark, root))


# ---- loading the flat export -------------------------------------------------

def _export(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_export")


def conform_export(spark: SparkSession, root: str) -> DataFrame:
    return export_source.conform_export(_export(spark, root))


def export_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the export; the lines themselves are written to a quarantine folder with them."""
    out = f"{job_dir(spark, 'export_violations', fresh=True)}/lines"
    quality.rejected_lines(_export(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("line_no", "rule", "column_name", "value")


def dedupe_export_lines(spark: SparkSession, root: str) -> DataFrame:
    return load.dedupe_export_lines(_export(spark, root))


def dim_regions_from_export(spark: SparkSession, root: str) -> DataFrame:
    return load.dim_regions_from_export(_export(spark, root))


def dim_customers_from_export(spark: SparkSession, root: str) -> DataFrame:
    return load.dim_customers_from_export(_export(spark, root))


def dim_products_from_export(spark: SparkSession, root: str) -> DataFrame:
    return load.dim_products_from_export(_export(spark, root))


def fact_lines_from_export(spark: SparkSession, root: str) -> DataFrame:
    return load.fact_lines_from_export(_export(spark, root))


def load_star_from_export(spark: SparkSession, root: str) -> DataFrame:
    """The all-or-nothing load into a fresh store; the status of each table. Violations are stored beside it."""
    base = job_dir(spark, "star", fresh=True)
    result = load.load_star(_export(spark, root), TableStore(spark, f"{base}/store"))
    result.violations.write.parquet(f"{base}/violations")
    return result.status


def load_export_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "star_quarantine", fresh=True)
    store = TableStore(spark, f"{base}/store")
    t = load.load_with_quarantine(_export(spark, root), store, f"{base}/quarantine")
    return t.sales_orders


def insert_ignore_lines(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, job_dir(spark, "insert_ignore", fresh=True))
    lines = read_table(spark, root, "sales_orders")
    store.publish({"sales_orders": load.insert_ignore_lines(lines, _export(spark, root))})
    return store.read("sales_orders")


def incremental_export_load(spark: SparkSession, root: str) -> DataFrame:
    """Per-file load of the export into a copy of the given star tables."""
    base = job_dir(spark, "incremental_load", fresh=True)
    store = TableStore(spark, f"{base}/store")
    load.initial_tables(read_tables(spark, root), store)
    return load.incremental_load(_export(spark, root), store, f"{base}/quarantine")


def export_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.export_key_conflicts(_export(spark, root))


def export_row_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.export_row_id_conflicts(_export(spark, root))


def export_batch_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.export_batch_reconciliation(_export(spark, root),
                                               read_table(spark, root, "sales_orders"))


# ---- checks of the star tables ----------------------------------------------

def orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_lines(read_tables(spark, root))


def namesake_customers(spark: SparkSession, root: str) -> DataFrame:
    return quality.namesake_customers(read_tables(spark, root, ("customers",)))


def dormant_customers(spark: SparkSession, root: str) -> DataFrame:
    return quality.dormant_customers(read_tables(spark, root, ("customers", "sales_orders")))


# ---- change feeds and mutations --------------------------------------------------

CHANGE_TABLES = ("sales_orders", "line_changes", "sales_audit_log")
DELETE_BEFORE = dt.date(2020, 1, 1)
AS_OF = dt.datetime(2022, 1, 1, 0, 0, 0)


def _changes(spark: SparkSession, root: str):
    return (read_table(spark, root, "sales_orders"), read_table(spark, root, "line_changes"),
            read_table(spark, root, "sales_audit_log"))


def apply_line_changes(spark: SparkSession, root: str) -> DataFrame:
    """Replay the feed in a store of the given lines; the changed lines, their audit
    rows and the rejected changes are published together as one version."""
    store = TableStore(spark, job_dir(spark, "line_changes", fresh=True))
    refresh.start_store(store, read_tables(spark, root, ("sales_orders", "sales_audit_log")))
    refresh.merge_line_changes(store, read_table(spark, root, "line_changes"))
    return store.read("sales_orders")


def audit_sales_changes(spark: SparkSession, root: str) -> DataFrame:
    lines, feed, log = _changes(spark, root)
    store = TableStore(spark, job_dir(spark, "audit", fresh=True))
    store.publish({"sales_audit_log": log})
    rows = changes.audit_sales_changes(lines, feed, log)
    path = store.write_part("sales_audit_log", rows, "feed")
    store.publish(appends={"sales_audit_log": [path]})
    return spark.read.parquet(path)


def insert_new_lines(spark: SparkSession, root: str) -> DataFrame:
    lines, feed, _ = _changes(spark, root)
    status, appended = changes.insert_new_lines(lines, feed)
    store = TableStore(spark, job_dir(spark, "insert_new_lines", fresh=True))
    store.publish({"sales_orders": appended, "insert_status": status})
    return store.read("insert_status")


def dedupe_change_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return changes.dedupe_change_deliveries(read_table(spark, root, "line_changes"))


def latest_line_state(spark: SparkSession, root: str) -> DataFrame:
    return changes.latest_line_state(read_table(spark, root, "line_changes"))


def late_change_report(spark: SparkSession, root: str) -> DataFrame:
    return changes.late_change_report(read_table(spark, root, "line_changes"))


def bulk_discount(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, job_dir(spark, "bulk_discount", fresh=True))
    store.publish({"sales_orders": changes.bulk_discount(read_tables(spark, root))})
    return store.read("sales_orders")


def delete_lines_where(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, job_dir(spark, "delete_lines", fresh=True))
    lines = read_table(spark, root, "sales_orders")
    store.publish({"sales_orders": changes.delete_lines_where(lines, DELETE_BEFORE)})
    return store.read("sales_orders")


def delete_blockers(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("customers", "sales_orders"))
    doomed = t.customers.where(F.col("region_id").isNull())
    return changes.delete_blockers(t.sales_orders, doomed, "customer_id")


def scripted_change_batch(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, job_dir(spark, "crud_batch", fresh=True))
    t = read_tables(spark, root)
    load.initial_tables(t, store)

    def publish(tables, changed):
        store.publish({name: tables.get(name) for name in changed})

    changes.scripted_change_batch(t, publish)
    return store.read("sales_orders")


# ---- the audit trail ---------------------------------------------------------------

def audit_activity_by_user(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_activity_by_user(read_table(spark, root, "sales_audit_log"))


def line_sales_history(spark: SparkSession, root: str) -> DataFrame:
    return audit.line_sales_history(read_table(spark, root, "sales_audit_log"))


def sales_as_of(spark: SparkSession, root: str) -> DataFrame:
    return audit.sales_as_of(read_table(spark, root, "sales_orders"),
                             read_table(spark, root, "sales_audit_log"), AS_OF)


def audit_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_consistency_check(read_table(spark, root, "sales_audit_log"),
                                         read_table(spark, root, "sales_orders"))


# ---- customers ----------------------------------------------------------------------

def upsert_customers(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, job_dir(spark, "customers", fresh=True))
    merged = customers.upsert_customers(read_table(spark, root, "customers"),
                                        read_table(spark, root, "customer_updates"))
    store.publish({"customers": merged})
    return store.read("customers")


def customer_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, job_dir(spark, "customer_history", fresh=True))
    history = customers.customer_scd2_history(read_table(spark, root, "customers"),
                                              read_table(spark, root, "customer_updates"))
    store.publish({"customer_history": history})
    return store.read("customer_history")


def customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_identity_groups(read_table(spark, root, "customers"))


# ---- stored results ----------------------------------------------------------------

def materialize_kpi(spark: SparkSession, root: str) -> DataFrame:
    """The KPI snapshot at a fixed place under the work folder, replaced on every run."""
    return publish.materialize_kpi(read_tables(spark, root),
                                   TableStore(spark, job_dir(spark, "kpi_snapshot")))


def reporting_run(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "reporting_run", fresh=True)
    return publish.reporting_run(read_tables(spark, root), TableStore(spark, f"{base}/reports"),
                                 TableStore(spark, job_dir(spark, "kpi_snapshot")),
                                 RFM_AS_OF, REPORT_START, REPORT_END)


def write_sales_layout(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "sales_layout", fresh=True)
    layout.write_sales_layout(read_table(spark, root, "sales_orders"), f"{base}/sales_orders")
    layout.write_customers_by_region(read_table(spark, root, "customers"), f"{base}/customers")
    return layout.read_sales_layout(spark, f"{base}/sales_orders")


# ---- mining, sketches and models ------------------------------------------------------

def product_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    return mining.product_pair_affinity(read_tables(spark, root, ("sales_orders",)))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return mining.frequent_itemsets(read_tables(spark, root))


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(read_tables(spark, root, ("sales_orders",)))


def approx_sales_percentiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_sales_percentiles_by_category(read_tables(spark, root))


def approx_top_products_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products_by_quantity(read_tables(spark, root, ("sales_orders",)))


def discount_margin_regression(spark: SparkSession, root: str) -> DataFrame:
    return models.discount_margin_regression(read_tables(spark, root))


def customer_kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.customer_kmeans_segments(read_tables(spark, root), RFM_AS_OF)


def monthly_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.monthly_sales_forecast(read_tables(spark, root))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommend.product_recommendations(read_tables(spark, root))


def bucketed_customer_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines and sales of every customer, from tables stored in equal buckets by customer."""
    t = read_tables(spark, root)
    folder = job_dir(spark, "customer_buckets", fresh=True)
    run = folder.rsplit("-", 1)[1]
    lines, customers = f"sales_orders_{run}", f"customers_{run}"
    layout.write_customer_buckets(t.sales_orders, t.customers, lines, customers, folder,
                                  int(spark.conf.get("spark.sql.shuffle.partitions")))
    return reports.customer_sales(spark.table(customers), spark.table(lines))


def star_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.star_constraint_violations(read_tables(spark, root))


# ---- further checks, edits and trends ---------------------------------------------------

ACCOUNT = "pricing_job"


def customer_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    return trends.customer_churn_risk(read_tables(spark, root, ("customers", "sales_orders")), RFM_AS_OF)


def sales_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return trends.sales_change_drivers(read_tables(spark, root, ("products", "sales_orders")))


def export_file_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.export_file_profile(_export(spark, root))


def loaded_line_differences(spark: SparkSession, root: str) -> DataFrame:
    return offered.loaded_line_differences(read_table(spark, root, "sales_orders"), _export(spark, root))


def insert_checked_lines(spark: SparkSession, root: str) -> DataFrame:
    """Append the export lines that obey every rule; the verdict on each line."""
    base = job_dir(spark, "insert_checked", fresh=True)
    store = TableStore(spark, f"{base}/store")
    t = read_tables(spark, root)
    store.publish({"sales_orders": t.sales_orders})
    offered.check_offered_lines(t, _export(spark, root)).write.parquet(f"{base}/offered")
    lines = spark.read.parquet(f"{base}/offered")
    part = store.write_part("sales_orders", lines.where("inserted").select(*t.sales_orders.columns), "export")
    store.publish(appends={"sales_orders": [part]})
    return lines.select("line_no", "row_id", "inserted", "broken_rules")


def revert_account_edits(spark: SparkSession, root: str) -> DataFrame:
    """Undo one account's latest edits; lines and audit rows are published together."""
    store = TableStore(spark, job_dir(spark, "revert_edits", fresh=True))
    lines, log = read_table(spark, root, "sales_orders"), read_table(spark, root, "sales_audit_log")
    store.publish({"sales_audit_log": log})
    restored, edits = audit.undo_account_edits(lines, log, ACCOUNT)
    rows = changes.assign_serial(changes.apply_defaults(edits, ["changed_at", "changed_by"]), log, "log_id",
                                 [F.col("row_id").asc()])
    part = store.write_part("sales_audit_log", rows.select(*changes.AUDIT_COLUMNS), "undone")
    store.publish({"sales_orders": restored}, appends={"sales_audit_log": [part]})
    return spark.read.parquet(part)


def write_flat_export(spark: SparkSession, root: str) -> DataFrame:
    """The star as monthly CSV files in the export's layout; returns their lines."""
    path = f"{job_dir(spark, 'flat_export', fresh=True)}/files"
    flat.write_flat_files(read_tables(spark, root), path)
    return flat.read_flat_files(spark, path)


ALL_TABLES = (*STAR_TABLES, "sales_audit_log")


def refresh_sales_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Bring the store in folder ``store`` (by default a new one) up to date; its KPI snapshot."""
    base = store or f"{job_dir(spark, 'sales_store', fresh=True)}/store"
    return refresh.refresh_store(TableStore(spark, base), read_tables(spark, root, ALL_TABLES), read_table(spark, root, "order_export"),
                                 read_table(spark, root, "customer_updates"), read_table(spark, root, "line_changes"),
                                 f"{base}-quarantine")


def apply_checked_changes(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds applied under all rules; customers, lines, audit rows and refused changes are published together."""
    store = TableStore(spark, job_dir(spark, "checked_changes", fresh=True))
    t = read_tables(spark, root, ALL_TABLES)
    store.publish({name: t.get(name) for name in ("customers", "sales_orders", "sales_audit_log")})
    done = checked.apply_checked_changes(t, read_table(spark, root, "customer_updates"), read_table(spark, root, "line_changes"))
    audit_rows = store.write_part("sales_audit_log", changes.number_audit_rows(done.audit, t.sales_audit_log), "feed")
    store.publish({"change_verdicts": done.verdicts}, {"sales_audit_log": [audit_rows]},
                  changes={"customers": (["customer_id"], done.customers), "sales_orders": (["row_id"], done.lines)})
    return store.read("change_verdicts")


def erase_customers(spark: SparkSession, root: str) -> DataFrame:
    """Erase the customers without a region from the tables, feeds and export, and from the store's files."""
    store = TableStore(spark, job_dir(spark, "erased", fresh=True))
    store.publish({name: read_table(spark, root, name) for name in repair.CUSTOMER_DATA})
    held = {name: store.read(name) for name in repair.CUSTOMER_DATA}
    erased, log = repair.erase_customers(held, held["customers"].where(F.col("region_id").isNull()))
    store.publish({**erased, "erased_rows": log})
    store.remove_outdated()
    return store.read("erased_rows")


def fill_gaps_from_export(spark: SparkSession, root: str) -> DataFrame:
    """Fill NULL cells of the star from the export; filled sales are logged. One row for each filled cell."""
    store = TableStore(spark, job_dir(spark, "filled", fresh=True))
    t = read_tables(spark, root, ALL_TABLES)
    store.publish({name: t.get(name) for name in [*repair.FILLED, "sales_audit_log"]})
    filled = repair.fill_gaps(t, _export(spark, root))
    log = filled["sales_orders"][1].unionByName(filled["customers"][1]).unionByName(filled["products"][1])
    edits = changes.audit_snapshot_changes(t.sales_orders, filled["sales_orders"][0], t.sales_audit_log)
    store.publish({"filled_cells": log}, {"sales_audit_log": [store.write_part("sales_audit_log", edits, "filled")]},
                  changes={name: ([key], filled[name][0]) for name, (key, _) in repair.FILLED.items()})
    return store.read("filled_cells")


def kpi_restatements(spark: SparkSession, root: str) -> DataFrame:
    return restatements.kpi_restatements(read_tables(spark, root), read_table(spark, root, "customer_updates"),
                                         read_table(spark, root, "line_changes"))
