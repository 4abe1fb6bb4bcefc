"""Stored report results: the KPI snapshot and the reporting run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.plans import reports
from ordercraft.schema import STAR_TABLES, Tables
from ordercraft.sources.store import TableStore


def materialize_kpi(t: Tables, store: TableStore) -> DataFrame:
    """Store the KPI dashboard as the store's current snapshot and read it back.

    The new snapshot replaces the previous one in a single manifest switch, so
    readers see either the old or the new rows, never a mix. Later changes to
    the tables show only when this runs again.
    """
    store.publish({"kpi_dashboard": reports.kpi_dashboard(t)})
    return store.read("kpi_dashboard").orderBy(
        F.col("year").asc_nulls_last(), F.col("total_sales").desc_nulls_first())


def pinned(t: Tables) -> Tables:
    """The bundle with each table's file list fixed now, so every report of a
    run reads the same snapshot even if files are added meanwhile."""
    out = {}
    for name in STAR_TABLES:
        df = t.get(name)
        files = df.inputFiles()
        out[name] = df.sparkSession.read.schema(df.schema).parquet(*files) if files else df
    return Tables(**out)


def report_suite(rfm_as_of: dt.date, start: dt.date, end: dt.date):
    """The reports of a run with their parameters, by name."""
    return {
        "customer_rank": reports.customer_rank,
        "monthly_running_total": reports.monthly_running_total,
        "mom_growth": reports.mom_growth,
        "top_products_per_category": reports.top_products_per_category,
        "customer_rfm": lambda t: reports.customer_rfm(t, rfm_as_of),
        "above_average_lines": reports.above_average_lines,
        "profit_bands": reports.profit_bands,
        "region_category_rollup": reports.region_category_rollup,
        "sales_report": lambda t: reports.sales_report(t, start, end),
        "kpi_dashboard": reports.kpi_dashboard,
        "top_customers": reports.top_customers,
    }


def reporting_run(t: Tables, results: TableStore, kpi: TableStore, rfm_as_of: dt.date,
                  start: dt.date, end: dt.date) -> DataFrame:
    """Run every report over one snapshot of the star tables, store each in its
    own folder (published together as one version), refresh the KPI snapshot
    and return each report's row count."""
    snap = pinned(t)
    suite = report_suite(rfm_as_of, start, end)
    results.publish({name: build(snap) for name, build in suite.items()})
    materialize_kpi(snap, kpi)
    counts = [(name, results.read(name).count()) for name in suite]
    counts.append(("materialize_kpi", kpi.read("kpi_dashboard").count()))
    return t.sales_orders.sparkSession.createDataFrame(counts, "report_name string, row_count bigint")
