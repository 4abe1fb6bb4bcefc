"""Export loading and validation against reference SQL, plus load invariants."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, rows_of_spark
from stored_tables import data_dir, duck
from ordercraft import jobs
from ordercraft.operators import export_sql as sql
from ordercraft.operators import quality_sql

CASES = {
    "conform_export": (jobs.conform_export, sql.CONFORM_EXPORT),
    "export_violations": (jobs.export_violations, sql.EXPORT_VIOLATIONS),
    "dedupe_export_lines": (jobs.dedupe_export_lines, sql.DEDUPE_EXPORT_LINES),
    "dim_regions_from_export": (jobs.dim_regions_from_export, sql.DIM_REGIONS_FROM_EXPORT),
    "dim_customers_from_export": (jobs.dim_customers_from_export, sql.DIM_CUSTOMERS_FROM_EXPORT),
    "dim_products_from_export": (jobs.dim_products_from_export, sql.DIM_PRODUCTS_FROM_EXPORT),
    "fact_lines_from_export": (jobs.fact_lines_from_export, sql.FACT_LINES_FROM_EXPORT),
    "load_export_with_quarantine": (jobs.load_export_with_quarantine,
                                    sql.LOAD_EXPORT_WITH_QUARANTINE),
    "insert_ignore_lines": (jobs.insert_ignore_lines, sql.INSERT_IGNORE_LINES),
    "export_key_conflicts": (jobs.export_key_conflicts, sql.EXPORT_KEY_CONFLICTS),
    "export_row_id_conflicts": (jobs.export_row_id_conflicts, sql.EXPORT_ROW_ID_CONFLICTS),
    "export_batch_reconciliation": (jobs.export_batch_reconciliation,
                                    sql.EXPORT_BATCH_RECONCILIATION),
    "orphan_lines": (jobs.orphan_lines, quality_sql.ORPHAN_LINES),
    "namesake_customers": (jobs.namesake_customers, quality_sql.NAMESAKE_CUSTOMERS),
    "dormant_customers": (jobs.dormant_customers, quality_sql.DORMANT_CUSTOMERS),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_export_job_matches_sql(spark, name, sf):
    job, query = CASES[name]
    root = data_dir(sf)
    df = job(spark, root)
    expected = duck(root).execute(query).fetchall()
    assert_same_rows(rows_of_spark(df), expected, df.columns)
