"""The given tables: where they lie, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

TABLES = ["regions", "customers", "products", "sales_orders", "sales_audit_log",
          "order_export", "line_changes", "customer_updates"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
