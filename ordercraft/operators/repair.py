"""Repairs of stored tables: erasing customers and filling gaps from the export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.ordering import materialize
from ordercraft.operators.quality import valid_lines
from ordercraft.schema import LINE_VALUE_COLUMNS, Tables
from ordercraft.sources.export import RAW, typed_with_text

# Per table that names customers: its key, and the columns to clear; none means the row goes.
CUSTOMER_DATA = {
    "customers": ("customer_id", []),
    "customer_updates": ("update_id", []),
    "sales_orders": ("row_id", ["customer_id"]),
    "line_changes": ("change_seq", ["customer_id"]),
    "order_export": ("line_no", ["customer_id", "customer_name", "segment", "city", "state", "postal_code"]),
}


def erase_customers(tables: dict[str, DataFrame], customers: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """``tables`` without the personal data of ``customers``, and ``(table_name, row_key, action)``
    for each changed row.

    The tables are those of ``CUSTOMER_DATA``. Lines keep their amounts, so totals stay. Rows
    are matched by exact customer id; repeated deliveries are all erased and listed once.
    """
    ids = materialize(customers.select("customer_id").distinct())
    erased, changed = {}, []
    for name, (key, cleared) in CUSTOMER_DATA.items():
        df = tables[name]
        hit = df.join(ids, "customer_id", "left_semi")
        changed.append(hit.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                                  F.lit("cleared" if cleared else "deleted").alias("action")).distinct())
        if cleared:
            marked = df.join(ids.select("customer_id", F.lit(True).alias("_erased")), "customer_id", "left")
            df = marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in cleared else c
                                 for c in df.columns])
        else:
            df = df.join(ids, "customer_id", "left_anti").select(*df.columns)
        erased[name] = df
    log = changed[0]
    for rows in changed[1:]:
        log = log.unionByName(rows)
    return erased, log


# Per table: its key in the export, and for each column the export's column.
FILLED = {
    "sales_orders": ("row_id", {c: c for c in LINE_VALUE_COLUMNS}),
    "customers": ("customer_id", {"customer_name": "customer_name", "segment": "segment", "city": "city",
                                  "state": "state", "postal_code": "postal_code", "region_id": "region"}),
    "products": ("product_id", {"product_name": "product_name", "category": "category", "sub_category": "sub_category"}),
}


def fill_gaps(t: Tables, export: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per table, its rows with filled cells and ``(table_name, row_key, column_name, line_no, value)``
    for each such cell.

    A NULL cell takes the value of the first valid export line with its key that has one.
    References must exist in the given tables. Each row of a table is joined to one
    summary of the export lines with its key, found for keys with gaps only.
    """
    lines = typed_with_text(valid_lines(export))
    regions = t.regions.select(F.col("region_name").alias("region"), "region_id")
    known = {"region": "region_id", "customer_id": "_customer", "product_id": "_product"}
    lines = materialize(
        lines.join(regions, "region", "left")
        .join(t.customers.select("customer_id", F.lit(True).alias("_customer")), "customer_id", "left")
        .join(t.products.select("product_id", F.lit(True).alias("_product")), "product_id", "left"))
    out = {}
    for name, (key, columns) in FILLED.items():
        gaps = t.get(name).where(F.greatest(*[F.col(c).isNull() for c in columns]))
        firsts = []
        for column, source in columns.items():
            usable = F.col(source).isNotNull() & (F.col(RAW + source) != "")
            if source in known:
                usable = usable & F.col(known[source]).isNotNull()
            value = F.struct(F.col(column).alias("value"), F.col(RAW + source).alias("text"), "line_no")
            firsts.append(F.min_by(value, F.when(usable, F.col("line_no"))).alias("_" + column))
        found = lines.join(gaps.select(key), key, "left_semi").groupBy(key).agg(*firsts)
        cells = [F.when(F.col(c).isNull() & F.col("_" + c).isNotNull(),
                        F.struct(F.lit(c).alias("column_name"), F.col(f"_{c}.line_no").alias("line_no"),
                                 F.col(f"_{c}.text").alias("value"))) for c in columns]
        filled = materialize(gaps.join(found, key).withColumn("_cells", F.array_compact(F.array(*cells)))
                             .where(F.size("_cells") > 0))
        rows = filled.select(*[F.coalesce(F.col(c), F.col(f"_{c}.value")).alias(c) if c in columns else c
                               for c in t.get(name).columns])
        log = (filled.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                             F.explode("_cells").alias("_cell")).select("table_name", "row_key", "_cell.*"))
        out[name] = rows, log
    return out
