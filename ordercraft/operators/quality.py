"""Data-quality checks: rule violations of the export and the star tables.

Row-level rules are evaluated in one projection per table: every rule yields a
struct or NULL, the non-NULL ones are exploded into violation rows. Rules that
compare rows (uniqueness, foreign keys) are one aggregation or anti join each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.schema import CATEGORIES, SEGMENTS, SHIP_MODES, TableSpec, Tables
from ordercraft.sources.export import (FILE_COLUMNS, RAW, TEXT_LIMITS, TYPED_COLUMNS,
                                       blank_to_null, typed_cell, typed_with_text)

VIOLATION_SCHEMA = "line_no bigint, rule string, column_name string, value string"

EXPORT_DOMAINS = {"ship_mode": SHIP_MODES, "segment": SEGMENTS, "category": CATEGORIES}
EXPORT_REQUIRED = ["row_id", "order_id", "order_date", "region"]


def _violation(cond: Column, rule: str, column: str, value: Column | None) -> Column:
    v = value if value is not None else F.lit(None).cast("string")
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                                 v.alias("value")))


def export_rule_checks() -> list[Column]:
    """One nullable struct per (rule, column), over ``typed_with_text`` columns."""
    checks = []
    raw = {c: F.col(RAW + c) for c in FILE_COLUMNS}
    cell = {c: blank_to_null(raw[c]) for c in FILE_COLUMNS}
    bad = F.col("bad_columns")
    for c in EXPORT_REQUIRED:
        checks.append(_violation(cell[c].isNull(), "not_null", c, None))
    checks.append(_violation(cell["customer_id"].isNotNull() & cell["customer_name"].isNull(),
                             "not_null", "customer_name", None))
    checks.append(_violation(cell["product_id"].isNotNull() & cell["product_name"].isNull(),
                             "not_null", "product_name", None))
    for c in TYPED_COLUMNS:
        checks.append(_violation(F.array_contains(bad, c), "type", c, raw[c]))
    for c in TEXT_LIMITS:
        checks.append(_violation(F.array_contains(bad, c), "length", c, raw[c]))
    for c, allowed in EXPORT_DOMAINS.items():
        checks.append(_violation(cell[c].isNotNull() & ~cell[c].isin(allowed), "domain", c, raw[c]))
    return checks


def _found() -> Column:
    return F.array_compact(F.array(*export_rule_checks()))


def checked_lines(export: DataFrame, typed: list[str] | None = None) -> DataFrame:
    """Export lines, as given, with all rules that each breaks in ``violations``.

    The columns named in ``typed`` are also kept as typed values, in the struct ``typed``.

    Store the result to have each line checked once for both ``broken_rules`` and ``unbroken``.
    """
    return typed_with_text(export).select(
        "line_no", "source_file", *[F.col(RAW + c).alias(c) for c in FILE_COLUMNS], _found().alias("violations"),
        *([F.struct(*typed).alias("typed")] if typed else []))


def broken_rules(checked: DataFrame) -> DataFrame:
    """The lines of ``checked_lines`` that break a rule, once for each rule and column."""
    return (checked.select("line_no", "source_file", *FILE_COLUMNS, F.explode("violations").alias("v"))
            .select("line_no", "source_file", *FILE_COLUMNS, "v.rule", "v.column_name", "v.value"))


def unbroken(checked: DataFrame) -> DataFrame:
    """The lines of ``checked_lines`` that break no rule."""
    return checked.where(F.size("violations") == 0).drop("violations")


def rejected_lines(export: DataFrame) -> DataFrame:
    """Export lines that break a rule, as given, once for each rule and column; one pass without a join.

    Repeated keys are not violations: first line wins on load.
    """
    return broken_rules(checked_lines(export))


def export_violations(export: DataFrame) -> DataFrame:
    """Every (line, rule, column) the raw export breaks; clean lines give no row."""
    return rejected_lines(export).select("line_no", "rule", "column_name", "value")


def _lines_where(export: DataFrame, cond: Column) -> DataFrame:
    """Export lines, as given, for which ``cond`` over the typed cells holds.

    A plain filter would be moved before the typing, and every rule would then type its
    cells anew; exploding an array of one or no element keeps each cell typed once.
    """
    return (typed_with_text(export)
            .select("line_no", "source_file", *[F.col(RAW + c).alias(c) for c in FILE_COLUMNS],
                    F.explode(F.when(cond, F.array(F.lit(True)))).alias("_holds"))
            .drop("_holds"))


def violating_lines(export: DataFrame) -> DataFrame:
    """``line_no`` of every export line with at least one violation."""
    return _lines_where(export, F.size(_found()) > 0).select("line_no")


def valid_lines(export: DataFrame) -> DataFrame:
    """Export lines without any violation (raw text), in one pass without a join."""
    return _lines_where(export, F.size(_found()) == 0)


def orphan_lines(t: Tables) -> DataFrame:
    """Broken foreign keys of the star: lines without their customer or product,
    customers without their region. NULL references are allowed."""
    o = t.sales_orders
    no_customer = (o.where(F.col("customer_id").isNotNull())
                   .join(t.customers.select("customer_id"), "customer_id", "left_anti")
                   .select(F.lit("sales_orders").alias("table_name"),
                           F.col("row_id").cast("string").alias("row_key"),
                           F.lit("customer_id").alias("column_name"),
                           F.col("customer_id").alias("value")))
    no_product = (o.where(F.col("product_id").isNotNull())
                  .join(t.products.select("product_id"), "product_id", "left_anti")
                  .select(F.lit("sales_orders").alias("table_name"),
                          F.col("row_id").cast("string").alias("row_key"),
                          F.lit("product_id").alias("column_name"),
                          F.col("product_id").alias("value")))
    no_region = (t.customers.where(F.col("region_id").isNotNull())
                 .join(t.regions.select("region_id"), "region_id", "left_anti")
                 .select(F.lit("customers").alias("table_name"), F.col("customer_id").alias("row_key"),
                         F.lit("region_id").alias("column_name"),
                         F.col("region_id").cast("string").alias("value")))
    return no_customer.unionByName(no_product).unionByName(no_region)


def namesake_customers(t: Tables) -> DataFrame:
    """Names held by two or more customer ids, with the ids in ascending order."""
    return (t.customers.groupBy("customer_name")
            .agg(F.countDistinct("customer_id").alias("ids"),
                 F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
            .where(F.col("ids") >= 2))


def dormant_customers(t: Tables) -> DataFrame:
    """Customers with no order line at all."""
    buyers = t.sales_orders.where(F.col("customer_id").isNotNull()).select("customer_id")
    return t.customers.join(buyers, "customer_id", "left_anti")


# Checks of a stored table against its TableSpec; each returns violations as
# (table_name, rule, column_name, row_key, value), all strings.

def _key_text(spec: TableSpec) -> Column:
    return F.concat_ws("|", *[F.col(k).cast("string") for k in spec.key])


def check_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NOT NULL, domain and length rules of ``spec`` in one pass over ``df``."""
    checks = []
    for c in spec.not_null:
        checks.append(_violation(F.col(c).isNull(), "not_null", c, None))
    for c, allowed in spec.domains.items():
        checks.append(_violation(F.col(c).isNotNull() & ~F.col(c).isin(allowed), "domain", c,
                                 F.col(c).cast("string")))
    for c, limit in spec.max_length.items():
        checks.append(_violation(F.length(F.col(c)) > limit, "length", c, F.col(c)))
    found = F.array_compact(F.array(*checks))
    return (df.select(_key_text(spec).alias("row_key"), F.explode(found).alias("v"))
            .select(F.lit(spec.name).alias("table_name"), "v.rule", "v.column_name", "row_key",
                    "v.value"))


def check_unique(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Repeated primary keys and unique columns (NULLs are not compared)."""
    out = None
    for cols in [spec.key] + [[u] for u in spec.unique]:
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        dup = (df.where(~any_null)
               .groupBy(*cols).count().where(F.col("count") > 1)
               .select(F.lit(spec.name).alias("table_name"), F.lit("unique").alias("rule"),
                       F.lit(",".join(cols)).alias("column_name"),
                       F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("row_key"),
                       F.col("count").cast("string").alias("value")))
        out = dup if out is None else out.unionByName(dup)
    return out


def check_foreign_keys(t: Tables, spec: TableSpec) -> DataFrame:
    """Non-NULL references of ``spec``'s table that have no parent row."""
    df = t.get(spec.name)
    out = None
    for col, (parent, pcol) in spec.foreign_keys.items():
        parents = t.get(parent).select(F.col(pcol).alias(col))
        bad = (df.where(F.col(col).isNotNull()).join(parents, col, "left_anti")
               .select(F.lit(spec.name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                       F.lit(col).alias("column_name"), _key_text(spec).alias("row_key"),
                       F.col(col).cast("string").alias("value")))
        out = bad if out is None else out.unionByName(bad)
    return out


def check_table(t: Tables, spec: TableSpec) -> DataFrame:
    """All rules of one table: row rules, uniqueness and foreign keys."""
    df = t.get(spec.name)
    out = check_rows(df, spec).unionByName(check_unique(df, spec))
    fks = check_foreign_keys(t, spec) if spec.foreign_keys else None
    return out.unionByName(fks) if fks is not None else out


def export_key_conflicts(export: DataFrame) -> DataFrame:
    """Customer and product ids whose export lines carry two or more distinct
    attribute tuples ('' equal to NULL); first line wins on load."""
    from ordercraft.operators.load import CUSTOMER_ATTRS, PRODUCT_COLUMNS

    def conflicts(key_type: str, key: str, attrs: list[str]) -> DataFrame:
        cells = export.select("line_no", blank_to_null(F.col(key)).alias("key_value"),
                              F.struct(*[blank_to_null(F.col(a)).alias(a) for a in attrs]).alias("t"))
        return (cells.where(F.col("key_value").isNotNull()).groupBy("key_value")
                .agg(F.countDistinct("t").alias("variants"), F.count(F.lit(1)).alias("lines"),
                     F.min("line_no").alias("first_line_no"))
                .where(F.col("variants") >= 2)
                .select(F.lit(key_type).alias("key_type"), "key_value", "variants", "lines",
                        "first_line_no"))

    return (conflicts("customer", "customer_id", [*CUSTOMER_ATTRS, "region"])
            .unionByName(conflicts("product", "product_id", PRODUCT_COLUMNS[1:])))


def export_row_id_conflicts(export: DataFrame) -> DataFrame:
    """Typed row ids whose lines differ in any other file column (raw text)."""
    others = [c for c in FILE_COLUMNS if c != "row_id"]
    rid = typed_cell("row_id", blank_to_null(F.col("row_id")))
    cells = export.select(rid.alias("row_id"), "line_no", F.struct(*others).alias("content"))
    return (cells.where(F.col("row_id").isNotNull()).groupBy("row_id")
            .agg(F.countDistinct("content").alias("variants"), F.count(F.lit(1)).alias("lines"),
                 F.min("line_no").alias("first_line_no"))
            .where(F.col("variants") >= 2))


def export_batch_reconciliation(export: DataFrame, lines: DataFrame) -> DataFrame:
    """Per export file: lines, repeats of earlier lines, violating lines, lines
    already loaded and lines dated before the file's month.

    Repeats are found by keeping the first line of every distinct content (one
    aggregation) and anti-joining on ``line_no``, so a block of identical copies
    never lands in a single window partition.
    """
    from ordercraft.operators.load import dedupe_export_lines
    from ordercraft.sources.export import conform_export, file_month

    firsts = dedupe_export_lines(export).select("line_no", F.lit(True).alias("_first"))
    bad = violating_lines(export).select("line_no", F.lit(True).alias("_bad"))
    known = lines.select("row_id").distinct().select("row_id", F.lit(True).alias("_known"))
    typed = conform_export(export).select("line_no", "source_file", "row_id", "order_date")
    flagged = (typed.join(firsts, "line_no", "left").join(bad, "line_no", "left")
               .join(known, "row_id", "left"))
    late = F.trunc("order_date", "month") < file_month(F.col("source_file"))
    return (flagged.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("_first").isNull(), 1)).alias("repeated_lines"),
                 F.count(F.when(F.col("_bad"), 1)).alias("violating_lines"),
                 F.count(F.when(F.col("_known"), 1)).alias("known_lines"),
                 F.count(F.when(late, 1)).alias("late_lines")))


def star_constraint_violations(t: Tables) -> DataFrame:
    """Every declared rule the four star tables break: NOT NULL, unique keys and
    names, allowed values, text widths and foreign keys, one row each as
    (table_name, rule, column_name, row_key, value)."""
    from ordercraft.schema import SPECS, STAR_TABLES
    out = None
    for name in STAR_TABLES:
        found = check_table(t, SPECS[name])
        out = found if out is None else out.unionByName(found)
    return out


def export_file_profile(export: DataFrame) -> DataFrame:
    """Per export file and column, the share of cells that are empty, too long or cannot be typed."""
    cells = typed_with_text(export)
    counts = []
    for c in FILE_COLUMNS:
        counts += [F.count_if(blank_to_null(F.col(RAW + c)).isNull()).alias(f"{c}_empty"),
                   F.count_if(F.array_contains("bad_columns", c)).alias(f"{c}_bad")]
    per_file = cells.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), *counts)

    def shares(c: str) -> Column:
        bad, none = F.col(f"{c}_bad") / F.col("lines"), F.lit(0.0)
        return F.struct(F.lit(c).alias("column_name"), (F.col(f"{c}_empty") / F.col("lines")).alias("empty_share"),
                        (bad if c in TEXT_LIMITS else none).alias("overlong_share"),
                        (bad if c in TYPED_COLUMNS else none).alias("unparseable_share"))

    return (per_file.select("source_file", "lines", F.explode(F.array(*map(shares, FILE_COLUMNS))).alias("_s"))
            .select("source_file", "_s.column_name", "lines", "_s.empty_share", "_s.overlong_share", "_s.unparseable_share"))
