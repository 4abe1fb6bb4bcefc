"""Loading the flat export into the star tables.

First line wins: for every key the attributes come from its line with the
smallest ``line_no`` (file order). That is one ``min_by`` aggregation per key,
which Spark computes partially on every task before the shuffle, so a key
repeated on a third of all lines costs no more than any other.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.functions import ordering
from ordercraft.operators.quality import broken_rules, checked_lines, export_violations, unbroken, valid_lines
from ordercraft.schema import (CUSTOMER_COLUMNS, DEFAULT_COUNTRY, LINE_COLUMNS, STAR_TABLES,
                               Tables)
from ordercraft.sources.export import FILE_COLUMNS, blank_to_null, conform_export, read_export_csv
from ordercraft.sources.store import TableStore

CUSTOMER_ATTRS = ["customer_name", "segment", "city", "state", "postal_code"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category"]


def dedupe_export_lines(export: DataFrame) -> DataFrame:
    """One line per distinct content of the 21 file columns (NULL equal to NULL),
    keeping the smallest ``line_no`` and its ``source_file``."""
    first = F.min(F.struct("line_no", "source_file")).alias("_first")
    return (export.groupBy(*FILE_COLUMNS).agg(first)
            .select("_first.line_no", "_first.source_file", *FILE_COLUMNS))


def _first_by_key(lines: DataFrame, key: str, cols: list[str], order: list[str]) -> DataFrame:
    """Per non-NULL ``key``, the ``cols`` of its first line in ``order``."""
    winner = F.min_by(F.struct(*cols), F.struct(*order)).alias("_w")
    return (lines.where(F.col(key).isNotNull()).groupBy(key).agg(winner)
            .select(key, *[F.col(f"_w.{c}").alias(c) for c in cols]))


def dim_regions_from_export(export: DataFrame, order: tuple[str, ...] = ("line_no",),
                            start: int = 0) -> DataFrame:
    """Regions: one row per distinct region text (exact), ids by first appearance."""
    first = (export.select(blank_to_null(F.col("region")).alias("region_name"), *order)
             .where(F.col("region_name").isNotNull())
             .groupBy("region_name").agg(F.min(F.struct(*order)).alias("_first")))
    numbered = ordering.row_numbers(first, [F.col("_first").asc(), F.col("region_name").asc()],
                                    name="_n")
    return numbered.select((F.col("_n") + start).cast("bigint").alias("region_id"), "region_name",
                           F.lit(DEFAULT_COUNTRY).alias("country"))


def _region_lookup(customers: DataFrame, regions: DataFrame) -> DataFrame:
    lookup = regions.select(F.col("region_name").alias("region"), "region_id")
    return customers.join(lookup, "region", "left")


def dim_customers_from_export(export: DataFrame, regions: DataFrame | None = None,
                              order: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Customers: one row per customer id, attributes of its first line; the
    region text becomes the id that ``regions`` gives it."""
    regions = regions if regions is not None else dim_regions_from_export(export, order)
    cells = export.select(*order, *[blank_to_null(F.col(c)).alias(c)
                                    for c in ["customer_id", *CUSTOMER_ATTRS, "region"]])
    first = _first_by_key(cells, "customer_id", [*CUSTOMER_ATTRS, "region"], list(order))
    return _region_lookup(first, regions).select(*CUSTOMER_COLUMNS)


def dim_products_from_export(export: DataFrame, order: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Products: one row per product id, attributes of its first line."""
    cells = export.select(*order, *[blank_to_null(F.col(c)).alias(c) for c in PRODUCT_COLUMNS])
    return _first_by_key(cells, "product_id", PRODUCT_COLUMNS[1:], list(order))


def fact_lines_from_export(export: DataFrame, order: tuple[str, ...] = ("line_no",),
                           conformed: DataFrame | None = None) -> DataFrame:
    """Order lines: the typed fact columns of each row id's first line."""
    typed = conformed if conformed is not None else conform_export(export)
    return _first_by_key(typed, "row_id", LINE_COLUMNS[1:], list(order)).select(*LINE_COLUMNS)


def star_from_export(export: DataFrame) -> Tables:
    """The four star tables built from (already filtered) export lines."""
    regions = dim_regions_from_export(export)
    return Tables(regions=regions,
                  customers=dim_customers_from_export(export, regions),
                  products=dim_products_from_export(export),
                  sales_orders=fact_lines_from_export(export))


def insert_ignore_lines(lines: DataFrame, export: DataFrame) -> DataFrame:
    """``lines`` plus the first export line of every new ``row_id``; existing
    lines are never touched and violating export lines are ignored."""
    new = fact_lines_from_export(valid_lines(export))
    return lines.unionByName(new.join(lines.select("row_id"), "row_id", "left_anti"))


@dataclass
class LoadResult:
    status: DataFrame
    violations: DataFrame
    published: bool


def _status(spark, counts: dict[str, int], published: bool) -> DataFrame:
    rows = [(name, published, counts.get(name, 0) if published else 0) for name in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, published boolean, row_count bigint")


def load_star(export: DataFrame, store: TableStore, reset: bool = False) -> LoadResult:
    """Validate every export line, then publish the four tables together, or
    nothing at all when any line breaks a rule.

    The published tables replace the current ones in one version; after a failed
    load the store is as it was. With ``reset``, all other tables of the store become
    empty in that version, the audit log for one.
    """
    spark = export.sparkSession
    violations = export_violations(export)
    if violations.limit(1).count() > 0:
        return LoadResult(_status(spark, {}, False), violations, False)
    t = star_from_export(export)
    others = [n for n in store.manifest()["tables"] if n not in STAR_TABLES] if reset else []
    store.publish({**{n: t.get(n) for n in STAR_TABLES}, **{n: store.read(n).limit(0) for n in others}})
    counts = {n: store.read(n).count() for n in STAR_TABLES}
    return LoadResult(_status(spark, counts, True), violations, True)


def load_with_quarantine(export: DataFrame, store: TableStore, quarantine_path: str) -> Tables:
    """Set violating lines aside with their rules and publish the star built
    from the remaining lines; returns the published tables.

    The rejected lines are written (with rule and column) before the tables are
    published, and a rejected line never contributes to any table. The store's
    ``meta`` reports the rows of each table and the number of rejected lines.
    """
    checked = ordering.materialize(checked_lines(export))  # checked once for the quarantine and all four tables
    broken_rules(checked).write.mode("errorifexists").parquet(quarantine_path)
    t = star_from_export(unbroken(checked))
    store.publish({n: t.get(n) for n in STAR_TABLES},
                  meta={"quarantine": quarantine_path})
    published = Tables(**{n: store.read(n) for n in STAR_TABLES})
    refused = export.sparkSession.read.parquet(quarantine_path).select("line_no").distinct().count()
    store.publish(meta={"row_counts": {n: published.get(n).count() for n in STAR_TABLES}, "rejected_lines": refused})
    return published


def load_csv(spark: SparkSession, path: str, store: TableStore, quarantine_path: str,
             encoding: str = "ISO-8859-1") -> Tables:
    """``load_with_quarantine`` from the export's CSV files; quoted cells may hold line breaks."""
    return load_with_quarantine(read_export_csv(spark, path, encoding, line_breaks=True), store, quarantine_path)


def described_lines(t: Tables) -> DataFrame:
    """Order lines with the names of their customer, region and product, where known."""
    return (t.sales_orders.join(t.customers, "customer_id", "left").join(t.regions, "region_id", "left")
            .join(t.products, "product_id", "left")
            .select("row_id", "order_id", "order_date", "customer_id", "product_id", "sales", "customer_name", "city",
                    "region_name", "product_name"))


def _file_inserts(valid: DataFrame, current: Tables, region_base: int) -> dict[str, DataFrame]:
    """New keys of each star table with the file that inserts them; ``valid`` has each line's typed cells.

    Processing files in ascending name, each adding only keys not yet present
    and letting its first line win, gives every key to its first valid line in
    (source_file, line_no) order. That is computed here in one pass.
    """
    order = ("source_file", "line_no")
    # New region ids continue after the current largest, by first appearance.
    first_region = (valid.select(blank_to_null(F.col("region")).alias("region_name"), "source_file",
                                 "line_no")
                    .where(F.col("region_name").isNotNull())
                    .groupBy("region_name").agg(F.min(F.struct("source_file", "line_no")).alias("_f")))
    new_regions = first_region.join(current.regions.select("region_name"), "region_name", "left_anti")
    new_regions = ordering.row_numbers(new_regions, [F.col("_f").asc(), F.col("region_name").asc()],
                                       name="_n")
    new_regions = new_regions.select((F.col("_n") + region_base).cast("bigint").alias("region_id"),
                                     "region_name", F.lit(DEFAULT_COUNTRY).alias("country"),
                                     F.col("_f.source_file").alias("source_file"))
    all_regions = current.regions.select("region_id", "region_name").unionByName(
        new_regions.select("region_id", "region_name"))
    cells = valid.select(*order, *[blank_to_null(F.col(c)).alias(c)
                                   for c in ["customer_id", *CUSTOMER_ATTRS, "region"]])
    customers = _first_by_key(cells, "customer_id", [*CUSTOMER_ATTRS, "region", *order], list(order))
    customers = (_region_lookup(customers, all_regions)
                 .join(current.customers.select("customer_id"), "customer_id", "left_anti")
                 .select(*CUSTOMER_COLUMNS, "source_file"))
    pcells = valid.select(*order, *[blank_to_null(F.col(c)).alias(c) for c in PRODUCT_COLUMNS])
    products = (_first_by_key(pcells, "product_id", [*PRODUCT_COLUMNS[1:], "source_file"], list(order))
                .join(current.products.select("product_id"), "product_id", "left_anti"))
    typed = valid.select("source_file", "line_no", "typed.*")
    lines = (_first_by_key(typed, "row_id", [*LINE_COLUMNS[1:], "source_file"], list(order))
             .join(current.sales_orders.select("row_id"), "row_id", "left_anti"))
    return {"regions": new_regions, "customers": customers, "products": products,
            "sales_orders": lines}


FILE_COUNT_SCHEMA = ("source_file string, lines_read bigint, lines_rejected bigint, "
                     "regions_inserted bigint, customers_inserted bigint, "
                     "products_inserted bigint, lines_inserted bigint")


def incremental_load(export: DataFrame, store: TableStore, quarantine_root: str,
                     files: list[str] | None = None, batch: str | None = None,
                     gone_lines: DataFrame | None = None) -> DataFrame:
    """Load the export's files in ascending name into the store's star tables.

    Every file's new keys are computed in one pass and written once, as parts
    partitioned by file; then the files are committed one at a time, each
    commit publishing its parts of all four tables together with its counts.
    Files already committed are skipped, so a rerun or a resume after a stop
    inserts nothing twice. Returns the per-file counts of all committed files.

    A file may arrive in parts: with ``batch``, what is skipped is the same file in
    the same batch, and the counts of a file's parts add up. Lines whose ``row_id`` is in
    ``gone_lines`` were deleted on purpose and are not inserted again.
    """
    spark = export.sparkSession
    meta = store.meta()
    done = set(meta.get("committed_files", []))
    if files is None:
        files = [r[0] for r in export.select("source_file").distinct().orderBy("source_file").collect()]
    def mark(file: str) -> str:
        return file if batch is None else f"{batch}/{file}"

    todo = sorted(f for f in files if mark(f) not in done)
    if todo:
        pending = export.where(F.col("source_file").isin(todo))
        current = Tables(**{n: store.read(n) for n in STAR_TABLES})
        if gone_lines is not None:
            known = current.sales_orders.select("row_id").unionByName(gone_lines.select("row_id"))
            current = current.with_table("sales_orders", known)
        region_base = current.regions.select(F.coalesce(F.max("region_id"), F.lit(0))).first()[0]
        checked = ordering.materialize(checked_lines(pending, LINE_COLUMNS))  # typed and checked once for tables, quarantine and counts
        inserts = _file_inserts(unbroken(checked), current, int(region_base))
        tag = f"batch-{store.current_version() or 0:08d}-{uuid.uuid4().hex[:8]}"
        # Folders are named by number: file names may hold characters that paths escape.
        number = F.element_at(F.create_map(*[F.lit(x) for i, f in enumerate(todo) for x in (f, i)]),
                              F.col("source_file"))
        parts = {}
        for name, df in inserts.items():
            path = f"{store.root}/parts/{name}/{tag}"
            (df.withColumn("file_no", number).drop("source_file")
             .write.mode("errorifexists").partitionBy("file_no").parquet(path))
            parts[name] = path
        qpath = f"{quarantine_root}/{tag}"
        broken_rules(checked).write.mode("errorifexists").parquet(qpath)
        counts = _file_counts(checked, parts, spark, todo)
        written = {name: set(store._fs.list_names(path)) for name, path in parts.items()}
        for i, f in enumerate(todo):
            part = f"file_no={i}"
            appends = {name: [f"{path}/{part}"] for name, path in parts.items()
                       if part in written[name]}
            done.add(mark(f))
            so_far = store.meta().get("file_counts", {})
            total = {k: so_far.get(f, {}).get(k, 0) + counts.get(f, {}).get(k, 0)
                     for k in {*so_far.get(f, {}), *counts.get(f, {})}}
            store.publish(appends=appends, meta={"committed_files": sorted(done),
                                                 "file_counts": {**so_far, f: total}})
    rows = []
    for f, c in sorted(store.meta().get("file_counts", {}).items()):
        rows.append((f, c.get("lines_read", 0), c.get("lines_rejected", 0),
                     c.get("regions_inserted", 0), c.get("customers_inserted", 0),
                     c.get("products_inserted", 0), c.get("lines_inserted", 0)))
    return spark.createDataFrame(rows, FILE_COUNT_SCHEMA)


def _file_counts(checked: DataFrame, parts: dict[str, str], spark, files: list[str]) -> dict[str, dict]:
    """Per-file counts from the checked lines and the written parts (one small
    aggregation each; the results have one row per file)."""
    per_file = checked.groupBy("source_file").agg(F.count("*"), F.count_if(F.size("violations") > 0))
    out = {f: {"lines_read": read, "lines_rejected": rejected} for f, read, rejected in per_file.collect()}
    labels = {"regions": "regions_inserted", "customers": "customers_inserted",
              "products": "products_inserted", "sales_orders": "lines_inserted"}
    for name, path in parts.items():
        if any(n.startswith("file_no=") for n in TableStore(spark, path)._fs.list_names(path)):
            for i, n in spark.read.parquet(path).groupBy("file_no").count().collect():
                out.setdefault(files[i], {})[labels[name]] = int(n)
    return out


def initial_tables(t: Tables, store: TableStore) -> None:
    """Publish existing star tables as the store's starting version."""
    store.publish({n: t.get(n) for n in STAR_TABLES})
