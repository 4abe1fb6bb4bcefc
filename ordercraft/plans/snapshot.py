"""A KPI snapshot that follows its tables by the lines that changed.

The store keeps, beside the snapshot, each cell's sums and how many lines every order and
customer has in it. Changed lines are taken out as they were and put in as they are; an
order or customer counts in a cell while it has a line there. So distinct counts stay
exact under updates and deletes, and a refresh aggregates only what changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.functions import money
from ordercraft.functions.ordering import materialize
from ordercraft.plans.reports import line_margin
from ordercraft.plans.star import star_lines
from ordercraft.schema import STAR_TABLES, Tables
from ordercraft.sources.store import DELETED, TableStore

CELL = ["region_name", "category", "year"]
SUMS = {"lines": "bigint", "sales": "decimal(38,4)", "n_sales": "bigint", "profit": "decimal(38,4)", "n_profit": "bigint",
        "margins": "decimal(38,15)", "n_margins": "bigint", "total_orders": "bigint", "unique_customers": "bigint"}
COUNTED = {"order": "total_orders", "customer": "unique_customers"}
KEY = ["cell", "kind", "id"]
SEEN_AT = "kpi_tables"  # the store's note of the tables that the snapshot shows


def _signed_lines(t: Tables, sign: int, lines: DataFrame | None = None) -> DataFrame:
    """Joined lines with their cell, counting as ``sign``."""
    joined = star_lines(t, ("order_id", "order_date", "sales", "profit"), (), ("category",), lines=lines)
    joined = joined.withColumn("year", F.year("order_date"))
    return joined.select(*CELL, F.to_json(F.struct(*CELL)).alias("cell"), "order_id", "customer_id", "sales", "profit",
                         line_margin().cast("decimal(38,15)").alias("margin"), F.lit(sign).cast("bigint").alias("sign"))


def _counts(lines: DataFrame) -> DataFrame:
    """``(cell, kind, id, lines)``: net lines of each order and customer in each cell."""
    kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id")) for kind in COUNTED]))
    return (lines.select(*CELL, "cell", "sign", kinds.alias("_k")).select(*CELL, "cell", "sign", "_k.*")
            .where("id is not null").groupBy(*CELL, *KEY).agg(F.sum("sign").alias("lines")))


def _sums(lines: DataFrame) -> DataFrame:
    def total(value: str, name: str):
        return F.coalesce(F.sum(F.col(value) * F.col("sign")), F.lit(0)).cast(SUMS[name]).alias(name)

    def known(value: str, name: str):
        return F.sum(F.when(F.col(value).isNotNull(), F.col("sign")).otherwise(0)).alias(name)

    return lines.groupBy(*CELL).agg(
        F.sum("sign").alias("lines"), total("sales", "sales"), known("sales", "n_sales"), total("profit", "profit"),
        known("profit", "n_profit"), total("margin", "margins"), known("margin", "n_margins"))


def _distinct(changes: DataFrame) -> DataFrame:
    """How many orders and customers each cell gained, from ``before`` and ``after`` line counts of each."""
    gained = (F.col("after") > 0).cast("bigint") - (F.col("before") > 0).cast("bigint")
    return changes.groupBy(*CELL).agg(*[
        F.sum(F.when(F.col("kind") == kind, gained).otherwise(0)).alias(name) for kind, name in COUNTED.items()])


def _merged(*parts: DataFrame) -> DataFrame:
    """Cells with the totals of all parts; a column that a part lacks counts as 0 there."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return (rows.groupBy(*CELL).agg(*[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in SUMS.items()])
            .where("lines > 0"))


def dashboard(sums: DataFrame) -> DataFrame:
    """The KPI dashboard from the sums of its cells."""
    return sums.select(
        *CELL, "total_orders", "unique_customers",
        F.when(F.col("n_sales") > 0, money.money(F.col("sales"))).alias("total_sales"),
        F.when(F.col("n_profit") > 0, money.money(F.col("profit"))).alias("total_profit"),
        F.when(F.col("n_margins") > 0, F.round(F.col("margins") / F.col("n_margins"), 2).cast("double"))
        .alias("avg_profit_margin_pct"))


def _changes(store: TableStore, before: dict, after: dict) -> DataFrame | None:
    """Signed lines that turn the old cells into the new; None if a table was rewritten."""
    keys = {name: store.changed_keys(before[name], after[name], key) for name, key in
            {"sales_orders": "row_id", "customers": "customer_id", "products": "product_id", "regions": "region_id"}.items()}
    if any(found is None for found in keys.values()):
        return None
    old, new = (Tables(**{name: store.read_entry(entries[name]) for name in STAR_TABLES}) for entries in (before, after))
    moved = [t.customers.join(keys["regions"], "region_id", "left_semi").select("customer_id") for t in (old, new)]
    keys["customers"] = keys["customers"].union(moved[0]).union(moved[1]).distinct()
    keys = {name: materialize(found) for name, found in keys.items()}

    def touched(lines: DataFrame) -> DataFrame:
        hit = F.lit(False)
        for name, key in (("sales_orders", "row_id"), ("customers", "customer_id"), ("products", "product_id")):
            lines = lines.join(keys[name].withColumn(f"_{name}", F.lit(True)), key, "left")
            hit = hit | F.col(f"_{name}").isNotNull()
        return lines.where(hit)

    return _signed_lines(old, -1, touched(old.sales_orders)).unionByName(_signed_lines(new, 1, touched(new.sales_orders)))


def refresh_kpi(store: TableStore) -> DataFrame:
    """Bring the store's snapshot ``kpi_dashboard`` up to its star tables and read it back.

    The first refresh, and one after a table was written anew, aggregates all lines.
    Snapshot, sums and line counts change in one version, so a stopped refresh leaves all as
    they were.
    """
    tables = store.manifest()["tables"]
    after = {name: tables[name] for name in STAR_TABLES}
    before = store.meta().get(SEEN_AT)
    if before != after:
        changes = _changes(store, before, after) if before else None
        if changes is None:
            _publish_all(store, after)
        else:
            _publish_changes(store, after, materialize(changes))
    return store.read("kpi_dashboard").orderBy(F.col("year").asc_nulls_last(), F.col("total_sales").desc_nulls_first())


def _publish_all(store: TableStore, after: dict) -> None:
    lines = materialize(_signed_lines(Tables(**{name: store.read_entry(entry) for name, entry in after.items()}), 1))
    counts = materialize(_counts(lines))
    gained = _distinct(counts.select(*CELL, "kind", F.lit(0).alias("before"), F.col("lines").alias("after")))
    sums = materialize(_merged(_sums(lines), gained))
    store.publish({"kpi_sums": sums, "kpi_counts": counts.select(*KEY, "lines"), "kpi_dashboard": dashboard(sums)},
                  meta={SEEN_AT: after})


def _publish_changes(store: TableStore, after: dict, lines: DataFrame) -> None:
    net = _counts(lines).where("lines <> 0")
    held = store.read("kpi_counts").select(*KEY, F.col("lines").alias("_held"))
    counts = materialize(net.join(held, KEY, "left").withColumn("before", F.coalesce("_held", F.lit(0)))
                         .withColumn("after", F.col("before") + F.col("lines")))
    sums = materialize(_merged(store.read("kpi_sums"), _sums(lines), _distinct(counts)))
    store.publish({"kpi_sums": sums, "kpi_dashboard": dashboard(sums)}, meta={SEEN_AT: after}, changes={
        "kpi_counts": (KEY, counts.select(*KEY, F.col("after").alias("lines"), (F.col("after") <= 0).alias(DELETED)))})
