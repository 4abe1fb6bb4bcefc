"""Feeds under rules, erasure, gap filling and restatements, against plain loops over the same rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from ordercraft import jobs
from ordercraft.operators import changes, checked, customers, quality, repair
from ordercraft.plans import restatements
from ordercraft.schema import LINE_VALUE_COLUMNS, SEGMENTS, SHIP_MODES, SPECS
from ordercraft.sources.export import conform_export
from ordercraft.sources.tables import read_table, read_tables
from stored_tables import data_dir

LENGTHS = {name: spec.max_length for name, spec in SPECS.items()}


@pytest.fixture(scope="module")
def given(spark):
    root = data_dir("odd")
    return read_tables(spark, root, jobs.ALL_TABLES), read_table(spark, root, "customer_updates"), read_table(spark, root, "line_changes")


def own_rules(row, columns, lengths, domain, allowed):
    broken = {"length" for c in columns if c in lengths and row[c] is not None and len(row[c]) > lengths[c]}
    if domain in columns and row[domain] is not None and row[domain] not in allowed:
        broken.add("domain")
    return broken


def sequential(t, updates, feed):
    """Verdicts and the resulting customers and lines, one change at a time."""
    regions = {r["region_id"] for r in t.regions.collect()}
    held = {r["customer_id"]: r for r in t.customers.collect()}
    since, verdicts = dict.fromkeys(held), {}
    for u in sorted({r["update_id"]: r for r in updates.collect()}.values(), key=lambda r: (r["updated_at"], r["update_id"])):
        broken = own_rules(u, t.customers.columns, LENGTHS["customers"], "segment", SEGMENTS)
        if u["region_id"] is not None and u["region_id"] not in regions:
            broken.add("foreign_key")
        verdicts["customer_updates", u["update_id"]] = sorted(broken)
        if not broken:
            since.setdefault(u["customer_id"], u["updated_at"])
            held[u["customer_id"]] = u
    products = {r["product_id"] for r in t.products.collect()}
    lines = {r["row_id"]: r.asDict() for r in t.sales_orders.collect()}
    for c in sorted({r["change_seq"]: r for r in feed.collect()}.values(), key=lambda r: r["change_seq"]):
        columns = {"insert": LINE_VALUE_COLUMNS, "update": c["set_columns"], "delete": []}[c["op"]]
        broken = own_rules(c, columns, LENGTHS["sales_orders"], "ship_mode", SHIP_MODES)
        if any(k in columns and c[k] is None for k in ("order_id", "order_date")):
            broken.add("not_null")
        buyer, product = c["customer_id"], c["product_id"]
        if "customer_id" in columns and buyer is not None and not (
                buyer in since and (since[buyer] is None or since[buyer] <= c["changed_at"])):
            broken.add("foreign_key")
        if "product_id" in columns and product is not None and product not in products:
            broken.add("foreign_key")
        if (c["row_id"] in lines) == (c["op"] == "insert"):
            broken.add("duplicate_key" if c["op"] == "insert" else "missing_key")
        verdicts["line_changes", c["change_seq"]] = sorted(broken)
        if not broken and c["op"] == "delete":
            del lines[c["row_id"]]
        elif not broken:
            lines.setdefault(c["row_id"], {"row_id": c["row_id"]}).update({k: c[k] for k in columns})
    return verdicts, held, lines


def test_checked_changes(spark, given):
    t, updates, feed = given
    # Made-up faults: segments, ship modes and ids outside the rules, in updates and in changes.
    updates = updates.withColumn("segment", F.when(F.col("update_id") % 7 == 0, "Nobody").otherwise(F.col("segment")))
    feed = feed.withColumns({
        "ship_mode": F.when(F.col("change_seq") % 5 == 0, "").otherwise(F.col("ship_mode")),
        "order_id": F.when(F.col("change_seq") % 11 == 0, F.repeat(F.lit("x"), F.lit(21))).otherwise(F.col("order_id")),
        "order_date": F.when(F.col("change_seq") % 13 != 0, F.col("order_date"))})
    done = checked.apply_checked_changes(t, updates, feed)
    verdicts, held, lines = sequential(t, updates, feed)
    found = {(r["feed"], r["change_id"]): r["broken_rules"] for r in done.verdicts.collect()}
    assert found == verdicts and {rule for v in found.values() for rule in v} >= {"domain", "length", "not_null", "duplicate_key"}
    kept = t.sales_orders.join(done.lines, "row_id", "left_anti").unionByName(done.lines.where("not _deleted").drop("_deleted"))
    assert_same_rows(rows_of_spark(kept), [tuple(r[c] for c in kept.columns) for r in lines.values()])
    new = {r["customer_id"]: tuple(r) for r in done.customers.collect()}
    assert new and all(row == tuple(held[i][c] for c in t.customers.columns) for i, row in new.items())


def test_erasure_leaves_no_trace(spark, given):
    t = given[0]
    tables = {n: read_table(spark, data_dir("odd"), n) for n in repair.CUSTOMER_DATA}
    doomed = t.customers.where("region_id is null")
    ids = {r["customer_id"] for r in doomed.collect()}
    erased, log = repair.erase_customers(tables, doomed)
    expected = []
    for name, (key, cleared) in repair.CUSTOMER_DATA.items():
        before = [r.asDict() for r in tables[name].collect()]
        hit = [r for r in before if r["customer_id"] in ids]
        expected += {(name, str(r[key]), "cleared" if cleared else "deleted") for r in hit}
        after = [r for r in before if r["customer_id"] not in ids] + [{**r, **dict.fromkeys(cleared)} for r in hit if cleared]
        assert_same_rows(rows_of_spark(erased[name]), [tuple(r.values()) for r in after])
    assert ids and sorted(map(tuple, log.collect())) == sorted(expected)
    again, nothing = repair.erase_customers(erased, erased["customers"].where("region_id is null"))
    assert nothing.count() == 0


def test_gaps_take_the_first_usable_value(spark, given):
    t, export = given[0], read_table(spark, data_dir("odd"), "order_export")
    raw = {r["line_no"]: r for r in export.collect()}
    typed = sorted((r.asDict() for r in conform_export(quality.valid_lines(export)).collect()), key=lambda r: r["line_no"])
    regions = {r["region_name"]: r["region_id"] for r in t.regions.collect()}
    known = {"customer_id": {r[0] for r in t.customers.collect()}, "product_id": {r[0] for r in t.products.collect()}, "region": regions}
    filled = repair.fill_gaps(t, export)
    for name, (key, columns) in repair.FILLED.items():
        by_key, log, rows = defaultdict(list), [], []
        for line in typed:
            by_key[line[key]].append(line)
        for row in (r.asDict() for r in t.get(name).collect()):
            changed = False
            for column, source in columns.items():
                usable = (x for x in by_key.get(row[key], []) if x[source] not in (None, "") and x[source] in known.get(source, [x[source]]))
                first = next(usable, None) if row[column] is None else None
                if first:
                    row[column] = regions[first[source]] if column == "region_id" else first[source]
                    log.append((name, str(row[key]), column, first["line_no"], raw[first["line_no"]][source]))
                    changed = True
            rows += [tuple(row.values())] if changed else []
        assert rows and sorted(map(tuple, filled[name][1].collect())) == sorted(log)
        assert_same_rows(rows_of_spark(filled[name][0]), rows)


def test_restatements_add_up(spark, given):
    t, updates, feed = given

    def cells(lines, buyers):
        names = {r["region_id"]: r["region_name"] for r in t.regions.collect()}
        region = {r["customer_id"]: names.get(r["region_id"]) for r in buyers.collect()}
        category = {r["product_id"]: r["category"] for r in t.products.collect()}
        return {r["row_id"]: ((region[r["customer_id"]], category[r["product_id"]], r["order_date"] and r["order_date"].year)
                              if region.get(r["customer_id"]) and r["product_id"] in category else None,
                              r["sales"] or Decimal(0), r["profit"] or Decimal(0)) for r in lines.collect()}

    old = cells(t.sales_orders, t.customers)
    new = cells(changes.apply_line_changes(t.sales_orders, feed)[0], customers.upsert_customers(t.customers, updates))
    expected = defaultdict(lambda: [Decimal(0)] * 7)

    def add(cell, **amounts):
        if cell:
            for name, amount in amounts.items():
                expected[cell][restatements.AMOUNTS.index(name)] += amount

    for row in {*old, *new}:
        (was, sold, earned), (now, sells, earns) = old.get(row, (None, 0, 0)), new.get(row, (None, 0, 0))
        add(was, sales_before=sold, profit_change=-earned)
        add(now, sales_after=sells, profit_change=earns)
        if was == now:
            add(now, edited_sales=sells - sold)
        else:
            add(was, **{"moved_sales" if row in new else "removed_sales": -sold})
            add(now, **{"moved_sales" if row in old else "added_sales": sells})
    found = restatements.kpi_restatements(t, updates, feed)
    assert_same_rows(rows_of_spark(found), [(*cell, *amounts) for cell, amounts in expected.items()])
