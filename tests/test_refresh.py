"""A refreshed store equals the jobs run one after another, however often it is stopped."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from ordercraft import jobs
from ordercraft.operators import changes, customers, load, refresh
from ordercraft.plans import reports
from ordercraft.schema import STAR_TABLES, Tables
from ordercraft.sources.store import TableStore
from ordercraft.sources.tables import read_table, read_tables
from stored_tables import data_dir

TABLES = [*STAR_TABLES, "sales_audit_log", "rejected_changes"]


class Stop(Exception):
    pass


def test_refresh_with_stops_and_repeats(spark, monkeypatch):
    root = data_dir("odd")
    t, export = read_tables(spark, root, jobs.ALL_TABLES), read_table(spark, root, "order_export")
    export = export.where(F.col("source_file") >= "orders_2024_07.csv")
    updates, feed = read_table(spark, root, "customer_updates"), read_table(spark, root, "line_changes")

    # Each job alone, on the tables that the one before it leaves.
    plain = TableStore(spark, tempfile.mkdtemp(prefix="ordercraft-plain-"))
    load.initial_tables(t, plain)
    load.incremental_load(export, plain, tempfile.mkdtemp(prefix="ordercraft-q-"))
    expected = {n: plain.read(n) for n in STAR_TABLES}
    expected["customers"] = customers.upsert_customers(expected["customers"], updates)
    lines, audit, refused = changes.apply_line_changes(expected["sales_orders"], feed, t.sales_audit_log)
    expected |= {"sales_orders": lines, "sales_audit_log": t.sales_audit_log.unionByName(audit), "rejected_changes": refused}

    # The run is stopped at every fifth publish, then started again.
    folder, published = tempfile.mkdtemp(prefix="ordercraft-refresh-"), []
    commit = TableStore.commit

    def stopping(self, *args):
        published.append(self.root)
        if len(published) % 5 == 3:
            raise Stop
        return commit(self, *args)

    monkeypatch.setattr(TableStore, "commit", stopping)
    for _ in range(10):
        try:
            kpi = refresh.refresh_store(TableStore(spark, f"{folder}/store"), t, export, updates, feed, f"{folder}/quarantine")
            break
        except Stop:
            continue
    monkeypatch.setattr(TableStore, "commit", commit)
    store = TableStore(spark, f"{folder}/store")
    found = {n: rows_of_spark(store.read(n)) for n in TABLES}
    for name in TABLES:
        assert_same_rows(found[name], rows_of_spark(expected[name].select(*store.read(name).columns)))
    assert_same_rows(rows_of_spark(kpi), rows_of_spark(reports.kpi_dashboard(Tables(**{n: expected[n] for n in STAR_TABLES}))))

    # The same inputs again, and a new file with a line that the feed deleted.
    gone = export.join(store.read("deleted_lines").select(F.col("row_id").cast("string")), "row_id", "left_semi").limit(3)
    assert gone.count() > 0
    later = export.unionByName(gone.withColumn("source_file", F.lit("orders_2099_01.csv")))
    refresh.refresh_store(store, t, later, updates, feed, f"{folder}/quarantine")
    for name in TABLES:
        assert_same_rows(rows_of_spark(store.read(name)), found[name])


def test_late_customer_update_does_not_win(spark):
    t = read_tables(spark, data_dir("odd"))
    schema = read_table(spark, data_dir("odd"), "customer_updates").schema
    updates = read_table(spark, data_dir("odd"), "customer_updates").dropDuplicates(["update_id"])
    store = TableStore(spark, tempfile.mkdtemp(prefix="ordercraft-updates-"))
    refresh.start_store(store, t)
    for part in (1, 0):  # each customer's newer updates come before or after the older ones
        refresh.merge_customer_updates(store, spark.createDataFrame(updates.where(F.col("update_id") % 2 == part).collect(), schema))
    assert_same_rows(rows_of_spark(store.read("customers")), rows_of_spark(customers.upsert_customers(t.customers, updates)))
