"""Keeping a named store of sales tables up to date from files and change feeds.

Each stage continues from the tables that the store published last and publishes its
result together with what it has applied: the names of export files, the ids of customer
updates and of line changes. A run after a stop, or over the same inputs, therefore finds
only what is still to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.ordering import materialize
from ordercraft.operators.changes import (REJECTED_SCHEMA, dedupe_change_deliveries, number_audit_rows,
                                          rejected_changes, replay_changes)
from ordercraft.operators.customers import winning_updates
from ordercraft.operators.load import incremental_load
from ordercraft.plans.snapshot import refresh_kpi
from ordercraft.schema import CUSTOMER_COLUMNS, LINE_COLUMNS, STAR_TABLES, Tables
from ordercraft.sources.store import DELETED, TableStore

AUDIT_LOG = "sales_audit_log"

# What the store remembers beside the star: applied updates and changes, the update that
# each customer's row comes from, lines that the feed deleted, and refused changes.
LEDGERS = {
    "applied_updates": "update_id bigint",
    "customer_versions": "customer_id string, updated_at timestamp_ntz, update_id bigint",
    "applied_changes": "change_seq bigint",
    "deleted_lines": "row_id bigint",
    "rejected_changes": REJECTED_SCHEMA,
}


def start_store(store: TableStore, t: Tables) -> None:
    """Publish what the store lacks of the tables in ``t``, and empty ledgers."""
    missing = {name: t.get(name) for name in [*STAR_TABLES, AUDIT_LOG] if getattr(t, name) is not None and not store.has(name)}
    missing |= {name: store.spark.createDataFrame([], schema) for name, schema in LEDGERS.items() if not store.has(name)}
    if missing:
        store.publish(missing)


def merge_customer_updates(store: TableStore, updates: DataFrame) -> None:
    """Merge the updates that are new to the store; only their customers are written.

    Of all updates a customer ever had the latest wins, also when it arrives first.
    """
    new = materialize(updates.join(store.read("applied_updates"), "update_id", "left_anti"))
    if new.isEmpty():
        return
    version = F.struct("updated_at", "update_id")
    held = store.read("customer_versions").select("customer_id", version.alias("_held"))
    winners = materialize(winning_updates(new, ("updated_at", "update_id")).join(held, "customer_id", "left")
                          .where(F.coalesce(version > F.col("_held"), F.lit(True))).drop("_held"))
    applied = store.write_part("applied_updates", new.select("update_id").distinct(), "feed")
    store.publish(appends={"applied_updates": [applied]}, changes={
        "customers": (["customer_id"], winners.select(*CUSTOMER_COLUMNS)),
        "customer_versions": (["customer_id"], winners.select("customer_id", "updated_at", "update_id"))})


def merge_line_changes(store: TableStore, feed: DataFrame) -> None:
    """Replay the changes that are new to the store, with their audit rows and rejections.

    Only lines that changes were applied to are written. Changes count in ``change_seq``
    order within a run; one that comes in a later run than its successors is applied then.
    """
    feed = dedupe_change_deliveries(feed)
    new = materialize(feed.join(store.read("applied_changes"), "change_seq", "left_anti"))
    if new.isEmpty():
        return
    replay = replay_changes(store.read("sales_orders").select(*LINE_COLUMNS), new)
    changed = materialize(replay.changed)
    parts = {"applied_changes": new.select("change_seq"), "rejected_changes": rejected_changes(replay),
             AUDIT_LOG: number_audit_rows(replay.audit, store.read(AUDIT_LOG))}
    store.publish(appends={name: [store.write_part(name, rows, "feed")] for name, rows in parts.items()}, changes={
        "sales_orders": (["row_id"], changed),
        "deleted_lines": (["row_id"], changed.select("row_id", (~F.col(DELETED)).alias(DELETED)))})


def refresh_store(store: TableStore, start: Tables, export: DataFrame, updates: DataFrame, feed: DataFrame,
                  quarantine_root: str) -> DataFrame:
    """Bring ``store`` up to date and return its refreshed KPI snapshot.

    A store without tables begins with ``start``. Then come the export's new files, the
    new customer updates, the new line changes, and the snapshot. Lines that the feed has
    deleted stay away when a later file holds them again. Versions that the run has
    replaced are removed.
    """
    start_store(store, start)
    incremental_load(export, store, quarantine_root, gone_lines=store.read("deleted_lines"))
    merge_customer_updates(store, updates)
    merge_line_changes(store, feed)
    kpi = refresh_kpi(store)
    store.remove_outdated()
    return kpi
