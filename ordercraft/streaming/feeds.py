"""Streaming jobs over the order-line change feed and the customer update feed.

Sources are folders of Parquet files read as streams in arrival order. Every
job keeps its progress in a checkpoint folder and its results in a
``TableStore``; restarting with the same folders resumes where it stopped.

Repeated deliveries are identical rows with the same ``change_seq``. Nothing
bounds how late a copy may arrive, so deduplication keeps one state entry per
``change_seq`` seen (use the RocksDB state store provider for large feeds);
no watermark drops a row. Event-time results (hours of ``changed_at``) keep
their state per hour, so late changes still update their own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordercraft.functions.ordering import materialize, row_numbers
from ordercraft.operators import changes
from ordercraft.operators.customers import winning_updates
from ordercraft.schema import CUSTOMER_COLUMNS, LINE_COLUMNS
from ordercraft.sources.store import DELETED, TableStore
from ordercraft.streaming.sinks import once_per_batch, upsert_by_key

def read_feed(spark: SparkSession, folder: str, schema, max_files: int = 1) -> DataFrame:
    """A folder of feed files as a stream, ``max_files`` files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(folder))


def dedupe_arrivals(stream: DataFrame, key: str = "change_seq") -> DataFrame:
    """Drop repeated deliveries of ``key``, however late they arrive."""
    return stream.dropDuplicates([key])


def sales_by_hour(stream: DataFrame) -> DataFrame:
    """Inserted lines per hour of ``changed_at``: count, exact sales, quantity."""
    inserts = dedupe_arrivals(stream).where(F.col("op") == "insert")
    ts = F.col("changed_at")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    return (inserts.groupBy(hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("inserts"),
                 F.sum("sales").cast("decimal(20,4)").alias("total_sales"),
                 F.sum("quantity").cast("bigint").alias("total_qty")))


def change_counts_state(stream: DataFrame) -> DataFrame:
    """Changes and latest time per (account, operation, line); the per-account
    totals are a rollup of this state (``change_counts_by_user``)."""
    return (dedupe_arrivals(stream).groupBy("changed_by", "op", "row_id")
            .agg(F.count(F.lit(1)).alias("changes"), F.max("changed_at").alias("last_changed_at")))


def change_counts_by_user(state: DataFrame) -> DataFrame:
    """Per (account, operation): changes, distinct lines and latest change."""
    return (state.groupBy("changed_by", "op")
            .agg(F.sum("changes").cast("bigint").alias("changes"),
                 F.count(F.lit(1)).alias("lines"),
                 F.max("last_changed_at").alias("last_changed_at")))


def start_update_stream(df: DataFrame, store: TableStore, name: str, keys: list[str],
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run an update-mode aggregation into ``store`` table ``name``."""
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_by_key(store, name, keys)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---- keeping the line table current ---------------------------------------------

def start_line_state_stream(stream: DataFrame, store: TableStore, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the line table in ``store`` current from the change feed.

    The store starts with ``base_lines`` (the table before the feed) and
    ``sales_audit_log``. Each batch adds its new changes to ``change_log`` and
    replays, from the base and the whole log, only the lines the batch touches,
    so a late change with a smaller ``change_seq`` lands in its place in the
    order. ``touched_lines`` holds the current state of every line the feed has
    touched (deleted ones are absent), and ``current_lines`` combines the two.

    Audit rows are added to ``sales_audit_log`` in change order, after the rows it
    held before. A late change corrects and renumbers only the rows after its place.
    All results of a batch are published together, as changes of the stored tables;
    the end state equals the batch replay of the whole feed.
    """
    def body(batch: DataFrame, batch_id: int):
        started = store.has("change_log")
        feed = changes.dedupe_change_deliveries(batch)
        if started:
            feed = feed.join(store.read("change_log").select("change_seq"), "change_seq", "left_anti")
        part = store.write_part("change_log", feed, f"batch-{batch_id:08d}")
        new = store.spark.read.parquet(part)
        log = store.read("change_log").unionByName(new) if started else new
        affected = new.select("row_id").distinct()
        replay = changes.replay_changes(store.read("base_lines").join(affected, "row_id", "left_semi"),
                                        log.join(affected, "row_id", "left_semi"))
        now = {"touched_lines": ("row_id", replay.touched),
               "audit_rows": ("change_seq", replay.audit), "rejected_changes": ("change_seq", changes.rejected_changes(replay))}
        if not started:
            start = store.read("sales_audit_log").agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]
            added = store.write_part("sales_audit_log", changes.number_audit_rows(replay.audit, store.read("sales_audit_log")),
                                     f"batch-{batch_id:08d}")
            return {"tables": {"change_log": new, **{name: rows for name, (_, rows) in now.items()}},
                    "appends": {"sales_audit_log": [added]}, "meta": {"audit_start": start}}
        edits = {name: ([key], replaced_rows(store.read(name), rows, affected, key)) for name, (key, rows) in now.items()}
        edits["sales_audit_log"] = (["log_id"], renumbered_audit_rows(
            store.read("audit_rows"), edits["audit_rows"][1], int(store.meta()["audit_start"])))
        return {"appends": {"change_log": [part]}, "changes": edits}

    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(once_per_batch(store, "line_state", body)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_lines(store: TableStore) -> DataFrame:
    """The line table now: untouched base lines plus the state of touched ones."""
    base = store.read("base_lines").select(*LINE_COLUMNS)
    if not store.has("touched_lines"):
        return base
    touched_ids = store.read("change_log").select("row_id").distinct()
    return base.join(touched_ids, "row_id", "left_anti").unionByName(store.read("touched_lines"))


def replaced_rows(held: DataFrame, rows: DataFrame, affected: DataFrame, key: str) -> DataFrame:
    """The changes that put ``rows`` in place of all rows that ``held`` has of the ``affected`` lines."""
    rows = materialize(rows)
    gone = held.join(affected, "row_id", "left_semi").join(rows.select(key), key, "left_anti")
    return materialize(rows.withColumn(DELETED, F.lit(False)).unionByName(gone.withColumn(DELETED, F.lit(True))))


def renumbered_audit_rows(held: DataFrame, edits: DataFrame, start: int) -> DataFrame:
    """Changes of the audit log after ``edits`` of the audit rows ``held``; ids follow ``start`` in change order.

    Rows before the first edit keep their ids and are not written.
    """
    first = edits.agg(F.coalesce(F.min("change_seq"), F.lit(1 << 62))).first()[0]
    before = held.where(F.col("change_seq") < first).count()
    rest = held.where(F.col("change_seq") >= first)
    tail = rest.join(edits.select("change_seq"), "change_seq", "left_anti").unionByName(
        edits.where(~F.col(DELETED)).drop(DELETED))
    numbered = materialize(row_numbers(tail, [F.col("change_seq").asc()], name="log_id").withColumn(
        "log_id", F.col("log_id") + start + before).select(*changes.AUDIT_COLUMNS))
    # Ids beyond the new end are free again.
    surplus = held.sparkSession.range(start + before + numbered.count() + 1, start + before + rest.count() + 1)
    empty = [F.lit(None).cast(numbered.schema[c].dataType).alias(c) for c in changes.AUDIT_COLUMNS[1:]]
    return (numbered.withColumn(DELETED, F.lit(False))
            .unionByName(surplus.select(F.col("id").alias("log_id"), *empty, F.lit(True).alias(DELETED))))


def audit_log_of(store: TableStore) -> DataFrame:
    """The audit rows that the stream has added to ``sales_audit_log``."""
    log = store.read("sales_audit_log")
    start = store.meta().get("audit_start")
    return log.where(F.col("log_id") > start) if start is not None else log.limit(0)


# ---- keeping the customers table current ----------------------------------------

def start_customer_stream(stream: DataFrame, store: TableStore, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Merge the customer update feed into ``customers`` in ``store``.

    The store keeps, per customer, the (updated_at, update_id) of the image it
    holds (NULL for rows that no update has replaced yet); an update replaces
    a row only when its pair is larger, so arrival order and repeats do not
    matter.
    """
    def body(batch: DataFrame, batch_id: int):
        incoming = winning_updates(batch, ("updated_at", "update_id")).select(
            *CUSTOMER_COLUMNS, F.struct("updated_at", "update_id").alias("_k"))
        held = store.read("customers").select("customer_id", F.col("_k").alias("_held"))
        newer = (incoming.join(held, "customer_id", "left")
                 .where(F.coalesce(F.col("_k") > F.col("_held"), F.lit(True))).drop("_held"))
        return {"changes": {"customers": (["customer_id"], newer)}}

    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(once_per_batch(store, "customers", body)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_customers(store: TableStore, customers: DataFrame) -> None:
    """Publish the starting customers table (no update applied yet)."""
    key = F.lit(None).cast("struct<updated_at:timestamp_ntz,update_id:bigint>").alias("_k")
    store.publish({"customers": customers.select(*CUSTOMER_COLUMNS, key)})
