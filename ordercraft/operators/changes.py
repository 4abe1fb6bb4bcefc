"""Mutations of the order-line table: change-feed replay, strict inserts,
conditional updates and deletes, and the audit of sales edits.

Parquet tables are immutable, so every mutation is a function from one
snapshot to the next; the caller publishes the result (``sources.store``).

Replaying the feed is declarative. Whether a line exists just before a change
depends only on the latest insert or delete before it (an insert leaves the
line present and a delete leaves it absent, accepted or not), so one window
per ``row_id`` ordered by ``change_seq`` gives every change's acceptance. A
column's final value is then the value of its last accepted assignment, an
aggregation. Only lines the feed touches are replayed; all other lines pass
through without a shuffle of their own.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions import ordering
from ordercraft.schema import DEFAULT_COUNTRY, LINE_COLUMNS, LINE_VALUE_COLUMNS, Tables

AUDIT_COLUMNS = ["log_id", "row_id", "old_sales", "new_sales", "old_profit", "new_profit",
                 "changed_at", "changed_by"]
REJECTED_SCHEMA = "change_seq bigint, row_id bigint, op string, reason string"


def dedupe_change_deliveries(changes: DataFrame) -> DataFrame:
    """One row per ``change_seq``: repeated deliveries are identical copies."""
    return changes.dropDuplicates(["change_seq"])


@dataclass
class Replay:
    lines: DataFrame        # the resulting line table
    changed: DataFrame      # the lines that changes were applied to; ``_deleted`` marks those that are gone
    events: DataFrame       # every deduplicated change with its acceptance
    audit: DataFrame        # sales edits, without log_id
    touched: DataFrame      # the part of ``lines`` that the feed names


def _assigns(col: str) -> Column:
    base_or_insert = F.col("op").isin("base", "insert")
    update = (F.col("op") == "update") & F.array_contains(F.col("set_columns"), col)
    return F.col("accepted") & (base_or_insert | update)


# Width of a range of change_seq values ordered within one task. A line's
# changes are ordered chunk by chunk, so even a line holding a large share of
# the feed is spread over many tasks.
REPLAY_CHUNK = 1 << 20


def replay_changes(lines: DataFrame, changes: DataFrame, chunk: int = REPLAY_CHUNK) -> Replay:
    """Apply ``changes`` to ``lines`` one at a time in ascending ``change_seq``.

    insert adds an absent row_id (else rejected); update sets exactly its
    ``set_columns`` on a present row_id (else rejected); delete removes a present
    row_id (else rejected). Repeated deliveries count once. A change whose column
    ``refused`` is true has no effect; ``existed`` in the events says for every change
    whether its line was present at that moment.

    Ordering work runs per (row_id, range of ``chunk`` change_seq values); a
    one-row-per-chunk summary carries the state between a line's chunks.
    """
    feed = dedupe_change_deliveries(changes)
    if "refused" not in feed.columns:
        feed = feed.withColumn("refused", F.lit(False))
    touched = feed.select("row_id").distinct()
    untouched = lines.join(touched, "row_id", "left_anti")
    base = (lines.join(touched, "row_id", "left_semi")
            .select(F.lit(-1).cast("bigint").alias("change_seq"), "row_id", F.lit("base").alias("op"),
                    F.array(*[F.lit(c) for c in LINE_VALUE_COLUMNS]).alias("set_columns"),
                    *LINE_VALUE_COLUMNS,
                    F.lit(None).cast("timestamp_ntz").alias("changed_at"),
                    F.lit(None).cast("string").alias("changed_by"), F.lit(False).alias("refused")))
    # Both passes read the events several times: written once, the line table is read once.
    events = ordering.materialize(
        base.unionByName(feed.select(*base.columns))
        .withColumn("_chunk", F.floor(F.col("change_seq") / F.lit(chunk)).cast("bigint")))
    local = Window.partitionBy("row_id", "_chunk").orderBy("change_seq")
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    earlier_chunks = Window.partitionBy("row_id").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)

    # Pass 1: is the line present just before each change? The last insert or
    # delete before it decides: first within its chunk, else carried over from
    # the latest earlier chunk that has one.
    presence = F.when(~F.col("refused"), F.when(F.col("op") == "delete", F.lit(False))
                      .when(F.col("op") != "update", F.lit(True)))
    events = events.withColumn("_presence", presence)
    marks = (events.groupBy("row_id", "_chunk")
             .agg(F.max_by("_presence", F.when(F.col("_presence").isNotNull(), F.col("change_seq")))
                  .alias("_chunk_presence"))
             .withColumn("_carry_presence",
                         F.last("_chunk_presence", ignorenulls=True).over(earlier_chunks))
             .drop("_chunk_presence"))
    events = events.join(marks, ["row_id", "_chunk"])
    exists_before = F.coalesce(F.last("_presence", ignorenulls=True).over(before),
                               F.col("_carry_presence"), F.lit(False))
    events = events.withColumn("existed", exists_before)
    accepted = (F.when(F.col("op") == "insert", ~F.col("existed"))
                .when(F.col("op") == "base", F.lit(True))
                .otherwise(F.col("existed")))
    events = events.withColumn("accepted", accepted & ~F.col("refused"))

    # Pass 2: sales and profit just before each change, the last accepted
    # assignment of the column, carried over chunks the same way.
    tracked = ("sales", "profit")
    last_set = (events.groupBy("row_id", "_chunk")
                .agg(*[F.max_by(F.struct(F.col(c).alias("v")), F.when(_assigns(c), F.col("change_seq")))
                       .alias(f"_chunk_{c}") for c in tracked]))
    for c in tracked:
        last_set = last_set.withColumn(
            f"_carry_{c}", F.last(f"_chunk_{c}", ignorenulls=True).over(earlier_chunks)).drop(f"_chunk_{c}")
    events = events.join(last_set, ["row_id", "_chunk"])
    for c in tracked:
        local_prev = F.last(F.when(_assigns(c), F.struct(F.col(c).alias("v"))), ignorenulls=True).over(before)
        events = events.withColumn(f"_prev_{c}", F.coalesce(local_prev, F.col(f"_carry_{c}"))["v"])
    # The new lines, the audit rows and the rejected changes all derive from
    # these events: write them once instead of replaying once per output.
    events = ordering.materialize(events.drop("_presence", "_carry_presence", "_carry_sales",
                                              "_carry_profit"))
    final = events.groupBy("row_id").agg(
        F.max_by("op", F.when((F.col("op") != "update") & ~F.col("refused"), F.col("change_seq")))
        .alias("_last_op"),
        *[F.max_by(c, F.when(_assigns(c), F.col("change_seq"))).alias(c) for c in LINE_VALUE_COLUMNS])
    replayed = final.where(F.col("_last_op").isin("base", "insert")).select(*LINE_COLUMNS)
    result = untouched.select(*LINE_COLUMNS).unionByName(replayed)
    applied = events.where((F.col("op") != "base") & F.col("accepted")).select("row_id").distinct()
    changed = (final.join(applied, "row_id", "left_semi")
               .select(*LINE_COLUMNS, (F.col("_last_op") == "delete").alias("_deleted")))

    sets_sales = F.array_contains(F.col("set_columns"), "sales")
    sets_profit = F.array_contains(F.col("set_columns"), "profit")
    audit = (events.where((F.col("op") == "update") & F.col("accepted") & sets_sales
                          & ~F.col("sales").eqNullSafe(F.col("_prev_sales")))
             .select("change_seq", "row_id", F.col("_prev_sales").alias("old_sales"),
                     F.col("sales").alias("new_sales"), F.col("_prev_profit").alias("old_profit"),
                     F.when(sets_profit, F.col("profit")).otherwise(F.col("_prev_profit"))
                     .alias("new_profit"),
                     "changed_at", "changed_by"))
    feed_events = events.where(F.col("op") != "base").drop("_prev_sales", "_prev_profit", "_chunk")
    return Replay(result, changed, feed_events, audit, replayed)


def rejected_changes(replay: Replay) -> DataFrame:
    """Changes that could not apply, with the reason."""
    reason = (F.when(F.col("op") == "insert", F.lit("duplicate_key"))
              .otherwise(F.lit("missing_row")))
    return (replay.events.where(~F.col("accepted"))
            .select("change_seq", "row_id", "op", reason.alias("reason")))


def number_audit_rows(audit: DataFrame, audit_log: DataFrame | None) -> DataFrame:
    """Give audit rows ``log_id`` = largest existing id + 1, 2, … in change order."""
    start = (audit_log.select(F.coalesce(F.max("log_id"), F.lit(0))).scalar()
             if audit_log is not None else F.lit(0))
    numbered = ordering.row_numbers(audit, [F.col("change_seq").asc()], name="_n")
    return numbered.select((F.col("_n") + start).cast("bigint").alias("log_id"),
                           *AUDIT_COLUMNS[1:])


def apply_line_changes(lines: DataFrame, changes: DataFrame,
                       audit_log: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The next line snapshot, its new audit rows and the rejected changes."""
    r = replay_changes(lines, changes)
    return r.lines, number_audit_rows(r.audit, audit_log), rejected_changes(r)


def audit_sales_changes(lines: DataFrame, changes: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Audit rows for every applied update that changes a line's sales."""
    return number_audit_rows(replay_changes(lines, changes).audit, audit_log)


def insert_new_lines(lines: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strict inserts from the feed: (status per insert, lines with the inserted rows).

    An insert is refused when its row_id is already present or was inserted by
    an earlier insert; updates and deletes are ignored.
    """
    inserts = dedupe_change_deliveries(changes.where(F.col("op") == "insert"))
    fresh = inserts.join(lines.select("row_id"), "row_id", "left_anti")
    first = fresh.groupBy("row_id").agg(F.min("change_seq").alias("_first"))
    status = (inserts.join(first, "row_id", "left")
              .select("change_seq", "row_id",
                      F.when(F.col("change_seq") == F.col("_first"), F.lit("inserted"))
                      .otherwise(F.lit("rejected_duplicate_key")).alias("status")))
    winners = first.select(F.col("row_id").alias("_rid"), "_first")
    added = (fresh.join(winners, (F.col("row_id") == F.col("_rid"))
                        & (F.col("change_seq") == F.col("_first")), "left_semi")
             .select(*LINE_COLUMNS))
    return status, lines.select(*LINE_COLUMNS).unionByName(added)


def latest_line_state(changes: DataFrame) -> DataFrame:
    """Per touched row_id: its last change (largest change_seq) and change count."""
    feed = dedupe_change_deliveries(changes)
    last = F.max_by(F.struct("op", "changed_at", "change_seq"), "change_seq")
    return (feed.groupBy("row_id").agg(last.alias("_l"), F.count(F.lit(1)).alias("changes"))
            .select("row_id", F.col("_l.op").alias("last_op"),
                    F.col("_l.change_seq").alias("last_change_seq"),
                    F.col("_l.changed_at").alias("last_changed_at"), "changes"))


def late_change_report(changes: DataFrame, late_seconds: int = 3600,
                       chunk: int = REPLAY_CHUNK) -> DataFrame:
    """Changes delayed more than ``late_seconds`` or overtaken by a newer change
    to the same line that arrived earlier.

    Overtaken means: the earliest arrival among the line's changes with a larger
    seq is before this one's. That suffix minimum is taken within a range of
    ``chunk`` change_seq values, then over the line's later ranges through a
    one-row-per-range summary, so no line is ordered in a single task.
    """
    feed = (dedupe_change_deliveries(changes)
            .withColumn("_chunk", F.floor(F.col("change_seq") / F.lit(chunk)).cast("bigint")))
    # Wall-clock difference of two zone-less timestamps, whatever the session zone.
    delay = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at"))
    later_here = Window.partitionBy("row_id", "_chunk").orderBy("change_seq").rowsBetween(
        1, Window.unboundedFollowing)
    ranges = feed.groupBy("row_id", "_chunk").agg(F.min("received_at").alias("_range_min"))
    later_ranges = Window.partitionBy("row_id").orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    ranges = ranges.select("row_id", "_chunk", F.min("_range_min").over(later_ranges).alias("_after"))
    first_later = F.least(F.min("received_at").over(later_here), F.col("_after"))
    out = (feed.join(ranges, ["row_id", "_chunk"])
           .withColumn("delay_seconds", F.floor(delay / 1_000_000).cast("bigint"))
           .withColumn("overtaken", F.coalesce(first_later < F.col("received_at"), F.lit(False))))
    return (out.where((F.col("delay_seconds") > late_seconds) | F.col("overtaken"))
            .select("change_seq", "row_id", "op", "changed_at", "received_at", "delay_seconds",
                    "overtaken"))


# ---- set-based edits ----------------------------------------------------------

def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``cond`` is true; every assignment reads
    the old values, and a row whose condition is unknown is left alone."""
    hit = F.coalesce(cond, F.lit(False))
    return df.select(*[
        F.when(hit, assignments[c].cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in assignments else F.col(c) for c in df.columns])


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows for which ``cond`` is not true (a NULL condition keeps the row)."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def delete_lines_where(lines: DataFrame, before, zero_sales: bool = True) -> DataFrame:
    """Delete lines ordered before ``before`` or with sales equal to 0."""
    cond = F.col("order_date") < F.lit(before)
    if zero_sales:
        cond = cond | (F.col("sales") == 0)
    return delete_where(lines, cond)


def delete_blockers(lines: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Lines referencing any of ``parents`` by ``key``; a delete of those parents
    may proceed only when this is empty."""
    return lines.join(parents.select(key).distinct(), key, "left_semi").select(key, "row_id")


def bulk_discount(t: Tables, category: str = "Technology", region: str = "West",
                  delta: str = "0.05") -> DataFrame:
    """Add ``delta`` to the discount of lines of ``category`` products bought by
    customers of the region named ``region``; sales and profit stay as they are.

    The region id is a scalar subquery and both memberships are semi-join
    filters, so the update is one pass over the lines with two broadcastable
    lookups.
    """
    region_id = t.regions.where(F.col("region_name") == region).select("region_id")
    products = t.products.where(F.col("category") == category).select("product_id")
    customers = t.customers.join(region_id, "region_id", "left_semi").select("customer_id")
    flagged = (t.sales_orders
               .join(products.withColumn("_p", F.lit(True)), "product_id", "left")
               .join(customers.withColumn("_c", F.lit(True)), "customer_id", "left"))
    hit = F.coalesce(F.col("_p") & F.col("_c"), F.lit(False))
    new_discount = F.col("discount") + F.lit(Decimal(delta))
    return flagged.select(*[
        F.when(hit, new_discount.cast("decimal(4,2)")).otherwise(F.col("discount")).alias("discount")
        if c == "discount" else F.col(c) for c in LINE_COLUMNS])


class KeyConflict(ValueError):
    """A strict insert met an existing key."""


class DeleteBlocked(ValueError):
    """A delete would leave referencing rows behind."""


def insert_rows(df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Strict insert: ``rows`` appended to ``df``; a key that exists or comes twice is an error."""
    twice = rows.groupBy(key).count().where("count > 1").select(key)
    clash = rows.join(df.select(key), key, "left_semi").select(key).union(twice)
    if clash.limit(1).count() > 0:
        raise KeyConflict(f"{key} already present: {[r[0] for r in clash.select(key).limit(5).collect()]}")
    return df.unionByName(rows.select(*df.columns))


# ---- the scripted insert, read, update and delete batch ----------------------------

# Made-up rows that the batch inserts and removes again.
TEST_CUSTOMER = ("NEW-001", "Test Customer", "Corporate", "Springfield", "Illinois", "62701", 1)
TEST_PRODUCT = ("TECH-NEW-001", "Test Machine", "Technology", "Machines")


def scripted_change_batch(t: Tables, publish=None) -> Tables:
    """Insert, read, update and delete a test customer, product and line, with
    the West Technology discount in between, as one ordered batch.

    Inserts are strict (an existing key raises ``KeyConflict``) and a delete of
    a referenced customer or product raises ``DeleteBlocked``. ``publish`` is
    called with the changed tables after every step. Only the discount remains
    in the end, and no sales value changes, so no audit row is written.
    """
    import datetime as dt

    spark = t.sales_orders.sparkSession
    step = publish or (lambda tables, changed: None)
    new_row_id = t.sales_orders.select(F.coalesce(F.max("row_id"), F.lit(0)) + 1).first()[0]
    customer = spark.createDataFrame([TEST_CUSTOMER], t.customers.schema)
    product = spark.createDataFrame([TEST_PRODUCT], t.products.schema)
    line = spark.createDataFrame([(new_row_id, "IN-2026-001", dt.date(2026, 3, 1), dt.date(2026, 3, 5),
                                   "First Class", "NEW-001", "TECH-NEW-001", Decimal("2499.99"), 1,
                                   Decimal("0.10"), Decimal("499.99"))], t.sales_orders.schema)
    t = t.with_table("customers", insert_rows(t.customers, customer, "customer_id"))
    step(t, ["customers"])
    t = t.with_table("products", insert_rows(t.products, product, "product_id"))
    step(t, ["products"])
    t = t.with_table("sales_orders", insert_rows(t.sales_orders, line, "row_id"))
    step(t, ["sales_orders"])
    t = t.with_table("customers", update_where(
        t.customers, F.col("customer_id") == "NEW-001",
        {"city": F.lit("Peoria"), "state": F.lit("Arizona")}))
    step(t, ["customers"])
    t = t.with_table("sales_orders", update_where(
        t.sales_orders, F.col("row_id") == new_row_id,
        {"discount": F.lit(Decimal("0.15")), "profit": F.lit(Decimal("450.00"))}))
    step(t, ["sales_orders"])
    t = t.with_table("sales_orders", bulk_discount(t))
    step(t, ["sales_orders"])
    t = t.with_table("sales_orders", delete_where(t.sales_orders, F.col("row_id") == new_row_id))
    step(t, ["sales_orders"])
    for table, key, value in (("customers", "customer_id", "NEW-001"),
                              ("products", "product_id", "TECH-NEW-001")):
        target = t.get(table).where(F.col(key) == value)
        if delete_blockers(t.sales_orders, target, key).limit(1).count() > 0:
            raise DeleteBlocked(f"{table} {value} is still referenced")
        t = t.with_table(table, delete_where(t.get(table), F.col(key) == value))
        step(t, [table])
    return t


# ---- defaults, serial ids and snapshot audit -------------------------------------------

# Declared column defaults: regions.country, and the audit log's time and account.
DEFAULTS = {"country": lambda now, user: F.lit(DEFAULT_COUNTRY),
            "changed_at": lambda now, user: (F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz") if now is not None
                                             else F.localtimestamp()),
            "changed_by": lambda now, user: (F.lit(user) if user is not None else F.current_user())}


def apply_defaults(df: DataFrame, columns: list[str], now=None, user=None) -> DataFrame:
    """Add the defaulted ``columns`` that ``df`` omits; a column that is present
    keeps its values, explicit NULLs included."""
    missing = {c: DEFAULTS[c](now, user) for c in columns if c not in df.columns}
    return df.withColumns(missing) if missing else df


def assign_serial(rows: DataFrame, existing: DataFrame | None, column: str,
                  order_by: list[Column]) -> DataFrame:
    """Give ``rows`` ascending ids in ``column``: the largest id in ``existing``
    plus 1, 2, … in ``order_by`` order (numbered without a single-task window)."""
    start = (existing.select(F.coalesce(F.max(column), F.lit(0))).first()[0]
             if existing is not None else 0)
    numbered = ordering.row_numbers(rows, order_by, name="_serial")
    return numbered.withColumn(column, (F.col("_serial") + F.lit(start)).cast("bigint")).drop("_serial")


def audit_snapshot_changes(before: DataFrame, after: DataFrame, audit_log: DataFrame | None,
                           now=None, user=None) -> DataFrame:
    """Audit rows for lines whose sales differ between two snapshots of the line
    table (NULL counting as a value): old and new sales and profit, the edit's
    time and account (defaults: now and the session user), ids after the log's."""
    old = before.select("row_id", F.col("sales").alias("old_sales"), F.col("profit").alias("old_profit"))
    new = after.select("row_id", F.col("sales").alias("new_sales"), F.col("profit").alias("new_profit"))
    edits = (old.join(new, "row_id").where(~F.col("old_sales").eqNullSafe(F.col("new_sales"))))
    edits = apply_defaults(edits, ["changed_at", "changed_by"], now, user)
    numbered = assign_serial(edits, audit_log, "log_id", [F.col("row_id").asc()])
    return numbered.select(*AUDIT_COLUMNS)
