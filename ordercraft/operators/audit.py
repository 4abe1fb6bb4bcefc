"""The sales audit trail: activity, per-line history, time travel and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def audit_activity_by_user(audit_log: DataFrame) -> DataFrame:
    """Edits, lines touched and net sales change per account and day."""
    both = F.col("new_sales").isNotNull() & F.col("old_sales").isNotNull()
    net = F.sum(F.when(both, F.col("new_sales") - F.col("old_sales")))
    return (audit_log.groupBy("changed_by", F.to_date("changed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("edits"), F.countDistinct("row_id").alias("lines"),
                 net.cast("decimal(12,4)").alias("net_sales_change"),
                 F.count(F.when(F.col("new_sales").isNull(), 1)).alias("to_null"),
                 F.count(F.when(F.col("old_sales").isNull(), 1)).alias("from_null")))


# Width of a range of log_id values ordered within one task (see line_sales_history).
HISTORY_CHUNK = 1 << 20


def line_sales_history(audit_log: DataFrame, chunk: int = HISTORY_CHUNK) -> DataFrame:
    """Every audited line's sales versions with validity intervals.

    Version 0 is the value before the first logged edit; version k the value
    the k-th edit set, valid until the next edit. Entries are ordered per
    (row_id, range of ``chunk`` log ids); a one-row-per-range summary gives
    each range its offset and the first entry of the next range, so a line
    with a large share of the log is still spread over many tasks.
    """
    entries = audit_log.select("row_id", "log_id", "old_sales", "new_sales", "changed_at",
                               "changed_by",
                               F.floor(F.col("log_id") / F.lit(chunk)).cast("bigint").alias("_chunk"))
    local = Window.partitionBy("row_id", "_chunk").orderBy("log_id")
    ranges = (entries.groupBy("row_id", "_chunk")
              .agg(F.count(F.lit(1)).alias("_n"), F.min_by("changed_at", "log_id").alias("_first_at")))
    by_range = Window.partitionBy("row_id").orderBy("_chunk")
    ranges = ranges.select(
        "row_id", "_chunk",
        F.coalesce(F.sum("_n").over(by_range.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lead("_first_at").over(by_range).alias("_next_range_at"))
    numbered = (entries.join(ranges, ["row_id", "_chunk"])
                .select("row_id", "old_sales", "new_sales", "changed_at", "changed_by",
                        (F.col("_offset") + F.row_number().over(local)).cast("int").alias("k"),
                        F.coalesce(F.lead("changed_at").over(local), F.col("_next_range_at"))
                        .alias("next_at")))
    first = (numbered.where(F.col("k") == 1)
             .select("row_id", F.lit(0).alias("version"), F.col("old_sales").alias("sales"),
                     F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                     F.col("changed_at").alias("valid_to"),
                     F.lit(None).cast("string").alias("changed_by")))
    later = numbered.select("row_id", F.col("k").alias("version"),
                            F.col("new_sales").alias("sales"), F.col("changed_at").alias("valid_from"),
                            F.col("next_at").alias("valid_to"), "changed_by")
    return first.unionByName(later)


def sales_as_of(lines: DataFrame, audit_log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each line's sales as it stood at ``as_of``: the old value of its first
    edit after that moment, or its current value if none came later."""
    after = (audit_log.where(F.col("changed_at") > F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
             .groupBy("row_id").agg(F.min_by("old_sales", "log_id").alias("_old"),
                                    F.lit(True).alias("changed_since")))
    current = lines.where(F.col("order_date") < F.lit(as_of.date())).select("row_id", "sales")
    j = current.join(after, "row_id", "left")
    changed = F.coalesce(F.col("changed_since"), F.lit(False))
    return j.select("row_id", F.when(changed, F.col("_old")).otherwise(F.col("sales"))
                    .alias("sales_as_of"), changed.alias("changed_since"))


def audit_consistency_check(audit_log: DataFrame, lines: DataFrame) -> DataFrame:
    """Audited lines whose last logged sales differ from the current sales, or
    that are missing from the line table."""
    last = audit_log.groupBy("row_id").agg(F.max_by("new_sales", "log_id").alias("logged_sales"))
    current = lines.select("row_id", F.col("sales").alias("current_sales"), F.lit(True).alias("_here"))
    j = last.join(current, "row_id", "left")
    missing = F.col("_here").isNull()
    return (j.where(missing | ~F.col("logged_sales").eqNullSafe(F.col("current_sales")))
            .select("row_id", "logged_sales", "current_sales", missing.alias("missing")))


def undo_account_edits(lines: DataFrame, log: DataFrame, account: str) -> tuple[DataFrame, DataFrame]:
    """Lines without the last edits of ``account``, and the lines' values before and after.

    Only edits that nobody else has followed are undone: a line goes back to the values
    before the account's unbroken run of log entries at the end. The second result
    has the row id and the old and new sales and profit of each line whose sales change.
    """
    others = log.where(F.col("changed_by") != account).groupBy("row_id").agg(F.max("log_id").alias("_other"))
    run = (log.where(F.col("changed_by") == account).join(others, "row_id", "left")
           .where(F.col("_other").isNull() | (F.col("log_id") > F.col("_other")))
           .groupBy("row_id").agg(F.min_by(F.struct("old_sales", "old_profit"), "log_id").alias("_first")))
    both = lines.join(run, "row_id", "left")
    undone = F.col("_first").isNotNull()
    restored = both.select(*[
        F.when(undone, F.col(f"_first.old_{c}")).otherwise(F.col(c)).alias(c) if c in ("sales", "profit") else F.col(c)
        for c in lines.columns])
    edits = (both.where(undone & ~F.col("sales").eqNullSafe(F.col("_first.old_sales")))
             .select("row_id", F.col("sales").alias("old_sales"), F.col("_first.old_sales").alias("new_sales"),
                     F.col("profit").alias("old_profit"), F.col("_first.old_profit").alias("new_profit")))
    return restored, edits
