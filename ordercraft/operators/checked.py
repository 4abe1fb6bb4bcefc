"""Applying both change feeds under the declared rules of the tables they change.

A change that sets a value against a rule is refused whole. Such rules need no replay, so
they are tested first; the replay then treats refused changes as if they had never come
and tells for each change whether its line was there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.ordering import materialize
from ordercraft.operators.changes import dedupe_change_deliveries, replay_changes
from ordercraft.operators.customers import winning_updates
from ordercraft.schema import CUSTOMER_COLUMNS, SPECS, TableSpec, Tables


@dataclass
class CheckedChanges:
    verdicts: DataFrame     # (feed, change_id, applied, broken_rules) of every change
    customers: DataFrame    # customers with a new row
    lines: DataFrame        # lines that changes were applied to; ``_deleted`` marks those that are gone
    audit: DataFrame        # sales edits, without log_id


def _value_rules(spec: TableSpec, sets) -> list[Column]:
    """The rules that a change's own values break; ``sets`` tells whether it sets a column."""
    rules = [F.when(sets(c) & F.col(c).isNull(), F.lit("not_null")) for c in spec.not_null if c not in spec.key]
    rules += [F.when(sets(c) & (F.length(c) > limit), F.lit("length")) for c, limit in spec.max_length.items()]
    return rules + [F.when(sets(c) & ~F.col(c).isin(allowed), F.lit("domain")) for c, allowed in spec.domains.items()]


def _rules(*rules: Column) -> Column:
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*rules))))


def apply_checked_changes(t: Tables, updates: DataFrame, feed: DataFrame) -> CheckedChanges:
    """The result of both feeds, and which changes broke which rules.

    Customer updates come first, in order of time. A line may name a customer of the table
    or of an applied update that is not later than the line's change.
    """
    regions = t.regions.select("region_id", F.lit(True).alias("_region"))
    orphan = F.when(F.col("region_id").isNotNull() & F.col("_region").isNull(), F.lit("foreign_key"))
    updates = materialize(
        updates.dropDuplicates(["update_id"]).join(regions, "region_id", "left")
        .withColumn("broken_rules", _rules(*_value_rules(SPECS["customers"], lambda c: F.lit(True)), orphan)))
    applied = updates.where(F.size("broken_rules") == 0)

    known = (t.customers.select("customer_id", F.lit(None).cast("timestamp_ntz").alias("since"))
             .unionByName(applied.select("customer_id", F.col("updated_at").alias("since")))
             .groupBy("customer_id").agg(F.bool_or(F.col("since").isNull()).alias("_given"), F.min("since").alias("_since")))
    products = t.products.select("product_id", F.lit(True).alias("_product"))

    def sets(column: str) -> Column:
        return (F.col("op") == "insert") | ((F.col("op") == "update") & F.array_contains("set_columns", column))

    has_customer = F.coalesce(F.col("_given") | (F.col("_since") <= F.col("changed_at")), F.lit(False))
    feed = dedupe_change_deliveries(feed).join(known, "customer_id", "left").join(products, "product_id", "left")
    feed = materialize(feed.withColumn("own_rules", _rules(
        *_value_rules(SPECS["sales_orders"], sets),
        F.when(sets("customer_id") & F.col("customer_id").isNotNull() & ~has_customer, F.lit("foreign_key")),
        F.when(sets("product_id") & F.col("product_id").isNotNull() & F.col("_product").isNull(), F.lit("foreign_key")))))
    replay = replay_changes(t.sales_orders, feed.withColumn("refused", F.size("own_rules") > 0))
    key_rule = (F.when((F.col("op") == "insert") & F.col("existed"), F.lit("duplicate_key"))
                .when((F.col("op") != "insert") & ~F.col("existed"), F.lit("missing_key")))
    lines = (replay.events.select("change_seq", "op", "existed").join(feed.select("change_seq", "own_rules"), "change_seq")
             .select(F.lit("line_changes").alias("feed"), F.col("change_seq").alias("change_id"),
                     F.array_sort(F.concat("own_rules", F.array_compact(F.array(key_rule)))).alias("broken_rules")))
    verdicts = (updates.select(F.lit("customer_updates").alias("feed"), F.col("update_id").alias("change_id"), "broken_rules")
                .unionByName(lines)
                .select("feed", "change_id", (F.size("broken_rules") == 0).alias("applied"), "broken_rules"))
    return CheckedChanges(verdicts, winning_updates(applied).select(*CUSTOMER_COLUMNS), replay.changed, replay.audit)
