"""Customer maintenance: upserts from the update feed, versioned history and
identity grouping."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ordercraft.schema import CUSTOMER_COLUMNS
from ordercraft.session import work_root


def winning_updates(updates: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Per customer_id, the update with the latest updated_at (ties: larger update_id);
    ``also`` names columns to keep beside those of a customer."""
    columns = [*CUSTOMER_COLUMNS, *also]
    win = F.max_by(F.struct(*columns), F.struct("updated_at", "update_id"))
    return (updates.groupBy("customer_id").agg(win.alias("_w"))
            .select(*[F.col(f"_w.{c}").alias(c) for c in columns]))


def upsert_customers(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Customers with each updated id replaced by its winning image, new ids added.

    The winner is one partial aggregation per id; applying the same feed twice
    gives the same table.
    """
    winners = winning_updates(updates)
    kept = customers.join(winners.select("customer_id"), "customer_id", "left_anti")
    return kept.select(*CUSTOMER_COLUMNS).unionByName(winners)


# Width, in seconds of updated_at, of a range of a customer's updates ordered
# within one task (see customer_scd2_history).
HISTORY_RANGE_SECONDS = 3600


def customer_scd2_history(customers: DataFrame, updates: DataFrame,
                          range_seconds: int = HISTORY_RANGE_SECONDS) -> DataFrame:
    """One validity interval per version of each customer.

    The current row is version 1 (valid from NULL); distinct updates follow in
    (updated_at, update_id) order and open a version only when some column
    differs from the version before it.

    A customer's events are ordered per range of ``range_seconds`` of
    ``updated_at``; one-row-per-range summaries carry the previous image, the
    version offset and the next range's first version, so a customer with a
    large share of all updates is spread over many tasks.
    """
    base = customers.select(*CUSTOMER_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("updated_at"),
                            F.lit(None).cast("bigint").alias("update_id"), F.lit(0).alias("_src"))
    feed = (updates.dropDuplicates(["update_id"])
            .select(*CUSTOMER_COLUMNS, "updated_at", "update_id", F.lit(1).alias("_src")))
    # Seconds since 1970-01-01 read from the zone-less fields, so ranges follow
    # updated_at order whatever the session time zone.
    seconds = (F.datediff(F.to_date("updated_at"), F.lit("1970-01-01")).cast("bigint") * 86400
               + F.hour("updated_at") * 3600 + F.minute("updated_at") * 60 + F.second("updated_at"))
    events = (base.unionByName(feed)
              .withColumn("_range", F.coalesce(F.floor(seconds / F.lit(range_seconds)),
                                               F.lit(-(1 << 62))).cast("bigint"))
              .withColumn("_image", F.struct(*CUSTOMER_COLUMNS[1:]))
              .withColumn("_key", F.struct("_src", "updated_at", "update_id")))
    order = ["_src", "updated_at", "update_id"]
    local = Window.partitionBy("customer_id", "_range").orderBy(*order)
    ranges = Window.partitionBy("customer_id").orderBy("_range")

    last_images = (events.groupBy("customer_id", "_range")
                   .agg(F.max_by("_image", "_key").alias("_last"))
                   .select("customer_id", "_range", F.lag("_last").over(ranges).alias("_carried")))
    events = events.join(last_images, ["customer_id", "_range"])
    prev = F.coalesce(F.lag("_image").over(local), F.col("_carried"))
    versions = (events.withColumn("_opens", prev.isNull() | ~F.col("_image").eqNullSafe(prev))
                .where(F.col("_opens")).drop("_carried", "_opens"))

    spans = (versions.groupBy("customer_id", "_range")
             .agg(F.count(F.lit(1)).alias("_n"), F.min_by("updated_at", "_key").alias("_first_from"))
             .select("customer_id", "_range",
                     F.coalesce(F.sum("_n").over(ranges.rowsBetween(Window.unboundedPreceding, -1)),
                                F.lit(0)).alias("_offset"),
                     F.lead("_first_from").over(ranges).alias("_next_from"),
                     F.lead("_range").over(ranges).isNull().alias("_last_range")))
    out = versions.join(spans, ["customer_id", "_range"])
    return out.select(
        *CUSTOMER_COLUMNS,
        (F.col("_offset") + F.row_number().over(local)).cast("int").alias("version"),
        F.col("updated_at").alias("valid_from"),
        F.coalesce(F.lead("updated_at").over(local), F.col("_next_from")).alias("valid_to"),
        (F.lead("_src").over(local).isNull() & F.col("_last_range")).alias("is_current"))


@pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """NFC-normalised, lower-cased, trimmed name with inner space runs collapsed."""
    def key(s):
        if s is None:
            return None
        s = unicodedata.normalize("NFC", s).lower().strip(" ")
        return " ".join(p for p in s.split(" ") if p != "")
    return names.map(key)


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Connected components of customers linked by name key or by address.

    Each shared key is a hub joined to its customers (one edge per customer
    and key, never pairs of customers). Labels start as the customer's own id;
    each round a hub takes the smallest label of its customers, a customer the
    smallest label of its hubs, and then the label of its label (pointer
    jumping, which shortens long chains). Labels only decrease, so the rounds
    end when nothing changes, every group labelled with its smallest id.
    Each round's labels are checkpointed, so a round reads the previous one
    from storage instead of recomputing the rounds before it. The tables of all joins
    grow with the customers, so they are merged in tasks and never broadcast.
    """
    work_root(customers.sparkSession)
    edges_name = customers.select("customer_id",
                                  F.concat(F.lit("n:"), name_key(F.col("customer_name"))).alias("hub"))
    edges_addr = (customers.where(F.col("postal_code").isNotNull() & F.col("city").isNotNull())
                  .select("customer_id",
                          F.concat(F.lit("a:"), F.to_json(F.array("postal_code", "city"))).alias("hub")))
    edges = edges_name.where(F.col("hub").isNotNull()).unionByName(edges_addr).distinct().checkpoint()
    labels = customers.select("customer_id", F.col("customer_id").alias("label")).distinct().checkpoint()
    while True:
        hub_label = (edges.join(labels.hint("merge"), "customer_id").groupBy("hub")
                     .agg(F.min("label").alias("hub_label")))
        pulled = (edges.join(hub_label.hint("merge"), "hub").groupBy("customer_id")
                  .agg(F.min("hub_label").alias("pulled")))
        new = (labels.join(pulled.hint("merge"), "customer_id", "left")
               .select("customer_id", F.least("label", F.coalesce("pulled", "label")).alias("label")))
        jump = new.select(F.col("customer_id").alias("label"), F.col("label").alias("_via"))
        new = (new.join(jump.hint("merge"), "label", "left")
               .select("customer_id", F.least("label", F.coalesce("_via", "label")).alias("label")))
        new = new.checkpoint()
        changed = (new.join(labels.withColumnRenamed("label", "_old").hint("merge"), "customer_id")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes.hint("merge"), "label").select("customer_id", F.col("label").alias("group_id"),
                                              "group_size")
