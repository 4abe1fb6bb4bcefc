"""Row numbers, ranks and running sums without a single-task window.

``Window.orderBy(...)`` with no partition, or partitioned by a key with few
values (a region, a year), sends every row of a partition to one task. The
helpers here get the same numbers by range partitioning on
``(partition keys, order keys)``: every task sorts one contiguous slice, numbers
its rows locally, and a small table of per-slice counts turns local numbers into
global ones. A hot partition key is spread over as many slices as its rows
need, so no task holds more than its share.

The ranged rows are written once to the shared checkpoint folder together with
the number of their slice. Range partitioning samples its boundaries anew each time
it runs, so the numbering and the per-slice counts must read the same copy. Only the
count table (one row per slice and partition key present in it) crosses tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.session import work_root


def _slices(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    return max(1, int(conf.get("spark.sql.shuffle.partitions", "200")))


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder (lineage cut), so the
    branches that read it see identical rows and its inputs run once."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def row_numbers(df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = (),
                name: str = "row_number", weight: str | None = None,
                running: str | None = None, slices: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, … in ``order_by`` order within each ``partition_by`` group.

    Equal to ``row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))``;
    give ``order_by`` a unique tie-break so the numbering is deterministic. With
    ``weight`` and ``running``, also add the running sum of ``weight`` up to and
    including the row, in the same order.
    """
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by)
    ranged = materialize(df.repartitionByRange(slices or _slices(df), *keys)
                         .withColumn("_slice", F.spark_partition_id()))
    local_w = Window.partitionBy("_slice", *partition_by).orderBy(*order_by)
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    aggs = [F.count(F.lit(1)).alias("_n")]
    if weight:
        local = local.withColumn(
            "_local_sum",
            F.sum(weight).over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        aggs.append(F.sum(weight).alias("_w"))
    stats = local.groupBy("_slice", *partition_by).agg(*aggs)
    before = Window.partitionBy(*partition_by).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if weight:
        stats = stats.withColumn("_w_offset", F.sum("_w").over(before))
    stats = stats.drop("_n", "_w").withColumnRenamed("_slice", "_s_slice")
    for k in partition_by:
        stats = stats.withColumnRenamed(k, f"_s_{k}")
    cond = local["_slice"] == stats["_s_slice"]
    for k in partition_by:
        cond = cond & local[k].eqNullSafe(stats[f"_s_{k}"])
    joined = local.join(stats, cond, "inner").drop("_s_slice", *[f"_s_{k}" for k in partition_by])
    out = joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
    if weight and running:
        out = out.withColumn(
            running,
            F.when(F.col("_w_offset").isNull(), F.col("_local_sum"))
            .otherwise(F.col("_w_offset") + F.coalesce(F.col("_local_sum"), F.lit(0))))
    return out.drop("_slice", "_local", "_local_sum", "_offset", "_w_offset")


def _by_value(value: str, descending: bool) -> Column:
    return F.col(value).desc_nulls_first() if descending else F.col(value).asc_nulls_last()


def best(df: DataFrame, value: str, n: int, partition_by: Sequence[str], name: str = "rank") -> DataFrame:
    """The rows of each group whose ``rank()`` by descending ``value`` is ``n`` at most, ties included.

    Spark drops rows beyond the ``n``-th rank in every task before it moves any, so a
    group needs no more room in one task than tasks times ``n`` rows and their ties.
    """
    order = Window.partitionBy(*partition_by).orderBy(_by_value(value, True))
    return df.withColumn(name, F.rank().over(order)).where(F.col(name) <= n)


def dense_rank(df: DataFrame, value: str, descending: bool = True,
               partition_by: Sequence[str] = (), name: str = "dense_rank", stored: bool = False) -> DataFrame:
    """``dense_rank()`` by ``value`` within ``partition_by``; NULL ranks first when
    descending, last when ascending. ``stored``: the rows of ``df`` are materialised already."""
    v = _by_value(value, descending)
    data = df if stored else materialize(df)
    distinct = data.select(*partition_by, value).distinct()
    ranked = row_numbers(distinct, [v], partition_by, "_pos")
    ranked = ranked.select(*partition_by, value, F.col("_pos").cast("int").alias(name))
    return _join_null_safe(data, ranked, [*partition_by, value])


def rank(df: DataFrame, value: str, descending: bool = True,
         partition_by: Sequence[str] = (), name: str = "rank", stored: bool = False) -> DataFrame:
    """``rank()`` (ties share, then gaps) by ``value`` within ``partition_by``.

    The rank of a value is one plus the number of rows ordered before it: the
    running count of the distinct values, minus the value's own count. ``stored``: the
    rows of ``df`` are materialised already.
    """
    v = _by_value(value, descending)
    data = df if stored else materialize(df)
    counts = data.groupBy(*partition_by, value).agg(F.count(F.lit(1)).alias("_ties"))
    ranked = row_numbers(counts, [v], partition_by, "_pos", weight="_ties", running="_upto")
    ranked = ranked.select(*partition_by, value,
                           (F.col("_upto") - F.col("_ties") + 1).cast("int").alias(name))
    return _join_null_safe(data, ranked, [*partition_by, value])


def _join_null_safe(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``lookup`` onto ``df`` on ``keys`` with NULL matching NULL."""
    renamed = lookup
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_k_{k}")
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    out = df.join(renamed, cond, "left")
    return out.drop(*[f"_k_{k}" for k in keys])
