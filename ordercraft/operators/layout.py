"""Physical layout of the stored line table.

Lines are stored split by order year (a filter on ``order_year`` reads only
that year's folder), range-partitioned on customer within a year so each file
covers a narrow customer range (Parquet min/max statistics then skip files on
customer and date filters), with a Parquet bloom filter on ``product_id`` for
point lookups. Customers are stored sorted by region.

Where the session has a catalog, lines and customers can also be stored as tables with
equal buckets by customer. They join without moving a line, and a lookup of one customer
reads one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.schema import LINE_COLUMNS

LAYOUT_COLUMNS = [*LINE_COLUMNS, "order_year"]


def with_order_year(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_COLUMNS, F.year("order_date").cast("int").alias("order_year"))


def write_sales_layout(lines: DataFrame, path: str, lines_per_file: int = 1_000_000) -> None:
    """Write ``lines`` (plus ``order_year``) in the filter-friendly layout."""
    parts = lines.groupBy(F.year("order_date")).count().agg(F.sum(F.ceil(F.col("count") / lines_per_file)))
    laid = (with_order_year(lines)
            .repartitionByRange(int(parts.first()[0] or 1), "order_year", "customer_id", "order_date")
            .sortWithinPartitions("order_year", "customer_id", "order_date"))
    (laid.write.mode("errorifexists").partitionBy("order_year")
     .option("parquet.bloom.filter.enabled#product_id", "true")
     .option("parquet.bloom.filter.expected.ndv#product_id", "1000000")
     .parquet(path))


def write_customers_by_region(customers: DataFrame, path: str) -> None:
    """Write customers sorted by region, so region filters skip row groups."""
    (customers.repartitionByRange("region_id").sortWithinPartitions("region_id", "customer_id")
     .write.mode("errorifexists").parquet(path))


def read_sales_layout(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*LAYOUT_COLUMNS)


def write_customer_buckets(lines: DataFrame, customers: DataFrame, lines_table: str, customers_table: str,
                           folder: str, buckets: int = 200) -> None:
    """Save both as new catalog tables in ``folder``, with ``buckets`` buckets by ``customer_id``.

    Each bucket is one file, sorted by customer. Choose so many buckets that a file of lines
    has about a gigabyte at most. A table that exists already is not replaced.
    """
    for df, name in ((lines.select(*LINE_COLUMNS), lines_table), (customers, customers_table)):
        # The shuffle has the hash function of the buckets, so each task writes one file.
        (df.repartition(buckets, "customer_id").write.mode("errorifexists").option("path", f"{folder}/{name}")
         .bucketBy(buckets, "customer_id").sortBy("customer_id").saveAsTable(name))
