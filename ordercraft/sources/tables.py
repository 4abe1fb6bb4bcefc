"""Reading the stored tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercraft.schema import Tables


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, ``<root>/<name>.parquet``; lazily scanned."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str,
                names: tuple[str, ...] = ("regions", "customers", "products", "sales_orders"),
                ) -> Tables:
    """The named star tables of ``root`` as a ``Tables`` bundle."""
    return Tables(**{name: read_table(spark, root, name) for name in names})
