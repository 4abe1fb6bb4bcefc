"""Table schemas, constraint specs and the ``Tables`` bundle."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 4)
RATE = T.DecimalType(4, 2)

REGIONS = T.StructType([
    T.StructField("region_id", T.LongType(), False),
    T.StructField("region_name", T.StringType(), False),
    T.StructField("country", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("customer_name", T.StringType(), False),
    T.StructField("segment", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("region_id", T.LongType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType(), False),
    T.StructField("product_name", T.StringType(), False),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
])

SALES_ORDERS = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("order_id", T.StringType(), False),
    T.StructField("order_date", T.DateType(), False),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("sales", MONEY),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", RATE),
    T.StructField("profit", MONEY),
])

SALES_AUDIT_LOG = T.StructType([
    T.StructField("log_id", T.LongType(), False),
    T.StructField("row_id", T.LongType(), False),
    T.StructField("old_sales", MONEY),
    T.StructField("new_sales", MONEY),
    T.StructField("old_profit", MONEY),
    T.StructField("new_profit", MONEY),
    T.StructField("changed_at", T.TimestampNTZType(), False),
    T.StructField("changed_by", T.StringType(), False),
])

# The ten columns of an order line that a change may assign (all but row_id).
LINE_VALUE_COLUMNS = [f.name for f in SALES_ORDERS.fields if f.name != "row_id"]
LINE_COLUMNS = [f.name for f in SALES_ORDERS.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]

# Allowed values of the three checked text columns, exact text.
SHIP_MODES = ["Same Day", "First Class", "Second Class", "Standard Class"]
SEGMENTS = ["Consumer", "Corporate", "Home Office"]
CATEGORIES = ["Furniture", "Technology", "Office Supplies"]

DEFAULT_COUNTRY = "United States"


@dataclass(frozen=True)
class TableSpec:
    """Declared rules of one stored table, checked by ``operators.quality``."""

    name: str
    schema: T.StructType
    key: list[str]
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    domains: dict[str, list[str]] = field(default_factory=dict)
    max_length: dict[str, int] = field(default_factory=dict)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)


SPECS = {
    "regions": TableSpec(
        "regions", REGIONS, ["region_id"], ["region_id", "region_name"], ["region_name"],
        max_length={"region_name": 20, "country": 50}),
    "customers": TableSpec(
        "customers", CUSTOMERS, ["customer_id"], ["customer_id", "customer_name"],
        domains={"segment": SEGMENTS},
        max_length={"customer_id": 20, "customer_name": 50, "segment": 20, "city": 50,
                    "state": 50, "postal_code": 10},
        foreign_keys={"region_id": ("regions", "region_id")}),
    "products": TableSpec(
        "products", PRODUCTS, ["product_id"], ["product_id", "product_name"],
        domains={"category": CATEGORIES},
        max_length={"product_id": 20, "product_name": 200, "category": 30, "sub_category": 20}),
    "sales_orders": TableSpec(
        "sales_orders", SALES_ORDERS, ["row_id"], ["row_id", "order_id", "order_date"],
        domains={"ship_mode": SHIP_MODES},
        max_length={"order_id": 20, "ship_mode": 20, "customer_id": 20, "product_id": 20},
        foreign_keys={"customer_id": ("customers", "customer_id"),
                      "product_id": ("products", "product_id")}),
}

STAR_TABLES = ["regions", "customers", "products", "sales_orders"]


@dataclass(frozen=True)
class Tables:
    """The star tables (and optionally the audit log) as DataFrames."""

    regions: DataFrame | None = None
    customers: DataFrame | None = None
    products: DataFrame | None = None
    sales_orders: DataFrame | None = None
    sales_audit_log: DataFrame | None = None

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        return replace(self, **{name: df})

    def get(self, name: str) -> DataFrame:
        df = getattr(self, name)
        if df is None:
            raise KeyError(f"table {name} is not in this bundle")
        return df
