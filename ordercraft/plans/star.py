"""Joins of the order lines to their dimensions.

Region belongs to the customer, not to the order, so a line reaches its region
through its customer. Every report join is inner: lines whose customer,
product or region is missing drop out of joined reports.

The join strategy is left to Catalyst and adaptive execution: a dimension is
broadcast when it measures small, otherwise a sort-merge join splits skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordercraft.schema import Tables


def customers_with_region(t: Tables, customer_cols: tuple[str, ...] = ()) -> DataFrame:
    """Customers inner-joined to their region: ``customer_id``, ``region_name`` and
    the requested customer columns."""
    regions = t.regions.select("region_id", "region_name")
    cols = ["customer_id", "region_id", *customer_cols]
    return t.customers.select(*dict.fromkeys(cols)).join(regions, "region_id", "inner").drop("region_id")


def lines_customers_regions(t: Tables, line_cols: tuple[str, ...],
                            customer_cols: tuple[str, ...] = (),
                            lines: DataFrame | None = None) -> DataFrame:
    """Lines joined to customer and region (inner)."""
    o = (lines if lines is not None else t.sales_orders).select(
        *dict.fromkeys(["customer_id", *line_cols]))
    return o.join(customers_with_region(t, customer_cols), "customer_id", "inner")


def star_lines(t: Tables, line_cols: tuple[str, ...], customer_cols: tuple[str, ...] = (),
               product_cols: tuple[str, ...] = ("category",),
               lines: DataFrame | None = None) -> DataFrame:
    """Lines joined to customer, region and product (all inner)."""
    o = lines_customers_regions(t, tuple(dict.fromkeys(["product_id", *line_cols])),
                                customer_cols, lines)
    p = t.products.select(*dict.fromkeys(["product_id", *product_cols]))
    return o.join(p, "product_id", "inner")


def lines_products(t: Tables, line_cols: tuple[str, ...],
                   product_cols: tuple[str, ...] = ("category",),
                   lines: DataFrame | None = None) -> DataFrame:
    """Lines joined to their product (inner)."""
    o = (lines if lines is not None else t.sales_orders).select(
        *dict.fromkeys(["product_id", *line_cols]))
    p = t.products.select(*dict.fromkeys(["product_id", *product_cols]))
    return o.join(p, "product_id", "inner")
