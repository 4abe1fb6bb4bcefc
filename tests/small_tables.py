"""Small made-up star tables whose results can be worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ordercraft.schema import Tables


def d(text):
    return dt.date.fromisoformat(text)


def small_tables(spark):
    """Two customers named Ann, missing regions, segments and sales, and a line without customer or product."""
    regions = [(1, "East", "X"), (2, "West", "X")]
    customers = [("c1", "Ann", "Consumer", 1), ("c2", "Ann", "Consumer", 1), ("c3", "Bo", "Corporate", 2),
                 ("c4", "Cy", None, 2), ("c5", "Di", "Consumer", None)]
    products = [("p1", "Desk", "Furniture"), ("p2", "Lamp", "Furniture"), ("p3", "Phone", "Technology")]
    lines = [(1, "o1", "2023-01-05", "c1", "p1", "100.00", "20.00"), (2, "o1", "2023-01-05", "c1", "p3", "50.00", "-5.00"),
             (3, "o2", "2023-02-10", "c2", "p2", "50.00", "0.00"), (4, "o3", "2023-02-11", "c3", "p3", "300.00", "30.00"),
             (5, "o4", "2024-01-01", "c3", "p1", "200.00", "60.00"), (6, "o5", "2024-01-02", "c4", "p2", None, None),
             (7, "o6", "2024-01-03", "c5", "p1", "999.00", "1.00"), (8, "o7", "2024-03-01", "c9", "p9", "10.00", "1.00")]
    return Tables(
        regions=spark.createDataFrame(regions, "region_id long, region_name string, country string"),
        customers=spark.createDataFrame(
            [(i, n, s, "City", "State", "00001", r) for i, n, s, r in customers],
            "customer_id string, customer_name string, segment string, city string, state string, "
            "postal_code string, region_id long"),
        products=spark.createDataFrame(
            [(*p, "Sub") for p in products],
            "product_id string, product_name string, category string, sub_category string"),
        sales_orders=spark.createDataFrame(
            [(i, o, d(t), d(t), "First Class", c, p, s and D(s), 1, D("0.10"), q and D(q))
             for i, o, t, c, p, s, q in lines],
            "row_id long, order_id string, order_date date, ship_date date, ship_mode string, customer_id string, "
            "product_id string, sales decimal(10,4), quantity int, discount decimal(4,2), profit decimal(10,4)"))
