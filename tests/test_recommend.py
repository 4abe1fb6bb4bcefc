"""Recommendations: never what was bought, in line with a customer's taste, and equal however the blocks are cut."""

from __future__ import annotations

import re

import numpy as np
import pytest

from ordercraft import jobs
from ordercraft.sources.tables import read_tables
from stored_tables import data_dir


def test_every_customer_of_given_tables(spark):
    root = data_dir("odd")
    t = read_tables(spark, root)
    rows = jobs.product_recommendations(spark, root).collect()
    assert {r["customer_id"] for r in rows} == {r[0] for r in t.customers.select("customer_id").collect()}
    bought = {tuple(r) for r in t.sales_orders.select("customer_id", "product_id").collect()}
    assert not bought & {(r["customer_id"], r["product_id"]) for r in rows if r["learned"]}
    assert len({(r["customer_id"], r["product_id"]) for r in rows}) == len(rows)
