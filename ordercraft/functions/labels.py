"""Business labels shared by the reports.

The thresholds are the project's own report rules:

- value segment on a money total: >= 5000 High Value, >= 1000 Mid Value, else Low Value
- recency segment on days since the last order: <= 30 Active, <= 90 Warm,
  <= 180 Cooling, else Inactive
- profit band of a line: > 500 High Profit, > 100 Medium Profit, > 0 Low Profit,
  = 0 Break Even, else Loss

The first rule that holds wins, and a NULL input falls through to the last label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_segment(total: Column) -> Column:
    return (F.when(total >= 5000, "High Value")
            .when(total >= 1000, "Mid Value")
            .otherwise("Low Value"))


def recency_segment(days: Column) -> Column:
    return (F.when(days <= 30, "Active")
            .when(days <= 90, "Warm")
            .when(days <= 180, "Cooling")
            .otherwise("Inactive"))


def profit_category(profit: Column) -> Column:
    return (F.when(profit > 500, "High Profit")
            .when(profit > 100, "Medium Profit")
            .when(profit > 0, "Low Profit")
            .when(profit == 0, "Break Even")
            .otherwise("Loss"))
