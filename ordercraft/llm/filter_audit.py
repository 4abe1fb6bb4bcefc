"""What each document filter removes, alone and in every order with the others.

Spark counts the documents of each part of the corpus by which filters they fail. One
walk over all sets of filters in Gray-code order then switches a single filter at a
time: each count keeps how many switched-on filters it fails, and the survivors change
only where that number leaves or reaches zero. The stored survivors of every set give
each step of each order as a difference.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What is left of ``counts`` (a row for each of ``masks``) under every set of filters."""
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    states[0] = alive = counts.sum(axis=0)
    failures, switched = np.zeros(len(masks), np.int64), 0
    for turn in range(1, 1 << filters):
        bit = turn & -turn
        switched ^= bit
        fails = masks & bit > 0
        before = failures == 0
        failures[fails] += 1 if switched & bit else -1
        after = failures == 0
        alive = alive + counts[after & ~before].sum(axis=0) - counts[before & ~after].sum(axis=0)
        states[switched] = alive
    return states


def order_steps(states: np.ndarray, names: Sequence[str]) -> pd.DataFrame:
    """Each step of each order of the filters, from the survivors of every set."""
    size, every = len(names), len(states) - 1
    removed = {(s, f): states[s] - states[s | 1 << f] for f in range(size) for s in range(every + 1) if not s >> f & 1}
    shapley = [sum(factorial(s.bit_count()) * factorial(size - 1 - s.bit_count()) * int(gone[0])
                   for (s, g), gone in removed.items() if g == f) for f in range(size)]
    rows = []
    for order in permutations(range(size)):
        done = 0
        for step, f in enumerate(order, 1):
            gone, good, toxic = map(int, removed[done, f])
            done |= 1 << f
            rows.append(("".join(names[g] for g in order), step, int(states[done][0]), gone,
                         int(removed[0, f][0]) - gone, int(removed[every ^ 1 << f, f][0]), good, toxic, shapley[f]))
    return pd.DataFrame(rows, columns=["filter_order", "step", *STEP_COUNTS])


def failure_counts(docs: DataFrame, labels: DataFrame, failures: Sequence[Column], part: str, id_col: str,
                   text: str) -> DataFrame:
    """``(part, mask, documents, good, toxic)``: documents by the filters they fail.

    Bit k of ``mask`` stands for ``failures[k]``, the bit after them for a text that a row
    with a smaller id has too. Rows with equal texts are counted before they meet, so a
    text with very many copies is a few rows.
    """
    def flag(condition: Column) -> Column:
        return F.coalesce(F.max(condition), F.lit(False))

    body = F.coalesce(F.col(text), F.lit(""))
    mask = sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(failures)), F.lit(0))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.md5(body.cast("binary"))).alias("digest"), mask.alias("mask"))
    known = (labels.groupBy(F.col(id_col).alias("id"))
             .agg(flag(F.col("quality") == 1).alias("good"), flag(F.col("toxic") == 1).alias("toxic")))
    alike = ["digest", "part", "mask", "good", "toxic"]
    same_id = (rows.join(known, "id", "left").fillna(False, ["good", "toxic"])
               .groupBy("id", *alike).agg(F.count("*").alias("n")))
    # A row without an id comes after all others.
    rank = F.struct(F.col("id").isNull().alias("last"), "id")
    texts = same_id.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct(rank.alias("rank"), "n")).alias("first"))
    is_first = F.col("first.rank") == F.min("first.rank").over(Window.partitionBy("digest"))
    texts = texts.withColumn("firsts", F.when(is_first, F.col("first.n")).otherwise(0))
    split = F.array(F.struct(F.col("mask"), F.col("firsts").alias("n")),
                    F.struct((F.col("mask") + (1 << len(failures))).alias("mask"), (F.col("n") - F.col("firsts")).alias("n")))
    return (texts.select("part", "good", "toxic", F.explode(split).alias("cell")).groupBy("part", "cell.mask")
            .agg(F.sum("cell.n").alias("documents"), F.sum(F.when(F.col("good"), F.col("cell.n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("cell.n")).otherwise(0)).alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], repeats: str, part: str = "lang",
                  id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each part, order of the filters and step.

    ``filters`` names the conditions under which a document fails; the filter ``repeats``
    fails those whose text a row with a smaller id has too. ``labels`` marks good
    (``quality`` 1) and ``toxic`` (1) documents; those it doesn't list are neither.

    Columns: ``part`` (a null one is the empty string), ``filter_order``, ``step`` and the
    counts within the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (the
    filter fails them, an earlier one removed them), ``unique_fails`` (no other filter fails
    them), ``good_lost`` and ``toxic_lost`` (labelled, removed by the step) and ``shapley``
    (removed by the filter, summed over all orders).

    A condition that is null doesn't fail. Null and empty texts are equal. Rows that repeat
    an id don't fail ``repeats`` for each other's sake; of rows without id, those with a text
    that has an id fail it. Other columns are ignored; an empty table has no parts.
    """
    names = [*filters, repeats]

    def walk(part: tuple[str], cells: pd.DataFrame) -> pd.DataFrame:
        states = survivors(cells["mask"].to_numpy(), cells[["documents", "good", "toxic"]].to_numpy(), len(names))
        steps = order_steps(states, names)
        steps.insert(0, "part", part[0])
        return steps

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in STEP_COUNTS)
    counts = failure_counts(docs, labels, [*filters.values()], part, id_col, text)
    return counts.groupBy("part").applyInPandas(walk, schema)
