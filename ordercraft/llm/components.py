"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.session import work_root


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the smallest node reachable.

    Each round links every node's larger neighbours to its smallest one, then does
    the same for the smaller neighbours, until only stars are left. The links never
    grow in number and stay distributed; each round is checkpointed to the
    shared folder, so a lost executor costs one round at most.
    """
    work_root(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u <> v").distinct().checkpoint())
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == mark:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
                    .union(edges.select("v", "v").distinct()))
        mark = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
                 .select("e.u", F.col("e.m").alias("v")).where("u <> v").distinct().checkpoint())
