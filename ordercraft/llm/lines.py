"""Removal of boilerplate lines that recur across sites.

A line is boilerplate if it stands on many distinct sites and in varied
surroundings. Its sites are counted with HyperLogLog sketches, which merge by
aggregation; lines whose estimate is near the threshold are counted exactly. The
second condition spares documents that were copied from site to site: their lines
are widespread too, but always in the same place. Widespread lines that follow each
other are one block, and the surroundings of each reach to the lines around the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.names import set_aside
from ordercraft.session import work_root

SKETCH_BITS = 12
NEAR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)  # three standard errors of the sketch
EDGE = 0  # stands for what precedes and follows a text


def _line_hashes(text: Column) -> Column:
    """Hashes of the non-blank lines of a text, between two edges."""
    hashes = F.transform(F.split(text, "\n"), lambda line: F.xxhash64(F.trim(line)))
    edge = F.array(F.lit(EDGE).cast("bigint"))
    return F.concat(edge, F.filter(hashes, lambda line: line != F.xxhash64(F.lit(""))), edge)


def _blocks(lines: Column, wide: Column) -> Column:
    """The runs of ``wide`` lines in ``lines``, each with a hash of the run and the lines next to it."""
    others = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: ~F.array_contains(wide, F.get(lines, i)))
    runs = F.zip_with(F.slice(others, F.lit(1), F.size(others) - 1), F.slice(others, F.lit(2), F.size(others) - 1),
                      lambda above, below: F.struct(
                          F.slice(lines, above + 2, below - above - 1).alias("block"),
                          F.xxhash64(F.slice(lines, above + 1, below - above + 1)).alias("around")))
    return F.filter(runs, lambda run: F.size(run["block"]) > 0)


def boilerplate_lines(docs: DataFrame, min_sites: int, min_variety: int, id_col: str, text: str,
                      site: str) -> DataFrame:
    """``(_id, _hits)``: the hashes of the boilerplate lines of each document that has any."""
    hashed = docs.select(F.col(id_col).alias("id"), F.col(site).alias("site"),
                         _line_hashes(F.col(text)).alias("lines")).where("size(lines) > 2").checkpoint()
    lines = hashed.select("id", "site", F.explode("lines").alias("line")).where(F.col("line") != EDGE)
    # Every task sends on one small sketch a line, so a line that a third of all documents have is no large group.
    spread = lines.groupBy("line").agg(F.count("*").alias("n"), F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"))
    margin = max(1.0, NEAR * min_sites)
    spread = (spread.where(F.col("n") >= min_sites).select("line", F.hll_sketch_estimate("sketch").alias("sites"))
              .where(F.col("sites") >= min_sites - margin).checkpoint())
    near = spread.where(F.col("sites") <= min_sites + margin).select("line")
    counted = (lines.join(near, "line").select("line", "site").distinct().groupBy("line").agg(F.count("site").alias("sites"))
               .where(F.col("sites") >= min_sites).select("line"))
    wide = spread.where(F.col("sites") > min_sites + margin).select("line").union(counted)
    found = (lines.join(wide, "line").groupBy(F.col("id").alias("_id"))
             .agg(F.collect_set("line").alias("wide")).checkpoint())
    # Distinct surroundings, so copies of a text count once.
    varied = (hashed.join(found, F.col("id").eqNullSafe(F.col("_id")))
              .select(F.explode(_blocks(F.col("lines"), F.col("wide"))).alias("run"))
              .select(F.explode("run.block").alias("line"), "run.around").distinct()
              .groupBy("line").count().where(F.col("count") >= min_variety).select("line"))
    return (found.select("_id", F.explode("wide").alias("line")).join(varied, "line")
            .groupBy("_id").agg(F.collect_set("line").alias("_hits")))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, min_variety: int = 10,
                       id_col: str = "doc_id", text: str = "text", site: str = "source",
                       removed: str = "removed_lines", length: str | None = None) -> DataFrame:
    """``docs`` without the lines found on ``min_sites`` distinct sites or more.

    ``min_variety`` is the least number of distinct surroundings that such a line must
    have; copies of a text add none. Lines are compared without surrounding spaces; blank
    lines stay. ``removed`` counts the lines taken out of each row. Null texts
    stay null, a null site counts as no site, rows may repeat, ids may be null. ``length``
    names a column to set to the number of characters left.
    """
    work_root(docs.sparkSession)
    docs, restore = set_aside(docs, "_id", "_hits", "_kept")
    hits = boilerplate_lines(docs, min_sites, min_variety, id_col, text, site)
    parts = F.split(F.col(text), "\n")
    kept = F.filter(parts, lambda line: ~F.array_contains(F.col("_hits"), F.xxhash64(F.trim(line))))
    out = (docs.join(hits, F.col(id_col).eqNullSafe(F.col("_id")), "left")
            .withColumn("_kept", F.when(F.col("_hits").isNotNull(), kept))
            .withColumn(removed, F.coalesce(F.size(parts) - F.size("_kept"), F.lit(0)))
            .withColumn(text, F.when(F.col("_hits").isNotNull(), F.array_join("_kept", "\n"))
                        .otherwise(F.col(text)))
            .drop("_id", "_hits", "_kept"))
    return restore(out.withColumn(length, F.char_length(text).cast("bigint")) if length else out)
