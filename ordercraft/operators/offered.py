"""Export lines offered to an order-line table that already has lines.

``check_offered_lines`` decides which lines may be inserted and why the others may
not; ``loaded_line_differences`` shows where the export corrects lines that a
reload leaves as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.schema import LINE_COLUMNS, LINE_VALUE_COLUMNS, SPECS, Tables
from ordercraft.sources.export import RAW, TEXT_LIMITS, TYPED_COLUMNS, blank_to_null, typed_with_text


def check_offered_lines(t: Tables, export: DataFrame) -> DataFrame:
    """Every export line with its typed line columns, ``broken_rules`` and ``inserted``.

    Lines are offered in ascending ``line_no``. A row id is taken by a line of the
    table or by the first offered line that breaks no other rule; refused lines do
    not take theirs.
    """
    spec = SPECS["sales_orders"]
    bad = F.col("bad_columns")
    typed = [c for c in LINE_COLUMNS if c in TYPED_COLUMNS]
    limited = [c for c in LINE_COLUMNS if c in TEXT_LIMITS]
    rules = [F.when(F.greatest(*[blank_to_null(F.col(RAW + c)).isNull() for c in spec.not_null]), F.lit("not_null")),
             F.when(F.arrays_overlap(bad, F.array(*map(F.lit, typed))), F.lit("type")),
             F.when(F.arrays_overlap(bad, F.array(*map(F.lit, limited))), F.lit("length"))]
    rules += [F.when(F.col(c).isNotNull() & ~F.col(c).isin(allowed), F.lit("domain"))
              for c, allowed in spec.domains.items()]
    lines = typed_with_text(export).select("line_no", *LINE_COLUMNS, F.array_compact(F.array(*rules)).alias("_own"))
    orphan = F.lit(False)
    for column, (parent, key) in spec.foreign_keys.items():
        known = t.get(parent).select(F.col(key).alias(column), F.lit(True).alias(f"_has_{column}"))
        lines = lines.join(known, column, "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(f"_has_{column}").isNull())
    taken = t.sales_orders.select("row_id", F.lit(True).alias("_taken"))
    lines = (lines.join(taken, "row_id", "left")
             .withColumn("_own", F.when(orphan, F.array_append("_own", F.lit("foreign_key"))).otherwise(F.col("_own"))))
    first = (lines.where((F.size("_own") == 0) & F.col("_taken").isNull())
             .groupBy("row_id").agg(F.min("line_no").alias("_first")))
    repeated = F.coalesce(F.col("_taken"), F.col("_first") < F.col("line_no"), F.lit(False))
    broken = F.when(repeated, F.array_append("_own", F.lit("duplicate_key"))).otherwise(F.col("_own"))
    return (lines.join(first, "row_id", "left")
            .withColumn("broken_rules", F.array_sort(F.array_distinct(broken)))
            .select("line_no", *LINE_COLUMNS, "broken_rules", (F.size("broken_rules") == 0).alias("inserted")))


def loaded_line_differences(lines: DataFrame, export: DataFrame) -> DataFrame:
    """Columns in which a loaded line differs from the first export line of its row id.

    Empty text counts as NULL and NULL equals NULL; a cell that cannot be typed
    differs from every loaded value.
    """
    cells = typed_with_text(export).where(F.col("row_id").isNotNull())
    content = F.struct("line_no", "bad_columns", *LINE_VALUE_COLUMNS, *[RAW + c for c in LINE_VALUE_COLUMNS])
    offered = cells.groupBy("row_id").agg(F.min_by(content, "line_no").alias("_new"))
    found = []
    for c in LINE_VALUE_COLUMNS:
        loaded = F.col(c) if c in TYPED_COLUMNS else blank_to_null(F.col(c))
        differs = ~F.col(f"_new.{c}").eqNullSafe(loaded)
        if c in TYPED_COLUMNS:
            differs = differs | F.array_contains("_new.bad_columns", c)
        found.append(F.when(differs, F.struct(F.lit(c).alias("column_name"),
                                              blank_to_null(F.col(f"_new.{RAW}{c}")).alias("export_value"))))
    return (lines.select(*LINE_COLUMNS).join(offered, "row_id")
            .select("row_id", F.col("_new.line_no").alias("line_no"), F.explode(F.array_compact(F.array(*found))).alias("_d"))
            .select("row_id", "_d.column_name", "line_no", "_d.export_value"))
