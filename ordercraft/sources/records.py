"""CSV records whose quoted cells may span lines, read by many tasks a file.

A reader that starts in the middle of a file cannot see whether a line break ends a
record or belongs to a cell. That depends only on whether the number of quotes
before it is even, as quotes inside cells are doubled. So the file is read as plain
lines, in blocks; each block counts its quotes, a table with one row per block adds
them up over the file, and every line then knows whether it starts a record. Only
the lines of records that do span lines are brought together.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def file_name(files: DataFrame) -> Column:
    """The ``source_file`` of a scan: that of the folder layout where there is one, else the file's name."""
    name = F.col("_metadata.file_name")
    return F.coalesce(F.col("source_file"), name) if "source_file" in files.columns else name


def _block_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines as stored, with the number of quotes that stand before each in its file block."""
    # The text reader hands on the bytes between line feeds as they are, in any encoding that extends ASCII.
    files = spark.read.option("lineSep", "\n").text(path)
    line = F.col("value").cast("binary")
    # Latin-1 maps every byte to one character, so quotes can be counted whatever the encoding.
    marks = F.length(F.regexp_replace(F.decode(line, "ISO-8859-1"), '[^"]', ""))
    lines = files.select(line.alias("line"), marks.cast("bigint").alias("quotes"), file_name(files).alias("source_file"),
                         F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("seq"))
    # A scan task reads a block from front to back; a block is as large as a scan task's input at most.
    before = Window.partitionBy("source_file", "path", "block").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1)
    return (lines.withColumn("before", F.coalesce(F.sum("quotes").over(before), F.lit(0)))
            .withColumn("blank", F.col("line").isin(F.lit(b""), F.lit(b"\r"))))


def read_records(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8") -> DataFrame:
    """``(record_no, source_file, cells)`` for each record of the CSV files under ``path``.

    ``cells`` is a struct of ``schema``. Every file starts with a header, which must name
    the columns of ``schema`` in order. ``record_no`` counts from 1 over all files, by
    file name and position. Empty lines between records are skipped. Quotes stand only
    around cells or doubled within quoted ones; ``encoding`` must extend ASCII.
    """
    lines = _block_lines(spark, path)
    where = ["source_file", "path", "block"]
    odd = F.col("before") % 2
    blocks = lines.groupBy(where).agg(
        F.sum("quotes").alias("all_quotes"),
        F.count_if((odd == 0) & ~F.col("blank")).alias("even_starts"),
        F.count_if((odd == 1) & ~F.col("blank")).alias("odd_starts"))
    # One row per file block from here on to the join.
    in_file = Window.partitionBy("source_file", "path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(where)
    blocks = blocks.withColumn("inside", F.coalesce(F.sum("all_quotes").over(in_file), F.lit(0)) % 2)
    blocks = blocks.withColumn("starts", F.when(F.col("inside") == 0, F.col("even_starts")).otherwise(F.col("odd_starts")))
    first = (F.col("starts") > 0) & (F.coalesce(F.sum("starts").over(in_file), F.lit(0)) == 0)
    blocks = blocks.withColumn("first", first.cast("bigint"))
    blocks = blocks.select(
        *where, "inside",
        (F.sum("starts").over(every) - F.col("starts")).alias("offset"),
        F.sum("first").over(every).alias("headers"))
    blocks = blocks.withColumn("header", F.min("offset").over(Window.partitionBy("source_file", "path")) + 1)

    position = Window.partitionBy(where).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = (F.col("before") + F.col("inside")) % 2 == 0
    lines = (lines.join(blocks, where).withColumn("opens", opens).where(~(F.col("opens") & F.col("blank")))
             .withColumn("record", F.col("offset") + F.sum(F.col("opens").cast("bigint")).over(position))
             .withColumn("whole", F.col("opens") & (F.col("quotes") % 2 == 0)))
    key = ["record", "header", "headers", "source_file"]
    parts = F.transform(F.array_sort(F.collect_list(F.struct("block", "seq", "line"))), lambda part: part["line"])
    text = F.decode(F.col("line"), encoding)
    spanning = (lines.where(~F.col("whole")).withColumn("line", text).groupBy(key)
                .agg(F.array_join(parts, "\n").alias("text")))
    records = lines.where("whole").select(*key, text.alias("text")).unionByName(spanning)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    records = records.withColumn("cells", F.from_csv(F.regexp_replace("text", r"\r\z", ""), columns, CSV_OPTIONS))
    named = reduce(and_, [F.col("cells")[f.name].eqNullSafe(F.lit(f.name)) for f in schema])
    wrong = F.raise_error(F.concat(F.lit("unexpected header in "), F.col("source_file"))).cast("boolean")
    data = F.when(F.col("record") > F.col("header"), True).when(named, False).otherwise(wrong)
    return records.where(data).select((F.col("record") - F.col("headers")).alias("record_no"), "source_file", "cells")
