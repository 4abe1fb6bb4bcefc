"""The raw flat order export: its text schema, the CSV reader and typing.

The export is read as text with a declared schema (no inference), then every
cell is typed by built-in expressions: a regular expression decides whether
the text has the allowed form, and ``try_cast`` / ``try_to_date`` decide
whether the value fits its type. Cells that fail become NULL and are named in
``bad_columns``, so validation and loading see the same typed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordercraft.sources.records import file_name, read_records

# File columns of the export, in file order.
FILE_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name", "sales", "quantity",
    "discount", "profit",
]

# CSV header of each file column.
CSV_HEADERS = {
    "row_id": "Row ID", "order_id": "Order ID", "order_date": "Order Date",
    "ship_date": "Ship Date", "ship_mode": "Ship Mode", "customer_id": "Customer ID",
    "customer_name": "Customer Name", "segment": "Segment", "country": "Country",
    "city": "City", "state": "State", "postal_code": "Postal Code", "region": "Region",
    "product_id": "Product ID", "category": "Category", "sub_category": "Sub-Category",
    "product_name": "Product Name", "sales": "Sales", "quantity": "Quantity",
    "discount": "Discount", "profit": "Profit",
}

EXPORT_TEXT_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), False), T.StructField("source_file", T.StringType(), False)]
    + [T.StructField(c, T.StringType()) for c in FILE_COLUMNS])

# Character limits of the text columns, from the star schema's declared widths.
TEXT_LIMITS = {
    "order_id": 20, "customer_id": 20, "product_id": 20, "ship_mode": 20, "segment": 20,
    "sub_category": 20, "region": 20, "customer_name": 50, "city": 50, "state": 50,
    "postal_code": 10, "category": 30, "product_name": 200,
}

# Typed (non-text) columns and their target types.
TYPED_COLUMNS = {
    "row_id": "bigint", "order_date": "date", "ship_date": "date", "sales": "decimal(10,4)",
    "quantity": "int", "discount": "decimal(4,2)", "profit": "decimal(10,4)",
}

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
MDY_TEXT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def read_export_csv(spark: SparkSession, path: str, encoding: str = "UTF-8",
                    line_breaks: bool = False) -> DataFrame:
    """Read export CSV files (one per month, with a header) as text.

    Every cell is read as a string against the declared header; ``source_file``
    is the file's name (or the ``source_file=`` folder the file sits in, as
    ``write_export_csv`` lays files out) and ``line_no`` numbers the lines over
    all files in (file name, position in file) order. Quoted fields with
    doubled quotes are read as one value. With ``line_breaks`` they may span lines
    (see ``sources.records``); large files are read by many tasks either way.
    """
    schema = T.StructType([T.StructField(CSV_HEADERS[c], T.StringType()) for c in FILE_COLUMNS])
    if line_breaks:
        found = read_records(spark, path, schema, encoding)
        cells = [F.col("cells")[CSV_HEADERS[c]].alias(c) for c in FILE_COLUMNS]
        return found.select(F.col("record_no").alias("line_no"), "source_file", *cells)
    raw = (spark.read.schema(schema)
           .option("header", True).option("encoding", encoding)
           .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
           .option("enforceSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    raw = raw.select(
        *[F.col(f"`{CSV_HEADERS[c]}`").alias(c) for c in FILE_COLUMNS],
        file_name(raw).alias("source_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"))
    return number_lines(raw).select("line_no", "source_file", *FILE_COLUMNS)


def number_lines(raw: DataFrame) -> DataFrame:
    """``line_no`` over all files in (source_file, path, block, position) order.

    A scan task reads each file block front to back, so within a block the
    generated ``_seq`` grows with the position. One small table with a row per
    block (its first ``_seq`` and its line count) gives every block its offset;
    a line's number is that offset plus its position in the block. The lines
    themselves are never shuffled; the block table is joined back (broadcast
    when adaptive execution measures it small).
    """
    blocks = (raw.groupBy("source_file", "_path", "_block")
              .agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")))
    # One row per file block.
    before = Window.orderBy("source_file", "_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (raw.join(blocks, ["source_file", "_path", "_block"])
            .withColumn("line_no", (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint"))
            .drop("_path", "_block", "_seq", "_first", "_offset"))


def write_export_csv(export: DataFrame, path: str) -> None:
    """Write export lines as CSV files with headers, one folder per source file,
    lines in ``line_no`` order."""
    out = export.select("source_file", "line_no",
                        *[F.col(c).alias(CSV_HEADERS[c]) for c in FILE_COLUMNS])
    (out.repartition("source_file").sortWithinPartitions("source_file", "line_no").drop("line_no")
     .write.mode("errorifexists").partitionBy("source_file")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").csv(path))


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def typed_cell(name: str, text: Column) -> Column:
    kind = TYPED_COLUMNS[name]
    if kind == "bigint":
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    if kind == "int":
        wide = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("decimal(38,18)"))
        return F.when(wide == F.floor(wide), wide.try_cast("int"))
    if kind == "date":
        m = F.regexp_extract(text, MDY_TEXT, 1)
        d = F.regexp_extract(text, MDY_TEXT, 2)
        y = F.regexp_extract(text, MDY_TEXT, 3)
        iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
        return F.when(text.rlike(MDY_TEXT), F.try_to_date(iso, "yyyy-MM-dd"))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(kind))


RAW = "_raw_"


def typed_with_text(export: DataFrame) -> DataFrame:
    """Typed cells, ``bad_columns`` and the original text of every file column
    (as ``_raw_<column>``).

    Each cell is parsed once: the first projection types the cells, the second
    compares typed values with their text, so neither repeats the parsing.
    """
    raw = export.select("line_no", "source_file", *[F.col(c).alias(RAW + c) for c in FILE_COLUMNS])
    cells = []
    for c in FILE_COLUMNS:
        text = blank_to_null(F.col(RAW + c))
        cells.append((typed_cell(c, text) if c in TYPED_COLUMNS else text).alias(c))
    typed = raw.select("*", *cells)
    bad = []
    for c in sorted(FILE_COLUMNS):   # names in sorted order, so the list needs no sort
        text = blank_to_null(F.col(RAW + c))
        if c in TYPED_COLUMNS:
            bad.append(F.when(text.isNotNull() & F.col(c).isNull(), F.lit(c)))
        elif c in TEXT_LIMITS:
            bad.append(F.when(F.length(F.col(c)) > TEXT_LIMITS[c], F.lit(c)))
    return typed.select("*", F.array_compact(F.array(*bad)).alias("bad_columns"))


def conform_export(export: DataFrame) -> DataFrame:
    """Type every export line; ``bad_columns`` names the cells that failed.

    Text stays exactly as given ('' becomes NULL). A typed cell that does not
    parse or fit becomes NULL; text longer than its column's limit is kept but
    named. Narrow projections only: no shuffle, one pass.
    """
    return typed_with_text(export).select("line_no", "source_file", *FILE_COLUMNS, "bad_columns")


def file_month(source_file: Column) -> Column:
    """The first day of the month named by ``orders_YYYY_MM.csv``."""
    ym = F.regexp_extract(source_file, r"(\d{4})_(\d{2})", 0)
    return F.try_to_date(F.concat(F.regexp_replace(ym, "_", "-"), F.lit("-01")), "yyyy-MM-dd")

