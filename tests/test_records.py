"""CSV records with line breaks in cells survive a read by many tasks."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import types as T

from ordercraft.sources.records import read_records

SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("Row ID", "Sub-Category", "note")])


def write(path, rows, encoding="utf-8", end="\n", header=SCHEMA.names):
    with open(path, "w", encoding=encoding, newline="") as file:
        out = csv.writer(file, lineterminator=end)
        out.writerow(header)
        out.writerows(rows)


def cells(records):
    rows = records.orderBy("record_no").collect()
    assert [r["record_no"] for r in rows] == list(range(1, len(rows) + 1))
    return [(r["source_file"], *(c or "" for c in r["cells"])) for r in rows]


@pytest.mark.parametrize("encoding", ["utf-8", "iso-8859-1"])
def test_blocks_that_start_inside_cells(spark, tmp_path, encoding):
    # Made-up cells; many span several lines and look like records of their own.
    pieces = ["a", "\n", "\r", "\r\n", '"', ",", " ", "\\", "\n\n", '1,2,"3"\n', "\xe9", "word "]
    seeded = random.Random(5)
    files = {}
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n"), ("c.csv", "\n")):
        files[name] = [(str(i), *("".join(seeded.choices(pieces, k=seeded.randint(0, 12))) for _ in range(2)))
                       for i in range(0 if name == "c.csv" else 400)]
        write(tmp_path / name, files[name], encoding, end)
    (tmp_path / "d.csv").write_text("")
    expected = [(name, *row) for name, rows in files.items() for row in rows]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        assert cells(read_records(spark, str(tmp_path), SCHEMA, encoding)) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_cell_longer_than_a_block(spark, tmp_path):
    rows = [("1", "x\n" * 3000, "end"), ("2", "", "last")]
    write(tmp_path / "long.csv", rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert cells(read_records(spark, str(tmp_path), SCHEMA)) == [("long.csv", *r) for r in rows]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_other_headers_are_refused(spark, tmp_path):
    write(tmp_path / "other.csv", [("1", "2", "3")], header=("Row ID", "note", "Sub-Category"))
    with pytest.raises(Exception, match="unexpected header in other.csv"):
        read_records(spark, str(tmp_path), SCHEMA).collect()
