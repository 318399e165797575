"""Landed CSV files of any declared schema, and lossless CSV output, on small files made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import StructType

from salesflow.sinks import files
from salesflow.sources import landed


def test_csv_of_a_declared_schema(spark, tmp_path):
    (tmp_path / "stock.csv").write_text(
        'sku,amount,counted_on,shelf\n1,2.50,2024-03-05,"A, left"\nsku,amount,counted_on,shelf\n2,,,\n'
        'x,1.00,2024-03-05,B\n3,1.00,2024-02-31,B\n4,1.00\n')
    schema = StructType.fromDDL("sku int, amount decimal(9,2), counted_on date, shelf string")
    got = [tuple(row)[1:] for row in landed.read_declared_schema(spark, str(tmp_path), schema).orderBy("line_no").collect()]
    assert got == [
        (2, 1, Decimal("2.50"), dt.date(2024, 3, 5), "A, left", None),
        (4, 2, None, None, None, None),
        (5, None, None, None, None, "x,1.00,2024-03-05,B"),
        (6, None, None, None, None, "3,1.00,2024-02-31,B"),
        (7, None, None, None, None, "4,1.00")]


def test_csv_keeps_texts_that_look_like_null(spark, tmp_path):
    texts = ["\\N", "\\\\N", "N", "\\N\n", " \\N", "", None, 'a"b,c']
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    files.write_csv(rows, str(tmp_path / "out"))
    back = files.read_csv(spark, str(tmp_path / "out"), rows.schema).orderBy("n")
    assert [tuple(row) for row in back.collect()] == list(enumerate(texts))


def test_large_files_are_numbered_across_blocks(spark, tmp_path):
    # Made-up files with a byte-order mark, carriage returns, blank lines, no last line end, and nothing at all.
    files_ = {"a.csv": "﻿h\r\n" + "".join(f"{'x' * (k % 37)}{k}\n" for k in range(900)), "b.csv": "\n\n﻿é\nlast", "c.csv": "",
              "d.csv": "﻿one line", "e.csv": "\n"}
    for name, text in files_.items():
        (tmp_path / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        got = {(r.file_name, r.line_no): r.value for r in landed.read_text_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    lines = {name: text.removesuffix("\n").split("\n") if text else [] for name, text in files_.items()}
    assert got == {(name, n): line.removesuffix("\r") for name, own in lines.items() for n, line in enumerate(own, 1)}


def test_each_line_is_loaded_or_quarantined_or_says_nothing(spark, tmp_path):
    (tmp_path / "lines.json").write_text('{"name": " Ann "}\n[1]\n]\n\t\n{"name": "cut\n')
    (tmp_path / "array.json").write_text('[{"name": "Bo"}, 7, {"price": 3}]\n[1, 2]\n[]\n[{"name": "cut"}\n')
    (tmp_path / "pretty.json").write_text(' [\n{"name": "Cy"},\n5,\n ] \n')
    records, quarantine = landed.ingest_landing(spark, str(tmp_path))
    assert sorted((r.file_name, r.name or "", r.price) for r in records.collect()) == [
        ("array.json", "", 3), ("array.json", "Bo", None), ("lines.json", "Ann", None), ("pretty.json", "Cy", None)]
    assert sorted((r.file_name, r.line_no) for r in quarantine.collect()) == [
        ("array.json", 2), ("array.json", 4), ("lines.json", 2), ("lines.json", 5), ("pretty.json", 3)]
