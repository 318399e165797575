"""Reading landed sales files: raw lines, CSV with quoting, JSON in three layouts.

A landing folder holds uncompressed CSV and JSON export files of any size.
Spark reads a large file in blocks, one task each.  Lines are numbered within
their block; the number of lines in the blocks before gives the rest, so every
record keeps its file name and line number.  All parsing is done with built-in
expressions: CSV fields are tokenized with a regular expression that honors
double quotes, and JSON values are parsed into VARIANTs whose value types are
checked field by field.

File names come from a ``file_name`` partition column when the folder is
laid out as ``file_name=<name>/...``; otherwise they are the file paths
relative to the folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from salesflow import schemas
from salesflow.functions.orders_json import SALES_FIELDS, is_object, parsed_body, typed_field
from salesflow.functions.text import blank_to_null, strip_blanks
from salesflow.workspace import run_folder

# The header line of a landed sales CSV file.
CSV_HEADER = ",".join(schemas.SALES_FIELDS)
BYTE_ORDER_MARK = "\ufeff"
# One CSV field: a double-quoted field (doubled quotes inside) or unquoted text without commas or quotes.
# The repeats are possessive: a field or line of any length is read without backtracking.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
CSV_LINE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
CSV_FIELDS = rf",({_FIELD})"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _file_name(raw: DataFrame, root: str) -> Column:
    if "file_name" in raw.columns:
        return F.col("file_name").cast("string")
    prefix = root.rstrip("/") + "/"
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^file:(//)?", "")
    return F.when(path.startswith(prefix.replace("file:", "")), F.substring_index(path, prefix, -1)).otherwise(path)


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every landed file: ``file_name``, ``line_no`` (from 1), ``value`` and the file's ``layout``.

    A trailing carriage return is removed.  The layout follows from the first line that isn't blank: 'pretty' for a lone '[',
    'array' for other lines that start with one, else 'lines'.  An empty file has no lines.

    The lines are written once to the shared folder with the block they came from.  Numbers can't be told from a second
    reading of the files, since Spark may cut them differently when files or executors have come or gone.
    """
    folder = run_folder(spark, "landed-lines")
    raw = spark.read.text(root, lineSep="\n")
    raw.select(_file_name(raw, root).alias("file_name"), F.col("_metadata.file_path").alias("path"),
               F.col("_metadata.file_size").alias("file_size"), F.col("_metadata.file_block_start").alias("block"),
               F.monotonically_increasing_id().alias("row"), "value").write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")

    text = strip_blanks("value")
    layout = F.when(text == "[", "pretty").when(text.startswith("["), "array").otherwise("lines")
    blocks = lines.groupBy("path", "block").agg(
        F.min("row").alias("first_row"), F.count("*").alias("n"), F.sum(F.octet_length("value") + 1).alias("bytes"),
        F.first("file_size").alias("file_size"), F.min_by(layout, F.when(text != "", F.col("row"))).alias("layout"))
    whole = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Spark drops a byte-order mark; the three bytes are then missing from the lines (two when the last line has no end).
    blocks.select("path", "block", (F.col("first_row") - F.coalesce(F.sum("n").over(before), F.lit(0)) - 1).alias("shift"),
                  F.coalesce(F.first("layout", ignorenulls=True).over(whole), F.lit("lines")).alias("layout"),
                  (F.col("file_size") - F.sum("bytes").over(whole)).isin(2, 3).alias("marked")).write.parquet(f"{folder}/blocks")
    line_no = F.col("row") - F.col("shift")
    value = F.when(F.col("marked") & (line_no == 1), F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value"))
    return lines.join(spark.read.parquet(f"{folder}/blocks"), ["path", "block"]).select(
        "file_name", line_no.alias("line_no"), F.regexp_replace(value, "\r$", "").alias("value"), "layout")


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every landed file, headers and malformed lines included."""
    return landed_lines(spark, root).drop("layout")


def _unquote(field: Column) -> Column:
    inner = F.when(field.startswith('"'), F.regexp_replace(F.regexp_replace(field, r'^"|"$', ""), '""', '"')) \
        .otherwise(field)
    return F.when(inner != "", inner)


def csv_lines(landed: DataFrame, header: str = CSV_HEADER) -> DataFrame:
    """The lines of CSV files among ``landed`` lines, classified.

    Adds ``kind`` ('blank', 'header', 'data') and, for data lines, ``fields``
    (the unquoted fields, empty ones null) and ``field_count``; a data line
    whose quoting is broken has a null field list.  The first line of a file
    is a header, as is any line equal to ``header``.
    """
    lines = landed.where(F.col("file_name").endswith(".csv"))
    text = F.regexp_replace("value", "^" + BYTE_ORDER_MARK, "")
    kind = (F.when(strip_blanks("value") == "", F.lit("blank"))
            .when((F.col("line_no") == 1) | (text == header), F.lit("header"))
            .otherwise(F.lit("data")))
    # Each field is matched together with the comma before it, on the line with a comma prepended.
    raw_fields = F.when(F.col("value").rlike(CSV_LINE),
                        F.regexp_extract_all(F.concat(F.lit(","), F.col("value")), F.lit(CSV_FIELDS), 1))
    x = lines.withColumn("kind", kind).withColumn("_raw_fields", F.when(F.col("kind") == "data", raw_fields))
    return (x.withColumn("fields", F.transform("_raw_fields", _unquote))
            .withColumn("field_count", F.size("_raw_fields"))
            .drop("_raw_fields"))


def read_sales_csv(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of the landed CSV files with exactly six fields, as text columns."""
    x = csv_lines(landed_lines(spark, root)).where((F.col("kind") == "data") & (F.col("field_count") == len(schemas.SALES_FIELDS)))
    return x.select("file_name", "line_no",
                    *[F.get(F.col("fields"), i).alias(name) for i, name in enumerate(schemas.SALES_FIELDS)])


def declared_csv(landed: DataFrame, schema: StructType = schemas.SALES_RECORD) -> DataFrame:
    """Data lines of the CSV files among ``landed`` lines against a declared schema (the sales fields unless named), bad lines kept.

    A line is good when it has a field for each column and every field is
    empty or reads as its column's type; an integer is an optionally signed
    decimal number that fits.  Otherwise its columns are null and
    ``bad_record`` holds the line.
    """
    x = csv_lines(landed, ",".join(schema.names)).where(F.col("kind") == "data")
    typed = {}
    good = (F.col("field_count") == len(schema))
    for i, f in enumerate(schema.fields):
        v = F.get(F.col("fields"), i)
        typed[f.name] = v.try_cast(f.dataType)
        good = good & (v.isNull() | typed[f.name].isNotNull())
        if isinstance(f.dataType, IntegralType):
            good = good & (v.isNull() | v.rlike(INTEGER_TEXT))
    good = F.coalesce(good, F.lit(False))
    return x.select("file_name", "line_no",
                    *[F.when(good, c).alias(n) for n, c in typed.items()],
                    F.when(~good, F.col("value")).alias("bad_record"))


def read_declared_schema(spark: SparkSession, root: str, schema: StructType = schemas.SALES_RECORD) -> DataFrame:
    """Data lines of the landed CSV files in the columns of ``schema``, with those that don't fit in ``bad_record``."""
    return declared_csv(landed_lines(spark, root), schema)


def json_lines(landed: DataFrame) -> DataFrame:
    """The lines of JSON files among ``landed`` lines with their complete JSON objects.

    Left out are blank lines and those that hold nothing but array brackets.  Adds ``objects``, the line's objects as VARIANTs:
    all those of a one-line array, else one at most, and none when the line is cut off or holds something else.
    """
    text = strip_blanks("value")
    one = F.array(F.when(F.col("layout") == "pretty", F.regexp_replace(text, ",$", "")).otherwise(text))
    items = F.when(F.col("layout") != "array", one).when(parsed_body("value").isNotNull(), F.from_json("value", "array<string>"))
    return (landed.where(F.col("file_name").endswith(".json") & ~text.rlike(r"^[\[\]\s]*$"))
            .withColumn("objects", F.coalesce(F.filter(F.transform(items, parsed_body), is_object), F.array())))


def json_records(lines: DataFrame) -> DataFrame:
    """The objects of ``json_lines`` with typed fields, and their file and line."""
    x = lines.select("file_name", "line_no", F.explode("objects").alias("_v"))
    return x.select("file_name", "line_no", *[typed_field(F.col("_v"), f, SALES_FIELDS).alias(f) for f in schemas.SALES_FIELDS])


def read_sales_json(spark: SparkSession, root: str) -> DataFrame:
    """Sales records of the landed JSON files, typed by their JSON value types."""
    return json_records(json_lines(landed_lines(spark, root))).drop("line_no")


def ingest_landing(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(typed records, quarantined lines) of a landing folder.

    Records are the good CSV lines and the complete JSON objects, with text fields trimmed and blank text as null.  Every
    other line is quarantined with its file name, line number and text, unless it is blank, a CSV header or an array bracket.
    """
    landed = landed_lines(spark, root)
    csv, js = declared_csv(landed), json_lines(landed)
    records = csv.where(F.col("bad_record").isNull()).drop("bad_record").unionByName(json_records(js))
    records = records.select("file_name", "customer_id", *[blank_to_null(c).alias(c) for c in ("name", "city", "product")],
                             "price", "quantity")
    bad = csv.where(F.col("bad_record").isNotNull()).select("file_name", "line_no", F.col("bad_record").alias("line"))
    return records, bad.unionByName(js.where(F.size("objects") == 0).select("file_name", "line_no", F.col("value").alias("line")))


def load_staged_files(spark: SparkSession, landed_root: str, parquet_root: str) -> DataFrame:
    """One raw table from landed CSV and JSON files and Parquet till exports, with each row's source."""
    landed = landed_lines(spark, landed_root)
    csv = (declared_csv(landed).where(F.col("bad_record").isNull())
           .select(*schemas.SALES_FIELDS, F.col("file_name").alias("source_path"), F.lit("csv").alias("source_format")))
    js = json_records(json_lines(landed)).select(
        *schemas.SALES_FIELDS, F.col("file_name").alias("source_path"), F.lit("json").alias("source_format"))
    pq = spark.read.parquet(parquet_root).select(
        *schemas.SALES_FIELDS, F.col("_metadata.file_path").alias("source_path"), F.lit("parquet").alias("source_format"))
    return csv.unionByName(js).unionByName(pq)
