"""File sinks with explicit, lossless options.

Spark's CSV writer trims blanks and its reader cannot tell null from empty
text by default; ``LOSSLESS_CSV`` fixes both and keeps microsecond UTC timestamps.
Reading the files back with the same options and the declared schema returns
the rows unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# CSV options that make a write/read round trip exact: quotes doubled inside
# quoted fields, no trimming, null written as \N (so empty text, written as a
# quoted empty field, stays distinct from null), records may span lines,
# timestamps to the microsecond.  Text that is \N, after any more backslashes,
# is written with one more and read with one less.
LOSSLESS_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


class OverwriteOfSourceError(RuntimeError):
    """Raised before writing when an overwrite targets a folder the frame reads."""


def input_folders(df: DataFrame) -> list[str]:
    """Files and folders the frame's plan reads."""
    return [f.rstrip("/") for f in df.inputFiles()]


def guard_self_overwrite(df: DataFrame, path: str) -> None:
    """Refuse an overwrite of ``path`` when the frame reads from inside it."""
    target = path.rstrip("/")
    for f in input_folders(df):
        plain = f.replace("file://", "").replace("file:", "")
        t = target.replace("file://", "").replace("file:", "")
        if plain == t or plain.startswith(t + "/"):
            raise OverwriteOfSourceError(f"refusing to overwrite {path}: the frame reads from it")


def write(df: DataFrame, path: str, fmt: str, mode: str = "overwrite", options: dict | None = None,
          partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` in ``fmt``; overwrites of a folder the frame reads are refused first."""
    if mode == "overwrite":
        guard_self_overwrite(df, path)
    w = df.write.mode(mode).format(fmt).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def _replace_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    return df.select(*(F.regexp_replace(df[f.name], pattern, replacement).alias(f.name)
                       if isinstance(f.dataType, StringType) else df[f.name] for f in df.schema))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", max_records: int = 0) -> None:
    """Write CSV with ``LOSSLESS_CSV``; empty text is written as a quoted empty field.

    One task reads a whole file, as records may span lines; ``max_records`` a file (0: any number) lets many tasks share the reading.
    """
    write(_replace_texts(df, r"\A(\\+N)\z", r"\\$1"), path, "csv", mode,
          {**LOSSLESS_CSV, "emptyValue": '""', "maxRecordsPerFile": str(max_records)})


def csv_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Records of lossless CSV files as they stand there, with the files' metadata."""
    return spark.read.schema(schema).options(**LOSSLESS_CSV).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that ``write_csv`` was given."""
    return _replace_texts(csv_records(spark, path, schema), r"\A\\(\\+N)\z", "$1")


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    write(df, path, "json", mode, JSON_OPTIONS)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def write_json_arrays(df: DataFrame, path: str, max_records: int = 10_000, mode: str = "overwrite") -> None:
    """Write files that each hold one JSON array of at most ``max_records`` objects.

    Rows are numbered within each partition and grouped into shards of
    ``max_records``; each shard becomes one text line holding the array and
    is written to its own file.  Shards never span partitions, so no shuffle
    or global numbering is needed.
    """
    from pyspark.sql import Window
    cols = df.columns
    with_part = df.withColumn("_part", F.spark_partition_id())
    numbered = with_part.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_part").orderBy(F.monotonically_increasing_id())) - 1)
    shards = (numbered.withColumn("_shard", F.floor(F.col("_n") / F.lit(max_records)))
              .groupBy("_part", "_shard")
              .agg(F.to_json(F.collect_list(F.struct(*cols)), JSON_OPTIONS).alias("value")))
    shards.select("value").write.mode(mode).option("maxRecordsPerFile", 1).text(path)


def file_row_counts(spark: SparkSession, df_read: DataFrame) -> DataFrame:
    """Rows per data file of a frame read from files."""
    return (df_read.select(F.col("_metadata.file_path").alias("file_path"))
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("rows")))
