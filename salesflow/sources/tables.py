"""Reading the raw tables of a landing folder.

Each raw table is Parquet under ``<base>/<name>.parquet``.  The reader keeps
the scan lazy so Catalyst can push filters and prune columns into it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from salesflow import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such path; any other error is raised.

    With a ``schema``, a folder without files is an empty table.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``base``, columns in declared order."""
    df = spark.read.parquet(table_path(base, name))
    declared = schemas.TABLES.get(name)
    if declared is not None:
        df = df.select(*[f.name for f in declared.fields])
    return df
