"""Loading landed CSV files of several tables, each against its own schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType

from salesflow import schemas
from salesflow.functions.dates import parse_ymd
from salesflow.sinks import files
from salesflow.sinks.store import WHOLE, TableStore

REJECTED = "rejected_records"


def _with_dates(schema: StructType, *dates: str) -> StructType:
    return StructType([StructField(f.name, DateType() if f.name in dates else f.dataType) for f in schema])


#: The tables that land as CSV, with their text dates as dates.
CSV_TABLES = {
    "buyers": _with_dates(schemas.BUYERS, "created_date"), "products": schemas.PRODUCTS,
    "purchases": _with_dates(schemas.PURCHASES, "order_date"), "receipts": schemas.RECEIPTS, "staff": schemas.STAFF}


def typed_field(text: Column, kind: DataType) -> Column:
    """A field's text as its declared type, or null if it doesn't fit; dates read as year, month and day."""
    if isinstance(kind, StringType):
        return text
    return parse_ymd(text) if isinstance(kind, DateType) else text.try_cast(kind)


def load_csv_tables(store: TableStore, landed: dict[str, str], declared: dict[str, StructType]) -> DataFrame:
    """Load the CSV files in the folders ``landed`` into one typed table each, by the ``declared`` schemas.

    Fields may hold line breaks.  A record with a field that doesn't fit its type isn't loaded: it goes to the table
    ``rejected_records`` with its table's name and its fields as text.  All tables are replaced in one step.  Returns for each
    table the records loaded and rejected, and the nulls over all columns of the loaded ones.
    """
    spark, tables, rejects = store.spark, {}, {}
    for name, folder in landed.items():
        schema = declared[name]
        texts = files.read_csv(spark, folder, StructType([StructField(f.name, StringType()) for f in schema]))
        typed = F.struct(*(typed_field(F.col(f.name), f.dataType).alias(f.name) for f in schema))
        checked = texts.select(F.struct("*").alias("fields"), typed.alias("typed"))
        good = reduce(Column.__and__, (F.col(f"fields.{c}").isNull() | F.col(f"typed.{c}").isNotNull() for c in schema.names))
        texts_by_name = F.map_from_arrays(F.array(*map(F.lit, schema.names)), F.array(*(F.col(f"fields.{c}") for c in schema.names)))
        # The files are parsed once, and their records are parted while they are written.
        parted = store.write(checked.select("typed.*", F.when(~good, texts_by_name).alias("_texts"), good.alias("_fits")), partition_by=["_fits"])
        folder = parted["parts"][WHOLE]
        fitting = [part for part in store.files.names(f"{store.root}/{folder}") if part == "_fits=true"]
        tables[name] = {**parted, "schema": checked.select("typed.*").schema.json(), "parts": {part: f"{folder}/{part}" for part in fitting}}
        misfits = spark.read.schema("_texts map<string, string>, _fits boolean").parquet(f"{store.root}/{folder}").where("NOT _fits")
        entry = store.write(misfits.select(F.lit(name).alias("table_name"), F.col("_texts").alias("fields")))
        rejects[name] = entry["parts"][WHOLE]
    store.commit({**tables, REJECTED: {**entry, "parts": rejects}})

    rejected = store.read(REJECTED).groupBy("table_name").agg(F.count("*").alias("rejected"))
    loaded = [store.read(name).agg(F.count("*").alias("loaded"), F.coalesce(F.sum(reduce(
        Column.__add__, (F.col(c).isNull().cast("bigint") for c in declared[name].names))), F.lit(0)).alias("null_fields"))
        .select(F.lit(name).alias("table_name"), "loaded", "null_fields") for name in landed]
    return reduce(DataFrame.unionAll, loaded).join(rejected, "table_name", "left").select(
        "table_name", "loaded", F.coalesce("rejected", F.lit(0)).alias("rejected"), "null_fields")
