"""Declared schemas of the raw retail tables, as landed."""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PURCHASES = _schema(
    ("order_id", LongType()), ("customer_id", LongType()), ("product_id", LongType()),
    ("quantity", LongType()), ("order_date", StringType()), ("total_amount", DoubleType()),
    ("ingested_at", TimestampType()))

RECEIPTS = _schema(
    ("customer_id", LongType()), ("name", StringType()), ("city", StringType()), ("product", StringType()),
    ("price", LongType()), ("quantity", LongType()), ("sold_at", TimestampType()),
    ("source_file", StringType()))

BUYERS = _schema(
    ("customer_id", LongType()), ("customer_name", StringType()), ("email", StringType()),
    ("city", StringType()), ("country", StringType()), ("created_date", StringType()))

PRODUCTS = _schema(
    ("product_id", LongType()), ("product_name", StringType()), ("category", StringType()),
    ("price", DoubleType()))

BUYER_CHANGES = _schema(
    ("seq", LongType()), ("customer_id", LongType()), ("op", StringType()), ("changed_at", TimestampType()),
    ("customer_name", StringType()), ("email", StringType()), ("city", StringType()),
    ("country", StringType()), ("landed_at", TimestampType()))

API_LANDING = _schema(
    ("request_id", LongType()), ("attempt", IntegerType()), ("endpoint", StringType()),
    ("requested_at", TimestampType()), ("status", IntegerType()), ("body", StringType()))

STAFF = _schema(
    ("id", LongType()), ("name", StringType()), ("age", LongType()), ("city", StringType()),
    ("salary", DoubleType()), ("manager_id", LongType()))

LANDED_LINES = _schema(("file_name", StringType()), ("line_no", LongType()), ("line", StringType()))

# Fields of one landed sales record, in file order.
SALES_FIELDS = ("customer_id", "name", "city", "product", "price", "quantity")

SALES_RECORD = _schema(
    ("customer_id", LongType()), ("name", StringType()), ("city", StringType()), ("product", StringType()),
    ("price", LongType()), ("quantity", LongType()))

TABLES = {
    "purchases": PURCHASES,
    "receipts": RECEIPTS,
    "buyers": BUYERS,
    "products": PRODUCTS,
    "buyer_changes": BUYER_CHANGES,
    "api_landing": API_LANDING,
    "staff": STAFF,
    "landed_lines": LANDED_LINES,
}
