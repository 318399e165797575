"""Erasing customers from the master, the change feed and the order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.dedup import latest_per_key
from salesflow.operators.joins import skew_join
from salesflow.sinks.store import TableStore
from salesflow.sources.tables import read_table
from salesflow.workspace import run_folder

KEY = "customer_id"
#: Tables that hold customers, and whether their rows stay without the customer.
TABLES = {"buyers": False, "buyer_changes": False, "purchases": True}
#: Parts of each table by a hash of the customer, which tells in which files a customer can be.
PARTS = 64


def part_of_customer() -> Column:
    return F.pmod(F.xxhash64(KEY), F.lit(PARTS))


def erase_customers(store: TableStore, erased: DataFrame) -> None:
    """Erase the customers of ``erased`` from all tables of the store, in one step.

    Order lines stay for the accounts, without their customer.  Only parts that hold an erased customer are rewritten.
    Earlier versions still hold the customers until their folders are removed.
    """
    before = store.manifest()
    erased = erased.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    changed = {}
    for table, stays in TABLES.items():
        entry, rows = before["tables"][table], store.read(table, before["version"])
        parts = [str(row[0]) for row in rows.select(KEY).join(erased, KEY, "left_semi").select(part_of_customer()).distinct().collect()]
        if not parts:
            continue
        rows = store.read(table, before["version"], parts)
        # The part comes first: an order line without its customer stays where it was.
        rows = rows.withColumn("_part", part_of_customer())
        if stays:
            marked = skew_join(rows, erased.withColumn("_erased", F.lit(True)), KEY, "left")
            rows = marked.withColumn(KEY, F.when(F.col("_erased").isNull(), F.col(KEY))).select(rows.columns)
        else:
            rows = rows.join(erased, KEY, "left_anti").select(rows.columns)
        cleaned = store.write_parts(rows, F.col("_part"))
        changed[table] = {**entry, "parts": {**{k: v for k, v in entry["parts"].items() if k not in parts}, **cleaned["parts"]}}
    if changed:
        store.commit(changed, after=before)


def customer_erasure(spark: SparkSession, base: str, customers: list[int] | None = None, out: str | None = None) -> DataFrame:
    """Write copies of the three tables without ``customers``, else without all whose last change is a deletion.

    Returns the cleaned order lines.
    """
    store = TableStore(spark, out or run_folder(spark, "customer_erasure"))
    store.commit({table: store.write_parts(read_table(spark, base, table), part_of_customer()) for table in TABLES})
    if customers is None:
        changes = read_table(spark, base, "buyer_changes").select(KEY, "seq", "op")
        erased = latest_per_key(changes, KEY, "seq").where("op = 'D'")
    else:
        erased = spark.createDataFrame([(customer,) for customer in customers], f"{KEY} bigint")
    erase_customers(store, erased)
    return store.read("purchases")


CUSTOMER_ERASURE_SQL = """
WITH gone AS (SELECT customer_id FROM buyer_changes GROUP BY customer_id HAVING arg_max(op, seq) = 'D')
SELECT order_id, CASE WHEN customer_id NOT IN (SELECT customer_id FROM gone WHERE customer_id IS NOT NULL) THEN customer_id END AS customer_id,
       product_id, quantity, order_date, total_amount, ingested_at
FROM purchases
"""
