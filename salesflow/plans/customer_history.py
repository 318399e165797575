"""Customer history as a star schema, the difference of two extracts, and erasure of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.dates import month_start, parse_ymd
from salesflow.functions.money import cents, money_sum
from salesflow.operators import changes as ch
from salesflow.operators.joins import hot_keys, skew_join
from salesflow.operators.keys import keys_home, stored_keys
from salesflow.plans.customers import SCD_TYPE2_BUYERS_SQL, SNAPSHOT_VALID_FROM, cdc_apply_snapshot, with_version_as_of
from salesflow.plans.order_reports import LATEST_ORDERS_CTE, SQL_ORDER_DAY, current_lines
from salesflow.sinks.store import TableStore
from salesflow.sources.tables import read_table
from salesflow.workspace import run_folder

UNKNOWN_VERSION = -1


def customer_history_star(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Revenue by the customer's city when each order landed, product category and order month.

    Every version of a customer has a key of its own, given for good when the version is first seen: a late change adds a
    version with a new key and moves no other.  The dimension ``customer_versions`` and the fact ``orders``, whose lines point to
    the version valid when they landed (-1 for none), are replaced together in the ``warehouse`` folder.
    """
    home = f"{warehouse.rstrip('/') if warehouse else keys_home(spark, base)}/customer_history"
    store = TableStore(spark, home)
    versions = ch.scd_type2(read_table(spark, base, "buyers"), read_table(spark, base, "buyer_changes"), SNAPSHOT_VALID_FROM, with_seq=True)
    folder = run_folder(spark, "customer_history_star")
    versions.write.parquet(f"{folder}/versions")
    versions = spark.read.parquet(f"{folder}/versions")
    keys = stored_keys(f"{home}/version_keys", versions, ["customer_id", "seq"], "version_sk")
    dimension = store.write(versions.join(keys, ["customer_id", "seq"]))
    keyed = spark.read.parquet(f"{home}/{dimension['parts']['all']}")

    lines = current_lines(spark, base, "order_id", "customer_id", "ingested_at", "product_id", "order_date", "total_amount").select(
        "order_id", "customer_id", "ingested_at", "product_id", month_start(parse_ymd("order_date")).alias("month"),
        cents("total_amount").alias("amount"))
    lines.write.parquet(f"{folder}/lines")  # read three times below
    lines = spark.read.parquet(f"{folder}/lines")
    hot = hot_keys(read_table(spark, base, "purchases").select("customer_id"), "customer_id")
    known = with_version_as_of(lines.where(F.col("customer_id").isNotNull()), keyed, ["version_sk"], hot)
    fact = known.unionByName(lines.where(F.col("customer_id").isNull()), allowMissingColumns=True).select(
        "order_id", F.coalesce("_asof.version_sk", F.lit(UNKNOWN_VERSION)).alias("version_sk"), "product_id", "month", "amount")
    store.commit({"customer_versions": dimension, "orders": store.write(fact)})

    products = read_table(spark, base, "products").select("product_id", "category")
    # Few orders share a version, product and month, so summing by these first would only add a shuffle.
    return (skew_join(store.read("orders"), keyed.select("version_sk", "city"), "version_sk", "left").join(products, "product_id", "left")
            .groupBy("city", "category", "month").agg(money_sum("amount").alias("revenue"), F.count("*").alias("orders")))


CUSTOMER_HISTORY_STAR_SQL = f"""
WITH versions AS ({SCD_TYPE2_BUYERS_SQL}), {LATEST_ORDERS_CTE}
SELECT v.city, p.category, CAST(date_trunc('month', {SQL_ORDER_DAY}) AS DATE) AS month,
       CAST(COALESCE(SUM(CAST(round(CAST(total_amount AS DECIMAL(18,6)), 2) AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS revenue,
       COUNT(*) AS orders
FROM latest l LEFT JOIN versions v ON l.customer_id = v.customer_id AND v.valid_from <= l.ingested_at
     AND (v.valid_to IS NULL OR v.valid_to > l.ingested_at)
LEFT JOIN products p ON l.product_id = p.product_id
GROUP BY ALL
"""


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, values: list[str]) -> DataFrame:
    """The inserts, updates and deletes that turn extract ``old`` into ``new``; each holds a key once.

    An update lists in ``changed_columns`` which ``values`` differ, null being equal to null.
    """
    pairs = old.select(key, F.struct(*values).alias("o")).join(new.select(key, F.struct(*values).alias("n")), key, "full")
    changed = F.filter(F.array(*(F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in values)), lambda c: c.isNotNull())
    op = F.when(F.col("o").isNull(), "I").when(F.col("n").isNull(), "D").otherwise("U")
    return (pairs.withColumn("op", op).withColumn("changed_columns", F.when(F.col("op") == "U", changed))
            .where("op <> 'U' OR size(changed_columns) > 0")
            .select(key, "op", *(F.col(f"n.{c}").alias(c) for c in values), "changed_columns"))


def customer_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Change feed between the customer master and the customers after all changes, for sources without a change log."""
    return snapshot_diff(read_table(spark, base, "buyers"), cdc_apply_snapshot(spark, base), "customer_id", list(ch.ATTRIBUTES))


CUSTOMER_SNAPSHOT_DIFF_SQL = """
WITH c AS (SELECT DISTINCT customer_id, seq, op, customer_name, email, city, country FROM buyer_changes),
w AS (SELECT * FROM c QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1),
x AS (SELECT w.customer_id, b.customer_id IS NOT NULL AS was, w.op <> 'D' AS is_now, w.customer_name, w.email, w.city, w.country,
             list_filter([CASE WHEN w.customer_name IS DISTINCT FROM b.customer_name THEN 'customer_name' END,
                          CASE WHEN w.email IS DISTINCT FROM b.email THEN 'email' END,
                          CASE WHEN w.city IS DISTINCT FROM b.city THEN 'city' END,
                          CASE WHEN w.country IS DISTINCT FROM b.country THEN 'country' END], lambda v: v IS NOT NULL) AS diff
      FROM w LEFT JOIN buyers b USING (customer_id))
SELECT customer_id, CASE WHEN NOT was THEN 'I' WHEN NOT is_now THEN 'D' ELSE 'U' END AS op, customer_name, email, city, country,
       CASE WHEN was AND is_now THEN diff END AS changed_columns
FROM x WHERE (was OR is_now) AND NOT (was AND is_now AND len(diff) = 0)
"""
