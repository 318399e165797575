"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.plans.order_reports import LATEST_ORDERS_CTE, current_lines

GUEST = 1  # the account shared by everyone who buys without one
#: Products of a customer that one task pairs with each other.
WIDTH = 256


def item_pairs(owned: DataFrame, owner: str, item: str, width: int = WIDTH) -> DataFrame:
    """Number of owners of both items, for each pair (``item_a`` < ``item_b``) that someone has; ``owned`` has no repeats.

    The items of an owner with more than ``width`` are dealt out to groups by hash, and each two groups meet in a cell of
    their own.  However many items an owner has, a cell holds about 2 * width, and each pair arises in one cell only.
    """
    many = owned.groupBy(owner).agg(F.ceil(F.count("*") / width).cast("int").alias("groups")).where("groups > 1")
    dealt = owned.join(many, owner, "left").withColumn("groups", F.coalesce("groups", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64(item), F.col("groups")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    cells = dealt.groupBy(owner, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(item).alias("item"), F.col("own")))).alias("items"))
    pairs = cells.select("low", "high", "items", F.posexplode("items").alias("at", "a")).select(
        "low", "high", "a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    return (pairs.where("low = high OR a.own <> b.own").groupBy(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"))
            .agg(F.count("*").alias("both")))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products with the customers who bought both, and how much more often than by chance (``lift``).

    The guest account and order lines without a customer are left out.
    """
    bought = (current_lines(spark, base, "customer_id", "product_id")
              .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("customer_id") != GUEST)).distinct())
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    total = bought.select(F.count_distinct("customer_id").alias("n"))
    return (item_pairs(bought, "customer_id", "product_id")
            .join(buyers.select(F.col("product_id").alias("item_a"), F.col("buyers").alias("buyers_a")), "item_a")
            .join(buyers.select(F.col("product_id").alias("item_b"), F.col("buyers").alias("buyers_b")), "item_b")
            .join(F.broadcast(total))  # one row
            .select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("both").alias("buyers_both"),
                    "buyers_a", "buyers_b", (F.col("both").cast("double") * F.col("n") / (F.col("buyers_a") * F.col("buyers_b"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {LATEST_ORDERS_CTE},
b AS (SELECT DISTINCT customer_id, product_id FROM latest WHERE customer_id <> {GUEST} AND product_id IS NOT NULL),
c AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS buyers_both, ANY_VALUE(ca.n) AS buyers_a, ANY_VALUE(cb.n) AS buyers_b,
       COUNT(*)::DOUBLE * (SELECT COUNT(DISTINCT customer_id) FROM b) / (ANY_VALUE(ca.n) * ANY_VALUE(cb.n)) AS lift
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
JOIN c ca ON x.product_id = ca.product_id JOIN c cb ON y.product_id = cb.product_id
GROUP BY ALL
"""
