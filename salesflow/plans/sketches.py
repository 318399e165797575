"""Approximate summaries for dashboards over very large order volumes.

Each is one aggregation pass whose per-task state has a fixed size (HLL
registers, quantile summaries, a frequent-items sketch), merged on the map
side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.sources.tables import read_table

# Quantiles reported for order line totals.
ORDER_VALUE_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_buyers_by_city(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct purchasing customers per customer city (HyperLogLog++).

    The order lines are reduced to distinct customer ids before they meet the
    customer master, so the walk-in guest's lines never shuffle as a block.
    """
    ids = read_table(spark, base, "purchases").select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    located = ids.join(read_table(spark, base, "buyers").select("customer_id", "city"), "customer_id")
    return located.groupBy("city").agg(F.approx_count_distinct("customer_id", rsd).alias("buyers_est"))


APPROX_DISTINCT_BUYERS_EXACT_SQL = """
SELECT b.city, COUNT(DISTINCT p.customer_id) AS buyers_est
FROM purchases p JOIN buyers b ON p.customer_id = b.customer_id GROUP BY b.city
"""


def order_value_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order line totals (rank error 1/accuracy)."""
    p = read_table(spark, base, "purchases").select("total_amount")
    qs = F.array(*[F.lit(q) for q in ORDER_VALUE_QUANTILES])
    est = p.agg(F.percentile_approx("total_amount", qs, accuracy).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(qs, F.col("_i") + 1).alias("q"), "value")


def approx_top_products(spark: SparkSession, base: str, share: float = 0.0075, track: int = 16_384,
                        k: int = 400) -> DataFrame:
    """Products whose share of order lines is about ``share`` or more, from one pass.

    A frequent-items sketch of ``track`` entries estimates each product's line
    count within about 3.5/track of all lines; the total line count comes
    from the same aggregation.  Products at or above ``share`` of the total
    are reported with their estimates.
    """
    p = read_table(spark, base, "purchases").select("product_id")
    agg = p.agg(F.expr(f"approx_top_k(product_id, {k}, {track})").alias("_top"),
                F.count("product_id").alias("_n"))
    items = agg.select(F.explode("_top").alias("_t"), "_n")
    return (items.select(F.col("_t.item").cast("bigint").alias("product_id"),
                         F.col("_t.count").cast("bigint").alias("lines_est"), "_n")
            .where(F.col("lines_est") >= F.col("_n") * F.lit(share))
            .select("product_id", "lines_est"))
