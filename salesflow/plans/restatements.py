"""How reported revenue moves when order lines land late or are corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.dates import parse_ymd
from salesflow.functions.money import cents, money_sum
from salesflow.sources.tables import read_table


def restated_revenue(purchases: DataFrame, delay: int = 1) -> DataFrame:
    """Orders and revenue of each order day as first reported and as known now.

    A day is first reported ``delay`` whole days after it ends, at midnight UTC.  Two times matter for a line: when it landed,
    and when the next version of the same order did.  In between it is what is known of the order.  So each line only has to be
    compared with the report of its own day, and one pass covers all days.  Exact repeats count once.
    """
    versions = purchases.select("order_id", "ingested_at", parse_ymd("order_date").alias("order_day"), cents("total_amount").alias("amount"))
    versions = versions.groupBy("order_id", "ingested_at").agg(F.first(F.struct("order_day", "amount")).alias("_line"))
    replaced = F.lead("ingested_at").over(Window.partitionBy("order_id").orderBy("ingested_at"))
    day = F.col("_line.order_day")
    report = F.timestamp_seconds((F.unix_date(day).cast("bigint") + delay + 1) * 86_400)
    lines = versions.withColumn("replaced_at", replaced).where(day.isNotNull()).select(
        day.alias("order_day"), F.col("_line.amount").alias("amount"), F.col("replaced_at").isNull().alias("final"),
        ((F.col("ingested_at") < report) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= report))).alias("first"))
    totals = lines.groupBy("order_day").agg(
        F.count_if("first").alias("first_orders"), money_sum(F.when(F.col("first"), F.col("amount"))).alias("first_revenue"),
        F.count_if("final").alias("final_orders"), money_sum(F.when(F.col("final"), F.col("amount"))).alias("final_revenue"))
    return totals.withColumn("restated", (F.col("final_revenue") - F.col("first_revenue")).cast("decimal(29,2)"))


def restated_daily_revenue(spark: SparkSession, base: str, delay: int = 1) -> DataFrame:
    """How far the first reported revenue of each order day moved later."""
    return restated_revenue(read_table(spark, base, "purchases"), delay)


RESTATED_DAILY_REVENUE_SQL = r"""
WITH p AS (SELECT DISTINCT order_id, ingested_at, CAST(round(CAST(total_amount AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS amount,
                  CASE WHEN regexp_matches(trim(order_date, ' \t\n\r'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                       THEN CAST(try_strptime(trim(order_date, ' \t\n\r'), '%Y-%m-%d') AS DATE) END AS d FROM purchases),
days AS (SELECT DISTINCT d, CAST(d + 2 AS TIMESTAMP) AT TIME ZONE 'UTC' AS report FROM p WHERE d IS NOT NULL),
at_first AS (
  SELECT days.d AS day, p.order_id, arg_max(p.d, p.ingested_at) AS d, arg_max({'a': p.amount}, p.ingested_at).a AS amount, max(p.ingested_at)
  FROM days JOIN (SELECT * FROM p WHERE order_id IN (SELECT order_id FROM p WHERE d IS NOT NULL)) p ON p.ingested_at < days.report
  WHERE p.order_id IN (SELECT order_id FROM p q WHERE q.d = days.d) GROUP BY ALL),
f AS (SELECT day, COUNT(*) AS n, SUM(amount) AS r FROM at_first WHERE d = day GROUP BY day),
l AS (SELECT d AS day, COUNT(*) AS n, SUM(amount) AS r
      FROM (SELECT * FROM p QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1) WHERE d IS NOT NULL GROUP BY d)
SELECT days.d AS order_day, COALESCE(f.n, 0) AS first_orders, CAST(COALESCE(f.r, 0) AS DECIMAL(28,2)) AS first_revenue,
       COALESCE(l.n, 0) AS final_orders, CAST(COALESCE(l.r, 0) AS DECIMAL(28,2)) AS final_revenue,
       CAST(COALESCE(l.r, 0) - COALESCE(f.r, 0) AS DECIMAL(29,2)) AS restated
FROM days LEFT JOIN f ON days.d = f.day LEFT JOIN l ON days.d = l.day
"""
