"""Whom to address: customers scored by how recently, how often and for how much they order."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.dates import parse_ymd
from salesflow.functions.money import cents, money_sum
from salesflow.operators.windows import running_sum
from salesflow.plans.order_reports import LATEST_ORDERS_CTE, SQL_ORDER_DAY, current_lines
from salesflow.workspace import run_folder

#: Day number of customers without any order day, before all real dates.
NEVER = -(2**31)


def score_limits(rows: DataFrame, measure: str, scores: int = 5, pieces: int = 64) -> list:
    """The values of ``measure`` from which on rows get the scores 2, 3 and so on; a score nobody gets has none.

    A row's score is 1 plus the whole part of ``scores`` times the share of rows with smaller values.  Counts of equal values are
    added up in ``pieces`` ranges of values, so no task orders all of them.
    """
    edges = rows.agg(F.percentile_approx(measure, [k / pieces for k in range(1, pieces)])).first()[0] or []
    piece = reduce(add, ((F.col(measure) > edge).cast("int") for edge in sorted(set(edges))), F.lit(0))
    values = rows.groupBy(measure).agg(F.count("*").alias("n")).withColumn("all", F.lit(1))
    upto = running_sum(values, "all", [measure], "n", "upto", piece, dtype="bigint")
    smaller = scores * (F.col("upto") - F.col("n"))
    total = rows.count()
    return list(upto.agg(*(F.min(F.when(smaller >= k * total, F.col(measure))) for k in range(1, scores))).first())


def customer_rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores from 1 to 5 for each customer's latest order day, number of order lines and revenue.

    Equal values get equal scores.  Order lines without a customer are left out; a customer none of whose orders has a real date
    counts as the least recent.
    """
    lines = current_lines(spark, base, "customer_id", "order_date", "total_amount").where("customer_id IS NOT NULL")
    path = f"{run_folder(spark, 'customer-scores')}/customers"
    lines.groupBy("customer_id").agg(
        F.coalesce(F.max(F.unix_date(parse_ymd("order_date"))), F.lit(NEVER)).alias("recency"),
        F.count("*").alias("frequency"), money_sum(cents("total_amount")).alias("monetary")).write.parquet(path)
    customers = spark.read.parquet(path)

    def score(measure: str):
        passed = (F.col(measure) >= limit for limit in score_limits(customers, measure) if limit is not None)
        return reduce(add, (p.cast("int") for p in passed), F.lit(1)).alias(measure)
    return customers.select("customer_id", *map(score, ("recency", "frequency", "monetary")))


CUSTOMER_RFM_SCORES_SQL = f"""
WITH {LATEST_ORDERS_CTE},
c AS (SELECT customer_id, MAX({SQL_ORDER_DAY}) AS day, COUNT(*) AS n,
             COALESCE(SUM(round(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(28, 6)), 2)), 0) AS total
      FROM latest WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, CAST(1 + 5 * (RANK() OVER (ORDER BY day NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (RANK() OVER (ORDER BY n) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (RANK() OVER (ORDER BY total) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary
FROM c
"""
