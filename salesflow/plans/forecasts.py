"""How much of each product will be ordered in the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.dates import parse_ymd
from salesflow.plans.order_reports import current_lines

#: Weeks that are forecast, that count as recent, and that the long-run mean looks back over at most.
AHEAD, RECENT, LONG = 4, 4, 48


def demand_forecast(daily: DataFrame, cutoff: dt.date) -> DataFrame:
    """Expected units a week of each product, for the weeks from ``cutoff`` on; ``daily`` has product_id, day and units.

    The forecast lies between the product's recent and its long-run weekly mean.  Where between is learned from the last weeks
    before the cutoff: the weight that would have forecast them best from what was known before them, over all products.
    So a stable assortment leans on the long run and a changing one on recent weeks.  Days from the cutoff on are never read.
    """
    past = daily.where(F.col("day") < F.lit(cutoff)).withColumn(
        "week", F.floor((F.datediff(F.lit(cutoff), "day") - 1) / 7))
    products = past.groupBy("product_id").agg(
        F.max("week").alias("oldest"),
        *(F.coalesce(F.sum(F.when((F.col("week") >= start) & (F.col("week") < start + weeks), F.col("units"))), F.lit(0)).alias(name)
          for name, start, weeks in (("recent", 0, RECENT), ("long", 0, LONG), ("recent_then", RECENT, RECENT), ("long_then", RECENT, LONG))))

    def weekly(name: str, weeks):
        return F.col(name) / weeks
    span = products.agg(F.max("oldest").alias("oldest"))
    known = F.least(F.col("weeks"), F.lit(LONG))
    known_then = F.greatest(F.least(F.col("weeks") - RECENT, F.lit(LONG)), F.lit(1))
    means = products.drop("oldest").join(F.broadcast(span.select((F.col("oldest") + 1).alias("weeks")))).select(  # one row
        "product_id", weekly("recent", RECENT).alias("recent"), weekly("long", known).alias("long"),
        weekly("recent_then", RECENT).alias("recent_then"), weekly("long_then", known_then).alias("long_then"))
    step = F.col("recent_then") - F.col("long_then")
    best = F.try_divide(F.sum(step * (F.col("recent") - F.col("long_then"))), F.sum(step * step))
    weight = means.agg(F.greatest(F.least(F.coalesce(best, F.lit(1.0)), F.lit(1.0)), F.lit(0.0)).alias("weight"))
    return means.join(F.broadcast(weight)).select(  # one row
        "product_id", (F.col("weight") * F.col("recent") + (1 - F.col("weight")) * F.col("long")).alias("forecast_units"))


def product_demand_forecast(spark: SparkSession, base: str, cutoff: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Units of each product expected in each of the four weeks from ``cutoff`` on, beside those really ordered.

    Order lines without a product or a real order day are left out.
    """
    daily = (current_lines(spark, base, "product_id", "order_date", "quantity")
             .select("product_id", parse_ymd("order_date").alias("day"), "quantity").where("product_id IS NOT NULL AND day IS NOT NULL")
             .groupBy("product_id", "day").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    week = F.floor(F.datediff("day", F.lit(cutoff)) / 7).cast("int")
    actual = daily.where(week.between(0, AHEAD - 1)).groupBy("product_id", week.alias("week")).agg(F.sum("units").alias("actual_units"))
    weeks = demand_forecast(daily, cutoff).withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(AHEAD - 1))))
    return weeks.join(actual, ["product_id", "week"], "left").select(
        "product_id", F.date_add(F.lit(cutoff), F.col("week") * 7).alias("week_start"), "forecast_units",
        F.coalesce("actual_units", F.lit(0)).alias("actual_units"))
