"""Staging and validation of raw order lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.dates import parse_ymd
from salesflow.functions.money import cents


def clean_orders(purchases: DataFrame) -> DataFrame:
    """Typed staging rows: parsed order date (raw text kept) and total in exact cents."""
    return purchases.select(
        "order_id", "customer_id", "product_id", "quantity",
        parse_ymd("order_date").alias("order_date"),
        F.col("order_date").alias("order_date_raw"),
        cents("total_amount").alias("total_amount"),
        "ingested_at")


def check_rules(df: DataFrame, rules: Mapping[str, Column], name: str = "failed_rules") -> DataFrame:
    """Append the array of names of the rules each row fails (empty when it passes all).

    Each rule is a boolean column that is true when the row passes; a null
    result counts as a failure.
    """
    failed = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(rule)) for rule, ok in rules.items()]
    return df.withColumn(name, F.filter(F.array(*failed), lambda x: x.isNotNull()))


def failure_counts(checked: DataFrame, rules: list[str], name: str = "failed_rules") -> DataFrame:
    """One row per rule with the number of rows that fail it, from one aggregate pass."""
    sums = checked.agg(*[F.sum(F.array_contains(name, r).cast("bigint")).alias(r) for r in rules])
    stacked = sums.unpivot([], rules, "rule", "failures")
    return stacked.select("rule", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
