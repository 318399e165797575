"""Order lines for people outside the company, without personal data."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.dates import month_start, parse_ymd
from salesflow.operators.joins import skew_join
from salesflow.plans.order_reports import current_lines
from salesflow.sources.tables import read_table

HASH_BLOCK = 64


def keyed_token(value: str | Column, secret: str) -> Column:
    """HMAC-SHA256 of a value's text as hex digits: equal for equal values, and not to be computed without the secret.

    The key made from the secret stands in the query plan, so event logs of the job are as confidential as the secret.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(HASH_BLOCK, b"\0")
    outer, inner = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x5C, 0x36))
    text = F.encode((F.col(value) if isinstance(value, str) else value).cast("string"), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def anonymous_order_extract(spark: SparkSession, base: str, secret: str | None = None, k: int = 10) -> DataFrame:
    """Latest order lines with a token for the customer, the month for the day, and no city that few customers share.

    City and country are hidden where fewer than ``k`` customers of the extract have both.  Without a ``secret`` one is drawn for
    this call and kept nowhere, so tokens of two extracts can't be linked.  Lines without a customer are left out.
    """
    lines = current_lines(spark, base, "customer_id", "order_date", "product_id", "quantity", "total_amount").where(
        "customer_id IS NOT NULL")
    homes = read_table(spark, base, "buyers").groupBy("customer_id").agg(F.min(F.struct("city", "country")).alias("home"))
    homes = lines.select("customer_id").distinct().join(homes, "customer_id").select("customer_id", "home.*")
    known = homes.where("city IS NOT NULL OR country IS NOT NULL")
    shared = known.groupBy("city", "country").agg(F.count("*").alias("customers")).where(F.col("customers") >= k).select(
        F.struct("city", "country").alias("place"))
    shown = known.withColumn("place", F.struct("city", "country")).join(shared, "place").select("customer_id", "city", "country")
    return skew_join(lines, shown, "customer_id", "left").select(
        keyed_token("customer_id", secret or secrets.token_hex(32)).alias("customer_token"), "city", "country",
        month_start(parse_ymd("order_date")).alias("month"), "product_id", "quantity", "total_amount")
