"""What the raw tables hold, before anyone loads them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesflow import schemas
from salesflow.functions.text import fold_key
from salesflow.sources.tables import read_table


#: Sketches of 2^14 registers, which estimate distinct values with a standard error of 0.8 %.
SKETCH_BITS = 14


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, nulls, blank texts, longest text and an estimate of the distinct values.

    All columns are measured in one scan, with a mergeable sketch of fixed size for each.
    """
    rows = []
    for field in table.schema:
        column, text = F.col(field.name), isinstance(field.dataType, StringType)
        rows.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            (F.count_if(~column.rlike(r"\S")) if text else F.lit(None).cast("bigint")).alias("blank_count"),
            (F.max(F.length(column)) if text else F.lit(None).cast("int")).alias("max_length"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), F.lit(SKETCH_BITS))).alias("distinct_est")))
    return table.agg(F.array(*rows).alias("columns")).select(F.inline("columns"))


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of every column of all raw tables."""
    return reduce(DataFrame.unionAll, (profile(read_table(spark, base, name), name) for name in schemas.TABLES))


def city_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Every spelling of a city in the customer master and the till sales, with the folded name that its variants share."""
    cities = read_table(spark, base, "buyers").select("city", F.lit(1).alias("buyer"), F.lit(0).alias("receipt")).unionAll(
        read_table(spark, base, "receipts").select("city", F.lit(0), F.lit(1)))
    return (cities.groupBy(F.col("city").alias("spelling")).agg(F.sum("buyer").alias("buyer_rows"), F.sum("receipt").alias("receipt_rows"))
            .select(fold_key("spelling").alias("city_key"), "spelling", "buyer_rows", "receipt_rows").where("city_key IS NOT NULL"))


CITY_NAME_VARIANTS_SQL = r"""
SELECT lower(regexp_replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS city_key, city AS spelling,
       CAST(SUM(b) AS BIGINT) AS buyer_rows, CAST(SUM(r) AS BIGINT) AS receipt_rows
FROM (SELECT city, 1 AS b, 0 AS r FROM buyers UNION ALL SELECT city, 0, 1 FROM receipts)
WHERE regexp_matches(city, '\S') GROUP BY city
"""
