"""Reports over the till sales export (``receipts``) and the staff table.

The till export has no key: a line is counted every time it appears.  The
line total is ``price × quantity`` in whole currency units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.money import line_total
from salesflow.functions.text import fold_key
from salesflow.operators import aggregates
from salesflow.plans.order_reports import sql_fold_key
from salesflow.sources.tables import read_table


def enriched_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Till lines with their bigint line total appended."""
    return aggregates.with_line_total(read_table(spark, base, "receipts"))


def sales_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per city over all till lines; null cities left out, empty sums as 0."""
    lines = read_table(spark, base, "receipts").select("city", line_total().alias("total_amount"))
    return aggregates.city_totals(lines)


SALES_BY_CITY_SQL = """
SELECT city, CAST(COALESCE(SUM(price * quantity), 0) AS BIGINT) AS total_amount
FROM receipts WHERE city IS NOT NULL GROUP BY city
"""


def sorted_city_sales(spark: SparkSession, base: str) -> DataFrame:
    """The city revenue summary in ascending code-point order of city."""
    return sales_by_city(spark, base).orderBy("city")


def sales_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per product, with a null-product group; a group without totals sums to null."""
    lines = read_table(spark, base, "receipts").select("product", line_total().alias("total_amount"))
    return aggregates.group_totals(lines, "product")


SALES_BY_PRODUCT_SQL = """
SELECT product, CAST(SUM(price * quantity) AS BIGINT) AS total_amount FROM receipts GROUP BY product
"""


def count_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Staff per office city, a null city counted as its own group."""
    return aggregates.count_by(read_table(spark, base, "staff").select("city"), "city")


COUNT_BY_CITY_SQL = "SELECT city, COUNT(*) AS row_count FROM staff GROUP BY city"


def avg_salary_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Mean of the non-null salaries per office city."""
    return aggregates.mean_by(read_table(spark, base, "staff"), "city", "salary", "avg_salary")


AVG_SALARY_BY_CITY_SQL = """
SELECT city, SUM(salary) / COUNT(salary) AS avg_salary FROM staff GROUP BY city
"""

RAW_TABLES = ("purchases", "receipts", "buyers", "products", "buyer_changes", "api_landing", "staff",
              "landed_lines")


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count of every raw table, repeats included."""
    return aggregates.row_counts({t: spark.read.parquet(f"{base.rstrip('/')}/{t}.parquet") for t in RAW_TABLES})


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in RAW_TABLES)


def project_columns(spark: SparkSession, base: str) -> DataFrame:
    """Customer, product and line total of every till line."""
    return read_table(spark, base, "receipts").select("customer_id", "product", line_total().alias("total_amount"))


PROJECT_COLUMNS_SQL = "SELECT customer_id, product, price * quantity AS total_amount FROM receipts"


def high_value_lines(spark: SparkSession, base: str, threshold: int = 50_000) -> DataFrame:
    """Till lines whose line total is strictly above ``threshold``."""
    return enriched_receipts(spark, base).where(F.col("total_amount") > F.lit(threshold))


HIGH_VALUE_LINES_SQL = """
SELECT *, price * quantity AS total_amount FROM receipts WHERE price * quantity > 50000
"""


def staff_older_than(spark: SparkSession, base: str, threshold: int = 25) -> DataFrame:
    """Staff strictly older than ``threshold``; null ages excluded."""
    return read_table(spark, base, "staff").where(F.col("age") > F.lit(threshold)).select("id", "name", "age")


STAFF_OLDER_THAN_SQL = "SELECT id, name, age FROM staff WHERE age > 25"


def age_offset(spark: SparkSession, base: str, offset: int = 10) -> DataFrame:
    """Each employee's age plus ``offset`` years (null stays null)."""
    staff = read_table(spark, base, "staff")
    return staff.select("id", "age", (F.col("age") + F.lit(offset)).alias("age_plus_10"))


AGE_OFFSET_SQL = "SELECT id, age, age + 10 AS age_plus_10 FROM staff"


def receipt_duplicates_report(spark: SparkSession, base: str) -> DataFrame:
    """Till lines that landed more than once, with the number of copies."""
    return aggregates.copies_of_rows(read_table(spark, base, "receipts"))


RECEIPT_DUPLICATES_REPORT_SQL = """
SELECT customer_id, name, city, product, price, quantity, sold_at, source_file, COUNT(*) AS copies
FROM receipts GROUP BY ALL HAVING COUNT(*) > 1
"""


def sales_self_join(spark: SparkSession, base: str) -> DataFrame:
    """Join two copies of the till lines on customer number, full fan-out kept.

    The left copy carries the line total; the right copy's columns get the
    suffix ``_right``.  Null numbers match nothing.  A number held by many
    lines is salted so its pairs are produced by many tasks.
    """
    from salesflow.operators.joins import salted_join
    left = enriched_receipts(spark, base)
    right = read_table(spark, base, "receipts")
    right = right.select(*[F.col(c).alias(c if c == "customer_id" else f"{c}_right") for c in right.columns])
    joined = salted_join(left, right, "customer_id")
    return joined.select("customer_id", *[c for c in left.columns if c != "customer_id"],
                         *[c for c in right.columns if c != "customer_id"])


SALES_SELF_JOIN_SQL = """
SELECT l.customer_id, l.name, l.city, l.product, l.price, l.quantity, l.sold_at, l.source_file,
       l.price * l.quantity AS total_amount,
       r.name AS name_right, r.city AS city_right, r.product AS product_right, r.price AS price_right,
       r.quantity AS quantity_right, r.sold_at AS sold_at_right, r.source_file AS source_file_right
FROM receipts l JOIN receipts r ON l.customer_id = r.customer_id
"""


def staff_salary_rank_in_city(spark: SparkSession, base: str) -> DataFrame:
    """Rank of each salaried employee within their office city, highest first, ties sharing."""
    from salesflow.operators.windows import rank_within
    staff = read_table(spark, base, "staff").where(F.col("salary").isNotNull()).select("id", "city", "salary")
    return rank_within(staff, "city", "salary")


STAFF_SALARY_RANK_IN_CITY_SQL = """
SELECT id, city, salary, CAST(RANK() OVER (PARTITION BY city ORDER BY salary DESC) AS INTEGER) AS rank
FROM staff WHERE salary IS NOT NULL
"""


def staff_age_flags_frame(staff: DataFrame, threshold: int = 30) -> DataFrame:
    """Drop rows without an age and flag ages strictly above ``threshold``."""
    return staff.where(F.col("age").isNotNull()).withColumn("age_category", F.col("age") > F.lit(threshold))


STAFF_AGE_FLAGS_SQL = "SELECT *, age > 30 AS age_category FROM staff WHERE age IS NOT NULL"


# Default product → family lookup for the till's gadget names.
PRODUCT_FAMILIES = [
    ("Speaker", "Audio"),
    ("Router", "Networking"),
    ("Camera", "Imaging"),
    ("Printer", "Imaging"),
    ("Keyboard", "Peripherals"),
    ("Monitor", "Peripherals"),
]


def enrich_from_records(spark: SparkSession, base: str, records=None) -> DataFrame:
    """Every till line with the family of its product from an in-memory lookup.

    The lookup comes from the caller's memory, so its size is bounded by
    construction and it is broadcast to the tasks.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    from salesflow.sources.records import lookup_from_records
    schema = StructType([StructField("product", StringType(), True), StructField("family", StringType(), True)])
    lookup = lookup_from_records(spark, PRODUCT_FAMILIES if records is None else records, schema)
    return read_table(spark, base, "receipts").join(F.broadcast(lookup), "product", "left").select(
        "customer_id", "name", "city", "product", "price", "quantity", "sold_at", "source_file", "family")


ENRICH_FROM_RECORDS_SQL = """
SELECT r.*, f.family FROM receipts r LEFT JOIN (VALUES ('Speaker', 'Audio'), ('Router', 'Networking'),
  ('Camera', 'Imaging'), ('Printer', 'Imaging'), ('Keyboard', 'Peripherals'), ('Monitor', 'Peripherals')) f(product, family)
  ON r.product = f.product
"""


def city_revenue_by_landing_day(spark: SparkSession, base: str) -> DataFrame:
    """Till revenue per landing day (from the export file name) and city, with late lines counted.

    The landing day is the ``drop/<day>/...`` part of ``source_file``; a line
    is late when its UTC sale date is before that day.  Null cities are left
    out; lines without a total add 0.  Lets each daily drop be reconciled.
    """
    from salesflow.functions.dates import parse_ymd, utc_date
    r = read_table(spark, base, "receipts").where(F.col("city").isNotNull())
    day = parse_ymd(F.regexp_extract("source_file", r"^drop/([^/]+)/", 1))
    r = r.select("city", day.alias("landing_day"), utc_date("sold_at").alias("sale_day"),
                 line_total().alias("amount"))
    return r.groupBy("landing_day", "city").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("total_amount"),
        F.count(F.when(F.col("sale_day") < F.col("landing_day"), True)).alias("late_lines"))


CITY_REVENUE_BY_LANDING_DAY_SQL = """
WITH r AS (
  SELECT city, CASE WHEN regexp_matches(regexp_extract(source_file, '^drop/([^/]+)/', 1), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                    THEN CAST(try_strptime(regexp_extract(source_file, '^drop/([^/]+)/', 1), '%Y-%m-%d') AS DATE) END AS landing_day,
         CAST(sold_at AT TIME ZONE 'UTC' AS DATE) AS sale_day, price * quantity AS amount
  FROM receipts WHERE city IS NOT NULL)
SELECT landing_day, city, COUNT(*) AS lines, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS total_amount,
       COUNT(*) FILTER (WHERE sale_day < landing_day) AS late_lines
FROM r GROUP BY landing_day, city
"""


def loyalty_number_conflicts(spark: SparkSession, base: str, min_names: int = 2) -> DataFrame:
    """Loyalty numbers typed at the tills under ``min_names`` or more distinct customer names.

    A loyalty number does not determine a name: cards are shared, lent or
    mistyped.  Names and cities are folded for case and blanks before they
    are compared, and blank names do not count.  Per conflicting number: its
    till lines, distinct folded names and cities, and first and last sale.
    The distinct counts are computed by Spark's distinct-aggregate rewrite,
    which spreads a much-typed number's (number, name) and (number, city)
    pairs over many tasks and sends only per-task partial counts to the
    number's final task.
    """
    r = read_table(spark, base, "receipts").where(F.col("customer_id").isNotNull())
    per_number = r.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(fold_key("name")).alias("names"),
        F.count_distinct(fold_key("city")).alias("cities"),
        F.min("sold_at").alias("first_sold_at"),
        F.max("sold_at").alias("last_sold_at"))
    return per_number.where(F.col("names") >= min_names)


LOYALTY_NUMBER_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT customer_id, COUNT(*) AS lines, COUNT(DISTINCT {sql_fold_key("name")}) AS names,
         COUNT(DISTINCT {sql_fold_key("city")}) AS cities, MIN(sold_at) AS first_sold_at, MAX(sold_at) AS last_sold_at
  FROM receipts WHERE customer_id IS NOT NULL GROUP BY customer_id)
WHERE names >= 2
"""

