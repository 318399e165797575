"""Reports over the shop's order lines (``purchases``).

Order lines arrive more than once: exact repeats, and corrections that land
later with a new quantity and total.  Most reports first keep the latest
landed version of each order (``dedup_latest_orders``).  The walk-in guest
account holds about a tenth of all lines; every per-customer computation here
is either a map-side-combined aggregation or a chunked window
(``salesflow.operators.windows``) so that account never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.dates import month_start, parse_ymd, utc_date
from salesflow.functions.money import cents, money_sum
from salesflow.functions.text import fold_key, strip_blanks
from salesflow.operators.dedup import latest_per_key, top_distinct
from salesflow.operators.joins import hot_keys, skew_join
from salesflow.operators.windows import hot_only_chunk, neighbours, running_sum, time_chunk
from salesflow.sources.tables import read_table

# SQL shared by the reference queries below: the latest landed version of each order line.
LATEST_ORDERS_CTE = """
latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM purchases) p
  WHERE ingested_at = (SELECT MAX(ingested_at) FROM purchases q WHERE q.order_id = p.order_id)
)"""

# Y-M-D parsing in DuckDB, equal to salesflow.functions.dates.parse_ymd.
SQL_ORDER_DAY = ("CASE WHEN regexp_matches(trim(order_date, ' \t\n\r'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') "
                 "THEN CAST(try_strptime(trim(order_date, ' \t\n\r'), '%Y-%m-%d') AS DATE) END")


def latest_orders(purchases: DataFrame) -> DataFrame:
    """Latest landed version of each order line (greatest ``ingested_at``)."""
    return latest_per_key(purchases, "order_id", "ingested_at", few_repeats=True)


def dedup_latest_orders(spark: SparkSession, base: str) -> DataFrame:
    """One row per order_id: its most recently landed version, columns unchanged."""
    return latest_orders(read_table(spark, base, "purchases"))


def current_lines(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """``columns`` of each order line's latest landed version; no others are read or shuffled."""
    needed = dict.fromkeys(["order_id", "ingested_at", *columns])
    return latest_orders(read_table(spark, base, "purchases").select(*needed)).select(*columns)


DEDUP_LATEST_ORDERS_SQL = f"WITH {LATEST_ORDERS_CTE} SELECT * FROM latest"


def top_orders(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` distinct order lines with the largest totals, ranked 1..n.

    Ties are broken by order_id and then ingested_at so the list repeats.
    Rows equal in (order_id, ingested_at) are exact repeats, so the order is
    total up to repeats and the top rows are found with per-task top-m
    selections instead of de-duplicating the whole table.
    """
    p = read_table(spark, base, "purchases").where(F.col("total_amount").isNotNull())
    order = [F.col("total_amount").desc(), F.col("order_id").asc(), F.col("ingested_at").asc()]
    top = top_distinct(p, order, n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "order_id", "customer_id", "total_amount", "ingested_at")


TOP_ORDERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_amount DESC, order_id, ingested_at) AS INTEGER) AS rank,
       order_id, customer_id, total_amount, ingested_at
FROM (SELECT DISTINCT * FROM purchases WHERE total_amount IS NOT NULL)
ORDER BY total_amount DESC, order_id, ingested_at LIMIT 20
"""


def landing_day_text(spark: SparkSession, base: str) -> DataFrame:
    """Each order line's UTC landing day as text with padded month and unpadded day."""
    from salesflow.functions.dates import ymd_text
    p = read_table(spark, base, "purchases").select("order_id", "ingested_at")
    return p.withColumn("landing_day", ymd_text(utc_date("ingested_at")))


LANDING_DAY_TEXT_SQL = """
SELECT order_id, ingested_at, strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m-') ||
       CAST(day(ingested_at AT TIME ZONE 'UTC') AS VARCHAR) AS landing_day FROM purchases
"""


def order_price_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each order line with its product's unit price and the recomputed amount in cents."""
    p = read_table(spark, base, "purchases").select("order_id", "product_id", "quantity", "total_amount")
    prices = read_table(spark, base, "products").select("product_id", cents("price", 12).alias("unit_price"))
    j = p.join(prices, "product_id", "inner")
    return j.select("order_id", "product_id", "quantity", "unit_price",
                    (F.col("unit_price") * F.col("quantity")).cast("decimal(18,2)").alias("line_amount"),
                    cents("total_amount").alias("stored_amount"))


ORDER_PRICE_LOOKUP_SQL = """
SELECT p.order_id, p.product_id, p.quantity, CAST(round(CAST(pr.price AS DECIMAL(18,6)), 2) AS DECIMAL(12,2)) AS unit_price,
       CAST(CAST(round(CAST(pr.price AS DECIMAL(18,6)), 2) AS DECIMAL(12,2)) * p.quantity AS DECIMAL(18,2)) AS line_amount,
       CAST(round(CAST(p.total_amount AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS stored_amount
FROM purchases p JOIN products pr ON p.product_id = pr.product_id
"""


def order_lines_with_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Every order line with its customer's name and city and its product's category and price.

    Left joins keep all lines, the guest account's included.  Hot customer
    ids (the guest account) meet a broadcast of their few master rows; the
    other ids use the planner's shuffled join.
    """
    p = read_table(spark, base, "purchases").select("order_id", "customer_id", "product_id", "quantity",
                                                     "total_amount", "ingested_at")
    b = read_table(spark, base, "buyers").select("customer_id", "customer_name", "city")
    pr = read_table(spark, base, "products").select("product_id", "category", "price")
    return (skew_join(p, b, "customer_id", "left").join(pr, "product_id", "left")
            .select("order_id", "customer_id", "product_id", "quantity", "total_amount", "ingested_at",
                    "customer_name", "city", "category", "price"))


ORDER_LINES_WITH_BUYERS_SQL = """
SELECT p.order_id, p.customer_id, p.product_id, p.quantity, p.total_amount, p.ingested_at,
       b.customer_name, b.city, pr.category, pr.price
FROM purchases p LEFT JOIN buyers b ON p.customer_id = b.customer_id
LEFT JOIN products pr ON p.product_id = pr.product_id
"""


def customer_spend_summary(spark: SparkSession, base: str) -> DataFrame:
    """Orders, units, revenue and first/last landing time per customer over latest order versions."""
    lines = current_lines(spark, base, "customer_id", "order_id", "quantity", "total_amount", "ingested_at").where(
        F.col("customer_id").isNotNull())
    return lines.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        money_sum(cents("total_amount")).alias("revenue"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))


CUSTOMER_SPEND_SUMMARY_SQL = f"""
WITH {LATEST_ORDERS_CTE}
SELECT customer_id, COUNT(order_id) AS orders, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST(round(CAST(total_amount AS DECIMAL(18,6)), 2) AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS revenue,
       MIN(ingested_at) AS first_ingested_at, MAX(ingested_at) AS last_ingested_at
FROM latest WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def monthly_active_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct customers and orders per order month over latest order versions."""
    lines = current_lines(spark, base, "order_id", "customer_id", "order_date").where(F.col("customer_id").isNotNull())
    lines = lines.select("order_id", "customer_id", month_start(parse_ymd("order_date")).alias("month"))
    return (lines.where(F.col("month").isNotNull()).groupBy("month")
            .agg(F.count_distinct("customer_id").alias("active_buyers"), F.count("order_id").alias("orders")))


MONTHLY_ACTIVE_BUYERS_SQL = f"""
WITH {LATEST_ORDERS_CTE}, m AS (SELECT *, date_trunc('month', {SQL_ORDER_DAY}) AS month FROM latest
                                WHERE customer_id IS NOT NULL)
SELECT CAST(month AS DATE) AS month, COUNT(DISTINCT customer_id) AS active_buyers, COUNT(order_id) AS orders
FROM m WHERE month IS NOT NULL GROUP BY month
"""


def late_arrivals_report(spark: SparkSession, base: str, min_lag_days: int = 1) -> DataFrame:
    """Order lines that landed more than ``min_lag_days`` days after their order day."""
    p = read_table(spark, base, "purchases").select("order_id", "order_date", "ingested_at")
    p = p.select("order_id", parse_ymd("order_date").alias("order_day"), "ingested_at")
    p = p.withColumn("lag_days", F.datediff(utc_date("ingested_at"), F.col("order_day")).cast("int"))
    return p.where(F.col("lag_days") > F.lit(min_lag_days))


LATE_ARRIVALS_REPORT_SQL = f"""
SELECT * FROM (
  SELECT order_id, {SQL_ORDER_DAY} AS order_day, ingested_at,
         CAST(date_diff('day', {SQL_ORDER_DAY}, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS lag_days
  FROM purchases) WHERE lag_days > 1
"""


def orphan_order_report(spark: SparkSession, base: str) -> DataFrame:
    """Distinct order lines whose customer or product is missing from the master tables.

    The unknown customer ids are found first from the distinct ids of the
    order lines (a small set), then flagged on the lines; the guest account's
    many lines never meet the customer master in a shuffle.  Repeats are
    removed last, from the few flagged lines.
    """
    p = read_table(spark, base, "purchases")
    buyer_ids = read_table(spark, base, "buyers").select("customer_id")
    unknown_customers = (p.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
                         .join(buyer_ids, "customer_id", "left_anti")
                         .withColumn("missing_customer", F.lit(True)))
    known_products = read_table(spark, base, "products").select("product_id", F.lit(True).alias("_known"))
    flagged = (skew_join(p, unknown_customers, "customer_id", "left")
               .join(known_products, "product_id", "left")
               .select(*p.columns, F.coalesce("missing_customer", F.lit(False)).alias("missing_customer"),
                       F.col("_known").isNull().alias("missing_product")))
    return (flagged.where(F.col("missing_customer") | F.col("missing_product")).distinct()
            .select("order_id", "ingested_at", "customer_id", "product_id", "missing_customer", "missing_product"))


ORPHAN_ORDER_REPORT_SQL = """
SELECT * FROM (
  SELECT p.order_id, p.ingested_at, p.customer_id, p.product_id,
         (p.customer_id IS NOT NULL AND b.customer_id IS NULL) AS missing_customer,
         (pr.product_id IS NULL) AS missing_product
  FROM (SELECT DISTINCT * FROM purchases) p
  LEFT JOIN buyers b ON p.customer_id = b.customer_id
  LEFT JOIN products pr ON p.product_id = pr.product_id)
WHERE missing_customer OR missing_product
"""


def order_total_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Distinct order lines whose stored total differs from catalog price × quantity in cents.

    Repeats are removed last, from the few lines that differ.
    """
    p = read_table(spark, base, "purchases")
    pr = read_table(spark, base, "products").select("product_id", F.col("price"))
    j = (p.join(pr, "product_id", "inner")
         .where(F.col("price").isNotNull() & F.col("quantity").isNotNull() & F.col("total_amount").isNotNull()))
    j = j.select(*p.columns, (cents("price", 12) * F.col("quantity")).cast("decimal(18,2)").alias("expected"),
                 cents("total_amount").alias("stored"))
    return (j.where(F.col("stored") != F.col("expected")).distinct()
            .select("order_id", "ingested_at", "quantity", "expected", "stored",
                    (F.col("stored") - F.col("expected")).cast("decimal(19,2)").alias("difference")))


ORDER_TOTAL_MISMATCHES_SQL = """
SELECT *, CAST(stored - expected AS DECIMAL(19,2)) AS difference FROM (
  SELECT p.order_id, p.ingested_at, p.quantity,
         CAST(CAST(round(CAST(pr.price AS DECIMAL(18,6)), 2) AS DECIMAL(12,2)) * p.quantity AS DECIMAL(18,2)) AS expected,
         CAST(round(CAST(p.total_amount AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS stored
  FROM (SELECT DISTINCT * FROM purchases) p JOIN products pr ON p.product_id = pr.product_id
  WHERE pr.price IS NOT NULL AND p.quantity IS NOT NULL AND p.total_amount IS NOT NULL)
WHERE stored <> expected
"""


def rank_products_in_category(spark: SparkSession, base: str) -> DataFrame:
    """Products ranked by revenue within their category, with and without gaps."""
    lines = current_lines(spark, base, "product_id", "total_amount")
    revenue = lines.groupBy("product_id").agg(money_sum(cents("total_amount")).alias("revenue"))
    pr = read_table(spark, base, "products").select("product_id", strip_blanks("category").alias("category"))
    ranked = revenue.join(pr, "product_id", "inner")
    order = Window.partitionBy("category").orderBy(F.desc("revenue"))  # one row for each product of the catalog
    ranked = ranked.withColumn("rank", F.rank().over(order)).withColumn("dense_rank", F.dense_rank().over(order))
    return ranked.select("category", "product_id", "revenue", "rank", "dense_rank")


RANK_PRODUCTS_IN_CATEGORY_SQL = f"""
WITH {LATEST_ORDERS_CTE},
rev AS (SELECT product_id, CAST(COALESCE(SUM(CAST(round(CAST(total_amount AS DECIMAL(18,6)), 2) AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS revenue
        FROM latest GROUP BY product_id)
SELECT trim(p.category, ' \t\n\r') AS category, r.product_id, r.revenue,
       CAST(RANK() OVER (PARTITION BY trim(p.category, ' \t\n\r') ORDER BY r.revenue DESC) AS INTEGER) AS rank,
       CAST(DENSE_RANK() OVER (PARTITION BY trim(p.category, ' \t\n\r') ORDER BY r.revenue DESC) AS INTEGER) AS dense_rank
FROM rev r JOIN products p ON r.product_id = p.product_id
"""


def top_products_per_category(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """The best-selling products by units in each category; ties at the cut are all kept."""
    pr = read_table(spark, base, "products").select("product_id", strip_blanks("category").alias("category"))
    lines = current_lines(spark, base, "product_id", "quantity")
    units = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    ranked = units.join(pr, "product_id", "inner").withColumn(
        "rank", F.rank().over(Window.partitionBy("category").orderBy(F.desc("units"))))
    return ranked.where(F.col("rank") <= top).select("category", "product_id", "units", "rank")


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {LATEST_ORDERS_CTE},
u AS (SELECT l.product_id, trim(p.category, ' \t\n\r') AS category, SUM(l.quantity) AS units
      FROM latest l JOIN products p ON l.product_id = p.product_id GROUP BY l.product_id, p.category),
r AS (SELECT category, product_id, units, CAST(RANK() OVER (PARTITION BY category ORDER BY units DESC) AS INTEGER) AS rank FROM u)
SELECT * FROM r WHERE rank <= 3
"""


def _customer_chunk(spark: SparkSession, base: str, unit: str):
    """Chunk column for per-customer ordered work: hot customers split by landing ``unit``."""
    import datetime as dt
    hot = hot_keys(read_table(spark, base, "purchases").select("customer_id"), "customer_id")
    return hot_only_chunk(hot, "customer_id", time_chunk("ingested_at", unit), dt.datetime(1970, 1, 1))


def running_customer_spend(spark: SparkSession, base: str, chunk_unit: str = "hour") -> DataFrame:
    """Running total of each customer's spend over their order lines in landing order.

    Customers holding a large share of the lines (the guest account) are
    computed per (customer, hour of landing) and stitched with per-hour
    offsets, so they are spread over many tasks; the others run as one
    window each.
    """
    lines = (current_lines(spark, base, "customer_id", "order_id", "ingested_at", "total_amount")
             .where(F.col("customer_id").isNotNull())
             .select("customer_id", "order_id", "ingested_at", cents("total_amount").alias("amount")))
    return running_sum(lines, "customer_id", ["ingested_at", "order_id"], "amount", "running_total",
                       chunk=_customer_chunk(spark, base, chunk_unit))


RUNNING_CUSTOMER_SPEND_SQL = f"""
WITH {LATEST_ORDERS_CTE},
l AS (SELECT customer_id, order_id, ingested_at,
             CAST(round(CAST(total_amount AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS amount
      FROM latest WHERE customer_id IS NOT NULL)
SELECT *, CAST(SUM(COALESCE(amount, 0)) OVER (PARTITION BY customer_id ORDER BY ingested_at, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_total FROM l
"""


def previous_next_order(spark: SparkSession, base: str, chunk_unit: str = "hour") -> DataFrame:
    """For each customer's order line, the customer's previous and next order in landing order."""
    lines = current_lines(spark, base, "customer_id", "order_id", "ingested_at").where(F.col("customer_id").isNotNull())
    out = neighbours(lines, "customer_id", ["ingested_at", "order_id"], ["order_id"],
                     chunk=_customer_chunk(spark, base, chunk_unit))
    return out.select("customer_id", "order_id", F.col("prev_order_id"), F.col("next_order_id"))


PREVIOUS_NEXT_ORDER_SQL = f"""
WITH {LATEST_ORDERS_CTE}
SELECT customer_id, order_id,
       LAG(order_id) OVER (PARTITION BY customer_id ORDER BY ingested_at, order_id) AS prev_order_id,
       LEAD(order_id) OVER (PARTITION BY customer_id ORDER BY ingested_at, order_id) AS next_order_id
FROM latest WHERE customer_id IS NOT NULL
"""


def customer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Customers of each first-order month still ordering in each later month.

    Over latest order versions with a customer and a valid order date, a
    customer's cohort is the month of their first order.  For every cohort
    and every month in which some of its customers ordered: the number of
    those customers, the months since the cohort month and the cohort size.
    Lines are first reduced to distinct (customer, month) pairs, so the guest
    account contributes at most one row per month.
    """
    lines = current_lines(spark, base, "customer_id", "order_date").where(F.col("customer_id").isNotNull())
    active =(lines.select("customer_id", month_start(parse_ymd("order_date")).alias("activity_month"))
              .where(F.col("activity_month").isNotNull()).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(cohorts, "customer_id").groupBy("cohort_month", "activity_month")
              .agg(F.count(F.lit(1)).alias("customers")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "activity_month",
                    F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
                    "customers", "cohort_size"))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {LATEST_ORDERS_CTE},
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', {SQL_ORDER_DAY}) AS DATE) AS activity_month
      FROM latest WHERE customer_id IS NOT NULL),
b AS (SELECT * FROM a WHERE activity_month IS NOT NULL),
c AS (SELECT customer_id, MIN(activity_month) AS cohort_month FROM b GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, b.activity_month, CAST(date_diff('month', c.cohort_month, b.activity_month) AS INTEGER) AS months_since,
       COUNT(*) AS customers, s.cohort_size
FROM b JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, b.activity_month, s.cohort_size
"""


def basket_size_distribution(spark: SparkSession, base: str) -> DataFrame:
    """How many customer-day baskets hold 1, 2, 3, ... distinct products.

    Over latest order versions with a customer and a valid order date, a
    basket is one customer's lines on one order day.  Distinct
    (customer, day, product) triples are formed first with a map-side
    combined aggregation, so the guest account's many lines shrink early.
    """
    lines = current_lines(spark, base, "customer_id", "order_date", "product_id").where(F.col("customer_id").isNotNull())
    triples =(lines.select("customer_id", parse_ymd("order_date").alias("order_day"), "product_id")
               .where(F.col("order_day").isNotNull()).distinct())
    baskets = triples.groupBy("customer_id", "order_day").agg(F.count("product_id").alias("basket_size"))
    return baskets.groupBy("basket_size").agg(F.count(F.lit(1)).alias("baskets"))


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {LATEST_ORDERS_CTE},
t AS (SELECT DISTINCT customer_id, {SQL_ORDER_DAY} AS order_day, product_id FROM latest WHERE customer_id IS NOT NULL),
b AS (SELECT customer_id, order_day, COUNT(product_id) AS basket_size FROM t WHERE order_day IS NOT NULL
      GROUP BY customer_id, order_day)
SELECT basket_size, COUNT(*) AS baskets FROM b GROUP BY basket_size
"""


def sql_fold_key(column: str) -> str:
    """DuckDB form of ``salesflow.functions.text.fold_key`` over a column."""
    return (rf"nullif(lower(regexp_replace(regexp_replace({column}, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '')")


SQL_CITY_KEY = sql_fold_key("city")


def repeat_buyer_share_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Share of each home city's ordering customers who ordered in two or more months.

    Over latest order versions with a customer and a valid order date.  The
    city is the customer's home city from the master, folded for case and
    blanks; customers without a master row or a city count under a null city.
    Lines shrink to distinct (customer, month) pairs before the shuffle, so
    the guest account brings at most one row per month, and the city join is
    a one-row-per-customer join on both sides.
    """
    lines = current_lines(spark, base, "customer_id", "order_date").where(F.col("customer_id").isNotNull())
    months =(lines.select("customer_id", month_start(parse_ymd("order_date")).alias("month"))
              .where(F.col("month").isNotNull()).distinct()
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("months")))
    homes = (read_table(spark, base, "buyers").where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.min(fold_key("city")).alias("city")))
    per_city = months.join(homes, "customer_id", "left").groupBy("city").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("months") >= 2, True)).alias("repeat_buyers"))
    return per_city.select("city", "buyers", "repeat_buyers",
                           (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_share"))


REPEAT_BUYER_SHARE_BY_CITY_SQL = f"""
WITH {LATEST_ORDERS_CTE},
a AS (SELECT DISTINCT customer_id, date_trunc('month', {SQL_ORDER_DAY}) AS month FROM latest
      WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, COUNT(*) AS months FROM a WHERE month IS NOT NULL GROUP BY customer_id),
h AS (SELECT customer_id, MIN({SQL_CITY_KEY}) AS city FROM buyers WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT h.city, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE months >= 2) AS repeat_buyers,
       COUNT(*) FILTER (WHERE months >= 2) / COUNT(*) AS repeat_share
FROM c LEFT JOIN h USING (customer_id) GROUP BY h.city
"""


def latest_order_day(spark: SparkSession, base: str) -> str:
    """The latest valid order day over all order lines, as ``yyyy-MM-dd`` (one scalar)."""
    day = (read_table(spark, base, "purchases").agg(F.max(parse_ymd("order_date")).alias("d"))
           .first()["d"])
    return day.isoformat() if day is not None else None


def stale_customer_records(spark: SparkSession, base: str, as_of: str | None = None,
                           quiet_days: int = 90) -> DataFrame:
    """Master rows never touched by the change feed whose customer has not ordered lately.

    A customer is stale when no change-feed row names them and they placed no
    order (latest versions, valid order dates) in the ``quiet_days`` days up
    to and including ``as_of``; customers who never ordered are stale too.
    ``as_of`` defaults to the latest valid order day in the order lines.
    ``last_order_day`` and ``days_since_last_order`` are null for those who
    never ordered.  Both the feed and the orders are reduced to one row per
    customer before they meet the master, so no key is hot in the joins.
    """
    anchor = F.to_date(F.lit(as_of or latest_order_day(spark, base)))
    lines = current_lines(spark, base, "customer_id", "order_date").where(F.col("customer_id").isNotNull())
    last =(lines.select("customer_id", parse_ymd("order_date").alias("day"))
            .groupBy("customer_id").agg(F.max("day").alias("last_order_day")))
    changed = read_table(spark, base, "buyer_changes").select("customer_id").where(
        F.col("customer_id").isNotNull()).distinct()
    # Partitioned by customer once: the de-duplication and both joins below reuse it.
    master = (read_table(spark, base, "buyers").select("customer_id", "customer_name", "email", "city")
              .where(F.col("customer_id").isNotNull()).repartition("customer_id").distinct())
    untouched = master.join(changed, "customer_id", "left_anti")
    out = untouched.join(last, "customer_id", "left").select(
        "customer_id", "customer_name", "email", "city", "last_order_day",
        F.datediff(anchor, F.col("last_order_day")).alias("days_since_last_order"))
    recent_from = F.date_sub(anchor, quiet_days - 1)
    return out.where(F.col("last_order_day").isNull() | (F.col("last_order_day") < recent_from))


STALE_CUSTOMER_RECORDS_SQL = f"""
WITH {LATEST_ORDERS_CTE},
d AS (SELECT customer_id, {SQL_ORDER_DAY} AS day FROM latest),
anchor AS (SELECT MAX({SQL_ORDER_DAY}) AS a FROM purchases),
l AS (SELECT customer_id, MAX(day) AS last_order_day FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id),
m AS (SELECT DISTINCT customer_id, customer_name, email, city FROM buyers WHERE customer_id IS NOT NULL)
SELECT m.customer_id, m.customer_name, m.email, m.city, l.last_order_day,
       CAST(date_diff('day', l.last_order_day, (SELECT a FROM anchor)) AS INTEGER) AS days_since_last_order
FROM m LEFT JOIN l USING (customer_id)
WHERE m.customer_id NOT IN (SELECT customer_id FROM buyer_changes WHERE customer_id IS NOT NULL)
  AND (l.last_order_day IS NULL OR l.last_order_day < (SELECT a FROM anchor) - INTERVAL 89 DAY)
"""
