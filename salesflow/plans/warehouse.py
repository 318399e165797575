"""Star-schema reporting and the layered warehouse build.

Order lines are the fact; customers and products are the dimensions.  The
reports reduce the fact before joining: lines are first summed per
(customer, product, month), which collapses the walk-in guest's many lines to
a few rows per task, and only then meet the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.dates import month_start, parse_ymd
from salesflow.functions.money import cents
from salesflow.functions.text import strip_blanks
from salesflow.operators.dedup import latest_per_key
from salesflow.operators.joins import skew_join
from salesflow.operators.keys import keys_home, new_keys, stored_keys
from salesflow.operators.quality import check_rules, clean_orders, failure_counts
from salesflow.plans.order_reports import LATEST_ORDERS_CTE, SQL_ORDER_DAY
from salesflow.sinks.store import WHOLE, TableStore
from salesflow.sources.tables import read_table
from salesflow.workspace import run_folder

REPORT_COLUMNS = ("city", "category", "month", "revenue", "orders")


def _fact_by_month(purchases: DataFrame) -> DataFrame:
    """Order lines summed per (customer, product, month): revenue in cents and line count."""
    lines = purchases.select("customer_id", "product_id",
                             month_start(parse_ymd("order_date")).alias("month"),
                             cents("total_amount").alias("amount"))
    return lines.groupBy("customer_id", "product_id", "month").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))


def _rollup(joined: DataFrame) -> DataFrame:
    return joined.groupBy("city", "category", "month").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("orders").cast("bigint").alias("orders"))


def star_revenue_report(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and line count by customer city, product category and order month."""
    fact = _fact_by_month(read_table(spark, base, "purchases"))
    buyers = read_table(spark, base, "buyers").select("customer_id", "city")
    products = read_table(spark, base, "products").select("product_id", "category")
    return _rollup(fact.join(buyers, "customer_id").join(products, "product_id"))


STAR_REVENUE_REPORT_SQL = f"""
SELECT b.city, pr.category, CAST(date_trunc('month', {SQL_ORDER_DAY.replace('order_date', 'p.order_date')}) AS DATE) AS month,
       CAST(SUM(CAST(round(CAST(p.total_amount AS DECIMAL(18,6)), 2) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue,
       COUNT(*) AS orders
FROM purchases p JOIN buyers b ON p.customer_id = b.customer_id JOIN products pr ON p.product_id = pr.product_id
GROUP BY ALL
"""


def normalize_dimensions(store: TableStore, buyers: DataFrame, products: DataFrame) -> None:
    """Split the customer and product dimensions into chained lookup tables and publish them together.

    customer_city leads from a customer to a city entry, city_entry from there to city and country, product_category from a
    product to a category id, category_name from there to the name.  A city entry is one distinct pair of city and country,
    nulls included, since a city can carry several countries.
    """
    tables = {}
    for rows, key, level, names, link in ((buyers, "customer_id", "city_entry", ["city", "country"], "customer_city"),
                                          (products, "product_id", "category_name", ["category"], "product_category")):
        entry = F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
        rows = rows.select(key, *names, entry.alias("entry"))
        ids = new_keys(None, rows, ["entry"], f"{level}_id")
        ids = store.write(ids if ids is not None else rows.select("entry", F.lit(0).cast("bigint").alias(f"{level}_id")).limit(0))
        numbered = store.spark.read.schema(f"entry string, {level}_id bigint").parquet(f"{store.root}/{ids['parts'][WHOLE]}")
        tables[level] = store.write(rows.select("entry", *names).distinct().join(numbered, "entry").select(f"{level}_id", *names))
        tables[link] = store.write(rows.select(key, "entry").join(numbered, "entry").select(key, f"{level}_id"))
    store.commit(tables)


def snowflake_revenue_report(spark: SparkSession, base: str) -> DataFrame:
    """The star revenue report reached through normalized dimension tables; equal rows."""
    store = TableStore(spark, run_folder(spark, "snowflake_revenue_report"))
    normalize_dimensions(store, read_table(spark, base, "buyers"), read_table(spark, base, "products"))
    joined = _fact_by_month(read_table(spark, base, "purchases"))
    for table, key in (("customer_city", "customer_id"), ("city_entry", "city_entry_id"),
                       ("product_category", "product_id"), ("category_name", "category_name_id")):
        joined = joined.join(store.read(table), key)
    return _rollup(joined)


def clean_staging(spark: SparkSession, base: str) -> DataFrame:
    """Typed staging rows of the order lines, written and read back."""
    folder = run_folder(spark, "clean_staging")
    clean_orders(read_table(spark, base, "purchases")).write.mode("overwrite").parquet(f"{folder}/staging_orders")
    return spark.read.parquet(f"{folder}/staging_orders")


CLEAN_STAGING_SQL = f"""
SELECT order_id, customer_id, product_id, quantity, {SQL_ORDER_DAY} AS order_date, order_date AS order_date_raw,
       CAST(round(CAST(total_amount AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS total_amount, ingested_at
FROM purchases
"""

ORDER_RULES = ("customer_not_null", "customer_known", "product_known", "quantity_range", "order_date_valid",
               "total_present", "order_id_unique")


def checked_orders(spark: SparkSession, base: str, rows_per_task: int = 500_000) -> DataFrame:
    """Order lines with the list of rules each fails."""
    p = read_table(spark, base, "purchases")
    buyer_ids = read_table(spark, base, "buyers").select("customer_id")
    unknown = (p.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
               .join(buyer_ids, "customer_id", "left_anti").withColumn("_unknown_customer", F.lit(True)))
    known_products = read_table(spark, base, "products").select("product_id", F.lit(True).alias("_known_product"))
    # A task sorts its lines to count copies and again to write them, so their number is bounded whatever the table's size.
    tasks = max(spark.sparkContext.defaultParallelism, -(-p.count() // rows_per_task))
    x = (skew_join(p, unknown, "customer_id", "left").repartition(tasks, "order_id")
         .withColumn("_copies", F.count("*").over(Window.partitionBy("order_id")))
         .join(known_products, "product_id", "left"))
    rules = {
        "customer_not_null": F.col("customer_id").isNotNull(),
        "customer_known": F.col("_unknown_customer").isNull(),
        "product_known": F.col("_known_product").isNotNull(),
        "quantity_range": F.col("quantity").between(1, 5),
        "order_date_valid": parse_ymd("order_date").isNotNull(),
        "total_present": F.col("total_amount").isNotNull(),
        "order_id_unique": F.col("_copies") == 1,
    }
    return check_rules(x, rules).select(*p.columns, "failed_rules")


def validate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Failure count per rule; valid rows and rejects (with failed rule names) are written.

    One write splits the checked rows into ``status=valid`` and
    ``status=rejected`` folders; the counts are computed from the written copy.
    """
    store = TableStore(spark, run_folder(spark, "validate_rows"))
    checked = checked_orders(spark, base)
    status = F.when(F.size("failed_rules") == 0, F.lit("valid")).otherwise(F.lit("rejected"))
    written = store.replace("checked", checked.withColumn("status", status), partition_by=["status"])
    return failure_counts(written.where(F.col("status") == "rejected"), list(ORDER_RULES))


VALIDATE_ROWS_SQL = f"""
WITH x AS (
  SELECT p.*, b.customer_id AS bid, pr.product_id AS pid,
         COUNT(*) OVER (PARTITION BY p.order_id) AS copies
  FROM purchases p LEFT JOIN buyers b ON p.customer_id = b.customer_id
  LEFT JOIN products pr ON p.product_id = pr.product_id)
SELECT * FROM (
  SELECT 'customer_not_null' AS rule, COUNT(*) FILTER (WHERE customer_id IS NULL) AS failures FROM x
  UNION ALL SELECT 'customer_known', COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND bid IS NULL) FROM x
  UNION ALL SELECT 'product_known', COUNT(*) FILTER (WHERE pid IS NULL) FROM x
  UNION ALL SELECT 'quantity_range', COUNT(*) FILTER (WHERE quantity IS NULL OR quantity < 1 OR quantity > 5) FROM x
  UNION ALL SELECT 'order_date_valid', COUNT(*) FILTER (WHERE ({SQL_ORDER_DAY}) IS NULL) FROM x
  UNION ALL SELECT 'total_present', COUNT(*) FILTER (WHERE total_amount IS NULL) FROM x
  UNION ALL SELECT 'order_id_unique', COUNT(*) FILTER (WHERE copies > 1) FROM x)
"""


def layered_star_build(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Raw → staging → validated fact with stable dimension keys → revenue report.

    Each run writes, in a fresh run folder: raw copies, cleaned staging
    tables, a reject table with reasons, buyer and product dimensions, the
    order fact and the report.  The surrogate key maps live in the
    ``warehouse`` folder (else where the other jobs on ``base`` keep theirs) as numbered versions; a run extends the newest
    version into a new one, so keys never change between runs.  Returns the
    report.
    """
    root = run_folder(spark, "layered_star_build", warehouse and f"{warehouse.rstrip('/')}/runs")
    home = f"{warehouse.rstrip('/')}/dims" if warehouse else keys_home(spark, base)

    def land(df: DataFrame, path: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{root}/{path}")
        return spark.read.parquet(f"{root}/{path}")

    raw = {t: land(read_table(spark, base, t), f"raw/{t}") for t in ("purchases", "buyers", "products")}
    orders = latest_per_key(raw["purchases"], "order_id", "ingested_at", few_repeats=True)
    staged = land(clean_orders(orders), "staging/orders")
    buyers = land(raw["buyers"].select("customer_id", strip_blanks("city").alias("city")), "staging/buyers")
    products = land(raw["products"].select("product_id", strip_blanks("category").alias("category")),
                    "staging/products")
    checked = check_rules(staged, {"order_date_valid": F.col("order_date").isNotNull(),
                                   "amount_present": F.col("total_amount").isNotNull()}, "reasons")
    land(checked.where(F.size("reasons") > 0), "rejects/orders")
    accepted = checked.where(F.size("reasons") == 0).drop("reasons")

    def dimension(stage: DataFrame, natural: str, surrogate: str, name: str) -> DataFrame:
        keys = stored_keys(f"{home}/{name}_keys", stage, natural, surrogate)
        return land(keys.join(stage, natural), f"dims/{name}")

    dim_buyer = dimension(buyers, "customer_id", "customer_sk", "buyer")
    dim_product = dimension(products, "product_id", "product_sk", "product")
    fact = land(
        skew_join(accepted, dim_buyer.select("customer_id", "customer_sk"), "customer_id", "left")
        .join(dim_product.select("product_id", "product_sk"), "product_id", "left")
        .select("order_id", F.coalesce("customer_sk", F.lit(-1)).alias("customer_sk"),
                F.coalesce("product_sk", F.lit(-1)).alias("product_sk"),
                month_start("order_date").alias("month"), F.col("total_amount").alias("amount")),
        "fact/orders")
    reduced = fact.groupBy("customer_sk", "product_sk", "month").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    report = (reduced.join(dim_buyer.select("customer_sk", "city"), "customer_sk", "left")
              .join(dim_product.select("product_sk", "category"), "product_sk", "left"))
    return land(_rollup(report), "report/revenue_by_city_category_month")


LAYERED_STAR_BUILD_SQL = f"""
WITH {LATEST_ORDERS_CTE},
f AS (SELECT customer_id, product_id, CAST(date_trunc('month', {SQL_ORDER_DAY}) AS DATE) AS month,
             CAST(round(CAST(total_amount AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS amount FROM latest)
SELECT trim(b.city, ' \t\n\r') AS city, trim(pr.category, ' \t\n\r') AS category, f.month,
       CAST(SUM(f.amount) AS DECIMAL(28,2)) AS revenue, COUNT(*) AS orders
FROM f LEFT JOIN buyers b ON f.customer_id = b.customer_id LEFT JOIN products pr ON f.product_id = pr.product_id
WHERE f.month IS NOT NULL AND f.amount IS NOT NULL
GROUP BY ALL
"""


def city_top_spenders_sql(spark: SparkSession, base: str) -> DataFrame:
    """Customers spending more than their city's average customer, as named SQL steps."""
    return spark.sql(CITY_TOP_SPENDERS_STEPS, purchases=read_table(spark, base, "purchases"),
                     buyers=read_table(spark, base, "buyers"))


# Named steps over the order lines and the customer master.  The city mean is
# compared exactly (spend × customers > city total) and reported as a double.
CITY_TOP_SPENDERS_STEPS = """
WITH latest AS (
  SELECT order_id, max_by(struct(customer_id, total_amount), ingested_at) AS o FROM {purchases} GROUP BY order_id
), spend AS (
  SELECT o.customer_id AS customer_id,
         CAST(COALESCE(SUM(CAST(round(o.total_amount, 2) AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS spend
  FROM latest WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id
), located AS (
  SELECT b.city, s.customer_id, s.spend FROM spend s JOIN {buyers} b ON s.customer_id = b.customer_id
), city_stats AS (
  SELECT city, SUM(spend) AS total, COUNT(*) AS customers FROM located GROUP BY city
)
SELECT l.city, l.customer_id, l.spend, CAST(c.total AS DOUBLE) / c.customers AS city_avg
FROM located l JOIN city_stats c ON l.city <=> c.city
WHERE l.spend * c.customers > c.total
"""

CITY_TOP_SPENDERS_SQL = f"""
WITH {LATEST_ORDERS_CTE},
spend AS (SELECT customer_id, CAST(COALESCE(SUM(CAST(round(CAST(total_amount AS DECIMAL(18,6)), 2) AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS spend
          FROM latest WHERE customer_id IS NOT NULL GROUP BY customer_id),
located AS (SELECT b.city, s.customer_id, s.spend FROM spend s JOIN buyers b ON s.customer_id = b.customer_id),
st AS (SELECT city, SUM(spend) AS total, COUNT(*) AS n FROM located GROUP BY city)
SELECT l.city, l.customer_id, l.spend, CAST(st.total AS DOUBLE) / st.n AS city_avg
FROM located l JOIN st ON l.city IS NOT DISTINCT FROM st.city WHERE l.spend * st.n > st.total
"""


def staff_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Root, depth and management path of every employee."""
    from salesflow.operators.hierarchy import expand_hierarchy
    return expand_hierarchy(read_table(spark, base, "staff").select("id", "manager_id"))


def manager_span_of_control(spark: SparkSession, base: str) -> DataFrame:
    """How many people each manager leads, directly and in total, and how many levels lie below."""
    from salesflow.operators.hierarchy import subtree_totals
    return subtree_totals(read_table(spark, base, "staff").select("id", "manager_id")).select(
        "id", F.col("children").alias("direct_reports"), F.col("below").alias("total_reports"), "levels")


MANAGER_SPAN_OF_CONTROL_SQL = """
WITH RECURSIVE walk AS (
  SELECT id AS member, manager_id AS up, 1 AS links FROM staff WHERE manager_id IN (SELECT id FROM staff)
  UNION ALL
  SELECT w.member, s.manager_id, w.links + 1 FROM walk w JOIN staff s ON w.up = s.id
  WHERE s.manager_id IN (SELECT id FROM staff))
SELECT up AS id, COUNT(*) FILTER (WHERE links = 1) AS direct_reports, COUNT(*) AS total_reports,
       CAST(MAX(links) AS INTEGER) AS levels
FROM walk GROUP BY up
"""


def expand_catalog_frame(catalog: DataFrame, variants: int = 10) -> DataFrame:
    """Expand a nested catalog into numbered product variants.

    ``catalog`` has one row per category with ``items``, an array of
    ``struct(pos, item)`` where ``pos`` orders the items across the whole
    catalog.  Items are numbered from 0 in that order; variant v of item i
    gets product_id i × variants + v + 1 and the name "<item> <product_id>".
    The catalog is a small, fixed structure, so items are numbered with one
    ordered window over the items.
    """
    items = catalog.select("category", F.explode("items").alias("_it")).select(
        "category", F.col("_it.pos").alias("pos"), F.col("_it.item").alias("item"))
    items = items.withColumn("item_no", F.row_number().over(Window.orderBy("pos")) - 1)
    rows = items.select("item", "category", "item_no", F.explode(F.sequence(F.lit(0), F.lit(variants - 1))).alias("v"))
    pid = (F.col("item_no") * F.lit(variants) + F.col("v") + F.lit(1)).cast("bigint")
    return rows.select(pid.alias("product_id"), F.concat_ws(" ", "item", pid.cast("string")).alias("product_name"),
                       "category")


def catalog_from_products(products: DataFrame) -> DataFrame:
    """Nested catalog (category → items in catalog order) recovered from a product table.

    An item is a product name without its final number; its position is its
    smallest product_id and its category that product's category, trimmed.
    """
    items = products.select(F.regexp_replace("product_name", r" [0-9]+$", "").alias("item"),
                            "product_id", strip_blanks("category").alias("category"))
    first = items.groupBy("item").agg(F.min("product_id").alias("pos"),
                                      F.min_by("category", "product_id").alias("category"))
    return first.groupBy("category").agg(F.array_sort(F.collect_list(F.struct("pos", "item"))).alias("items"))


def expand_catalog(spark: SparkSession, base: str, variants: int = 10) -> DataFrame:
    """Catalog expansion over the catalog recovered from the product table."""
    return expand_catalog_frame(catalog_from_products(read_table(spark, base, "products")), variants)


STAFF_HIERARCHY_SQL = """
WITH RECURSIVE s AS (
  SELECT id, CASE WHEN manager_id IN (SELECT id FROM staff) THEN manager_id END AS up FROM staff),
walk AS (
  SELECT id, id AS root_id, 0 AS depth, [id] AS path FROM s WHERE up IS NULL
  UNION ALL
  SELECT s.id, w.root_id, w.depth + 1, list_append(w.path, s.id) FROM s JOIN walk w ON s.up = w.id)
SELECT id, root_id, CAST(depth AS INTEGER) AS depth, path FROM walk
"""

EXPAND_CATALOG_SQL = """
WITH items AS (
  SELECT regexp_replace(product_name, ' [0-9]+$', '') AS item, MIN(product_id) AS pos,
         arg_min(trim(category, ' \t\n\r'), product_id) AS category
  FROM products GROUP BY 1),
numbered AS (SELECT item, category, ROW_NUMBER() OVER (ORDER BY pos) - 1 AS item_no FROM items)
SELECT CAST(item_no * 10 + v + 1 AS BIGINT) AS product_id, item || ' ' || CAST(item_no * 10 + v + 1 AS VARCHAR) AS product_name,
       category
FROM numbered, range(10) t(v)
"""
