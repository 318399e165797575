"""Customer dimension jobs: tidy fields, slowly changing history, change apply,
surrogate keys and as-of lookups.

The customer master (``buyers``) is a snapshot at the start of 2024; its
change feed (``buyer_changes``) carries full row images with a commit
sequence ``seq``.  Feed rows with the same ``seq`` are repeated deliveries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.text import collapse_spaces, lower_trimmed
from salesflow.operators import changes as ch
from salesflow.operators.joins import hot_keys, skew_join
from salesflow.operators.keys import keys_home, stored_keys
from salesflow.operators.windows import forward_fill, hot_only_chunk, time_chunk
from salesflow.plans.order_reports import current_lines, dedup_latest_orders
from salesflow.sources.tables import read_table
from salesflow.workspace import run_folder

# The customer master snapshot is valid from the start of 2024, UTC.
SNAPSHOT_VALID_FROM = "2024-01-01 00:00:00"


def compose_customer_fields(spark: SparkSession, base: str) -> DataFrame:
    """Display name with tidy white space, normalized email and a mailing label per customer."""
    b = read_table(spark, base, "buyers")
    name = collapse_spaces("customer_name")
    email = lower_trimmed("email")
    return b.select("customer_id", name.alias("display_name"), email.alias("email_key")).withColumn(
        "label", F.when(F.col("email_key").isNull(), F.col("display_name"))
        .otherwise(F.concat(F.col("display_name"), F.lit(" <"), F.col("email_key"), F.lit(">"))))


COMPOSE_CUSTOMER_FIELDS_SQL = r"""
SELECT customer_id, d AS display_name, e AS email_key,
       CASE WHEN e IS NULL THEN d ELSE d || ' <' || e || '>' END AS label
FROM (SELECT customer_id,
             regexp_replace(regexp_replace(customer_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS d,
             lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM buyers)
"""


def scd_type1_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Latest attributes per customer from the master and its insert/update changes."""
    return ch.scd_type1(read_table(spark, base, "buyers"), read_table(spark, base, "buyer_changes"))


SCD_TYPE1_BUYERS_SQL = """
WITH c AS (SELECT customer_id, 0 AS src, NULL::BIGINT AS seq, customer_name, email, city, country FROM buyers
           UNION ALL
           SELECT DISTINCT customer_id, 1, seq, customer_name, email, city, country FROM buyer_changes WHERE op <> 'D')
SELECT customer_id, customer_name, email, city, country FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY src DESC, seq DESC) AS rn FROM c) WHERE rn = 1
"""


def cdc_state(spark: SparkSession, base: str, batches: int = 3) -> DataFrame:
    """Apply the change feed to the master in ``batches`` arrival-ordered batches.

    Each batch produces a new snapshot version, tombstones included, written
    under the shared folder; the last version is returned.
    """
    buyers = read_table(spark, base, "buyers")
    feed = read_table(spark, base, "buyer_changes")
    folder = run_folder(spark, "cdc_apply_snapshot")
    state = ch.initial_state(buyers)
    lo, hi = feed.agg(F.min("landed_at"), F.max("landed_at")).first()
    edges = _even_edges(lo, hi, batches)
    for i, (start, end) in enumerate(edges):
        batch = feed.where((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(end))
                           if end is not None else F.col("landed_at") >= F.lit(start))
        state = ch.apply_changes(state, batch)
        path = f"{folder}/snapshot/version={i + 1}"
        state.write.mode("overwrite").parquet(path)
        state = spark.read.parquet(path)
    return state


def _even_edges(lo, hi, n):
    if lo is None:
        return []
    step = (hi - lo) / n
    edges = [lo + step * i for i in range(n)]
    return [(edges[i], edges[i + 1] if i + 1 < n else None) for i in range(n)]


def cdc_apply_snapshot(spark: SparkSession, base: str, batches: int = 3) -> DataFrame:
    """Customer snapshot after applying all inserts, updates and deletes; deleted keys hidden."""
    return ch.visible(cdc_state(spark, base, batches)).select(
        "customer_id", "customer_name", "email", "city", "country", "created_date", "last_seq")


CDC_APPLY_SNAPSHOT_SQL = """
WITH c AS (SELECT customer_id, 0 AS src, NULL::BIGINT AS seq, 'S' AS op, customer_name, email, city, country FROM buyers
           UNION ALL
           SELECT DISTINCT customer_id, 1, seq, op, customer_name, email, city, country FROM buyer_changes),
w AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY src DESC, seq DESC) AS rn FROM c)
      WHERE rn = 1 AND op <> 'D')
SELECT w.customer_id, w.customer_name, w.email, w.city, w.country, b.created_date, w.seq AS last_seq
FROM w LEFT JOIN buyers b ON w.customer_id = b.customer_id
"""


def scd_type2_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Customer history as validity intervals, one version per real change.

    The change log is kept as written Parquet and the history rebuilt from it,
    so a late change lands in its place by ``seq``.
    """
    folder = run_folder(spark, "scd_type2_buyers")
    read_table(spark, base, "buyer_changes").write.mode("overwrite").parquet(f"{folder}/change_log")
    log = spark.read.parquet(f"{folder}/change_log")
    return ch.scd_type2(read_table(spark, base, "buyers"), log, SNAPSHOT_VALID_FROM)


SCD_TYPE2_BUYERS_SQL = """
WITH c AS (SELECT customer_id, 0 AS src, NULL::BIGINT AS seq, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS changed_at,
                  customer_name, email, city, country FROM buyers
           UNION ALL
           SELECT DISTINCT customer_id, 1, seq, changed_at, customer_name, email, city, country
           FROM buyer_changes WHERE op <> 'D'),
l AS (SELECT *, LAG(src) OVER w AS psrc, LAG(customer_name) OVER w AS pn, LAG(email) OVER w AS pe,
             LAG(city) OVER w AS pc, LAG(country) OVER w AS pk
      FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY src, seq)),
v AS (SELECT * FROM l WHERE psrc IS NULL OR customer_name IS DISTINCT FROM pn OR email IS DISTINCT FROM pe
      OR city IS DISTINCT FROM pc OR country IS DISTINCT FROM pk)
SELECT customer_id, changed_at AS valid_from,
       LEAD(changed_at) OVER (PARTITION BY customer_id ORDER BY src, seq) AS valid_to,
       customer_name, email, city, country,
       LEAD(changed_at) OVER (PARTITION BY customer_id ORDER BY src, seq) IS NULL AS is_current
FROM v
"""


def scd_type3_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Current city, the city before the last change and when that change happened."""
    return ch.scd_type3(read_table(spark, base, "buyers"), read_table(spark, base, "buyer_changes"))


SCD_TYPE3_BUYERS_SQL = """
WITH c AS (SELECT customer_id, 0 AS src, NULL::BIGINT AS seq, NULL::TIMESTAMPTZ AS changed_at, city FROM buyers
           UNION ALL
           SELECT DISTINCT customer_id, 1, seq, changed_at, city FROM buyer_changes WHERE op <> 'D'),
l AS (SELECT *, LAG(src) OVER w AS psrc, LAG(city) OVER w AS pc,
             ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY src DESC, seq DESC) AS rn_desc
      FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY src, seq)),
cur AS (SELECT customer_id, city AS current_city FROM l WHERE rn_desc = 1),
chg AS (SELECT * FROM (SELECT customer_id, pc AS previous_city, changed_at AS city_changed_at,
               ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY src DESC, seq DESC) AS r
        FROM l WHERE psrc IS NOT NULL AND city IS DISTINCT FROM pc) WHERE r = 1)
SELECT cur.customer_id, current_city, previous_city, city_changed_at FROM cur LEFT JOIN chg USING (customer_id)
"""


def customer_key_map(spark: SparkSession, base: str, home: str | None = None) -> DataFrame:
    """Customer surrogate keys after two loads: the master's ids, then the change feed's ids.

    The key map in ``home`` is extended, so keys never move, within a run or between runs.
    """
    home = f"{home or keys_home(spark, base)}/buyer_keys"
    stored_keys(home, read_table(spark, base, "buyers"), "customer_id", "customer_sk")
    return stored_keys(home, read_table(spark, base, "buyer_changes"), "customer_id", "customer_sk")


def customer_dimension(spark: SparkSession, base: str, home: str | None = None) -> DataFrame:
    """Stable surrogate key for every customer id that is in the master or the change feed now."""
    now = read_table(spark, base, "buyers").select("customer_id").unionByName(read_table(spark, base, "buyer_changes").select("customer_id"))
    return customer_key_map(spark, base, home).join(now, "customer_id", "left_semi")


def fact_surrogate_keys(spark: SparkSession, base: str, home: str | None = None) -> DataFrame:
    """Order fact with customer and product surrogate keys; unknown members get -1."""
    from salesflow.functions.dates import parse_ymd
    from salesflow.functions.money import cents
    folder = run_folder(spark, "fact_surrogate_keys")
    home = home or keys_home(spark, base)
    customers = customer_key_map(spark, base, home)
    products = stored_keys(f"{home}/product_keys", read_table(spark, base, "products"), "product_id", "product_sk")
    lines = dedup_latest_orders(spark, base)
    # Hot customers are found on the raw lines (one column scan) rather than
    # on the de-duplicated ones, which would run the de-duplication twice.
    hot = hot_keys(read_table(spark, base, "purchases").select("customer_id"), "customer_id")
    fact = (skew_join(lines, customers, "customer_id", "left", hot=hot).join(products, "product_id", "left")
            .select("order_id", "customer_id", "product_id",
                    F.coalesce("customer_sk", F.lit(-1)).cast("bigint").alias("customer_sk"),
                    F.coalesce("product_sk", F.lit(-1)).cast("bigint").alias("product_sk"),
                    "quantity", parse_ymd("order_date").alias("order_date"),
                    cents("total_amount").alias("amount")))
    fact.write.mode("overwrite").parquet(f"{folder}/fact_orders")
    return spark.read.parquet(f"{folder}/fact_orders")


def with_version_as_of(lines: DataFrame, versions: DataFrame, values: list[str], hot: list, chunk_unit: str = "day") -> DataFrame:
    """Add ``_asof``, a struct of the ``values`` of the customer's version when each order line landed; null if there was none.

    Versions and order lines are put on one timeline per customer and the latest version is carried forward onto each line (an
    as-of join without forming line-version pairs).  ``hot`` customers are cut into time chunks.  Every line has a customer.
    """
    timeline = lines.withColumn("_src", F.lit(1)).unionByName(
        versions.select("customer_id", F.col("valid_from").alias("ingested_at"), F.lit(0).alias("_src"), F.col("seq").alias("order_id"),
                        F.struct(*values).alias("_version")), allowMissingColumns=True)
    chunk = hot_only_chunk(hot, "customer_id", time_chunk("ingested_at", chunk_unit), dt.datetime(1970, 1, 1))
    filled = forward_fill(timeline, "customer_id", ["ingested_at", "_src", "order_id"], "_version", "_asof", chunk=chunk)
    return filled.where(F.col("_src") == 1).select(*lines.columns, "_asof")


def orders_with_buyer_as_of(spark: SparkSession, base: str, chunk_unit: str = "day") -> DataFrame:
    """Each latest order line with its customer's city as it was when the line landed."""
    versions = ch.scd_type2(read_table(spark, base, "buyers"), read_table(spark, base, "buyer_changes"), SNAPSHOT_VALID_FROM, with_seq=True)
    lines = current_lines(spark, base, "order_id", "customer_id", "ingested_at").where(F.col("customer_id").isNotNull())
    hot = hot_keys(read_table(spark, base, "purchases").select("customer_id"), "customer_id")
    return with_version_as_of(lines, versions, ["city"], hot, chunk_unit).select(
        "order_id", "customer_id", "ingested_at", F.col("_asof.city").alias("city_at_order"))


ORDERS_WITH_BUYER_AS_OF_SQL = f"""
WITH versions AS ({SCD_TYPE2_BUYERS_SQL}),
latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM purchases) p
  WHERE customer_id IS NOT NULL
    AND ingested_at = (SELECT MAX(ingested_at) FROM purchases q WHERE q.order_id = p.order_id))
SELECT l.order_id, l.customer_id, l.ingested_at, v.city AS city_at_order
FROM latest l LEFT JOIN versions v ON l.customer_id = v.customer_id AND v.valid_from <= l.ingested_at
     AND (v.valid_to IS NULL OR v.valid_to > l.ingested_at)
"""
