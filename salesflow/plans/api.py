"""Order API responses as landed: classification, parsing and retry outcomes.

A logical request (``request_id``) may be tried up to three times.  Only
status 200 is a success; the body of a success is a JSON order object that
may lack fields, carry numbers as text, or be truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.dates import utc_date
from salesflow.functions.orders_json import ORDER_FIELDS, is_object, parsed_body, typed_field
from salesflow.sources.tables import read_table

INGEST_COLUMNS = ("request_id", "attempt", "status", "ok", "parsed", *ORDER_FIELDS)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Flag each response and parse successful bodies into typed order columns.

    Failed responses are kept with ``ok`` false and null order fields.
    """
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    v = parsed_body("body")
    x = responses.select("request_id", "attempt", "status", ok.alias("ok"), v.alias("_v"))
    x = x.withColumn("parsed", F.col("ok") & is_object(F.col("_v")))
    fields = [F.when(F.col("parsed"), typed_field(F.col("_v"), f)).alias(f) for f in ORDER_FIELDS]
    return x.select("request_id", "attempt", "status", "ok", "parsed", *fields)


def api_order_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct landed response, classified, with parsed order fields for successes."""
    return classify_responses(read_table(spark, base, "api_landing").distinct())


def api_retry_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Attempts, final status and time span of each logical request."""
    r = read_table(spark, base, "api_landing").distinct()
    out = r.groupBy("request_id").agg(
        F.count_distinct("attempt").alias("attempts"),
        F.max_by("status", "attempt").alias("final_status"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"))
    return out.select("request_id", "attempts", "final_status",
                      F.coalesce(F.col("final_status") == 200, F.lit(False)).alias("succeeded"),
                      "first_requested_at", "last_requested_at")


API_RETRY_OUTCOMES_SQL = """
SELECT request_id, COUNT(DISTINCT attempt) AS attempts, arg_max({'s': status}, attempt).s AS final_status,
       COALESCE(arg_max({'s': status}, attempt).s = 200, false) AS succeeded,
       MIN(requested_at) AS first_requested_at, MAX(requested_at) AS last_requested_at
FROM (SELECT DISTINCT * FROM api_landing) GROUP BY request_id
"""


API_ORDER_INGEST_SQL = """
WITH r AS (SELECT request_id, attempt, status, CASE WHEN json_valid(body) THEN body END AS body
           FROM (SELECT DISTINCT * FROM api_landing)),
o AS (SELECT request_id, attempt, status, CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body FROM r),
c AS (SELECT request_id, attempt, status, COALESCE(status = 200, false) AS ok,
             COALESCE(status = 200, false) AND body IS NOT NULL AS parsed, body FROM o)
SELECT request_id, attempt, status, ok, parsed,
  CASE WHEN parsed AND json_type(body, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(body, '$.order_id') AS BIGINT) END AS order_id,
  CASE WHEN parsed AND json_type(body, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(body, '$.customer_id') AS BIGINT) END AS customer_id,
  CASE WHEN parsed AND json_type(body, '$.product_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(body, '$.product_id') AS BIGINT) END AS product_id,
  CASE WHEN parsed AND json_type(body, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(body, '$.quantity') AS BIGINT) END AS quantity,
  CASE WHEN parsed AND json_type(body, '$.order_date') = 'VARCHAR' THEN json_extract_string(body, '$.order_date') END AS order_date,
  CASE WHEN parsed AND json_type(body, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(round(CAST(json_extract_string(body, '$.total_amount') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS total_amount
FROM c
"""


def endpoint_family(endpoint: str | Column) -> Column:
    """The endpoint path with its all-digit path segments replaced by ``{id}``.

    '/api/v1/orders/1203' gives '/api/v1/orders/{id}', so all order lookups
    form one family.  Of two all-digit segments in a row only the first is
    replaced ('/a/1/2' gives '/a/{id}/2').
    """
    e = F.col(endpoint) if isinstance(endpoint, str) else endpoint
    return F.regexp_replace(e, r"/[0-9]+(/|$)", "/{id}$1")


def api_latency_by_endpoint_day(spark: SparkSession, base: str) -> DataFrame:
    """Requests, attempts, retries and retry time per endpoint family and day.

    A request belongs to the family of its first attempt's endpoint and to the
    UTC day of its first attempt.  ``retries`` counts attempts beyond the
    first; a request fails when its last attempt is not a 200.  The retry span
    is the time from a request's first to its last attempt, averaged and
    maximised over the requests that were retried (null when none was).
    Every aggregate is insensitive to exact repeated rows, so no separate
    de-duplication is needed.  A request has only a few attempts, so the rows
    are hash-partitioned by request once; the distinct-attempt count and the
    other per-request aggregates then run without a further exchange, and
    the per-request rows are combined map-side before the (family, day)
    shuffle.
    """
    r = read_table(spark, base, "api_landing").select(
        "request_id", "attempt", endpoint_family("endpoint").alias("family"), "requested_at", "status")
    per_request = r.repartition("request_id").groupBy("request_id").agg(
        F.min_by("family", "attempt").alias("endpoint_family"),
        F.min("requested_at").alias("first_at"),
        (F.unix_micros(F.max("requested_at")) - F.unix_micros(F.min("requested_at"))).alias("span_us"),
        F.count_distinct("attempt").alias("attempts"),
        F.max_by("status", "attempt").alias("final_status"))
    retried = F.col("attempts") > 1
    out = per_request.groupBy("endpoint_family", utc_date("first_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("attempts").alias("attempts"),
        F.sum(F.greatest(F.col("attempts") - 1, F.lit(0))).alias("retries"),
        F.count(F.when(retried, True)).alias("retried_requests"),
        F.count(F.when(~F.coalesce(F.col("final_status") == 200, F.lit(False)), True)).alias("failed_requests"),
        F.avg(F.when(retried, F.col("span_us"))).alias("_avg_us"),
        F.max(F.when(retried, F.col("span_us"))).alias("_max_us"))
    return out.select("endpoint_family", "day", "requests", "attempts", "retries", "retried_requests",
                      "failed_requests", (F.col("_avg_us") / 1e6).alias("avg_retry_span_seconds"),
                      (F.col("_max_us") / 1e6).alias("max_retry_span_seconds"))


API_LATENCY_BY_ENDPOINT_DAY_SQL = r"""
WITH q AS (
  SELECT request_id,
         arg_min(regexp_replace(endpoint, '/[0-9]+(/|$)', '/{id}\1', 'g'), attempt) AS endpoint_family,
         MIN(requested_at) AS first_at, epoch_us(MAX(requested_at)) - epoch_us(MIN(requested_at)) AS span_us,
         COUNT(DISTINCT attempt) AS attempts, arg_max({'s': status}, attempt).s AS final_status
  FROM api_landing GROUP BY request_id)
SELECT endpoint_family, CAST(first_at AS DATE) AS day, COUNT(*) AS requests, SUM(attempts) AS attempts,
       SUM(greatest(attempts - 1, 0)) AS retries, COUNT(*) FILTER (WHERE attempts > 1) AS retried_requests,
       COUNT(*) FILTER (WHERE NOT COALESCE(final_status = 200, false)) AS failed_requests,
       AVG(span_us) FILTER (WHERE attempts > 1) / 1e6 AS avg_retry_span_seconds,
       MAX(span_us) FILTER (WHERE attempts > 1) / 1e6 AS max_retry_span_seconds
FROM q GROUP BY endpoint_family, CAST(first_at AS DATE)
"""

