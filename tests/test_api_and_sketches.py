"""API response parsing, retry outcomes, lookups from records and sketches."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import Row

from salesflow.plans import api, sketches, till_reports
from salesflow.plans import customers
from salesflow.plans import warehouse
from tests.conftest import duck_for
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (api.api_order_ingest, api.API_ORDER_INGEST_SQL),
    (api.api_retry_outcomes, api.API_RETRY_OUTCOMES_SQL),
    (till_reports.enrich_from_records, till_reports.ENRICH_FROM_RECORDS_SQL),
], ids=["api_order_ingest", "api_retry_outcomes", "enrich_from_records"])
def test_matches_reference_sql(spark, sf001, odd, which, query, sql):
    base = sf001 if which == "sf0.01" else odd
    assert_same_rows(query(spark, base), duck_for(base), sql)


def test_api_body_edge_cases(spark):
    # Made-up response bodies for the test.
    rows = [(1, 1, 200, '{"order_id": 5, "customer_id": "7", "quantity": 2.0, "order_date": 20240101, "total_amount": 2.675}'),
            (2, 1, 201, '{"order_id": 5}'),
            (3, 1, 200, '{"order_id": 5, "cust'),
            (4, 1, None, None),
            (5, 1, 200, ''),
            (6, 1, 200, '[1, 2]'),
            (7, 1, 200, '{"order_id": 8, "extra": {"a": [1]}, "order_date": "2024-03-7", "total_amount": 10}')]
    df = spark.createDataFrame(rows, "request_id bigint, attempt int, status int, body string")
    got = {r.request_id: r for r in api.classify_responses(df).collect()}
    assert got[1].ok and got[1].parsed and got[1].order_id == 5 and got[1].customer_id is None
    assert got[1].quantity is None and got[1].order_date is None and str(got[1].total_amount) == "2.68"
    assert not got[2].ok and not got[2].parsed and got[2].order_id is None
    assert got[3].ok and not got[3].parsed
    assert not got[4].ok and not got[4].parsed
    assert not got[5].parsed and not got[6].parsed
    assert got[7].order_id == 8 and got[7].order_date == "2024-03-7" and str(got[7].total_amount) == "10.00"


def test_lookup_forms_agree(spark):
    from pyspark.sql.types import StringType, StructField, StructType

    from salesflow.sources.records import lookup_from_records
    schema = StructType([StructField("product", StringType()), StructField("family", StringType())])
    forms = [
        [("Camera", "Imaging"), ("Router", None)],
        [["Camera", "Imaging"], ["Router", None]],
        [{"family": "Imaging", "product": "Camera"}, {"product": "Router", "family": None}],
        [Row(product="Camera", family="Imaging"), Row(product="Router", family=None)],
        pd.DataFrame({"product": ["Camera", "Router"], "family": ["Imaging", None]}),
    ]
    results = [sorted(lookup_from_records(spark, f, schema).collect()) for f in forms]
    assert all(r == results[0] for r in results)
    with pytest.raises(TypeError):
        lookup_from_records(spark, ("Camera", "Imaging"), schema)


def test_distinct_buyers_within_error(spark, sf001):
    exact = dict(duck_for(sf001).execute(sketches.APPROX_DISTINCT_BUYERS_EXACT_SQL).fetchall())
    est = {r.city: r.buyers_est for r in sketches.approx_distinct_buyers_by_city(spark, sf001).collect()}
    assert set(est) == set(exact)
    for city, n in exact.items():
        assert abs(est[city] - n) <= 0.05 * n


def test_quantiles_within_error(spark, sf001):
    vals = sorted(v for (v,) in duck_for(sf001).execute(
        "SELECT total_amount FROM purchases WHERE total_amount IS NOT NULL").fetchall())
    n = len(vals)
    for r in sketches.order_value_quantiles(spark, sf001).collect():
        import math
        exact = vals[max(0, math.ceil(r.q * n) - 1)]
        ok_value = abs(r.value - exact) <= 0.01 * abs(exact)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        ok_rank = any((r.q - 0.01) * n <= k <= (r.q + 0.01) * n for k in ranks)
        assert ok_value or ok_rank


def test_top_products_within_error(spark, sf001):
    counts = dict(duck_for(sf001).execute(
        "SELECT product_id, COUNT(*) FROM purchases WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.product_id: r.lines_est for r in sketches.approx_top_products(spark, sf001).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - counts[pid]) <= 0.001 * n


def test_hierarchy_against_python(spark, sf001):
    staff = duck_for(sf001).execute("SELECT id, manager_id FROM staff").fetchall()
    ids = {i for i, _ in staff}
    parent = {i: (m if m in ids else None) for i, m in staff}

    def path(i):
        p = [i]
        while parent[p[-1]] is not None:
            p.append(parent[p[-1]])
        return list(reversed(p))

    got = {r.id: r for r in warehouse.staff_hierarchy(spark, sf001).collect()}
    assert set(got) == ids
    for i in ids:
        p = path(i)
        assert got[i].path == p and got[i].root_id == p[0] and got[i].depth == len(p) - 1


def test_expand_catalog_reproduces_products(spark, sf001):
    got = {(r.product_id, r.product_name) for r in warehouse.expand_catalog(spark, sf001).collect()}
    want = set(duck_for(sf001).execute("SELECT product_id, product_name FROM products").fetchall())
    assert got == want


def test_customer_keys_laws(spark, sf001):
    con = duck_for(sf001)
    keys = {r.customer_id: r.customer_sk for r in customers.customer_dimension(spark, sf001).collect()}
    first_ids = {i for (i,) in con.execute("SELECT customer_id FROM buyers").fetchall()}
    all_ids = first_ids | {i for (i,) in con.execute("SELECT customer_id FROM buyer_changes").fetchall()}
    assert set(keys) == all_ids
    assert len(set(keys.values())) == len(keys) and min(keys.values()) > 0
    top_first = max(keys[i] for i in first_ids)
    assert all(keys[i] > top_first for i in all_ids - first_ids)


def test_as_of_city_matches_brute_force(spark, sf001):
    versions = {}
    for r in customers.scd_type2_buyers(spark, sf001).collect():
        versions.setdefault(r.customer_id, []).append(r)
    for r in customers.orders_with_buyer_as_of(spark, sf001).collect():
        want = None
        for v in versions.get(r.customer_id, []):
            if v.valid_from <= r.ingested_at and (v.valid_to is None or v.valid_to > r.ingested_at):
                want = v.city
        assert r.city_at_order == want


def test_fact_surrogate_keys_against_key_map(spark, sf001):
    con = duck_for(sf001)
    fact = {r.order_id: r for r in customers.fact_surrogate_keys(spark, sf001).collect()}
    latest = {r[0]: r for r in con.execute(
        "SELECT order_id, customer_id, product_id FROM (" + __import__(
            "salesflow.plans.order_reports", fromlist=["x"]).DEDUP_LATEST_ORDERS_SQL + ")").fetchall()}
    assert set(fact) == set(latest)
    buyer_ids = {i for (i,) in con.execute(
        "SELECT customer_id FROM buyers UNION SELECT customer_id FROM buyer_changes").fetchall()}
    product_ids = {i for (i,) in con.execute("SELECT product_id FROM products").fetchall()}
    sk_of = {}
    for oid, r in fact.items():
        assert (r.customer_sk == -1) == (r.customer_id is None or r.customer_id not in buyer_ids)
        assert (r.product_sk == -1) == (r.product_id is None or r.product_id not in product_ids)
        if r.customer_sk != -1:
            assert sk_of.setdefault(r.customer_id, r.customer_sk) == r.customer_sk
    assert len(set(sk_of.values())) == len(sk_of)


def test_api_latency_counts_retries_once_per_attempt(spark, tmp_path):
    import datetime as dt
    from salesflow import schemas
    from salesflow.sources.tables import table_path
    # Made-up API responses: request 1 fails twice and then succeeds, with its first
    # attempt landed twice; request 2 times out once; request 3 has lost its first attempt.
    t = dt.datetime(2024, 5, 1, 23, 59, 50)
    s = dt.timedelta(seconds=1)
    rows = [(1, 1, "/api/v1/orders/11", t, 503, "busy"), (1, 1, "/api/v1/orders/11", t, 503, "busy"),
            (1, 2, "/api/v1/orders/11", t + 4 * s, 500, "err"), (1, 3, "/api/v1/orders/11", t + 30 * s, 200, "{}"),
            (2, 1, "/api/v1/orders/12", t + 20 * s, None, None), (2, 2, "/api/v1/orders/12", t + 26 * s, 200, "{}"),
            (3, 2, "/api/v1/orders/13", t + 40 * s, 404, "missing")]
    base = str(tmp_path)
    spark.createDataFrame(rows, schemas.API_LANDING).write.parquet(table_path(base, "api_landing"))
    got = {(r.endpoint_family, r.day.isoformat()): r for r in api.api_latency_by_endpoint_day(spark, base).collect()}
    assert set(got) == {("/api/v1/orders/{id}", "2024-05-01"), ("/api/v1/orders/{id}", "2024-05-02")}
    # Request 1 started on 1 May and keeps that day although its retries run past midnight.
    first = got[("/api/v1/orders/{id}", "2024-05-01")]
    assert (first.requests, first.attempts, first.retries, first.retried_requests, first.failed_requests) == (1, 3, 2, 1, 0)
    assert first.avg_retry_span_seconds == 30.0 and first.max_retry_span_seconds == 30.0
    late = got[("/api/v1/orders/{id}", "2024-05-02")]
    assert (late.requests, late.attempts, late.retries, late.retried_requests, late.failed_requests) == (2, 3, 1, 1, 1)
    assert late.avg_retry_span_seconds == 6.0 and late.max_retry_span_seconds == 6.0
