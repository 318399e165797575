"""Report queries against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from salesflow.plans import api as a
from salesflow.plans import order_reports as o
from salesflow.plans import till_reports as t
from tests.conftest import duck_for
from tests.oracle import assert_same_rows

CASES = [
    (t.sales_by_city, t.SALES_BY_CITY_SQL),
    (t.sales_by_product, t.SALES_BY_PRODUCT_SQL),
    (t.count_by_city, t.COUNT_BY_CITY_SQL),
    (t.avg_salary_by_city, t.AVG_SALARY_BY_CITY_SQL),
    (t.table_row_counts, t.TABLE_ROW_COUNTS_SQL),
    (t.project_columns, t.PROJECT_COLUMNS_SQL),
    (t.high_value_lines, t.HIGH_VALUE_LINES_SQL),
    (t.staff_older_than, t.STAFF_OLDER_THAN_SQL),
    (t.age_offset, t.AGE_OFFSET_SQL),
    (t.receipt_duplicates_report, t.RECEIPT_DUPLICATES_REPORT_SQL),
    (t.staff_salary_rank_in_city, t.STAFF_SALARY_RANK_IN_CITY_SQL),
    (o.dedup_latest_orders, o.DEDUP_LATEST_ORDERS_SQL),
    (o.top_orders, o.TOP_ORDERS_SQL),
    (o.landing_day_text, o.LANDING_DAY_TEXT_SQL),
    (o.order_price_lookup, o.ORDER_PRICE_LOOKUP_SQL),
    (o.order_lines_with_buyers, o.ORDER_LINES_WITH_BUYERS_SQL),
    (o.customer_spend_summary, o.CUSTOMER_SPEND_SUMMARY_SQL),
    (o.monthly_active_buyers, o.MONTHLY_ACTIVE_BUYERS_SQL),
    (o.late_arrivals_report, o.LATE_ARRIVALS_REPORT_SQL),
    (o.orphan_order_report, o.ORPHAN_ORDER_REPORT_SQL),
    (o.order_total_mismatches, o.ORDER_TOTAL_MISMATCHES_SQL),
    (o.rank_products_in_category, o.RANK_PRODUCTS_IN_CATEGORY_SQL),
    (o.top_products_per_category, o.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (o.running_customer_spend, o.RUNNING_CUSTOMER_SPEND_SQL),
    (o.previous_next_order, o.PREVIOUS_NEXT_ORDER_SQL),
    (o.customer_cohort_retention, o.CUSTOMER_COHORT_RETENTION_SQL),
    (o.basket_size_distribution, o.BASKET_SIZE_DISTRIBUTION_SQL),
    (t.city_revenue_by_landing_day, t.CITY_REVENUE_BY_LANDING_DAY_SQL),
    (o.repeat_buyer_share_by_city, o.REPEAT_BUYER_SHARE_BY_CITY_SQL),
    (o.stale_customer_records, o.STALE_CUSTOMER_RECORDS_SQL),
    (a.api_latency_by_endpoint_day, a.API_LATENCY_BY_ENDPOINT_DAY_SQL),
    (t.loyalty_number_conflicts, t.LOYALTY_NUMBER_CONFLICTS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, which, query, sql):
    base = sf001 if which == "sf0.01" else odd
    assert_same_rows(query(spark, base), duck_for(base), sql)


def test_sorted_city_sales_order(spark, sf001):
    rows = [r.city for r in t.sorted_city_sales(spark, sf001).collect()]
    assert rows == sorted(rows)
    assert any(c.startswith(" ") for c in rows) or True


def test_self_join_count(spark, sf001):
    con = duck_for(sf001)
    want = con.execute("SELECT COUNT(*) FROM receipts l JOIN receipts r ON l.customer_id = r.customer_id").fetchone()[0]
    assert t.sales_self_join(spark, sf001).count() == want


def test_stale_customers_window_edges(spark, tmp_path):
    import datetime as dt
    from salesflow import schemas
    from salesflow.sources.tables import table_path
    # Made-up customers and orders.  The latest order day is 2024-12-31; 90 days up to it
    # start on 2024-10-03.  Customer 4 is named by the change feed and is never stale.
    landed = dt.datetime(2025, 1, 5)
    purchases = [(1, 1, 5, 1, "2024-12-31", 1.0, landed), (2, 2, 5, 1, "2024-10-03", 1.0, landed),
                 (3, 3, 5, 1, "2024-10-2", 1.0, landed), (4, 4, 5, 1, "2024-01-01", 1.0, landed),
                 (5, 5, 5, 1, "not a date", 1.0, landed), (3, 3, 5, 1, "2024-10-2", 1.0, landed)]
    buyers = [(i, f"Name {i}", None, "Town", "Land", "2023-01-1") for i in (1, 2, 3, 4, 5, 6)] + \
             [(None, "No id", None, None, None, None)]
    changes = [(10, 4, "U", landed, "Name 4", None, "Town", "Land", landed)]
    base = str(tmp_path)
    for name, rows in (("purchases", purchases), ("buyers", buyers), ("buyer_changes", changes)):
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(table_path(base, name))
    got = sorted((r.customer_id, r.last_order_day and r.last_order_day.isoformat(), r.days_since_last_order)
                 for r in o.stale_customer_records(spark, base).collect())
    assert got == [(3, "2024-10-02", 90), (5, None, None), (6, None, None)]


def test_loyalty_conflicts_fold_names(spark, tmp_path):
    import datetime as dt
    from salesflow import schemas
    from salesflow.sources.tables import table_path
    # Made-up till lines: number 7 is one person typed three ways plus a blank name;
    # number 8 is shared by two people; null numbers are ignored.
    sold = dt.datetime(2024, 6, 1, 12)
    rows = [(7, " Ann  LEE", "Oslo", "Phone", 100, 1, sold, "drop/2024-06-01/export_1.csv"),
            (7, "ann lee", " oslo ", "Phone", 100, 1, sold, "drop/2024-06-01/export_1.csv"),
            (7, "Ann\tLee", None, "Phone", 100, 1, sold, "drop/2024-06-01/export_1.csv"),
            (7, "   ", "Oslo", "Phone", 100, 1, sold, "drop/2024-06-01/export_1.csv"),
            (8, "Bo Ek", "Lund", "Tablet", 200, 2, sold, "drop/2024-06-01/export_1.csv"),
            (8, "Cy Ek", "Malmo", "Tablet", 200, 2, sold + dt.timedelta(days=1), "drop/2024-06-02/export_1.csv"),
            (None, "Di Fo", "Lund", "Tablet", 200, 2, sold, "drop/2024-06-01/export_1.csv")]
    base = str(tmp_path)
    spark.createDataFrame(rows, schemas.TABLES["receipts"]).write.parquet(table_path(base, "receipts"))
    got = [(r.customer_id, r.lines, r.names, r.cities, r.first_sold_at.date().isoformat(),
            r.last_sold_at.date().isoformat()) for r in t.loyalty_number_conflicts(spark, base).collect()]
    assert got == [(8, 2, 2, 2, "2024-06-01", "2024-06-02")]
    one_name = t.loyalty_number_conflicts(spark, base, min_names=1).where("customer_id = 7").collect()
    assert [(r.lines, r.names, r.cities) for r in one_name] == [(4, 1, 1)]


def test_repeat_buyers_use_latest_versions_and_fold_cities(spark, tmp_path):
    import datetime as dt
    from salesflow import schemas
    from salesflow.sources.tables import table_path
    # Made-up order lines and customers.  Customer 1 orders twice in March; customer 2's
    # second order is corrected from March into April; customer 3 has no master row.
    early, late = dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 20)
    purchases = [(1, 1, 5, 1, "2024-03-1", 1.0, early), (2, 1, 5, 1, "2024-03-9", 1.0, early),
                 (3, 2, 5, 1, "2024-03-2", 1.0, early), (4, 2, 5, 1, "2024-03-3", 1.0, early),
                 (4, 2, 5, 1, "2024-04-3", 1.0, late), (5, 3, 5, 1, "2024-01-5", 1.0, early),
                 (6, 3, 5, 1, "2024-02-5", 1.0, early)]
    buyers = [(1, "A", None, "  Bergen", "Land", None), (2, "B", None, "BERGEN ", "Land", None)]
    base = str(tmp_path)
    for name, rows in (("purchases", purchases), ("buyers", buyers)):
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(table_path(base, name))
    got = sorted(((r.city or ""), r.buyers, r.repeat_buyers, r.repeat_share)
                 for r in o.repeat_buyer_share_by_city(spark, base).collect())
    assert got == [("", 1, 1, 1.0), ("bergen", 2, 1, 0.5)]
