"""Physical plans: no Python evaluation, pruned scans, pushed filters, reduced fact before joins."""

from __future__ import annotations

import pytest

from salesflow.plans import api, customers, order_reports, till_reports, warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    till_reports.sales_by_city, till_reports.sales_by_product, order_reports.customer_spend_summary,
    order_reports.monthly_active_buyers, warehouse.star_revenue_report, api.api_order_ingest,
    customers.scd_type1_buyers, order_reports.order_price_lookup,
], ids=lambda q: q.__name__)
def test_no_python_in_plan(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_city_sales_scan_is_pruned_and_filtered(spark, sf001):
    text = plan_text(till_reports.sales_by_city(spark, sf001))
    assert "ReadSchema: struct<city:string,price:bigint,quantity:bigint>" in text
    assert "IsNotNull(city)" in text
    assert "HashAggregate" in text and "partial_sum" in text


def test_star_report_aggregates_before_joins(spark, sf001):
    df = warehouse.star_revenue_report(spark, sf001)
    text = plan_text(df)
    assert text.count("HashAggregate") >= 4
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text
