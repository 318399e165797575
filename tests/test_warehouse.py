"""Warehouse, customer-history and staging jobs against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesflow.plans import customers as c
from salesflow.plans import warehouse as w
from salesflow.sinks.store import TableStore
from tests.conftest import duck_for
from tests.oracle import assert_same_rows

CASES = [
    (c.compose_customer_fields, c.COMPOSE_CUSTOMER_FIELDS_SQL),
    (c.scd_type1_buyers, c.SCD_TYPE1_BUYERS_SQL),
    (c.cdc_apply_snapshot, c.CDC_APPLY_SNAPSHOT_SQL),
    (c.scd_type2_buyers, c.SCD_TYPE2_BUYERS_SQL),
    (c.scd_type3_buyers, c.SCD_TYPE3_BUYERS_SQL),
    (w.star_revenue_report, w.STAR_REVENUE_REPORT_SQL),
    (w.snowflake_revenue_report, w.STAR_REVENUE_REPORT_SQL),
    (w.clean_staging, w.CLEAN_STAGING_SQL),
    (w.validate_rows, w.VALIDATE_ROWS_SQL),
    (w.layered_star_build, w.LAYERED_STAR_BUILD_SQL),
    (w.city_top_spenders_sql, w.CITY_TOP_SPENDERS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, odd, which, query, sql):
    base = sf001 if which == "sf0.01" else odd
    assert_same_rows(query(spark, base), duck_for(base), sql)


def test_layered_build_keeps_keys_between_runs(spark, sf001, tmp_path):
    wh = str(tmp_path / "warehouse")

    def build():
        report = w.layered_star_build(spark, sf001, warehouse=wh)
        keys = TableStore(spark, f"{wh}/dims/buyer_keys").read("keys")
        return sorted(map(tuple, report.collect()), key=repr), dict(keys.select("customer_id", "customer_sk").collect())

    assert build() == build()


def test_normalized_tables_join_back_to_every_buyer(spark, tmp_path):
    # Made-up buyers: one city in two countries, one without country, and buyers without a city.
    places = [("York", "UK"), ("York", "US"), ("York", None), (None, None), (None, "UK"), ("York", "UK")]
    buyers = spark.createDataFrame([(k, *place) for k, place in enumerate(places)], "customer_id long, city string, country string")
    products = spark.createDataFrame([(1, "Toys"), (2, "toys"), (3, None)], "product_id long, category string")
    store = TableStore(spark, str(tmp_path))
    w.normalize_dimensions(store, buyers, products)
    assert store.read("city_entry").count() == 5
    back = store.read("customer_city").join(store.read("city_entry"), "city_entry_id").select("customer_id", "city", "country")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, buyers.collect()))
    back = store.read("product_category").join(store.read("category_name"), "category_name_id").select("product_id", "category")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, products.collect()))


def test_more_order_lines_are_checked_by_more_tasks(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/purchases.parquet").count()
    checked = w.checked_orders(spark, sf001, rows_per_task=rows // 40)
    sizes = [row["count"] for row in checked.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == rows and max(sizes) < rows // 20
