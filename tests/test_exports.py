"""Export, round-trip, layout and database jobs."""

from __future__ import annotations

import os

import pytest

from salesflow.plans import exports as e
from salesflow.plans import till_reports as t
from salesflow.plans.order_reports import SQL_ORDER_DAY
from salesflow.sinks.store import TableStore
from tests.conftest import duck_for
from tests.oracle import assert_same_rows, spark_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (e.city_sales_etl, t.SALES_BY_CITY_SQL),
    (e.enriched_sales_export, "SELECT *, price * quantity AS total_amount FROM receipts"),
    (e.staff_age_flags, t.STAFF_AGE_FLAGS_SQL),
    (e.csv_roundtrip, "SELECT * FROM buyers"),
    (e.parquet_roundtrip, "SELECT * FROM purchases"),
    (e.orc_roundtrip, "SELECT * FROM staff"),
    (e.json_lines_roundtrip, "SELECT * FROM receipts"),
    (e.json_array_export, "SELECT * FROM buyers"),
    (e.jdbc_replace_table, "SELECT * FROM products"),
    (e.read_jdbc_ranges, "SELECT * FROM purchases"),
    (e.partitioned_write,
     f"SELECT strftime({SQL_ORDER_DAY}, '%Y-%m') AS order_month, COUNT(*) AS row_count FROM purchases GROUP BY 1"),
], ids=["city_sales_etl", "enriched_sales_export", "staff_age_flags", "csv_roundtrip", "parquet_roundtrip",
        "orc_roundtrip", "json_lines_roundtrip", "json_array_export", "jdbc_replace_table", "read_jdbc_ranges",
        "partitioned_write"])
def test_round_trips(spark, sf001, odd, which, query, sql):
    base = sf001 if which == "sf0.01" else odd
    assert_same_rows(query(spark, base), duck_for(base), sql)


def test_export_copies_equal_and_replace_earlier_ones(spark, odd, tmp_path):
    from salesflow.sinks import files
    out = str(tmp_path / "export")
    e.enriched_sales_export(spark, odd, out=out)
    rows = sorted(spark_rows(e.enriched_sales_export(spark, odd, out=out)), key=repr)
    store = TableStore(spark, out)
    assert len(rows) == duck_for(odd).execute("SELECT COUNT(*) FROM receipts").fetchone()[0]
    assert sorted(spark_rows(store.read("sales")), key=repr) == rows
    assert sorted(spark_rows(files.read_json_lines(spark, store.paths("sales_json")[0], e.ENRICHED_SCHEMA)), key=repr) == rows
    assert sorted(spark_rows(files.read_csv(spark, store.paths("sales_csv")[0], e.ENRICHED_SCHEMA)), key=repr) == rows


def test_land_star_csv(spark, odd):
    con = duck_for(odd)
    got = {r.table_name: (r.file_count, r.row_count) for r in e.land_star_csv(spark, odd).collect()}
    for name in ("buyers", "products", "purchases"):
        assert got[name] == (1, con.execute(f"SELECT COUNT(*) FROM {name}").fetchone()[0])


def test_compacted_and_clustered(spark, sf001):
    con = duck_for(sf001)
    n_receipts = con.execute("SELECT COUNT(*) FROM receipts").fetchone()[0]
    for k in (1, 3):
        rows = e.compacted_write(spark, sf001, k=k).collect()
        assert len(rows) == k and sum(r.rows for r in rows) == n_receipts
    n = con.execute("SELECT COUNT(*) FROM purchases").fetchone()[0]
    files_ = sorted(e.clustered_write(spark, sf001, file_count=4).collect(), key=lambda r: r.min_ingested_at)
    assert len(files_) == 4 and sum(r.rows for r in files_) == n
    for a, b in zip(files_, files_[1:]):
        assert a.max_ingested_at <= b.min_ingested_at


def test_point_lookup(spark, sf001):
    con = duck_for(sf001)
    ids = [r[0] for r in con.execute("SELECT DISTINCT order_id FROM purchases ORDER BY order_id LIMIT 3").fetchall()]
    ids += [r[0] for r in con.execute(
        "SELECT order_id FROM purchases GROUP BY 1 HAVING COUNT(*) > 1 LIMIT 2").fetchall()] + [-5]
    sql = f"SELECT * FROM purchases WHERE order_id IN ({','.join(map(str, ids))})"
    assert_same_rows(e.point_lookup_layout(spark, sf001, order_ids=ids), con, sql)


def test_save_modes(spark, sf001):
    n = duck_for(sf001).execute("SELECT COUNT(*) FROM products").fetchone()[0]
    got = {r.mode: (r.succeeded, r.rows_after) for r in e.save_mode_guard(spark, sf001).collect()}
    assert got == {"overwrite": (True, n), "append": (True, 2 * n), "ignore": (True, n),
                   "error": (False, n), "overwrite_self": (False, n)}


def test_reconcile(spark, sf001):
    rows = e.city_revenue_reconcile(spark, sf001).collect()
    assert rows and all(r.matches for r in rows)


def test_json_array_files_are_bounded_arrays(spark, sf001, tmp_path):
    import glob
    import json
    parent = str(tmp_path / "arrays")
    back = e.json_array_export(spark, sf001, max_records=300, out=parent)
    n = duck_for(sf001).execute("SELECT COUNT(*) FROM buyers").fetchone()[0]
    assert back.count() == n
    total = 0
    for path in glob.glob(f"{parent}/data/*/part-*"):
        with open(path, encoding="utf-8") as fh:
            text = fh.read().strip()
        if not text:
            continue
        records = json.loads(text)
        assert isinstance(records, list) and 0 < len(records) <= 300
        total += len(records)
    assert total == n


def test_overwrite_leaves_one_copy(spark, odd, tmp_path):
    from salesflow.sinks import files
    from salesflow.sources.tables import read_table
    df = read_table(spark, odd, "purchases")
    path = str(tmp_path / "twice")
    files.write(df, path, "parquet")
    files.write(df, path, "parquet")
    assert spark.read.parquet(path).count() == df.count()
