"""Releases, erasure of customers and typed CSV tables."""

from __future__ import annotations

import pytest

from salesflow.plans import erasure, releases
from salesflow.plans.csv_tables import REJECTED, load_csv_tables
from salesflow.sinks import files
from salesflow.sinks.store import TableStore
from tests.conftest import duck_for
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize(("query", "sql"), [(releases.warehouse_releases, releases.WAREHOUSE_RELEASES_SQL),
                                            (erasure.customer_erasure, erasure.CUSTOMER_ERASURE_SQL)], ids=["releases", "erasure"])
def test_equal_reference_sql(spark, sf001, odd, which, query, sql):
    base = sf001 if which == "sf0.01" else odd
    assert_same_rows(query(spark, base), duck_for(base), sql)


def test_publishing_a_release_again_leaves_one_copy(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for number, rows in ((1, spark.range(3)), (2, spark.range(3, 5)), (2, spark.range(3, 6))):
        releases.publish_release(store, number, {"fixed": spark.range(number)}, {"log": rows})
    assert store.read("log").count() == 6 and store.read("fixed").count() == 2
    assert store.read("log", store.labelled()["1"]).count() == 3


def test_erasure_rewrites_only_what_holds_the_customer(spark, odd, tmp_path):
    erasure.customer_erasure(spark, odd, [], str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    customer = store.read("buyer_changes").first()["customer_id"]
    gone = spark.createDataFrame([(customer,), (-5,), (None,)], "customer_id long")
    before = store.manifest()["tables"]
    erasure.erase_customers(store, gone)
    after = store.manifest()["tables"]
    changed = [part for table in before for part in before[table]["parts"] if before[table]["parts"][part] != after[table]["parts"].get(part)]
    assert len(set(changed)) == 1
    assert all(store.read(table).where(f"customer_id = {customer}").isEmpty() for table in before)
    version = store.versions()[-1]
    erasure.erase_customers(store, gone)
    assert store.versions()[-1] == version


def test_records_that_do_not_fit_are_kept_apart(spark, tmp_path):
    # Made-up records with a line break, quotes, an impossible date and text for a number.
    rows = [("1", 'two\n"lines"', "2024-03-7"), ("x", "a", "2024-03-07"), ("3", "", "2024-02-30"), (None, None, None), ("5", "b", "")]
    files.write_csv(spark.createDataFrame(rows, "id string, note string, day string"), str(tmp_path / "landed"))
    store = TableStore(spark, str(tmp_path / "typed"))
    declared = spark.createDataFrame([], "id long, note string, day date").schema
    got = load_csv_tables(store, {"notes": str(tmp_path / "landed")}, {"notes": declared}).collect()
    assert [tuple(r) for r in got] == [("notes", 2, 3, 3)]
    assert {r.fields["id"] for r in store.read(REJECTED).collect()} == {"x", "3", "5"}
    assert store.read("notes").where("id = 1").first()["note"] == 'two\n"lines"'


def test_landed_csv_files_are_parsed_once(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([("1", "a"), ("x", "b"), (None, "c")], "n string, t string")
    files.write_csv(rows, str(tmp_path / "landed"), max_records=1)
    parsed, write = [], TableStore.write

    def noted(store, rows, *args, **how):
        parsed.extend(name for name in rows.inputFiles() if name.endswith(".csv"))
        return write(store, rows, *args, **how)

    monkeypatch.setattr(TableStore, "write", noted)
    store = TableStore(spark, str(tmp_path / "typed"))
    declared = spark.createDataFrame([], "n long, t string").schema
    got = load_csv_tables(store, {"notes": str(tmp_path / "landed")}, {"notes": declared}).collect()
    assert [tuple(row) for row in got] == [("notes", 2, 1, 1)]
    assert len(parsed) == len(set(parsed)) > 1
    assert [row.fields for row in store.read(REJECTED).collect()] == [{"n": "x", "t": "b"}]
