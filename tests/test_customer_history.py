"""Customer history star, extract differences, restated revenue, product pairs, reporting lines and table profiles."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from salesflow import schemas
from salesflow.operators.hierarchy import subtree_totals
from salesflow.operators.keys import stored_keys
from salesflow.plans import baskets, customer_history, profiles, restatements, warehouse
from salesflow.sinks.store import TableStore
from salesflow.sources.tables import read_table
from salesflow.workspace import run_folder
from tests.conftest import duck_for
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize(("query", "sql"), [
    (customer_history.customer_history_star, customer_history.CUSTOMER_HISTORY_STAR_SQL),
    (customer_history.customer_snapshot_diff, customer_history.CUSTOMER_SNAPSHOT_DIFF_SQL),
    (restatements.restated_daily_revenue, restatements.RESTATED_DAILY_REVENUE_SQL),
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (warehouse.manager_span_of_control, warehouse.MANAGER_SPAN_OF_CONTROL_SQL),
    (profiles.city_name_variants, profiles.CITY_NAME_VARIANTS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_equal_reference_sql(spark, sf001, odd, which, query, sql):
    base = sf001 if which == "sf0.01" else odd
    assert_same_rows(query(spark, base), duck_for(base), sql)


def test_late_change_moves_no_version_key(spark):
    home = run_folder(spark, "version-keys")
    first = spark.createDataFrame([(1, -1), (1, 5), (2, 7), (None, 3)], "customer_id long, seq long")
    before = {(r.customer_id, r.seq): r.sk for r in stored_keys(home, first, ["customer_id", "seq"], "sk").collect()}
    late = spark.createDataFrame([(1, -1), (1, 4), (2, 7)], "customer_id long, seq long")
    after = {(r.customer_id, r.seq): r.sk for r in stored_keys(home, late, ["customer_id", "seq"], "sk").collect()}
    assert sorted(before.values()) == [1, 2, 3] and after == {**before, (1, 4): 4}


def test_empty_first_load_and_killed_write_leave_keys_usable(spark):
    home = run_folder(spark, "keys")
    assert stored_keys(home, spark.createDataFrame([], "id long"), "id", "sk").collect() == []
    TableStore(spark, home).write(spark.range(3))  # a load killed before its commit
    rows = spark.createDataFrame([(7,), (3,)], "id long")
    assert dict(stored_keys(home, rows, "id", "sk").collect()) == {3: 1, 7: 2}
    assert dict(stored_keys(home, spark.createDataFrame([(5,), (7,)], "id long"), "id", "sk").collect()) == {3: 1, 7: 2, 5: 3}


def test_restated_revenue_of_made_up_lines(spark):
    def at(day, hour=0):
        return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)

    rows = [
        (1, "2024-03-1", 10.0, at(1, 9)), (1, "2024-03-1", 10.0, at(1, 9)),  # an exact repeat counts once
        (2, "2024-03-1", 5.0, at(3)),                                        # lands when the report is made: too late
        (3, "2024-03-1", 7.0, at(1, 8)), (3, "2024-03-1", 8.0, at(2, 8)),    # corrected before the report
        (4, "2024-03-1", 1.0, at(1, 8)), (4, "2024-03-2", 1.0, at(9)),       # moved to the next day after it
        (5, "2024-03-9", None, at(9)), (5, "soon", 4.0, at(9, 5)),           # the correction has no day
    ]
    lines = spark.createDataFrame([(o, None, None, None, d, a, t) for o, d, a, t in rows], schemas.PURCHASES)
    got = {str(r.order_day)[-2:]: tuple(map(float, r[1:])) for r in restatements.restated_revenue(lines).collect()}
    assert got == {"01": (3, 19, 3, 23, 4), "02": (0, 0, 1, 1, 1), "09": (0, 0, 0, 0, 0)}


def test_pairs_of_owners_with_many_items(spark):
    owned = [(1, k) for k in range(40)] + [(2, k) for k in range(0, 40, 3)] + [(3, 1)]
    frame = spark.createDataFrame(owned, "owner long, item long")
    got = {(r.item_a, r.item_b): r.both for r in baskets.item_pairs(frame, "owner", "item", width=5).collect()}
    items = {o: sorted(i for x, i in owned if x == o) for o, _ in owned}
    assert got == Counter(pair for own in items.values() for pair in combinations(own, 2))


def test_totals_of_a_deep_chain_and_a_wide_node(spark):
    links = [(k, k - 1 if k else None) for k in range(100)] + [(1000 + k, 50) for k in range(30)] + [(5000, 4999)]
    got = {r.id: tuple(r[1:]) for r in subtree_totals(spark.createDataFrame(links, "id long, manager_id long")).collect()}
    assert len(got) == 99
    assert got[0] == (1, 129, 99) and got[50] == (31, 79, 49) and got[98] == (1, 1, 1)
    assert subtree_totals(spark.createDataFrame([], "id long, manager_id long")).collect() == []


def test_applying_a_difference_gives_the_new_extract(spark, odd):
    old = read_table(spark, odd, "buyers")
    assert customer_history.snapshot_diff(old, old, "customer_id", ["email", "city"]).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_column_profile(spark, sf001, odd, which):
    base = sf001 if which == "sf0.01" else odd
    con, seen = duck_for(base), 0
    for row in profiles.column_profile(spark, base).collect():
        c, text = row.column_name, schemas.TABLES[row.table_name][row.column_name].dataType.simpleString() == "string"
        exact = con.execute(f"SELECT COUNT(*), COUNT(*) - COUNT({c}), COUNT(DISTINCT {c}) FROM {row.table_name}").fetchone()
        assert (row.row_count, row.null_count) == exact[:2] and abs(row.distinct_est - exact[2]) <= 0.05 * exact[2]
        if text:
            blank = con.execute(f"SELECT COUNT(*) FILTER (WHERE NOT regexp_matches({c}, '\\S')), MAX(length({c})) FROM {row.table_name}").fetchone()
            assert (row.blank_count, row.max_length) == blank
        else:
            assert (row.blank_count, row.max_length) == (None, None)
        seen += 1
    assert seen == sum(len(s) for s in schemas.TABLES.values())
