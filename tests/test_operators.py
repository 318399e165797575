"""Operators on small frames built here, odd rows included."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from salesflow.functions.dates import parse_ymd, utc_date, ymd_text
from salesflow.functions.money import cents, line_total
from salesflow.functions.text import collapse_spaces
from salesflow.operators import changes, windows
from salesflow.operators.dedup import latest_per_key
from salesflow.operators.hierarchy import expand_hierarchy
from salesflow.operators.joins import salted_join, skew_join
from salesflow.operators.keys import assign_keys

UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_line_total_widens_before_multiplying(spark):
    df = spark.createDataFrame([(2_000_000_000, 2), (None, 3)], "price int, quantity int")
    assert [r[0] for r in df.select(line_total()).collect()] == [4_000_000_000, None]


def test_cents_half_up(spark):
    df = spark.createDataFrame([(2.675,), (19.99 * 3,), (None,), (-1.005,)], "x double")
    assert [str(r[0]) if r[0] is not None else None for r in df.select(cents("x")).collect()] == \
        ["2.68", "59.97", None, "-1.01"]


def test_parse_ymd(spark):
    df = spark.createDataFrame([("2024-03-7",), ("2024-3-07",), (" 2024-03-17\t",), ("2024-02-30",), ("junk",),
                                ("07/03/2024",), ("2024-03-07T00:00:00",), ("",), (None,), ("2024-003-07",)], "s string")
    got = [r[0] for r in df.select(parse_ymd("s")).collect()]
    d = dt.date
    assert got == [d(2024, 3, 7), d(2024, 3, 7), d(2024, 3, 17), None, None, None, None, None, None, None]


def test_utc_date_and_text(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 7, 23, 30, tzinfo=UTC),)], "t timestamp")
        row = df.select(utc_date("t").alias("d"), ymd_text(utc_date("t")).alias("s")).first()
        assert row.d == dt.date(2024, 3, 7) and row.s == "2024-03-7"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_collapse_spaces(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("  Ana \t  Vol ",), ("Élan",), (None,)], "s string")
    assert [r[0] for r in df.select(collapse_spaces("s")).collect()] == ["Ana Vol", "Élan", None]


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, "a", ts(1)), (1, "b", ts(3)), (1, "b", ts(3)), (2, "c", ts(2)), (2, "d", ts(1))],
                               "k long, v string, t timestamp")
    assert sorted(tuple(r) for r in latest_per_key(df, "k", "t").collect()) == [(1, "b", ts(3)), (2, "c", ts(2))]
    assert sorted(tuple(r)[:2] for r in latest_per_key(df, "k", "t", earliest=True).collect()) == [(1, "a"), (2, "d")]


def _brute_running(rows):
    out, acc = {}, {}
    for k, t, o, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        acc[k] = acc.get(k, 0) + (v or 0)
        out[o] = acc[k]
    return out


def test_chunked_running_sum_and_neighbours(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for o in range(600):
        k = 1 if o % 3 else rnd.randint(2, 6)
        rows.append((k, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 5000)), o,
                     None if o % 17 == 0 else rnd.randint(-5, 50)))
    df = spark.createDataFrame(rows, "k long, t timestamp, o long, v long")
    for unit in ("hour", "day", "year"):
        got = {r.o: r.run for r in windows.running_sum(df, "k", ["t", "o"], "v", "run", windows.time_chunk("t", unit),
                                                        dtype="bigint").collect()}
        assert got == _brute_running(rows)
        nb = {r.o: (r.prev_o, r.next_o) for r in
              windows.neighbours(df, "k", ["t", "o"], ["o"], windows.time_chunk("t", unit)).collect()}
        want = {}
        for k in {r[0] for r in rows}:
            seq = [r[2] for r in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))]
            for i, o in enumerate(seq):
                want[o] = (seq[i - 1] if i else None, seq[i + 1] if i + 1 < len(seq) else None)
        assert nb == want


def test_forward_fill(spark):
    rows = [(1, ts(1), 0, "x"), (1, ts(2), 1, None), (1, ts(5), 0, "y"), (1, ts(5), 1, None), (1, ts(9), 1, None),
            (2, ts(3), 1, None)]
    df = spark.createDataFrame(rows, "k long, t timestamp, s int, v string")
    got = sorted((r.k, r.t, r.s, r.f) for r in
                 windows.forward_fill(df, "k", ["t", "s"], "v", "f", windows.time_chunk("t", "day")).collect())
    assert [g[3] for g in got] == ["x", "x", "y", "y", "y", None]


def test_ranks_keep_ties(spark):
    df = spark.createDataFrame([("a", 9), ("a", 9), ("a", 5), ("b", 1)], "g string, v long")
    got = sorted((r.g, r.v, r.rank, r.dense) for r in windows.rank_within(df, "g", "v", dense_name="dense").collect())
    assert got == [("a", 5, 3, 2), ("a", 9, 1, 1), ("a", 9, 1, 1), ("b", 1, 1, 1)]


def test_surrogate_keys_stable(spark):
    first = assign_keys(None, spark.createDataFrame([(20,), (30,), (30,), (None,)], "id long"), "id", "sk", bucket_width=4)
    assert dict(first.collect()) == {20: 1, 30: 2}
    second = assign_keys(first, spark.createDataFrame([(10,), (20,), (5000,)], "id long"), "id", "sk", bucket_width=4)
    assert dict(second.collect()) == {20: 1, 30: 2, 10: 3, 5000: 4}
    again = assign_keys(second, spark.createDataFrame([(10,), (20,)], "id long"), "id", "sk")
    assert dict(again.collect()) == dict(second.collect())
    wide = spark.createDataFrame([(i,) for i in range(0, 3000, 7)], "id long")
    a = dict(assign_keys(None, wide.repartition(1), "id", "sk", bucket_width=16).collect())
    b = dict(assign_keys(None, wide.repartition(7), "id", "sk", bucket_width=16).collect())
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))


def test_surrogate_keys_many_levels_match_sorted_numbering(spark):
    ids = [-1_000_000, -77, -1, 0, 3, 4, 5, 64, 65, 1000, 4097, 10**6, 10**6 + 1, 9_999_999]
    rows = [(i,) for i in ids] + [(3,), (10**6,), (None,)]
    df = spark.createDataFrame(rows, "id long").repartition(5)
    got = dict(assign_keys(None, df, "id", "sk", bucket_width=2, fanout=8).collect())
    assert got == {k: n for n, k in enumerate(sorted(ids), start=1)}
    later = spark.createDataFrame([(-5,), (7,), (2**41,), (64,)], "id long")
    more = dict(assign_keys(spark.createDataFrame(list(got.items()), "id long, sk long"), later, "id", "sk",
                            bucket_width=2, fanout=4096).collect())
    assert more == {**got, -5: len(ids) + 1, 7: len(ids) + 2, 2**41: len(ids) + 3}


CH_SCHEMA = ("seq long, customer_id long, op string, changed_at timestamp, customer_name string, email string, "
             "city string, country string, landed_at timestamp")
SNAP_SCHEMA = "customer_id long, customer_name string, email string, city string, country string, created_date string"


def test_scd_types_on_one_key(spark):
    snap = spark.createDataFrame([(7, "N", "e", "x", "C", "2023-01-1")], SNAP_SCHEMA)
    feed = spark.createDataFrame([
        (1, 7, "U", ts(2), "N", "e", "x", "C", ts(2)),
        (2, 7, "U", ts(3), "N", "e", "y", "C", ts(3)),
        (3, 7, "U", ts(4), "N", "e", "y", "C", ts(4)),
        (3, 7, "U", ts(4), "N", "e", "y", "C", ts(4)),
    ], CH_SCHEMA)
    assert [tuple(r) for r in changes.scd_type1(snap, feed).collect()] == [(7, "N", "e", "y", "C")]
    v2 = sorted((r.valid_from, r.valid_to, r.city, r.is_current) for r in
                changes.scd_type2(snap, feed, "2024-01-01 00:00:00").collect())
    assert v2 == [(ts(1), ts(3), "x", False), (ts(3), None, "y", True)]
    v3 = changes.scd_type3(snap, feed).first()
    assert (v3.current_city, v3.previous_city, v3.city_changed_at) == ("y", "x", ts(3))


def test_late_delete_holds(spark):
    snap = spark.createDataFrame([(7, "N", "e", "x", "C", "2023-01-1")], SNAP_SCHEMA)
    first = spark.createDataFrame([(1, 8, "I", ts(1), "M", "m", "z", "C", ts(1)),
                                   (3, 8, "D", ts(3), None, None, None, None, ts(3))], CH_SCHEMA)
    late = spark.createDataFrame([(2, 8, "U", ts(2), "M", "m", "w", "C", ts(9))], CH_SCHEMA)
    state = changes.apply_changes(changes.initial_state(snap), first)
    state = changes.apply_changes(state, late)
    state = changes.apply_changes(state, late)
    assert [r.customer_id for r in changes.visible(state).collect()] == [7]


def test_hierarchy_with_orphans(spark):
    df = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 99), (5, 4), (6, 3)], "id long, manager_id long")
    got = {r.id: (r.root_id, r.depth, list(r.path)) for r in expand_hierarchy(df).collect()}
    assert got == {1: (1, 0, [1]), 2: (1, 1, [1, 2]), 3: (1, 2, [1, 2, 3]), 4: (4, 0, [4]), 5: (4, 1, [4, 5]),
                   6: (1, 3, [1, 2, 3, 6])}


def test_skew_and_salted_joins_equal_plain(spark):
    fact = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 100), (None, 101), (3, 102)], "k long, v long")
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "k long, name string")
    for how in ("left", "inner"):
        plain = Counter(tuple(r) for r in fact.join(dim, "k", how).collect())
        split = Counter(tuple(r) for r in skew_join(fact, dim, "k", how, share=0.1).collect())
        assert plain == split
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, w string")
    plain = Counter(tuple(r) for r in fact.join(right, "k").collect())
    salted = Counter(tuple(r) for r in salted_join(fact, right, "k", salts=4, share=0.1)
                     .select("k", "v", "w").collect())
    assert plain == salted


def test_top_distinct_with_many_copies(spark):
    from salesflow.operators.dedup import top_distinct
    rows = [(100.0, 1)] * 40 + [(90.0, 2)] * 3 + [(80.0, 3), (70.0, 4), (None, 5)]
    df = spark.createDataFrame(rows, "v double, id long").where(F.col("v").isNotNull())
    order = [F.col("v").desc(), F.col("id").asc()]
    assert [r.id for r in top_distinct(df, order, 3).collect()] == [1, 2, 3]
    assert [r.id for r in top_distinct(df, order, 10).collect()] == [1, 2, 3, 4]


def test_rank_within_split_groups_equals_window(spark):
    import random

    from pyspark.sql import Window
    rnd = random.Random(3)
    rows = [("big" if i % 4 else (None if i % 8 == 0 else "small"), float(rnd.randint(0, 60))) for i in range(800)]
    rows += [("big", None), (None, None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for asc in (False, True):
        o = F.col("v").asc_nulls_last() if asc else F.col("v").desc_nulls_last()
        w = Window.partitionBy("g").orderBy(o)
        want = Counter(tuple(r) for r in df.select("g", "v", F.rank().over(w).alias("r"),
                                                   F.dense_rank().over(w).alias("d")).collect())
        got = Counter(tuple(r) for r in windows.rank_within(df, "g", "v", ascending=asc, rank_name="r",
                                                            dense_name="d", share=0.2, pieces=5)
                      .select("g", "v", "r", "d").collect())
        assert got == want


def test_customer_history_without_huge_customers_joins_nothing(spark):
    from salesflow.operators import changes
    # Made-up customers; every third one moves, and one change has no customer.
    snap = spark.range(300).selectExpr("id AS customer_id", "'Ann' AS customer_name", "'a@b.c' AS email", "'Rome' AS city", "'IT' AS country")
    feed = spark.range(300).selectExpr("IF(id = 7, NULL, id) AS customer_id", "id AS seq", "'U' AS op", "TIMESTAMP'2024-05-01' AS changed_at",
                                       "'Ann' AS customer_name", "'a@b.c' AS email", "IF(id % 3 = 0, 'Oslo', 'Rome') AS city", "'IT' AS country")
    versions = changes.scd_type2(snap, feed, "2024-01-01 00:00:00")
    plan = versions._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Join" not in plan
    rows = versions.collect()
    assert len(rows) == 400 and sum(r.is_current for r in rows) == 300
    assert {r.customer_id % 3 for r in rows if r.city == "Oslo"} == {0}


def test_neighbours_are_the_same_with_and_without_chunks(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, None), ("a", 5, "y"), ("b", 3, "z"), (None, 1, "n"), (None, 2, "m")], "k string, t int, v string")
    whole = windows.neighbours(df, "k", ["t"], ["v"], None).collect()
    assert sorted(map(str, whole)) == sorted(map(str, windows.neighbours(df, "k", ["t"], ["v"], windows.number_chunk("t", 2)).collect()))
    assert [(r.prev_v, r.next_v) for r in sorted(whole, key=lambda r: (r.k, r.t))] == [(None, None), ("x", "y"), (None, None), (None, None)]
