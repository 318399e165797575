"""Feed volumes, field drift, customer scores, anonymous extracts and forecasts."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
from collections import Counter, defaultdict

import pytest

from salesflow.plans import anonymous, forecasts
from salesflow.plans.order_reports import DEDUP_LATEST_ORDERS_SQL, SQL_ORDER_DAY
from tests.conftest import duck_for


def types_in(value: dict, prefix: str = ""):
    names = {str: "string", bool: "boolean", int: "integer", float: "decimal", type(None): "null", dict: "object", list: "array"}
    for key, inner in value.items():
        yield prefix + key, names[type(inner)]
        if isinstance(inner, dict):
            yield from types_in(inner, f"{prefix}{key}.")


def field_types_by_hand(rows):
    seen = defaultdict(list)
    for body, at in rows:
        try:
            value = json.loads(body or "")
        except ValueError:
            continue
        for found in types_in(value) if isinstance(value, dict) else ():
            seen[found].append(at)
    return {(*found, len(at), min(at), max(at)) for found, at in seen.items()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_anonymous_extract(spark, sf001, odd, which):
    base = sf001 if which == "sf0.01" else odd
    got = anonymous.anonymous_order_extract(spark, base, "made up for this test").collect()
    con = duck_for(base)
    lines = con.execute(f"SELECT customer_id, CAST(date_trunc('month', {SQL_ORDER_DAY}) AS DATE), product_id, quantity, total_amount "
                        f"FROM ({DEDUP_LATEST_ORDERS_SQL}) WHERE customer_id IS NOT NULL").fetchall()
    homes = {c: (city, country) for c, city, country in con.execute("SELECT customer_id, city, country FROM buyers").fetchall()}
    customers = Counter(homes.get(c, (None, None)) for c in {line[0] for line in lines})
    key = hashlib.sha256(b"made up for this test").digest()
    want = Counter()
    for customer, *rest in lines:
        home = homes.get(customer, (None, None))
        token = hmac.new(key, str(customer).encode(), hashlib.sha256).hexdigest()
        want[token, *(home if customers[home] >= 10 else (None, None)), *rest] += 1
    assert Counter(map(tuple, got)) == want


def test_forecast_beats_the_recent_mean(spark, sf001):
    rows = forecasts.product_demand_forecast(spark, sf001).collect()
    con = duck_for(sf001)
    con.execute(f"CREATE TABLE d AS SELECT product_id, quantity, {SQL_ORDER_DAY} AS day FROM ({DEDUP_LATEST_ORDERS_SQL})")
    recent = dict(con.execute("SELECT product_id, COALESCE(SUM(quantity) FILTER (WHERE day >= DATE '2024-11-03'), 0) / 4 FROM d "
                              "WHERE day < DATE '2024-12-01' GROUP BY product_id").fetchall())
    actual = {(p, w): n for p, w, n in con.execute("SELECT product_id, (day - DATE '2024-12-01') // 7, SUM(quantity) FROM d "
                                                   "WHERE day >= DATE '2024-12-01' GROUP BY ALL").fetchall()}
    start = dt.date(2024, 12, 1)
    assert {(r.product_id, (r.week_start - start).days / 7) for r in rows} == {(p, w) for p in recent for w in range(4)}
    assert all(r.actual_units == (actual.get((r.product_id, (r.week_start - start).days // 7)) or 0) for r in rows)
    assert sum((r.forecast_units - r.actual_units) ** 2 for r in rows) < sum((recent[r.product_id] - r.actual_units) ** 2 for r in rows)


def test_forecast_follows_a_change_and_ignores_what_comes_later(spark):
    # Made-up demand: product 1 doubled ten weeks ago, product 2 is new.
    first = dt.date(2024, 1, 1)
    rows = [(1, first + dt.timedelta(7 * week), 10 if week < 20 else 20) for week in range(30)] + [(2, first + dt.timedelta(7 * 29), 8)]
    cutoff = first + dt.timedelta(7 * 30)
    later = [(1, cutoff, 1000), (3, cutoff, 5)]
    got = [{r.product_id: r.forecast_units for r in forecasts.demand_forecast(
        spark.createDataFrame(part, "product_id int, day date, units int"), cutoff).collect()} for part in (rows, rows + later)]
    assert got[0] == got[1] and got[0][1] > 19 and 0 < got[0][2] <= 2
