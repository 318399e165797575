"""Likely duplicates among customers, against reference SQL and an edit distance of its own."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from salesflow.plans import duplicates
from tests.conftest import duck_for
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_equal_reference_sql(spark, sf001, odd, which):
    base = sf001 if which == "sf0.01" else odd
    assert_same_rows(duplicates.likely_duplicate_customers(spark, base), duck_for(base), duplicates.LIKELY_DUPLICATE_CUSTOMERS_SQL)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_no_similar_pair_is_missed(spark, edits):
    # Made-up names of few letters, so that many are close; some are empty, accented or outside the basic plane.
    draw = random.Random(edits)
    names = {"".join(draw.choices("abé😀", k=draw.randint(0, 9))) for _ in range(150)} | {"x" * 300, "x" * 150 + "y" + "x" * 150}
    frame = spark.createDataFrame([(city, name) for name in names for city in ("oslo", "rome")], "city string, name string")
    got = [(r.city, frozenset((r.name_a, r.name_b)), r.distance) for r in duplicates.similar_names(frame, edits).collect()]
    want = {(city, frozenset(pair), distance(*pair)) for pair in combinations(names, 2) for city in ("oslo", "rome")
            if abs(len(pair[0]) - len(pair[1])) <= edits and distance(*pair) <= edits}
    assert set(got) == want and len(got) == len(want)


def test_customers_are_not_gathered_to_be_broadcast(spark, sf001, capsys):
    pairs = duplicates.likely_duplicate_customers(spark, sf001)
    pairs.collect()
    pairs.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
