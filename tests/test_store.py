"""Tables with a manifest: commits, killed writes, competing writers, parts and going back.  All rows are made up here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from salesflow.sinks.runs import FANOUT, MergedRuns
from salesflow.sinks.store import ConcurrentCommit, TableStore
from salesflow.workspace import run_folder


@pytest.fixture
def store(spark):
    return TableStore(spark, run_folder(spark, "store-test"))


def ids(frame):
    return sorted(row[0] for row in frame.collect())


def test_replacing_leaves_one_copy_and_keeps_earlier_versions(spark, store):
    assert store.versions() == [] and store.manifest()["tables"] == {}
    assert ids(store.replace("t", spark.range(3))) == [0, 1, 2]
    assert ids(store.replace("t", spark.range(3))) == [0, 1, 2]
    assert ids(store.replace("t", store.read("t").where("id > 0"))) == [1, 2]
    assert ids(store.read("t", version=1)) == [0, 1, 2]
    with pytest.raises(KeyError):
        store.read("other")


def test_killed_write_changes_nothing(spark, store):
    store.replace("t", spark.range(3))
    broken = spark.range(9).selectExpr("IF(id = 8, raise_error('lost'), id) AS id")
    with pytest.raises(Exception, match="lost"):
        store.replace("t", broken)
    store.write(spark.range(5))  # killed between writing and committing
    assert ids(store.read("t")) == [0, 1, 2]
    assert len(store.unused_folders()) >= 1
    assert ids(store.replace("t", spark.range(2))) == [0, 1]


def test_second_of_two_writers_fails(spark, store):
    store.replace("t", spark.range(3))
    before = store.manifest()
    entry = store.write(spark.range(1))
    store.replace("t", spark.range(2))
    with pytest.raises(ConcurrentCommit):
        store.commit({"t": entry}, after=before)
    assert ids(store.read("t")) == [0, 1]


def test_tables_change_together_and_go_back(spark, store):
    for n in (1, 2):
        store.commit({"a": store.write(spark.range(n)), "b": store.write(spark.range(10 * n))}, label=str(n))
    assert store.labelled() == {"1": 1, "2": 2}
    store.restore(1)
    assert store.read("a").count() == 1 and store.read("b").count() == 10
    assert store.manifest()["label"] == "1" and store.labelled() == {"1": 1, "2": 2}


def test_parts_append_and_empty_tables(spark, store):
    rows = spark.range(6).selectExpr("id", "id % 3 AS k")
    store.commit({"t": store.write_parts(rows, rows["k"])})
    assert ids(store.read("t", parts=["1", "7"])) == [1, 4]
    assert store.read("t").columns == ["id", "k"] and store.read("t").count() == 6
    assert store.replace("none", spark.range(0)).count() == 0
    store.append("log", spark.range(2))
    assert ids(store.append("log", spark.range(2, 4))) == [0, 1, 2, 3]


def test_runs_add_up_to_the_newest_row_of_each_key(spark, tmp_path):
    def newest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    draw, store = random.Random(3), TableStore(spark, str(tmp_path))
    table, want = MergedRuns(store, "t", newest), {k: 0 for k in range(5000)}
    assert not table.exists()
    table.add(spark.createDataFrame(list(want.items()), "k int, v int"))
    (first,) = store.paths("t")
    for number in range(1, 20):
        batch = [(draw.randrange(6000), draw.randrange(50)) for _ in range(10)] if number != 5 else []
        rows = spark.createDataFrame(batch, "k int, v int")
        table.add(rows)
        if number % 6 == 0:
            table.add(rows)  # delivered again
        for k, v in batch:
            want[k] = max(v, want.get(k, v))
        assert first in store.paths("t") and len(store.paths("t")) < 3 * FANOUT
    assert {r.k: r.v for r in table.read().collect()} == want
    assert table.read(1).count() == 5000 and len(store.versions()) == 23
