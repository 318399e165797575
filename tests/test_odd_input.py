"""Landed files, key maps, merges and joins on small made-up input that breaks careless code."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from salesflow.operators.joins import skew_join
from salesflow.operators.keys import stored_keys
from salesflow.sources import landed


def test_long_quoted_fields_and_lines_of_commas(spark, tmp_path):
    long = "x" * 1_000_000
    (tmp_path / "a.csv").write_text(f'{landed.CSV_HEADER}\n1,"{long}, ""y""",c,p,2,3\n' + "," * 100_000 + '\n2,"open,c,p,2,3\n')
    rows = {r.line_no: r for r in landed.read_declared_schema(spark, str(tmp_path)).collect()}
    assert rows[2].name == f'{long}, "y"' and rows[2].bad_record is None
    assert rows[3].bad_record == "," * 100_000 and rows[4].bad_record == '2,"open,c,p,2,3'


def test_a_cut_off_json_array_is_quarantined(spark, tmp_path):
    record = '{"customer_id": 1, "name": "n", "city": "c", "product": "p", "price": 2, "quantity": 3}'
    (tmp_path / "good.json").write_text(f"[{record},{record}]\n")
    (tmp_path / "cut.json").write_text(f"[{record},{record[:20]}\n")
    records, quarantine = landed.ingest_landing(spark, str(tmp_path))
    assert [r.file_name for r in records.collect()] == ["good.json"] * 2
    assert [(r.file_name, r.line_no) for r in quarantine.collect()] == [("cut.json", 1)]


def test_keys_never_move_when_smaller_ids_come_later(spark, tmp_path):
    def load(ids):
        frame = spark.createDataFrame([(i,) for i in ids], "id long")
        return {r.id: r.sk for r in stored_keys(f"{tmp_path}/keys", frame, "id", "sk").collect()}

    assert load([10, 20, None]) == {10: 1, 20: 2}
    assert load([5, 20]) == {10: 1, 20: 2, 5: 3}
    assert load([]) == {10: 1, 20: 2, 5: 3}


def test_rows_without_a_key_keep_their_place_in_a_left_join(spark):
    fact = spark.createDataFrame([(None, 1), (None, 2), (1, 3), (2, 4)], "k int, v int")
    dim = spark.createDataFrame([(1, "a"), (None, "b")], "k int, name string")
    for hot in ([], [1]):
        assert {tuple(r) for r in skew_join(fact, dim, "k", "left", hot=hot).select("k", "v", "name").collect()} == {
            (None, 1, None), (None, 2, None), (1, 3, "a"), (2, 4, None)}
        assert skew_join(fact, dim, "k", "inner", hot=hot).agg(F.count("*")).first()[0] == 1
