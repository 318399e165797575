"""Line dedup, near-duplicates, decontamination and components against brute force, on rows made up here."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

import corpus_pipeline
from salesflow.llm import components
from salesflow.llm.components import connected_components
from salesflow.llm.decontamination import benchmark_hits
from salesflow.llm.linededup import drop_common_lines
from salesflow.llm.neardup import banding, near_duplicates

BLANK = r"[^\x20\x09-\x0d]+"


def words_of(text: str | None) -> list[str]:
    return re.findall(BLANK, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijkl", k=draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies with growing edits, odd white space, short, empty and null texts."""
    base, out = prose(1, 300), []
    for k in range(40):
        edited, draw = list(base), random.Random(k)
        for place in draw.sample(range(300), k // 3):
            edited[place] = f"edit{k}x{place}"
        out.append(" ".join(edited))
    out += [" ".join(prose(k, 60)) for k in range(50, 70)]
    return [*out, out[3], out[3].upper(), out[4].replace(" ", "\t\n"), "a b c", "A  b c", "a b", "", None, " \n", None, "é " * 2000]


def test_near_duplicates_equal_brute_force(spark, texts):
    rows = [(k * 3, text, k) for k, text in enumerate(texts)]
    random.Random(5).shuffle(rows)
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id long")).collect()}
    sets = {}
    for doc, text, _ in rows:
        words = words_of(text)
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {doc: doc for doc in sets}
    linked = [(a, b) for a, b in combinations(sets, 2)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in got.items()} == {
        d: (len(s), root[d], root[d] == d) for d, s in sets.items()}
    assert len(linked) > 100


@pytest.mark.parametrize("percent", [50, 70, 80, 85, 95, 100])
def test_bands_show_similar_texts_at_any_threshold(percent):
    bands, band = banding(percent)
    assert (1 - (percent / 100) ** band) ** bands <= 1 / 50_000
    assert bands * band <= 220


def test_corpus_keeps_one_of_two_texts_with_four_fifths_in_common(spark):
    words = prose(3, 300)
    edited = [f"edit{k}" if k % 50 == 25 else word for k, word in enumerate(words)]
    a, b = ({tuple(text[i:i + 5]) for i in range(296)} for text in (words, edited))
    assert 0.80 <= len(a & b) / len(a | b) < 0.85
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(prose(4, 300)))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [1, 3]


def test_near_duplicates_of_odd_rows(spark):
    rows = [(1, "x y z"), (1, "x y z"), (None, "x y z"), (None, "alone"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in near_duplicates(frame).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 1, 1, True), (1, 1, 1, True), (None, 1, 1, False), (None, 1, None, True), (None, 0, None, True)], key=str)
    assert near_duplicates(frame.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 200), (None, 3), (150, 100)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)} | {200: 200}


def test_components_of_hubs_above_and_below_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(components, "SPREAD", 4)
    draw = random.Random(2)
    edges = [(5000, k) for k in range(100, 160)] + [(50, k) for k in range(200, 260)] + [(5000, 210), (6000, 7000)]
    edges += [(draw.randrange(8000, 8200), draw.randrange(8000, 8200)) for _ in range(110)]
    root = {node: node for edge in edges for node in edge}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    assert dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect())) == root


def test_common_lines_stay_in_the_largest_document_only(spark):
    line, rare = "A line that many documents share", "a line that only two have, it stays"
    texts = {1: f"{line}\nshort\n{rare}", 2: f"\t{line.upper()} \nshort", 3: f"short\n{line}\n\n{line}", 4: f"short\n{rare}",
             5: "", 6: None}
    rows = [(doc, text, "x", 9) for doc, text in texts.items()] + [(None, line, "x", 9)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines int")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.source) for r in drop_common_lines(frame).collect()}
    assert got == {1: (f"short\n{rare}", 3, 1, "x"), 2: ("short", 2, 1, "x"), 3: (texts[3], 4, 0, "x"), 4: (texts[4], 2, 0, "x"),
                   5: ("", 1, 0, "x"), 6: ("", 1, 0, "x"), None: (line, 1, 0, "x")}
    assert drop_common_lines(frame.limit(0)).count() == 0


def test_common_lines_equal_brute_force(spark):
    draw = random.Random(8)
    lines = [f"line {k} is long enough to count" for k in range(60)]
    rows = [(doc, "\n".join(draw.choices(lines, weights=range(1, 61), k=draw.randint(0, 5)))) for doc in range(150)]
    held = {line: {doc for doc, text in rows if line in text.split("\n")} for line in lines}
    want = {doc: [line for line in text.split("\n") if not line or len(held[line]) < 3 or doc == max(held[line])] for doc, text in rows}
    frame = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, _drop string")
    for batches in (1, 6):
        got = drop_common_lines(frame, batches=batches)
        assert got.columns == ["doc_id", "text", "_drop", "n_lines", "n_dropped"]
        assert {r.doc_id: r.text for r in got.collect()} == {doc: "\n".join(left) for doc, left in want.items()}


def test_lines_of_earlier_tables_count(spark, tmp_path):
    line, other = "a line that comes back in every table", "a line that only the first table has"
    tables = [[(1, line), (2, other)], [(3, line)], [(9, line), (4, f"{line}\nown")], [(5, line), (10, line)], []]
    left = []
    for table in tables:
        frame = spark.createDataFrame(table, "doc_id long, text string")
        left.append({r.doc_id: r.text for r in drop_common_lines(frame, batches=2, runs=str(tmp_path)).collect()})
    assert left == [{1: line, 2: other}, {3: line}, {9: line, 4: "own"}, {5: "", 10: line}, {}]
    with pytest.raises(ValueError, match="were made with"):
        drop_common_lines(frame, least_docs=5, runs=str(tmp_path))


def test_corpus_drops_documents_that_line_dedup_empties(spark):
    line = "a line that is long enough to count"
    rows = [(1, line), (2, f"{line}\n\n{line}"), (3, line), (4, ""), (5, f"{line}\nown")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, n_chars long")
    left = corpus_pipeline.without_common_lines(spark, docs, "").collect()
    assert {r.doc_id: r.text for r in left} == {4: "", 5: f"{line}\nown"}
    docs = docs.where("doc_id < 4").unionAll(spark.createDataFrame([(0, f"{line}\nown", 0)], docs.schema))
    assert {r.doc_id: r.text for r in corpus_pipeline.without_common_lines(spark, docs, "").collect()} == {0: "own", 3: line}


def test_benchmark_items_are_found_whole_and_reordered(spark):
    item = prose(90, 40)
    around = " ".join(prose(91, 200))
    documents = {1: f"{around} {' '.join(item)} {around}", 2: f"{around} {' '.join(item[20:])} {around} {' '.join(item[:20])}",
                 3: f"{around} {' '.join(item[:20])}", 4: around, 5: None, 6: "", 7: "!! ".join(item).upper()}
    frame = spark.createDataFrame([(k, v, 0.5) for k, v in documents.items()], "doc_id long, text string, coverage double")
    items = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id int, text string")
    got = {r.doc_id: (r.item_id, r.coverage, r.n_tiles, r.longest) for r in benchmark_hits(frame, items).collect()}
    assert got == {1: (1, 1.0, 1, 40), 2: (1, 1.0, 2, 20), 7: (1, 1.0, 1, 40)}
    assert benchmark_hits(frame, items.limit(0)).count() == benchmark_hits(frame.limit(0), items).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    # Made-up items of fewer words than a seed has, and one without spaces.
    items = spark.createDataFrame([(1, "seven blue doors"), (2, "今天天气很好我们去公园散步吧"), (3, "")], "item_id long, text string")
    texts = [(1, "He saw Seven blue, doors."), (2, "seven doors, blue"), (3, "他说:今天天气很好我们去公园散步吧。"), (4, "今天下雨"), (5, None)]
    got = benchmark_hits(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in got} == {(1, 1, 1.0), (3, 2, 1.0)}
