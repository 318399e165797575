"""Collocations, exact duplicates and the dataset manifest against brute force, on rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from salesflow.llm.collocations import collocations
from salesflow.llm.exactdup import TextIndex, exact_duplicates, grown_directory
from salesflow.llm.merkle import DatasetManifest, address, nodes_in
from salesflow.workspace import run_folder


def folded_case(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def expected_collocations(rows, longest, least, share, top):
    counts, total, out = defaultdict(Counter), Counter(), set()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", folded_case(text)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    for lang, found in counts.items():
        many = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + n] for p, a in many.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                 if 100 * a >= share * found[p[i:i + n]]}
        scored = []
        for p, a in many.items():
            if p not in inner:
                score, k = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return out


@pytest.mark.parametrize(("longest", "least", "top"), [(3, 10, 2000), (2, 3, 5), (4, 4, 2000)])
def test_collocations_equal_brute_force(spark, longest, least, top):
    draw = random.Random(longest)
    words = ["New", "york", "city", "très", "a", "b", "c-d", "中文", "e"]
    rows = [(draw.choice(["en", "fr", None]), "".join(draw.choice(words) + draw.choice([" ", "  ", "\t", " ", ". ", "\n"]) for _ in range(40)))
            for _ in range(80)]
    rows += [("en", None), (None, ""), ("de", "..."), ("en", "so it goes " * 3000), ("und", "a b c-d"), *[("fr", "déjà vu encore")] * 12]
    table = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, phrase int").repartition(3)
    got = {tuple(row) for row in collocations(table, longest, least, top=top).collect()}
    assert got == expected_collocations(rows, longest, least, 50, top)


def test_collocations_of_nothing(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def expected_groups(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc))
    return sorted((doc, min(own)[1], len(own), doc == min(own)[1], sha256(text.encode()).hexdigest())
                  for text, own in groups.items() for _, doc in own)


TEXTS = ["a b", "ab", "a\tb\n", "A b", "", None, " \n", "x" * 200_000, "x" * 199_999 + " x", "é ", "é", "hot"] + ["ho t"] * 60


def test_exact_duplicates_equal_brute_force(spark):
    rows = [(k * 7 % 101, text) for k, text in enumerate(TEXTS)]
    table = spark.createDataFrame([(*row, 5) for row in rows], "doc_id long, text string, hash long").repartition(4)
    assert sorted(map(tuple, exact_duplicates(table).collect())) == expected_groups(rows)
    assert exact_duplicates(table.limit(0)).collect() == []


def test_index_splits_buckets_chains_collisions_and_remembers_batches(spark):
    rows = [(k, f"text {k % 150}") for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    index = TextIndex(spark, run_folder(spark, "index-test"), capacity=10, hash_bits=4)  # 16 hashes for 150 texts
    exact_duplicates(table.where("doc_id < 200"), index)
    late = sorted(map(tuple, exact_duplicates(table.where("doc_id >= 200"), index).collect()))
    assert late == [row for row in expected_groups(rows) if row[0] >= 200]
    entries = index.store.read("entries")
    assert entries.count() == 150 and entries.select("bucket").distinct().count() > 8


def test_directory_splits_only_full_buckets():
    sizes = np.array([50, 50, 1, 1, 1, 1, 1, 1])
    assert grown_directory(sizes, 60).tolist() == [8, 9, 5, 5, 3, 3, 3, 3]
    assert grown_directory(sizes, 1000).tolist() == [1]


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_addresses_fill_the_layout_once(levels):
    places = np.concatenate([address(depth, np.arange(16 ** depth), levels) for depth in range(levels)])
    assert sorted(places.tolist()) == list(range(nodes_in(levels)))


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def top_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def test_manifest_root_and_changed_rows(spark):
    sizes = {"big": 4500, "mid": 257, "one": 1, None: 16, "é": 17}
    rows = [(doc, source, None, 3, f"Text {doc}") for doc, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    manifest = DatasetManifest(spark, run_folder(spark, "manifest-test")).build(spark.createDataFrame(rows, schema).repartition(5))
    leaves = {row[0]: digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)) for row in rows}
    tops = {s: top_of([leaves[row[0]] for row in rows if row[1] == s]) for s in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    assert manifest.root() == top_of([tops[s] for s in order])

    changed = [(*row[:4], "edited") if row[0] % 50 == 7 else row for row in rows if row[0] % 3] + [(99_999, "big", None, 1, "new")]
    checked = {row.doc_id: row for row in manifest.verify(spark.createDataFrame(changed, schema)).collect()}
    assert len(checked) == len(changed)
    for row in changed:
        got = checked[row[0]]
        known = row[0] < 99_999
        assert got.verified == (known and row[4] != "edited")
        assert got.verified == (got.folded_root == manifest.root())
        assert (got.leaf, got.subroot) == ((leaves[row[0]], tops[row[1]]) if known else (None, None))


def test_manifest_of_few_and_repeated_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    manifest = DatasetManifest(spark, run_folder(spark, "manifest-test"))
    single = spark.createDataFrame([(1, "s", "en", 1, "a")], schema)
    row = manifest.build(single).verify(single).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest()
    twice = spark.createDataFrame([(1, "s", "en", 1, "a")] * 2 + [(None, None, None, None, None)] * 2, schema)
    assert [row.verified for row in manifest.build(twice).verify(twice).collect()] == [True] * 4
    assert manifest.build(single.limit(0)).root() is None
    assert manifest.verify(single).first().verified is False
    assert manifest.verify(single.limit(0)).collect() == []
