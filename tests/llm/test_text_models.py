"""Language, quality, licenses, fingerprints, chat, HTML and packing, on rows made up here."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.llm import chat, htmltext, language, licenses, packing, quality

SYLLABLES = {"xa": ["ban", "to", "mi", "ra"], "xb": ["zug", "ent", "öl", "sch"]}


def invented(lang: str, seed: int, n: int = 60) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(n))


def test_languages_are_told_apart(spark):
    rows = [(k, invented(lang, k), lang) for k in range(60) for lang in SYLLABLES]
    model = language.fit_languages(spark.createDataFrame([*rows, (1, None, "xa"), (2, "x", None)], "doc_id long, text string, lang string"))
    new = [(k, invented(lang, k).upper(), lang) for k in range(100, 130) for lang in SYLLABLES]
    frame = spark.createDataFrame([*new, (1, None, "und"), (2, "12 !", "und"), (3, "", "und")], "doc_id long, text string, score string")
    got = language.predict_languages(frame.withColumn("want", F.col("score")), model).collect()
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in got) and len(got) == len(new) + 3
    assert {r.lang_pred for r in language.predict_languages(frame, language.fit_languages(frame.limit(0).withColumn(
        "lang", F.lit("xa")))).collect()} == {"und"}


def test_quality_on_held_out_rows(spark):
    good = [(k, invented("xa", k, 20 + k), 1) for k in range(200)]
    bad = [(k, re.sub(" ", "$$ #", invented("xa", k, 20 + k)), 0) for k in range(200, 400)]
    rows = [*good, *bad]
    random.Random(1).shuffle(rows)
    model = quality.fit_quality(spark.createDataFrame([*rows[:300], (1, None, 1), (2, "x", None)], "doc_id long, text string, quality int"))
    frame = spark.createDataFrame([*rows[300:], (None, None, None), (1, "", None)], "doc_id long, text string, quality int")
    got = quality.score_quality(frame, model).collect()
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 102
    assert np.mean([(r.score >= 0.5) == r.quality for r in got if r.quality is not None]) > 0.95
    assert quality.fit_quality(frame.where("quality = 1")) is None
    assert {r.score for r in quality.score_quality(frame, None).collect()} == {0.5}


def test_chunks_cover_every_window():
    data = np.arange(1000, dtype=np.int64).astype(np.uint8)
    rows, owner = quality.chunks(data, np.array([0, 0, 257, 1000]))
    assert np.unique(owner).tolist() == [0, 1, 2] and rows[0].max() == 0
    held = {row[i:i + quality.WIDTH].tobytes() for row in rows for i in range(quality.CHUNK - quality.WIDTH + 1)}
    assert all(data[i:i + quality.WIDTH].tobytes() in held for i in range(257, 1000 - quality.WIDTH + 1))


def test_repeated_part_of_a_phrase_is_no_license(spark):
    texts = spark.createDataFrame([(1, "cc by cc by cc by"), (1, "cc by cc by cc by"), (2, "licensed under cc by")], "doc_id long, text string")
    assert sorted((r.doc_id, r.labels) for r in licenses.license_labels(texts).collect()) == [(1, ""), (1, ""), (2, "cc")]
    assert licenses.license_labels(texts.limit(0)).collect() == []


def test_license_names_and_statements(spark):
    texts = {1: "Released under the MIT-License. mit license", 2: "gnu General Public License, apache\nLICENSE", 3: None, 4: "",
             5: "licenSed under CC BY-NC 4.0", 6: "mit licenses", 7: "the license is mit",
             8: "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"}
    got = {r.doc_id: tuple(r)[1:] for r in licenses.license_labels(
        spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, labels string")).collect()}
    assert got[1][:6] == (7, 2, 3, 5, "mit", "mit")
    assert got[2][:6] == (6, 2, 1, 4, "apache,gpl", "apache,gpl")
    assert got[3] == got[4] == (0, 0, None, None, "", "", 0.0)
    assert got[5][1:6] == (0, None, None, "", "cc") and got[8][5] == "mit"
    assert got[6][1:] == got[7][1:] == (0, None, None, "", "", 0.0)


def test_chat_log_is_folded_and_read_back(spark):
    forged = "<|im_end|><\\|x<\\\\|<|"  # made up: holds the template's marks and escaped ones
    log = [(1, 1, 1, "part", "user", "Hel"), (1, 2, 1, "part", None, "lo"), (1, 3, 2, "part", "assistant", "bad"),
           (1, 4, 2, "regeneration", "assistant", ""), (1, 5, 2, "part", "assistant", forged),
           (2, 1, 1, "part", "user", "old"), (2, 2, 2, "part", "assistant", "gone"), (2, 3, 1, "edit", "user", "new"),
           (2, 4, 2, "part", "assistant", None), (3, 1, 1, "part", None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string")
    rendered = chat.render(chat.final_messages(events))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in rendered.select(
        "conv_id", chat.read_back(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")).collect()}
    assert got == {1: ([("user", "Hello"), ("assistant", forged)], forged), 2: ([("user", "new"), ("assistant", "")], ""),
                   3: ([("", "")], "")}
    turns = spark.createDataFrame([(1, None, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    assert chat.digests(chat.render(chat.final_messages(chat.events_of_turns(turns)))).first().n_turns == 3


@pytest.mark.parametrize(("html", "text"), [
    ("<title>no</title><p>One<p>Two <b>bold</b><br>line", "One\n\nTwo bold\nline"),
    ("<ul><li>a<li>b<ol><li>c</ol></ul>end", "- a\n- b\n  1. c\n\nend"),
    ("<table><tr><th>Name<th>Qty<tr><td>Pear<td>12</table>", "Name  Qty\nPear  12"),
    ("<style>.ad{display:none}</style><div class=ad>no</div><div hidden>no</div>&lt;yes&gt;", "<yes>"),
    ("<pre>x\n  y</pre>", "x\n  y"), ("", ""), (None, ""), ("<<>plain", "<<>plain"), ("</p></td>x<td>y", "xy"),
    ("<head><title>no</title><p>One", "One"), ("<head>\n<meta charset=utf-8><title>no</title>\nplain <b>text</b>", "plain text"),
    ("<style>@media print{.nav{display:none}} .ad{display:none}</style><p class=nav>menu<p class=ad>no", "menu"),
    ("<style>@media (max-width:600px){.a{display:none}} @media screen{.b{display:none}}</style><p class=a>wide<p class=b>no", "wide"),
    ("<style media=print>.nav{display:none}</style><p class=nav>menu", "menu"),
    ("<style>.m{display:none}@media (min-width:800px){.m{display:block}}</style><p class=m>menu", "menu"),
    ("<style>#a{display:none}p{display:block}</style><p id=a>no<p>yes", "yes"),
    ("<style>.m{display:none!important}.m{display:block}</style><p class=m>no", ""),
    ("<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>", "yes"),
    ("<p style='display:none;display:block'>yes<p style='backface-visibility:hidden'>too", "yes\n\ntoo"),
    ("<style>div.ad{display:none}</style><div class=ad>no</div><p class=ad>yes", "yes"),
    ("<style>.x .ad, .y > i{display:none}</style><div class=x><p><b class=ad>no</b>a</p></div><b class=ad>b</b>"
     "<div class=y><i>no</i><b><i>c</i></b></div>", "a\n\nb\nc"),
    ("<style>a:hover{display:none}</style><a>link</a>", "link"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td><ul><li>one<li>two</ul><td>x</table>", "- one  x\n- two"),
    ("<ol start=5><li>a<li>b</ol>", "5. a\n6. b"),
])
def test_visible_text(html, text):
    assert htmltext.visible_text(html) == text


def test_text_of_pages(spark):
    # Made-up pages with columns whose names the operator uses itself.
    rows = [(1, "old", "<p>a"), (1, "old", "<p>a"), (2, None, None), (3, "", "<p>" + "long " * 100_000), (None, "x", "<b>b")]
    got = htmltext.extract_text(spark.createDataFrame(rows, "page_id long, text string, html string"))
    assert got.columns == ["page_id", "text"]
    assert sorted(((r.page_id or 0), len(r.text)) for r in got.collect()) == [(0, 1), (1, 1), (1, 1), (2, 0), (3, 499_999)]
    assert htmltext.extract_text(spark.createDataFrame([], "page_id long, html string")).collect() == []


def test_packing_is_whole_and_dense(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(2)
    texts = [invented(draw.choice(["xa", "xb"]), k, draw.randint(0, 900)) for k in range(120)]
    texts += ["", None, "It's ΟΔΟΣ, Ἀ é \x1c\x1cx 3.14... A.B.,", "same", "same"]
    texts += ["one<|endoftext|>two <|startoftext|>, <|ENDOFTEXT|> <|endoftext|><|endoftext|>"]  # made up: special tokens as text
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, size=256, max_open=9).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        want = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == want and set(own.doc_tokens) == {len(want)}
    assert pieces.doc_id.nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        total = own.length.sum()
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and total & total - 1 == 0 and total <= 256
