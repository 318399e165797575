"""License statements in texts, found by diagonal voting.

Rolling hashes of every two words of all texts are joined with the places of the same word pairs in known license phrases.  Each match votes
for the diagonal on which text and phrase line up.  A phrase stands word for word where all of its pairs vote for one
diagonal.  Votes of neighbouring diagonals are merged, which also finds statements with a few words put in or left out; such a
span counts if enough of the phrase's pairs voted for it and it is not much longer than the phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm import textbytes
from salesflow.sources.tables import read_table

#: Names of licenses, which have to stand word for word.
NAMES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: Statements and passages of licenses, which may differ a little.
STATEMENTS = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc", "licensed under cc by"),
    ("cc", "licensed under a creative commons attribution"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

#: Pairs of these words are everywhere and don't vote.
COMMON = set("a and any are as by for in is it of or the this to under with".split())

#: Diagonals this close to each other are merged; the least share of votes; the most words of a span for each of the phrase.
SHIFT, LEAST, STRETCH = 2, 0.75, 1.5


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word pair of each text with its place, and one more row for each text with its number of words."""
    row = TaskContext.get().partitionId() << 40
    for part in textbytes.slices(batches, "text"):
        hashes, bounds = textbytes.words(*textbytes.buffers(part.column("text")), textbytes.LETTERS_DIGITS)
        counts = np.diff(bounds)
        owner = np.repeat(np.arange(part.num_rows), counts)
        pairs = textbytes.grams(hashes, 2).view(np.int64)
        inside = owner[:-1] == owner[1:]
        owner, place = owner[:-1][inside], (np.arange(len(hashes)) - bounds[owner])[:-1][inside]
        who = np.concatenate((owner, np.arange(part.num_rows)))
        blank = np.concatenate((np.zeros(len(owner), bool), np.ones(part.num_rows, bool)))
        words = np.concatenate((np.zeros(len(owner), np.int64), counts))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(who)), pa.array(who + row), pa.array(words, mask=~blank),
             pa.array(np.concatenate((place, counts)), mask=blank),
             pa.array(np.concatenate((pairs[inside], np.zeros(part.num_rows, np.int64))), mask=blank)],
            ["doc_id", "row", "n_words", "place", "pair"])
        row += part.num_rows


def phrase_pairs(spark: SparkSession) -> DataFrame:
    """The places of word pairs in all phrases, with what a vote has to know of its phrase."""
    rows = []
    for exact, phrases in ((True, NAMES), (False, STATEMENTS)):
        for label, text in phrases:
            words = text.split()
            hashes, _ = textbytes.words(*textbytes.buffers(pa.array([text])), textbytes.LETTERS_DIGITS)
            pairs = [(k, int(pair)) for k, pair in enumerate(textbytes.grams(hashes, 2).view(np.int64))
                     if not COMMON.issuperset(words[k:k + 2])]
            rows += [(pair, k, text, label, exact, len(words), len(pairs)) for k, pair in pairs]
    return spark.createDataFrame(rows, "pair long, at int, phrase string, label string, exact boolean, size int, pairs int")


def license_spans(documents: DataFrame) -> DataFrame:
    """Spans of license phrases in ``documents`` (doc_id, text; other columns are ignored).

    A row for each span: doc_id, row (which tells rows with one doc_id apart), phrase, label, exact (a license name, word for word), the first word and the
    word after the last one (counted from 0), and the share of the phrase that was found.  One more row for each text has its n_words and no
    phrase.  Words are runs of letters and digits, A-Z count as a-z; a null text has none.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    pairs = documents.select("doc_id", "text").mapInArrow(
        _pairs, f"doc_id {kind}, row long, n_words long, place long, pair long")
    phrase = ["phrase", "label", "exact", "size", "pairs"]
    votes = (pairs.join(F.broadcast(phrase_pairs(documents.sparkSession)), "pair", "left")  # a few hundred rows
             .where("phrase IS NOT NULL OR n_words IS NOT NULL")
             .groupBy("doc_id", "row", *phrase, (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.max("n_words").alias("n_words"), F.bit_or(F.expr("shiftleft(1L, at)")).alias("votes"),
                  F.min("place").alias("first_word"), F.max(F.col("place") + 2).alias("end_word")))
    along = Window.partitionBy("row", "phrase").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT), F.lit(True))
    # Votes are a bit for each place in the phrase, so a repeated part of a phrase counts once.
    share = F.col("votes") / F.col("pairs")
    return (votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
            .groupBy("doc_id", "row", *phrase, "span")
            .agg(F.max("n_words").alias("n_words"), F.bit_count(F.bit_or("votes")).alias("votes"),
                 F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"))
            .withColumn("share", share)
            .where(F.col("phrase").isNull() | F.when(F.col("exact"), F.col("share") == 1).otherwise(
                (F.col("share") >= LEAST) & (F.col("end_word") - F.col("first_word") <= STRETCH * F.col("size"))))
            .select("doc_id", "row", "n_words", "phrase", "label", "exact", "first_word", "end_word", "share"))


def license_labels(documents: DataFrame) -> DataFrame:
    """One row for each of ``documents``: how many license names it holds, where, and the labels of all it states."""
    def labels(which: str):
        return F.array_join(F.array_sort(F.collect_set(F.expr(f"CASE WHEN {which} THEN label END"))), ",")

    name = F.when(F.col("exact"), F.col("first_word"))
    return license_spans(documents).groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"), F.count(name).alias("n_base"), F.min(name).alias("first_word"),
        F.max(name).alias("last_word"), labels("exact").alias("base_labels"), labels("phrase IS NOT NULL").alias("labels"),
        F.coalesce(F.max(F.when(F.col("phrase").isNotNull(), F.col("share"))), F.lit(0.0)).alias("score")).drop("row")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License statements of the documents table."""
    return license_labels(read_table(spark, sf_dir, "documents"))
