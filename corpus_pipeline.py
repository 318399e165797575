"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on all documents that the stage before it kept; ``sf_dir`` holds the
tables it needs besides (labels, benchmark).  All but the last return the columns of documents.  Every stage's result is
written as Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import decontamination, linededup, neardup, packing, quality
from salesflow.sources.tables import read_table
from salesflow.workspace import run_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, trained on the labelled ones, rejects."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    model = quality.fit_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    return quality.score_quality(docs, model, "_quality").where("_quality >= 0.5").drop("_quality")


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that three or more documents share from all but one of them, and documents that lose all text by it."""
    left = linededup.drop_common_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, which share 80 percent or more of their runs of five words."""
    copies = neardup.near_duplicates(docs, percent=80).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    hits = decontamination.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.join(hits, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_common_lines),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
