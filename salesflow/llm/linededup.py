"""Dropping lines that many documents share.

What is known of each line's key (in how many documents it stands, and the largest document id among them) is kept in
runs: tables sorted by key.  Each batch of documents is joined with the runs as it comes.  Keys of which they know enough
already are left out, and the others become a run of level 0.  When a level holds ``fanout`` runs, they are merged into one
run of the next level, so there are few runs however many batches came.  Documents are then joined with the common keys, and
lose those lines, save in the document that keeps them.  Runs kept in a folder of the caller's also serve later tables.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesflow.llm import textbytes
from salesflow.sinks.store import TableStore
from salesflow.sources.tables import read_table
from salesflow.workspace import run_folder

BLANK = b" \t\n\v\f\r"


def line_key(line: bytes, shortest: int) -> bytes | None:
    """A 128-bit hash of a line without surrounding blanks and with a-z for A-Z; none if it is too short to count."""
    line = line.strip(BLANK)
    if len(line) < shortest or len(line) < 4 * shortest and len(line.decode()) < shortest:
        return None
    return hashlib.blake2b(line.lower(), digest_size=16).digest()


def line_keys(documents: DataFrame, shortest: int) -> DataFrame:
    """One row (doc_id, key) for each distinct key of a document."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in textbytes.slices(batches, "text"):
            ids, keys = [], []
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                own = {line_key(line, shortest) for line in (text or "").encode().split(b"\n")} - {None}
                ids += [doc] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, part.schema.field("doc_id").type), pa.array(keys, pa.binary())],
                                             ["doc_id", "key"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, key binary")


class LineRuns:
    """Levelled sorted runs of line keys in a table store.

    What ``add`` writes belongs to the store once ``commit`` is called, so a job that is killed before leaves the runs as they were.
    """

    TABLE = "line_keys"

    def __init__(self, store: TableStore, shortest: int, least_docs: int, fanout: int = 4):
        self.store, self.least_docs, self.fanout = store, least_docs, fanout
        self.before = store.manifest()
        self.rules = {"shortest": shortest, "least_docs": least_docs}
        if self.before["tables"] and self.before["rules"] != self.rules:
            raise ValueError(f"the runs in {store.root} were made with {self.before['rules']}")
        self.entry = self.before["tables"].get(self.TABLE)
        self.levels: list[list[str]] = []
        for name, folder in (self.entry or {"parts": {}})["parts"].items():
            self._place(int(name.split("-")[0]), folder)

    def add(self, keys: DataFrame) -> None:
        """Add what the runs don't know yet of a batch of (doc_id, key); merge the levels that are full then.

        A key that stands in ``least_docs`` documents is common, whatever comes later.  Only a larger doc_id is news of it.
        """
        found = keys.groupBy("key").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
        if self.entry:
            settled = self.common().withColumnRenamed("keeper", "known")
            found = found.join(settled, (found.key == settled.key) & (found.keeper <= settled.known), "left_anti")
        self._write(0, found)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(level + 1, self._merged(full))
            level += 1

    def common(self) -> DataFrame:
        """The keys that stand in ``least_docs`` documents or more, each with its largest doc_id."""
        known = self._merged([folder for level in self.levels for folder in level])
        return known.where(F.col("docs") >= self.least_docs).select("key", "keeper")

    def commit(self) -> None:
        """Keep the runs for later tables, in one step."""
        parts = {f"{level}-{k}": folder for level, folders in enumerate(self.levels) for k, folder in enumerate(folders)}
        self.store.commit({self.TABLE: {**self.entry, "parts": parts}}, after=self.before, rules=self.rules)

    def _place(self, level: int, folder: str) -> None:
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(folder)

    def _write(self, level: int, run: DataFrame) -> None:
        self.entry = self.store.write(run.sortWithinPartitions("key"))
        self._place(level, *self.entry["parts"].values())

    def _merged(self, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(self.entry["schema"]))
        runs = self.store.spark.read.schema(schema).parquet(*(f"{self.store.root}/{folder}" for folder in folders))
        return runs.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))


def drop_common_lines(documents: DataFrame, shortest: int = 20, least_docs: int = 3, batches: int = 4,
                      runs: str | None = None) -> DataFrame:
    """Drop each line whose key stands in ``least_docs`` or more documents from all but the largest doc_id holding it.

    ``documents`` has doc_id and text.  Lines end at a line feed; shorter keys than ``shortest`` code points always stay.
    Returns all columns of ``documents`` with the new text, and ``n_lines`` (before) and ``n_dropped`` (columns of
    these names are replaced).  A null text counts as empty, which is one empty line, and becomes an empty text.  Rows
    with one doc_id count as one document.  A row without doc_id keeps its lines and doesn't count.  An empty table
    stays empty.

    ``runs`` names a folder that keeps what is known of the lines from one table to the next, so that documents of earlier
    tables count too.  Those were returned already and don't change any more.  Each document must come once only.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "line-dedup")
    staged = f"{folder}/keys"
    (line_keys(documents.where("doc_id IS NOT NULL"), shortest)
     .withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int"))
     .write.partitionBy("batch").parquet(staged))
    keys = spark.read.schema("doc_id {}, key binary, batch int".format(
        documents.schema["doc_id"].dataType.simpleString())).parquet(staged)
    known = LineRuns(TableStore(spark, runs or f"{folder}/runs"), shortest, least_docs)
    for batch in range(batches):
        known.add(keys.where(F.col("batch") == batch))
    # Written, so that the join reads both sides anew and Spark can split a key that many documents hold.
    known.common().write.parquet(f"{folder}/common")
    known.commit()
    common = spark.read.parquet(f"{folder}/common")
    mark = max(documents.columns, key=len) + "_drop"  # a name that no column has
    drops = (keys.join(common, "key").where(F.col("doc_id") != F.col("keeper"))
             .groupBy("doc_id").agg(F.collect_set("key").alias(mark)))
    columns = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    marked = documents.select(*columns).join(drops, "doc_id", "left").select(*columns, mark)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in textbytes.slices(batches, "text"):
            texts, lines, dropped = [], [], []
            for text, drop in zip(part.column("text").to_pylist(), part.column(mark).to_pylist(), strict=True):
                text, drop = text or "", set(drop or ())
                own = text.encode().split(b"\n")
                kept = [line for line in own if line_key(line, shortest) not in drop] if drop else own
                texts.append(b"\n".join(kept).decode() if drop else text)
                lines.append(len(own))
                dropped.append(len(own) - len(kept))
            made = {"text": pa.array(texts, part.schema.field("text").type), "n_lines": pa.array(lines, pa.int64()),
                    "n_dropped": pa.array(dropped, pa.int64())}
            names = [*columns, "n_lines", "n_dropped"]
            yield pa.RecordBatch.from_arrays([made[c] if c in made else part.column(c) for c in names], names)

    schema = marked.select(*columns, F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
    return marked.mapInArrow(work, schema)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table without the lines that three or more documents share, as a hash of what is left."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_common_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
