"""Groups of equal texts, from an extendible-hash index in a shared folder.

The index holds every distinct text once, in buckets by the leading bits of the text's hash.  A directory maps hash prefixes to
buckets.  While a bucket holds more than its share, the directory doubles and the bucket is split in two; buckets with room stay
as they are, so several prefixes may lead to one.  One task owns a bucket: it reads its entries by hash, chains texts whose
hashes collide and tells them apart by their bytes.  Tasks that read documents first put equal texts of their own together, so
a text that makes up a third of all rows reaches its owner as few entries.

Each batch of documents makes a new version of the index.  Versions are switched in one step, so a lost job does no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import textbytes
from salesflow.sinks.store import TableStore
from salesflow.sources.tables import read_table
from salesflow.workspace import run_folder

BLANK = " \t\n\v\f\r"
#: Bytes of distinct text that a bucket may hold before it is split.
CAPACITY = 1 << 23
#: The directory has at most 2^20 entries; buckets that can't be split further grow beyond their share.
DEEPEST = 20
#: Bytes of text that a task remembers to find equal ones among its own documents.
REMEMBERED = 1 << 24


def grown_directory(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of each hash prefix, for the bytes of text (``sizes``) under each prefix of the finest directory.

    Buckets are numbered like the nodes of a binary tree: 1 holds everything, and b splits into 2b and 2b + 1.
    """
    directory = np.ones(1, np.int64)
    while len(directory) < len(sizes):
        held = np.bincount(directory, sizes.reshape(len(directory), -1).sum(1))
        full = np.repeat(held[directory] > capacity, 2)
        if not full.any():
            break
        directory = np.repeat(directory, 2)
        directory[full] = 2 * directory[full] + np.arange(len(directory))[full] % 2
    return directory


def _better(a: tuple, b: tuple) -> tuple:
    """Of two (code points, doc_id), the one that stays: the longer text, then the smaller id; ids come before none."""
    return min(a, b, key=lambda row: (-row[0], row[1] is None, row[1]))


class Entries:
    """Distinct texts with the row that stays and the number of copies, collected into Arrow batches."""

    NAMES = ["bucket", "hash", "text", "n_chars", "keep_id", "copies"]

    def __init__(self, id_type: pa.DataType):
        self.types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), id_type, pa.int64()]
        self.rows: list[tuple] = []
        self.size = 0

    def add(self, bucket: int, key: int, text: str, kept: tuple, copies: int) -> None:
        self.rows.append((bucket, key, text, *kept, copies))
        self.size += len(text)

    def taken(self) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [[]] * len(self.types)
        batch = pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, self.types, strict=True)], self.NAMES)
        self.rows, self.size = [], 0
        return batch


class TextIndex:
    """An extendible-hash index of texts, kept in ``folder`` from batch to batch."""

    def __init__(self, spark: SparkSession, folder: str, capacity: int = CAPACITY, hash_bits: int = 64):
        self.store, self.capacity, self.hash_bits = TableStore(spark, folder), capacity, hash_bits

    def hash(self, text: str) -> F.Column:
        return F.shiftleft(F.xxhash64(text), 64 - self.hash_bits)

    def _directory(self, texts: DataFrame) -> np.ndarray:
        """A directory with room for ``texts`` (hash, size); a hash that repeats counts once."""
        distinct = texts.groupBy("hash").agg(F.max("size").alias("size"))
        slots = distinct.groupBy(F.shiftrightunsigned("hash", 64 - DEEPEST).alias("slot")).agg(F.sum("size").alias("size"))
        total = slots.agg(F.sum("size")).first()[0] or 0
        bits = min(DEEPEST, max(1, int(total // self.capacity).bit_length() + 3))
        sizes = np.zeros(1 << bits, np.int64)
        coarse = slots.groupBy(F.shiftright("slot", DEEPEST - bits).alias("slot")).agg(F.sum("size").alias("size"))
        for slot, size in coarse.collect():  # at most 2^20 rows
            sizes[slot] = size
        return grown_directory(sizes, self.capacity)

    def add(self, documents: DataFrame) -> DataFrame:
        """Add documents (doc_id, text, n_chars, hash, size) and return all entries: each distinct text, which row stays, and how many there are."""
        spark, before = documents.sparkSession, self.store.manifest()
        old = self.store.read("entries") if "entries" in before["tables"] else None
        sizes = documents.select("hash", "size")
        if old is not None:
            sizes = sizes.unionAll(old.select("hash", F.octet_length("text").alias("size")))
        directory = self._directory(sizes)
        shift = 64 - (len(directory).bit_length() - 1)
        id_type = documents.schema["doc_id"].dataType.simpleString()
        schema = f"bucket long, hash long, text string, n_chars long, keep_id {id_type}, copies long"

        def bucket(key: int) -> int:
            return int(directory[(key & (1 << 64) - 1) >> shift])

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: dict[str, list] = {}
            size, out = 0, None
            for part in textbytes.slices(batches, "text"):
                out = out or Entries(part.schema.field("doc_id").type)
                for doc, text, chars, key in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "n_chars", "hash")), strict=True):
                    entry = seen.get(text)
                    if entry:
                        entry[1:] = _better(entry[1], (chars, doc)), entry[2] + 1
                    else:
                        seen[text] = [key, (chars, doc), 1]
                        size += len(text)
                if size > REMEMBERED:
                    # Texts met again stay, as they may come often; if those alone fill the memory, they go too.
                    for often in (False, True):
                        for text in [text for text, entry in seen.items() if often or entry[2] == 1]:
                            key, kept, copies = seen.pop(text)
                            size -= len(text)
                            out.add(bucket(key), key, text, kept, copies)
                            if out.size > textbytes.BLOCK:
                                yield out.taken()
                        if size < REMEMBERED // 2:
                            break
            for text, (key, kept, copies) in seen.items():
                out.add(bucket(key), key, text, kept, copies)
                if out.size > textbytes.BLOCK:
                    yield out.taken()
            if out:
                yield out.taken()

        def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Entries come by bucket and hash; the chain holds the texts of one hash."""
            chain: dict[str, tuple] = {}
            at, out = None, None
            for part in textbytes.slices(batches, "text"):
                out = out or Entries(part.schema.field("keep_id").type)
                for slot, key, text, chars, doc, copies in zip(*(part.column(c).to_pylist() for c in Entries.NAMES), strict=True):
                    if (slot, key) != at:
                        for known, (kept, n) in chain.items():
                            out.add(*at, known, kept, n)
                        chain, at = {}, (slot, key)
                        if out.size > textbytes.BLOCK:
                            yield out.taken()
                    kept, n = chain.get(text, ((chars, doc), 0))
                    chain[text] = _better(kept, (chars, doc)), n + copies
            if out:
                for known, (kept, n) in chain.items():
                    out.add(*at, known, kept, n)
                yield out.taken()

        entries = documents.select("doc_id", "text", "n_chars", "hash").mapInArrow(gather, schema)
        if old is not None:
            entries = entries.unionAll(old.drop("bucket").select("hash", "text", "n_chars", "keep_id", "copies").mapInArrow(
                lambda batches: (pa.RecordBatch.from_arrays([pa.array([bucket(key) for key in part.column("hash").to_pylist()], pa.int64()), *part.columns],
                                                            Entries.NAMES) for part in batches), schema))
        owned = entries.repartition("bucket").sortWithinPartitions("bucket", "hash").mapInArrow(own, schema)
        self.store.commit({"entries": self.store.write(owned, options={"compression": "zstd"})}, after=before)
        return self.store.read("entries")


def exact_duplicates(documents: DataFrame, index: TextIndex | None = None) -> DataFrame:
    """Group documents whose texts are equal but for blanks (spaces, tabs, line feeds and the like).

    ``documents`` has doc_id and text; a null text counts as empty, and empty texts are equal.  Of each group the row with the
    longest original text stays, then the smallest doc_id.  Returns for each row doc_id, keep_id (the row that stays),
    group_size, kept and text_sha256 (of the text without blanks).  Rows with the same doc_id count one by one and are kept
    together.  With an ``index`` of earlier batches, their documents count as well.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "exact-duplicates")
    index = index or TextIndex(spark, f"{folder}/index")
    whole = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.translate(whole, BLANK, "").alias("text"), F.length(whole).cast("long").alias("n_chars"))
    texts = texts.withColumn("hash", index.hash("text")).withColumn("size", F.octet_length("text"))
    texts.select("doc_id", F.sha2("text", 256).alias("text_sha256")).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    # Written, so that Spark can split the rows of a text that very many documents hold.
    (index.add(texts).where("copies > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", F.col("copies").alias("group_size"))
     .write.parquet(f"{folder}/groups"))
    groups = spark.read.parquet(f"{folder}/groups")
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts in the documents table."""
    return exact_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
