"""Phrases whose words stand together more often than their parts suggest.

Each task indexes its texts in shards.  The index of a shard is an FM-index over word ids: the places of the shard sorted by
their next words, and for each place the word before it.  A phrase is an interval of these places, and so are its extensions
by one word to the left.  A second index of the reversed shard gives the extensions to the right; both intervals are kept in
step.  Counts of phrases are then summed over all shards by Spark.

This takes two passes, since most word pairs are too rare to matter.  The first sums counts by a hash of each shorter phrase.
The hashes that are frequent go into a bitmap, and the second pass extends only phrases found in it.  Two phrases may share a
place in the bitmap, which costs some work; the counts themselves are those of the phrases' texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm import textbytes
from salesflow.sources.tables import read_table
from salesflow.workspace import run_folder

UNKNOWN = "und"
#: Bytes that end a piece of text, and those that end a word as well.
STOPS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
INSIDE = ~(STOPS | np.isin(np.arange(256), [*b" \t"]))
#: Bytes of text in a shard; longer texts are shards of their own.
SHARD = 1 << 21
#: The bitmap of frequent phrases has at most this many bits (32 MB).  Beyond it more rare phrases pass.
MOST_BITS = 1 << 28
#: Parts of a language's phrases that are ranked on their own first.
PARTS = 64
PER_AGGREGATE = 32_768  # bits in one value of bitmap_construct_agg


class FmIndex:
    """The places of a ring of word ids by their next ``depth`` words, with the word before each."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, depth: int):
        key = words
        for k in range(1, depth):
            key = (key if k == 1 else np.unique(key, return_inverse=True)[1]) * len(starts) + np.roll(words, -k)
        self.before = np.roll(words, 1)[np.argsort(key)]
        self.starts = starts  # of the interval of each word
        self.size = len(words)

    @cached_property
    def places(self) -> np.ndarray:
        """Where each word stands before the next ones, by word and place."""
        return np.sort(self.before * (self.size + 1) + np.arange(self.size))

    def extensions(self, low: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every extension of some intervals by the word before, but for a break (word 0).

        Returns for each the interval that it comes from, the word, its count, and how many places of that interval have a
        smaller word before: so far its own interval lies from the start of the old one in the index of the reversed words.
        """
        owner = np.repeat(np.arange(len(low)), length)
        place = np.arange(len(owner)) + np.repeat(low - np.cumsum(length) + length, length)
        pairs = np.sort(owner * len(self.starts) + self.before[place])
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        owner, word = np.divmod(pairs[first], len(self.starts))
        counts, smaller, real = np.diff(first, append=len(pairs)), first - (np.cumsum(length) - length)[owner], word > 0
        return owner[real], word[real], counts[real], smaller[real]

    def start(self, word: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Start of the intervals from ``low`` on when extended by ``word``: as many places as have that word before, earlier."""
        return np.searchsorted(self.places, word * (self.size + 1) + low)


def phrase_keys(words: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes."""
    out = np.zeros(len(words), np.uint64)
    for column in words.T:
        out = out * np.uint64(textbytes.BASE) + column
    return textbytes.mix(out + np.uint64(words.shape[1]))


class Shard:
    """Words of some texts, numbered from 1, in one ring with a 0 wherever a piece of text ends."""

    def __init__(self, part: pa.RecordBatch):
        data, offsets = textbytes.buffers(part.column("text"))
        self.data = textbytes.LOWER[np.insert(data, offsets[1:], ord("\n"))]
        edges = np.flatnonzero(np.diff(INSIDE[self.data], prepend=False))
        starts, ends = edges[::2], edges[1::2]
        langs = pc.dictionary_encode(part.column("lang"))
        self.langs = langs.dictionary
        lang = np.repeat(langs.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets)))))
        salt = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in self.langs.to_pylist()], np.uint64)
        hashes, first, ids = np.unique(textbytes.range_hashes(self.data, starts, ends) ^ salt[lang], return_index=True, return_inverse=True)
        self.hashes = np.concatenate((np.zeros(1, np.uint64), hashes))
        self.lang = np.concatenate(([0], lang[first]))
        self.spans = np.concatenate(([0], starts[first])), np.concatenate(([0], ends[first]))
        self.total = np.bincount(lang, minlength=len(self.langs))
        piece = np.cumsum(STOPS[self.data])[starts]
        self.ring = np.concatenate(([0], np.insert(ids + 1, np.flatnonzero(np.diff(piece)) + 1, 0)))

    def phrases(self, longest: int, wanted) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word ids and counts of all phrases of 1, then 2 ... ``longest`` words whose shorter phrases are ``wanted``.

        ``wanted`` tells for rows of word ids which of them to extend.  Phrases grow to the right and to the left in turn.
        """
        starts = np.concatenate(([0], np.cumsum(np.bincount(self.ring, minlength=len(self.hashes)))))
        indexes: dict[int, FmIndex] = {}
        words, counts = np.arange(1, len(self.hashes))[:, None], np.diff(starts)[1:]
        low = [starts[1:-1], starts[1:-1]]  # in the index of the words and in that of the reversed words
        yield words, counts
        for size in range(2, longest + 1):
            kept = wanted(words)
            words, counts, low = words[kept], counts[kept], [x[kept] for x in low]
            right = 1 - size % 2  # the index of the reversed words finds what follows
            if right not in indexes:
                indexes[right] = FmIndex(self.ring[::-1] if right else self.ring, starts, longest - 1)
            owner, word, counts, smaller = indexes[right].extensions(low[right], counts)
            grown = np.column_stack((words[owner], word) if right else (word, words[owner]))
            kept = np.ones(len(word), bool) if size == 2 else wanted(grown[:, 1:] if right else grown[:, :-1])
            owner, word, words, counts = owner[kept], word[kept], grown[kept], counts[kept]
            if size < longest:
                low = {right: indexes[right].start(word, low[right][owner]), 1 - right: low[1 - right][owner] + smaller[kept]}
                low = [low[0], low[1]]
            yield words, counts

    def texts(self, words: np.ndarray) -> pa.Array:
        """Phrases as text, joined by spaces."""
        used, ids = np.unique(words, return_inverse=True)
        data = self.data.tobytes()
        names = pa.array([data[a:b].decode() for a, b in zip(self.spans[0][used], self.spans[1][used], strict=True)], pa.string())
        return pc.binary_join_element_wise(*(names.take(pa.array(column)) for column in ids.reshape(words.shape).T), " ")


def frequent_phrases(texts: DataFrame, longest: int, least: int, folder: str) -> np.ndarray:
    """A packed bitmap with the places of all phrases of up to ``longest`` words that stand ``least`` times or more."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in textbytes.slices(batches, "text", SHARD):
            shard = Shard(part)
            for words, counts in shard.phrases(longest, lambda words: np.ones(len(words), bool)):
                keys = phrase_keys(shard.hashes[words]) >> np.uint64(16)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts, pa.int64())], ["key", "n"])

    (texts.mapInArrow(work, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
     .select("key").write.parquet(f"{folder}/frequent"))
    keys = texts.sparkSession.read.schema("key long").parquet(f"{folder}/frequent")
    bits = min(MOST_BITS, max(PER_AGGREGATE, 1 << math.ceil(math.log2(16 * keys.count() + 1))))
    place = F.col("key") % bits + 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(bits // 8, np.uint8)
    for row in rows.toLocalIterator():
        found[(row.part - 1) * PER_AGGREGATE // 8:row.part * PER_AGGREGATE // 8] = np.frombuffer(row.bits, np.uint8)
    return found


def phrase_counts(documents: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """Each language's phrases of up to ``longest`` words that stand ``least`` times or more: lang, phrase, size, n.

    The row of size 0 holds the number of all words of the language.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "collocations")
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_phrases(texts, max(1, longest - 1), least, folder))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = frequent.value
        for part in textbytes.slices(batches, "text", SHARD):
            shard = Shard(part)

            def wanted(words: np.ndarray) -> np.ndarray:
                place = (phrase_keys(shard.hashes[words]) >> np.uint64(16)) % np.uint64(len(found) * 8)
                return (found[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

            yield pa.RecordBatch.from_arrays([shard.langs.cast(pa.string()), pa.array([""] * len(shard.langs)), pa.array([0] * len(shard.langs), pa.int32()),
                                              pa.array(shard.total, pa.int64())], ["lang", "phrase", "size", "n"])
            for words, counts in shard.phrases(longest, wanted):
                if words.shape[1] < longest:
                    kept = wanted(words)
                    words, counts = words[kept], counts[kept]
                yield pa.RecordBatch.from_arrays(
                    [shard.langs.take(pa.array(shard.lang[words[:, 0]])).cast(pa.string()), shard.texts(words),
                     pa.array(np.full(len(words), words.shape[1], np.int32)), pa.array(counts, pa.int64())], ["lang", "phrase", "size", "n"])

    counts = (texts.mapInArrow(work, "lang string, phrase string, size int, n long")
              .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("size") == 0) | (F.col("n") >= least)))
    counts.write.parquet(f"{folder}/counts")
    return spark.read.schema("lang string, phrase string, size int, n long").parquet(f"{folder}/counts")


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words stand together than their parts do.

    ``documents`` has lang and text; texts without language count as ``und``.  A phrase has 2 to ``longest`` words between
    marks of punctuation or line ends, in any case of A-Z, and stands ``least`` times or more.  Cut in two, it scores
    10^6 a^2 / (l r) for its own count a and those of the parts; the lowest cut counts.  Phrases that make up a longer one in
    ``share`` percent of their places are left out.  Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    Null, empty and very long texts are fine, each row counts, and an empty table gives no rows.
    """
    counts = phrase_counts(documents, longest, least)
    found = counts.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    single = counts.where("size > 0")
    scored = (cuts.join(single.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(single.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("1000000BD * CAST(a AS decimal(15,0)) * CAST(a AS decimal(15,0)) "
                                          "div (CAST(l AS decimal(18,0)) * CAST(r AS decimal(18,0)))")))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    inner = found.where("size > 2").withColumn("short", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("short") + 1)))
    held = inner.select("lang", part(F.col("at"), F.col("short")).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(
        F.max("longer").alias("longer"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = (lowest.join(held, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {int(share)} * a"))
              .select("lang", "phrase", "a", "best.l", "best.r", "best.score")
              # The best of each of many parts come first, so that no task ranks all phrases of a language.
              .withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    words = counts.where("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language in the documents table."""
    return collocations(read_table(spark, sf_dir, "documents").select("lang", "text"))
