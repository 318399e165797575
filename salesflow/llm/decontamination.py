"""Finding benchmark items in documents by greedy string tiling.

Seeds are the rolling Karp-Rabin hashes of ``SEED`` words that a document and an item share.  A shorter item is one seed.  Seeds in a row make a match.
The longest match is marked as a tile first, then the longest among what is left of the others, until no match of
``SEED`` unmarked words remains.  The share of the item that tiles cover tells how much of it the document holds, in whatever
order its parts stand.

Benchmarks are matched in blocks of at most ``BLOCK_WORDS`` words, whose seeds each task gets; any number of blocks is
gone through, so a benchmark may be of any size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import textbytes
from salesflow.sources.tables import read_table

SEED = 5
BLOCK_WORDS = 2_000_000

#: What a hit tells besides the two ids.
HIT = [("coverage", pa.float64()), ("n_tiles", pa.int32()), ("longest", pa.int32()),
       ("tiles", pa.list_(pa.struct([("in_document", pa.int32()), ("in_item", pa.int32()), ("words", pa.int32())])))]


#: Scripts written without spaces; each character is a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
#: First bytes of their characters in UTF-8, which are rare in other scripts.
LEADS = np.isin(np.arange(256), [0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0])


def item_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (letters and digits, in any case) of all texts, and where each text starts."""
    texts = pc.utf8_lower(texts)
    if LEADS[textbytes.buffers(texts)[0]].any():
        texts = pc.replace_substring_regex(texts, UNSPACED, r" \1 ")
    return textbytes.words(*textbytes.buffers(texts), textbytes.LETTERS_DIGITS)


def tile(document: np.ndarray, item: np.ndarray, length: int, seed: int = SEED) -> list[tuple[int, int, int]]:
    """Tiles (start in the document, start in the item, words) of an item of ``length`` words.

    ``document`` and ``item`` hold the places of each shared seed in the two.
    """
    order = np.lexsort((item, document - item))
    document, item = document[order], item[order]
    breaks = np.flatnonzero((np.diff(document - item) != 0) | (np.diff(item) != 1)) + 1
    first = np.concatenate(([0], breaks))
    sizes = np.diff(np.concatenate((first, [len(item)]))) + seed - 1
    matches = [(-int(n), int(d), int(i)) for n, d, i in zip(sizes, document[first], item[first], strict=True)]
    heapq.heapify(matches)
    tiles, in_document, in_item = [], set(), np.zeros(length, bool)
    while matches:
        n, d, i = heapq.heappop(matches)
        free = [not in_item[i + k] and d + k not in in_document for k in range(-n)]
        if all(free):
            tiles.append((d, i, -n))
            in_item[i:i - n] = True
            in_document.update(range(d, d - n))
            continue
        start = 0
        for k, is_free in enumerate([*free, False]):
            if not is_free:
                if k - start >= seed:
                    heapq.heappush(matches, (start - k, d + start, i + start))
                start = k + 1
    return tiles


class Items:
    """Benchmark items with seeds of one length: the sorted hashes of all their seeds, and where each one stands."""

    def __init__(self, ids: list, words: list[np.ndarray], size: int):
        self.ids, self.lengths, self.size = ids, [len(own) for own in words], size
        seeds = [textbytes.grams(own, size) for own in words]
        counts = [len(s) for s in seeds]
        seed, owner = np.concatenate(seeds), np.repeat(np.arange(len(ids)), counts)
        place = np.concatenate([np.arange(n) for n in counts])
        order = np.argsort(seed, kind="stable")
        self.seed, self.owner, self.place = seed[order], owner[order], place[order]
        # A bit for the low bits of each seed, so that most seeds of a document need no search.
        self.bits = max(16, len(seed).bit_length() + 4)
        self.maybe = np.zeros(1 << self.bits, bool)
        self.maybe[seed & np.uint64((1 << self.bits) - 1)] = True

    def shared(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (place in ``seeds``, item, place in the item) with equal hashes."""
        at = np.flatnonzero(self.maybe[seeds & np.uint64((1 << self.bits) - 1)])
        low = np.searchsorted(self.seed, seeds[at])
        counts = np.searchsorted(self.seed, seeds[at], side="right") - low
        found = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(at, counts), self.owner[found], self.place[found]

    def held(self, hashes: np.ndarray, least: float) -> Iterator[tuple[int, float, list]]:
        """The items of which a document with these words holds a share of ``least`` or more, with share and tiles."""
        at, owner, place = self.shared(textbytes.grams(hashes, self.size))
        for item in np.unique(owner):
            own, length = owner == item, int(self.lengths[item])
            seeded = np.zeros(length + 1, np.int64)
            starts = np.unique(place[own])
            np.add.at(seeded, starts, 1)
            np.add.at(seeded, starts + self.size, -1)
            if np.count_nonzero(np.cumsum(seeded)) < least * length:  # tiles cover no more than the seeds do
                continue
            tiles = tile(at[own], place[own], length, self.size)
            share = sum(n for _, _, n in tiles) / length
            if share >= least:
                yield int(item), share, tiles


def items_by_seed(ids: list, texts: pa.Array) -> list[Items]:
    """A block of items: those of ``SEED`` words or more together, and shorter ones by their length."""
    hashes, bounds = item_words(texts)
    words = np.split(hashes, bounds[1:-1])
    found = []
    for size in range(1, SEED + 1):
        chosen = [k for k, own in enumerate(words) if min(SEED, len(own)) == size]
        if chosen:
            found.append(Items([ids[k] for k in chosen], [words[k] for k in chosen], size))
    return found


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Documents (doc_id, text) that hold a share of ``least`` or more of a benchmark item (item_id, text).

    One row for each such document and item: the share (``coverage``), the number of tiles, the words of the longest one, and
    each tile's first word in the document and in the item and its length.  Clean documents have no row.  Words are runs of
    letters and digits, or single characters in scripts without spaces; case and punctuation don't count.  Items of fewer than five
    words have to stand there as a whole.  Null and empty texts match nothing; rows that repeat give a row each.
    """
    spark = documents.sparkSession
    id_kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((documents, "doc_id"), (benchmark, "item_id"))]
    schema = (f"doc_id {id_kinds[0]}, item_id {id_kinds[1]}, coverage double, n_tiles int, longest int, "
              "tiles array<struct<in_document: int, in_item: int, words: int>>")
    n_words = F.size(F.split("text", r"[ \t-\r]+"))
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    total = items.agg(F.sum(n_words)).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS)

    def matcher(sent, item_kind: pa.DataType):
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = sent.value
            for part in textbytes.slices(batches, "text"):
                hashes, bounds = item_words(part.column("text"))
                rows = [{"doc_id": doc, "item_id": block.ids[item], "coverage": share, "n_tiles": len(tiles),
                         "longest": max(n for _, _, n in tiles),
                         "tiles": [{"in_document": d, "in_item": i, "words": n} for d, i, n in tiles]}
                        for doc, own in zip(part.column("doc_id").to_pylist(), np.split(hashes, bounds[1:-1]), strict=True)
                        for block in blocks for item, share, tiles in block.held(own, least)]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(
                        [("doc_id", part.schema.field("doc_id").type), ("item_id", item_kind), *HIT]))
        return work

    found = [spark.createDataFrame([], schema)]
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        if own.num_rows:
            sent = spark.sparkContext.broadcast(items_by_seed(own.column("item_id").to_pylist(), own.column("text").combine_chunks()))
            found.append(documents.select("doc_id", "text").mapInArrow(
                matcher(sent, own.schema.field("item_id").type), schema))
    return reduce(DataFrame.unionAll, found)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item."""
    return benchmark_hits(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
