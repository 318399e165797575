"""Near-duplicate documents by MinHash.

Documents with equal sets of word shingles are one class from the start.  Each class gets many universal hash minima.
Classes with equal minima in one band (several in a row) may be similar; large-star and small-star join such classes
into clusters.  The shingle sets of clustered classes are then brought together once.  A class stays in the running
if its signature agrees well enough with another one's, and the links among those are confirmed on the full sets.
A cluster larger than ``TILE`` is dealt out in tiles, so that a task compares two tiles at a time and gives the edges
of a spanning forest, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import textbytes
from salesflow.llm.components import connected_components
from salesflow.sources.tables import read_table
from salesflow.workspace import run_folder

SHINGLE = 5
#: The share of pairs just similar enough that no band may show, and the number of minima to spend on that.
MISSED, MINIMA = 1 / 50_000, 220
#: Standard errors by which two signatures may agree less than the threshold demands.
SLACK = 5
TILE = 512


def banding(percent: int) -> tuple[int, int]:
    """The number of bands and of minima in each, as long as ``MINIMA`` allows, for a similarity of ``percent`` / 100."""
    def bands(band: int) -> int:
        return math.ceil(math.log(MISSED) / math.log1p(-min(percent / 100, 0.99) ** band))
    band = max(takewhile(lambda k: k * bands(k) <= MINIMA, count(1)), default=1)
    return bands(band), band


def shingle_sets(part: pa.RecordBatch) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle, without words none."""
    hashes, bounds = textbytes.words(*textbytes.buffers(part.column("text")))
    return [np.unique(textbytes.grams(own, min(SHINGLE, len(own)))) if len(own) else own
            for own in np.split(hashes, bounds[1:-1])]


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """A row of ``length`` hash minima for each set; the sets must not be empty."""
    draw = np.random.default_rng(7)
    factors = draw.integers(1, 1 << 32, length, dtype=np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 1 << 32, length, dtype=np.uint32)
    members = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((length, len(sets)), np.uint32)
    for k, (factor, shift) in enumerate(zip(factors, shifts, strict=True)):
        out[k] = np.minimum.reduceat(members * factor + shift, starts)
    return out.T


def _sketches(percent: int):
    """A function from documents to the size, two checksums and the band keys of their shingle sets."""
    n_bands, band = banding(percent)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in textbytes.slices(batches, "text"):
            sets = shingle_sets(part)
            full = [s for s in sets if len(s)]
            bands = np.zeros((len(sets), n_bands), np.uint64)
            if full:
                rows = signatures(full, n_bands * band).astype(np.uint64).reshape(len(full), n_bands, band)
                keys = np.arange(n_bands, dtype=np.uint64)[None, :].repeat(len(full), 0)
                for k in range(band):
                    keys = textbytes.mix(keys * np.uint64(textbytes.BASE) + rows[:, :, k])
                bands[[i for i, s in enumerate(sets) if len(s)]] = keys
            low = [int(s.sum()) for s in sets]
            high = [int(textbytes.mix(s).sum()) for s in sets]
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, n_bands, dtype=np.int32)),
                                             pa.array(bands.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(np.array([low, high], np.uint64).view(np.int64)[0]),
                 pa.array(np.array([low, high], np.uint64).view(np.int64)[1]), bands],
                ["doc_id", "n_shingles", "low", "high", "bands"])
    return work


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in textbytes.slices(batches, "text"):
        members = pa.array([s.tobytes() for s in shingle_sets(part)], pa.binary())
        yield pa.RecordBatch.from_arrays([*(members if c == "text" else part.column(c) for c in part.schema.names)],
                                         ["members" if c == "text" else c for c in part.schema.names])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of members that each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    members = np.concatenate(sets)
    order = np.argsort(members, kind="stable")
    members, owner = members[order], owner[order]
    column = np.cumsum(np.concatenate(([False], members[1:] != members[:-1])))
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    out, width = np.zeros((len(sets), len(sets)), np.int64), 4096
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        low, high = np.searchsorted(column, (start, start + width))
        held = np.zeros((len(sets), min(width, int(column[high - 1]) - start + 1)), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        out += (held @ held.T).astype(np.int64)
    return out


def _links(sets: list[np.ndarray], signed: np.ndarray, side: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Positions of linked sets, as a spanning forest; of sets with two sides only pairs across are compared."""
    limit = percent / 100
    least = limit - SLACK * (limit * (1 - limit) / signed.shape[1]) ** 0.5
    agree = np.zeros((len(sets), len(sets)), np.uint16)
    for minima in signed.T:
        agree += minima[:, None] == minima[None, :]
    close = agree >= least * signed.shape[1]
    np.fill_diagonal(close, False)
    if side.min() != side.max():
        close &= side[:, None] != side[None, :]
    left = np.flatnonzero(close.any(1))
    if not len(left):
        return
    sizes = np.array([len(sets[i]) for i in left])
    common = _overlaps([sets[i] for i in left])
    linked = close[np.ix_(left, left)] & (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))
    new = np.ones(len(left), bool)
    for start in range(len(left)):
        reached = [start] if new[start] else []
        new[start] = False
        while reached:
            at = reached.pop()
            found = np.flatnonzero(linked[at] & new)
            new[found] = False
            yield from ((left[at], left[k]) for k in found)
            reached += found.tolist()


def _confirm(percent: int):
    """A function from the rows of one group of clusters, or of two tiles of one cluster, to its links (a, b)."""
    def work(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("cluster")
        clusters, ids, side = (rows.column(c).to_numpy() for c in ("cluster", "doc_id", "side"))
        sets = [np.frombuffer(value.as_buffer(), np.uint64) for value in rows.column("members")]
        signed = signatures(sets, math.prod(banding(percent)))
        bounds = np.flatnonzero(np.concatenate(([True], clusters[1:] != clusters[:-1], [True])))
        pairs = [(ids[low + a], ids[low + b]) for low, high in zip(bounds[:-1], bounds[1:], strict=True)
                 for a, b in _links(sets[low:high], signed[low:high], side[low:high], percent)]
        a, b = zip(*pairs, strict=True) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return work


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose word shingle sets have a similarity of ``percent`` / 100 or more, over any chain of links.

    ``documents`` has doc_id (an integer) and text; other columns are ignored.  Words are separated by ASCII white space,
    A-Z count as a-z.  Returns for each row doc_id, n_shingles (the size of its set), component_id (the smallest doc_id of
    its group) and kept (whether it is that document).  A null text or one without words has an empty set and is a group
    of its own, as is a row without doc_id and without copies, whose component_id is null.  Rows that share a doc_id are
    one document with several texts.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    documents.mapInArrow(_sketches(percent), "doc_id long, n_shingles long, low long, high long, bands array<long>").write.parquet(
        f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    sets = ["n_shingles", "low", "high"]
    (sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*sets)
     .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")).write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")

    bands = classes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("root"), F.count("*").alias("n")).where("n > 1")
    bands.join(shared, "band").where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")).distinct(
        ).write.parquet(f"{folder}/similar")
    clusters = connected_components(spark.read.parquet(f"{folder}/similar"))
    tiled = clusters.join(clusters.groupBy("component").agg(F.count("*").alias("n")), "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"), F.ceil(F.col("n") / TILE).alias("tiles"))
    groups = tiled.count() // TILE + 1

    tile = F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
    (documents.join(tiled, "doc_id").mapInArrow(_members, "doc_id long, members binary, cluster long, tiles long")
     .where(F.length("members") > 0)
     .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
     .select("doc_id", "cluster", "members", F.when(F.col("other") < tile, 1).otherwise(0).alias("side"),
             F.when(F.col("tiles") > 1, F.col("cluster")).otherwise(
                 -1 - F.pmod(F.xxhash64("cluster"), F.lit(groups))).alias("lot"),
             F.least(tile, "other").alias("i"), F.greatest(tile, "other").alias("j"))
     .groupBy("lot", "i", "j").applyInArrow(_confirm(percent), "a long, b long").write.parquet(f"{folder}/links"))
    linked = connected_components(spark.read.parquet(f"{folder}/links"))

    nodes = classes.select(*sets, "node").join(linked, "node", "left").select(
        *sets, F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.join(nodes, sets, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
