"""A Merkle manifest of a dataset: one digest for all documents, and proofs that a document belongs to it unchanged.

Each document is a leaf.  The leaves of a source, by doc_id, form a tree in which every 16 neighbours have one parent, and the
tops of all sources form another.  A tree is cut into blocks of two steps, so 256 leaves at most, and each block is built by one
call.  The tops of the blocks are the leaves of the next layer of blocks, so no task sees more of a large source than of a small
one.

Within a block, digests lie in van Emde Boas order: the tree is split at half its height, the upper part comes first, then the
lower parts one by one, each laid out in the same way.  ``address`` finds a node by arithmetic, both to build and to read.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.sinks.store import TableStore
from salesflow.workspace import run_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Four bits of a leaf's number choose its place among 16 siblings.
BITS = 4
FANOUT = 1 << BITS
HEIGHT = 2
SPAN = FANOUT ** HEIGHT
SIZE = 32  # bytes of a digest


def nodes_in(levels: int) -> int:
    """Nodes of a full tree of so many levels."""
    return (FANOUT ** levels - 1) // (FANOUT - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Van Emde Boas address of the nodes ``index`` at ``depth`` (0 is the top) in a tree of so many levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    lower, down = levels - upper, BITS * (depth - upper)
    return nodes_in(upper) + (index >> down) * nodes_in(lower) + address(depth - upper, index & (1 << down) - 1, lower)


class Block:
    """A subtree of up to ``SPAN`` leaves, as bytes in van Emde Boas order."""

    def __init__(self, leaves: int, total: int, nodes: bytes | bytearray | None = None):
        """``total`` leaves in the whole layer tell how high the subtree is: a layer of one block ends at its first single node."""
        height = HEIGHT
        if total <= SPAN:
            height = next(h for h in range(HEIGHT + 1) if FANOUT ** h >= total)
        self.widths = [leaves]
        for _ in range(height):
            self.widths.append(-(-self.widths[-1] // FANOUT))
        self.widths.reverse()
        self.places = [address(depth, np.arange(width), len(self.widths)) for depth, width in enumerate(self.widths)]
        self.nodes = np.zeros((max(int(p[-1]) for p in self.places) + 1, SIZE), np.uint8) if nodes is None else np.frombuffer(nodes, np.uint8).reshape(-1, SIZE)

    def filled(self, digests: list[bytes]) -> bytes:
        """Set the leaves, work out all nodes above them, and return the bytes of the block."""
        self.nodes[self.places[-1]] = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, SIZE)
        for depth in reversed(range(len(self.widths) - 1)):
            below = self.nodes[self.places[depth + 1]].tobytes()
            for k, place in enumerate(self.places[depth]):
                run = below[k * FANOUT * SIZE:(k + 1) * FANOUT * SIZE]
                self.nodes[place] = np.frombuffer(sha256(run.hex().encode()).digest(), np.uint8)
        return self.nodes.tobytes()

    def siblings(self, leaf: int) -> list[str]:
        """Digests left and right of the leaf and of each node above it, in turn."""
        out = []
        for places in self.places[:0:-1]:
            first = leaf & -FANOUT
            run = self.nodes[places[first:first + FANOUT]].tobytes().hex()
            at = (leaf - first) * 2 * SIZE
            out += [run[:at], run[at + 2 * SIZE:]]
            leaf >>= BITS
        return out


def folded(leaf: str, siblings: list[str]) -> str:
    """The digest at the top of a tree, from a leaf and the siblings on the way."""
    for left, right in zip(siblings[::2], siblings[1::2], strict=True):
        leaf = sha256((left + leaf + right).encode()).hexdigest()
    return leaf


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row's fields, each led by its length in bytes; a null is a dash."""
    texts = [F.col(name).cast("string") for name in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def _leaves(documents: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Id, source (a null sorts before all others) and digest of each row."""
    return documents.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), leaf_digest(fields).alias("leaf"))


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add ``at``, the place of each row in its ``tree`` by ``order``, and ``total``, the tree's rows.

    Tasks sort and number ranges of rows, and then only the sizes of the ranges are summed.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, tree, n = TaskContext.get().partitionId(), None, 0
        for part in batches:
            places = []
            for own in part.column("tree").to_pylist():
                tree, n = own, n + 1 if own == tree else 0
                places.append(n)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([task] * len(places), pa.int64()), pa.array(places, pa.int64())],
                                             [*part.schema.names, "task", "place"])

    schema = rows.withColumn("task", F.lit(0).cast("long")).withColumn("place", F.lit(0).cast("long")).schema
    ranges.mapInArrow(count, schema).write.parquet(folder)
    placed = rows.sparkSession.read.parquet(folder)
    sizes = placed.groupBy("tree", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("tree", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.sum("n").over(Window.partitionBy("tree")).alias("total"))
    return placed.join(sizes, ["tree", "task"]).withColumn("at", F.col("before") + F.col("place")).drop("task", "place", "before")


def _block_rows(table: pa.Table) -> pa.Table:
    """One block from its leaves (tree, block, at, digest, total)."""
    table = table.sort_by("at")
    total = table["total"][0].as_py()
    nodes = Block(table.num_rows, total).filled([bytes.fromhex(x) for x in table["digest"].to_pylist()])
    return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "leaves": [table.num_rows], "total": [total],
                     "nodes": pa.array([nodes], pa.binary()), "top": [nodes[:SIZE].hex()]})


def _child_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each leaf of a block, its number in the layer and its siblings up to the root."""
    for part in batches:
        for row in part.to_pylist():
            block = Block(row["leaves"], row["total"], row["nodes"])
            paths = [block.siblings(k) + row["path"] for k in range(row["leaves"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["tree"]] * len(paths), pa.string()), pa.array(np.arange(len(paths)) + row["block"] * SPAN, pa.int64()),
                 pa.array(paths, pa.list_(pa.string()))], ["tree", "block", "path"])


PATHS = "tree string, block long, path array<string>"


class DatasetManifest:
    """The trees of a dataset, kept in ``folder`` and switched as a whole when they are built anew."""

    def __init__(self, spark: SparkSession, folder: str, fields: tuple[str, ...] = FIELDS):
        self.spark, self.folder, self.fields = spark, folder, fields
        self.store = TableStore(spark, folder)

    def build(self, documents: DataFrame) -> DatasetManifest:
        """Record ``documents`` (the fields, among them doc_id and source), in place of what was recorded before.

        Nulls are fine in every field, and a null source is a source of its own.  Rows with the same source and doc_id stand
        side by side, by digest.  Without rows there is no root.
        """
        folder = run_folder(self.spark, "manifest")
        _leaves(documents, self.fields).write.parquet(f"{folder}/leaves")
        places = _numbered(self.spark.read.parquet(f"{folder}/leaves"), ["doc_id", "leaf"], f"{folder}/ranges")
        tables = {"places": self.store.write(places)}
        layers = self._layers(self._staged(tables["places"]).withColumnRenamed("leaf", "digest"), "layer", tables)
        tops = layers[0].where(F.col("total") <= SPAN).select("tree", "top")
        for layer in layers[1:]:
            tops = tops.unionAll(layer.where(F.col("total") <= SPAN).select("tree", "top"))
        sources = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("digest")), ["source"], f"{folder}/sources")
        tables["sources"] = self.store.write(sources)
        self._layers(self._staged(tables["sources"]), "above", tables)
        # An older build may have had more layers.
        self.store.commit(tables, after={"version": self.store.manifest()["version"], "tables": {}})
        return self

    def _staged(self, entry: dict) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.store.root}/{part}" for part in entry["parts"].values()))

    def _layers(self, leaves: DataFrame, name: str, tables: dict[str, dict]) -> list[DataFrame]:
        """Build blocks over the leaves, then over the tops of the blocks, until every tree fits in one."""
        layers: list[DataFrame] = []
        while True:
            rows = leaves.select("tree", F.floor(F.col("at") / SPAN).alias("block"), "at", "digest", "total")
            tables[f"{name}{len(layers)}"] = self.store.write(rows.groupBy("tree", "block").applyInArrow(
                _block_rows, "tree string, block long, leaves long, total long, nodes binary, top string"))
            layers.append(self._staged(tables[f"{name}{len(layers)}"]))
            more = layers[-1].where(F.col("total") > SPAN)
            if more.isEmpty():
                return layers
            leaves = more.select("tree", F.col("block").alias("at"), F.col("top").alias("digest"), F.ceil(F.col("total") / SPAN).alias("total"))

    def _with_paths(self, name: str, above: DataFrame) -> DataFrame:
        """The lowest blocks of each tree with the siblings of their tops, given those of the trees' tops (tree, path)."""
        layers = [self.store.read(table) for table in sorted((t for t in self.store.manifest()["tables"] if t.startswith(name)), key=lambda t: int(t[len(name):]))]
        paths = None
        for layer in reversed(layers):
            blocks = layer.where(F.col("total") <= SPAN).join(above, "tree")
            if paths is not None:
                blocks = blocks.unionByName(layer.where(F.col("total") > SPAN).join(paths, ["tree", "block"]))
            paths = blocks.mapInArrow(_child_paths, PATHS)
        return blocks

    def root(self) -> str | None:
        """The digest of the whole dataset."""
        last = max((t for t in self.store.manifest()["tables"] if t.startswith("above")), key=lambda t: int(t[5:]))
        row = self.store.read(last).where(F.col("total") <= SPAN).first()
        return row and row["top"]

    def verify(self, documents: DataFrame) -> DataFrame:
        """Check documents against the manifest, each by its own fields and the recorded siblings.

        Returns doc_id, leaf (as recorded), subroot (of its source), root, proof_sha256 (of all siblings on the way),
        folded_root (what the document as given leads to) and verified.  Documents whose doc_id isn't recorded are not verified
        and have nulls.  Rows that share a doc_id are compared in the order of their source and digest.
        """
        root = self.root()
        same = Window.partitionBy("doc_id").orderBy("tree", "leaf")
        given = _leaves(documents, self.fields).withColumn("copy", F.row_number().over(same)).select(
            F.col("doc_id").alias("given_id"), F.col("copy").alias("given_copy"), F.col("leaf").alias("given"))
        places = self.store.read("places").withColumn("copy", F.row_number().over(same))
        found = given.join(places, F.col("given_id").eqNullSafe(F.col("doc_id")) & (F.col("given_copy") == F.col("copy")), "left").select(
            F.col("given_id").alias("doc_id"), "given", "tree", "leaf", "at", F.floor(F.col("at") / SPAN).alias("block"))

        tops = self.spark.createDataFrame([("", [])], "tree string, path array<string>")
        sources = self._with_paths("above", tops).mapInArrow(_child_paths, PATHS).select(F.col("block").alias("at"), "path")
        above = self.store.read("sources").join(sources, "at").select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "path")
        blocks = self._with_paths("layer", above.select("tree", "path"))
        subroots = above.select("tree", "subroot")
        id_type = documents.schema["doc_id"].dataType.simpleString()
        names = ["doc_id", "leaf", "tree", "proof_sha256", "folded_root", "verified"]

        def proofs(rows: pa.Table, block: pa.Table) -> pa.Table:
            kept = block.to_pylist()[0] if block.num_rows and rows.num_rows else None
            out: list[tuple] = []
            if kept:
                tree = Block(kept["leaves"], kept["total"], kept["nodes"])
                for given, at in zip(rows["given"].to_pylist(), rows["at"].to_pylist(), strict=True):
                    path = tree.siblings(at % SPAN) + kept["path"]
                    end = folded(given, path)
                    out.append((sha256("".join(path).encode()).hexdigest(), end, end == root))
            columns = zip(*out, strict=True) if out else [[], [], []]
            return pa.table([*(rows[name] if kept else rows[name][:0] for name in names[:3]),
                             *(pa.array(x, kind) for x, kind in zip(columns, (pa.string(), pa.string(), pa.bool_()), strict=True))], names)

        checked = found.where("at IS NOT NULL").groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
            proofs, f"doc_id {id_type}, leaf string, tree string, proof_sha256 string, folded_root string, verified boolean")
        unknown = found.where("at IS NULL").select("doc_id", *(F.lit(None).cast("string").alias(x) for x in ("leaf", "subroot", "root", "proof_sha256", "folded_root")),
                                                   F.lit(False).alias("verified"))
        return checked.join(subroots, "tree").select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", "verified").unionAll(unknown)
