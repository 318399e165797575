"""Connected components of a graph held as a DataFrame of edges.

Alternates two steps until nothing changes: large-star links each node's larger neighbours to its smallest one,
small-star links its smaller neighbours and itself to the smallest.  The number of rounds grows with the logarithm of
the number of nodes.  Each round is written to the checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.workspace import shared_root


#: A node with more than this many links, and more than one in this many of all links, has them spread over as many tasks.
SPREAD = 256


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("a").alias("other")))


def _round(edges: DataFrame, links: int) -> DataFrame:
    """Both steps over ``links`` edges (a, b) with a > b; gives edges of the same kind.

    The smallest neighbours of hubs are found first and broadcast (2 * SPREAD rows at most).  Small-star links each piece
    of a hub's neighbours to the smallest of that piece.  That leaves a hub SPREAD of them at most, so later rounds join the pieces.
    """
    hubs = F.broadcast(_ends(edges).groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("n"))
                       .where(F.col("n") > max(SPREAD, links / SPREAD)).select("node", "least"))
    piece = F.when(F.col("least").isNotNull(), F.pmod(F.xxhash64("other"), F.lit(SPREAD)))
    nearest = F.min("other").over(Window.partitionBy("node", piece))
    large = _ends(edges).join(hubs, "node", "left").select("node", "other", F.least("node", F.coalesce("least", nearest)).alias("root"))
    small = large.where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other")).join(
        hubs, "node", "left").select("node", "other", nearest.alias("root"))
    return small.select(F.explode(F.array("other", "node")).alias("a"), F.col("root").alias("b")).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b) the smallest node it is connected to, as (node, component).

    Edges may repeat, run either way or join a node to itself; those with a null end are left out.  No edges, no rows.
    """
    shared_root(edges.sparkSession)
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = now.checkpoint()
    mark = (now.count(), None)
    while True:
        now = _round(now, mark[0]).checkpoint()
        row = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == mark:
            break
        mark = tuple(row)
    return nodes.join(now.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("component"))
