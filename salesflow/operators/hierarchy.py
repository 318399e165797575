"""Parent-child hierarchies: root, depth and path of every node.

Pointer jumping: every node keeps the topmost ancestor found so far and the
path from it.  Each round joins a node to the state of that ancestor's
parent, which doubles the reach, so a chain of depth d needs about log2(d)
rounds, each a single distributed join.  Nodes that have reached their root
are set aside and join no further round.  A manager of very many is split off as
a hot key in the first join; adaptive execution splits the ancestors that many
nodes share later on.  The open nodes are checkpointed after every round to keep
the plan short; the depth is not capped.

Totals over everything below a node are rolled up in the same way, without
forming the path of any node.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.joins import skew_join
from salesflow.workspace import shared_root


def expand_hierarchy(nodes: DataFrame, node: str = "id", parent: str = "manager_id",
                     max_rounds: int = 64) -> DataFrame:
    """Return ``node``, ``root_id``, ``depth`` and ``path`` (ids from the root down to the node).

    A node is a root when its parent is null or names no node.  Chains must
    not loop; ``max_rounds`` only guards against a loop in bad input.
    """
    shared_root(nodes.sparkSession)
    links = nodes.select(F.col(node).alias("node"), F.col(parent).alias("up"))
    known = nodes.select(F.col(node).alias("up"), F.lit(True).alias("_ok"))
    state = skew_join(links, known, "up", "left").select(
        "node", F.col("node").alias("top"), F.when(F.col("_ok"), F.col("up")).alias("up"),
        F.array("node").alias("path")).checkpoint()
    finished: list[DataFrame] = []
    for _ in range(max_rounds):
        finished.append(state.where(F.col("up").isNull()))
        state = state.where(F.col("up").isNotNull())
        if state.isEmpty():
            break
        reached = reduce(DataFrame.unionAll, finished, state).select(
            F.col("node").alias("up"), F.col("top").alias("_top"), F.col("up").alias("_up"), F.col("path").alias("_path"))
        state = state.join(reached, "up").select(
            "node", F.col("_top").alias("top"), F.col("_up").alias("up"), F.concat("_path", "path").alias("path")).checkpoint()
    else:
        raise ValueError("hierarchy did not converge; the parent links contain a loop")
    return reduce(DataFrame.unionAll, finished).select(
        F.col("node").alias(node), F.col("top").alias("root_id"), (F.size("path") - 1).cast("int").alias("depth"), "path")


def subtree_totals(nodes: DataFrame, node: str = "id", parent: str = "manager_id", max_rounds: int = 64) -> DataFrame:
    """For each node that has children: ``node``, ``children``, ``below`` (all nodes under it) and ``levels`` under it.

    After round k every node knows the totals of the 2^k levels below it and its ancestor 2^k levels up.  Each node then
    hands its totals to that ancestor, which doubles the levels, so a tree of depth d takes about log2(d) rounds.  A parent
    that is null or names no node is none.  ``max_rounds`` only guards against loops.
    """
    shared_root(nodes.sparkSession)
    links = nodes.select(F.col(node).alias("node"), F.col(parent).alias("up"))
    known = nodes.select(F.col(node).alias("up"), F.lit(True).alias("_ok"))
    state = skew_join(links, known, "up", "left").select(
        "node", F.when(F.col("_ok"), F.col("up")).alias("up"), F.lit(0).cast("bigint").alias("children"),
        F.lit(1).cast("bigint").alias("size"), F.lit(0).alias("levels")).checkpoint()
    for k in range(max_rounds):
        handed = state.where(F.col("up").isNotNull()).groupBy("up").agg(
            F.count("*").alias("_n"), F.sum("size").alias("_size"), (F.max("levels") + F.lit(1 << min(k, 30))).alias("_levels"))
        if handed.isEmpty():
            break
        ups = state.select(F.col("node").alias("up"), F.col("up").alias("_up"))
        state = (state.join(handed.withColumnRenamed("up", "node"), "node", "left").join(ups, "up", "left").select(
            "node", F.col("_up").alias("up"), F.coalesce("_n", F.lit(0)).alias("children") if k == 0 else F.col("children"),
            (F.col("size") + F.coalesce("_size", F.lit(0))).alias("size"), F.greatest("levels", "_levels").alias("levels")).checkpoint())
    else:
        raise ValueError("hierarchy did not converge; the parent links contain a loop")
    return state.where("children > 0").select(F.col("node").alias(node), "children", (F.col("size") - 1).alias("below"),
                                              F.col("levels").cast("int").alias("levels"))
