"""Joins of order lines to dimensions, and joins that survive hot keys.

Spark broadcasts small dimensions such as the product catalog by their size
in bytes.  The customer master grows with the business, so it is joined by key; when one
key carries a large share of the fact rows (the walk-in guest holds about a
tenth of all order lines), ``skew_join`` splits those hot keys off: their
few dimension rows are broadcast to the fact rows that need them, and only
the remaining keys go through the shuffled join.  ``salted_join`` does the
same for many-to-many joins, spreading a hot key's pairs over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Key values holding about ``share`` of the rows or more (nulls excluded).

    One aggregation pass: a frequent-items sketch (fixed size per task,
    merged map-side) finds the heaviest keys and their estimated counts, and
    the same pass counts the rows.  At most about 1/share values qualify, so
    the list is bounded.  Which keys are called hot only changes how work is
    split, never the result.
    """
    k = int(2 / share) + 1
    row = df.agg(F.expr(f"approx_top_k({key}, {k}, {max(4 * k, 1024)})").alias("_top"),
                 F.count(key).alias("_n")).first()
    if row is None or not row["_n"]:
        return []
    return [t["item"] for t in row["_top"] if t["count"] >= share * row["_n"]]


def _is_hot(key: str, hot: list):
    return F.coalesce(F.col(key).isin(hot), F.lit(False))


def skew_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left", share: float = 0.01,
              hot: list | None = None) -> DataFrame:
    """Join a dimension whose ``key`` is unique onto fact rows, splitting off hot keys.

    Rows of the hot keys meet a broadcast of at most 1/share dimension rows;
    all other rows use the planner's join.  The result equals
    ``fact.join(dim, key, how)`` for inner and left joins.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    hot = hot_keys(fact, key, share) if hot is None else hot
    keyed = fact.where(F.col(key).isNotNull())
    if hot:
        hot_dim = F.broadcast(dim.where(_is_hot(key, hot)))
        joined = keyed.where(_is_hot(key, hot)).join(hot_dim, key, how).unionByName(
            keyed.where(~_is_hot(key, hot)).join(dim.where(~_is_hot(key, hot)), key, how))
    else:
        joined = keyed.join(dim, key, how)
    if how == "inner":
        return joined
    # Rows without a key match nothing; in the join they would all meet in one task.
    return joined.unionByName(fact.where(F.col(key).isNull()).select(
        "*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in dim.schema if f.name != key)))


def salted_join(left: DataFrame, right: DataFrame, key: str, salts: int = 32, share: float = 0.01,
                hot: list | None = None) -> DataFrame:
    """Inner many-to-many equi-join whose hot keys are spread over ``salts`` tasks.

    For a hot key, each left row gets a salt from a hash of the row and the
    right rows are copied once per salt, so the key's k_left × k_right pairs
    are produced by ``salts`` tasks instead of one.  Other keys join as usual.
    """
    hot = hot_keys(left, key, share) if hot is None else hot
    if not hot:
        return left.join(right, key, "inner")
    cold = left.where(~_is_hot(key, hot)).join(right.where(~_is_hot(key, hot)), key, "inner")
    lh = left.where(_is_hot(key, hot)).withColumn(
        "_salt", F.pmod(F.xxhash64(*left.columns, F.monotonically_increasing_id()), F.lit(salts)))
    rh = right.where(_is_hot(key, hot)).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    warm = lh.join(rh, [key, "_salt"], "inner").drop("_salt")
    return cold.unionByName(warm)
