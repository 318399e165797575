"""Ordered per-key computations that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; with
the walk-in guest holding a tenth of all order lines that task becomes the
whole job.  The functions here split each key's rows into *chunks* given by a
column that never decreases along the ordering (for example the hour of a
timestamp).  The window runs per (key, chunk); a second, tiny window over one
summary row per chunk stitches the chunks back together.  The result is
exact for any chunk column that is monotone in the ordering and never null;
the chunk only changes how the work is spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def time_chunk(ts: str | Column, unit: str = "hour") -> Column:
    """A chunk column from a timestamp: its start of ``unit``."""
    return F.date_trunc(unit, F.col(ts) if isinstance(ts, str) else ts)


def number_chunk(value: str | Column, width: int) -> Column:
    """A chunk column from an integer ordering column: fixed-width buckets (integer division)."""
    v = F.col(value) if isinstance(value, str) else value
    return (v.cast("bigint") / F.lit(width)).cast("bigint") if width != 1 else v.cast("bigint")


def running_sum(df: DataFrame, key: str, order: Sequence[str | Column], value: str | Column,
                name: str, chunk: Column, dtype: str = "decimal(28,2)") -> DataFrame:
    """Append the running sum of ``value`` per key in ``order`` (nulls add 0)."""
    v = F.coalesce((F.col(value) if isinstance(value, str) else value).cast(dtype), F.lit(0).cast(dtype))
    d = df.withColumn(_CHUNK, chunk).withColumn("_v", v)
    local = (Window.partitionBy(key, _CHUNK).orderBy(*_order_cols(order))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_local", F.sum("_v").over(local))
    totals = d.groupBy(key, _CHUNK).agg(F.sum("_v").alias("_chunk_total"))
    before = Window.partitionBy(key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, _CHUNK, F.coalesce(F.sum("_chunk_total").over(before),
                                                    F.lit(0).cast(dtype)).alias("_offset"))
    return (d.join(offsets, [key, _CHUNK])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast(dtype))
            .drop(_CHUNK, "_v", "_local", "_offset"))


def neighbours(df: DataFrame, key: str, order: Sequence[str | Column], values: Sequence[str],
               chunk: Column | None, prev_prefix: str = "prev_", next_prefix: str = "next_",
               want_prev: bool = True, want_next: bool = True) -> DataFrame:
    """Append the previous and next row's ``values`` per key in ``order``.

    The first row of a key has null previous values and the last row null next
    values.  ``order`` must be a total order within each key; rows without a
    key are left out.  When no key is huge, ``chunk`` may be None: each key is
    then one window and there is nothing to stitch, so rows are shuffled once.
    """
    oc = _order_cols(order)
    sort_key = F.struct(*oc)
    payload = F.struct(*[F.col(v) for v in values])
    d = df.where(F.col(key).isNotNull()).withColumn("_payload", payload)
    if chunk is not None:
        d = d.withColumn(_CHUNK, chunk).withColumn("_sort", sort_key)
    w = Window.partitionBy(key, *([] if chunk is None else [_CHUNK])).orderBy(*oc)
    if want_prev:
        d = d.withColumn("_prev", F.lag("_payload").over(w))
    if want_next:
        d = d.withColumn("_next", F.lead("_payload").over(w))
    if chunk is not None:
        ends = d.groupBy(key, _CHUNK).agg(F.min_by("_payload", "_sort").alias("_first"),
                                          F.max_by("_payload", "_sort").alias("_last"))
        wc = Window.partitionBy(key).orderBy(_CHUNK)
        ends = ends.select(key, _CHUNK, F.lag("_last").over(wc).alias("_chunk_prev"),
                           F.lead("_first").over(wc).alias("_chunk_next"))
        d = d.join(ends, [key, _CHUNK])
        if want_prev:
            d = d.withColumn("_prev", F.coalesce("_prev", "_chunk_prev"))
        if want_next:
            d = d.withColumn("_next", F.coalesce("_next", "_chunk_next"))
    out_cols = []
    if want_prev:
        out_cols += [F.col("_prev")[v].alias(prev_prefix + v) for v in values]
    if want_next:
        out_cols += [F.col("_next")[v].alias(next_prefix + v) for v in values]
    return d.select(*df.columns, *out_cols)


def rank_within(df: DataFrame, group: str, value: str, ascending: bool = False,
                rank_name: str | None = "rank", dense_name: str | None = None, share: float = 0.01,
                pieces: int = 64) -> DataFrame:
    """SQL ``RANK`` / ``DENSE_RANK`` of ``value`` within each ``group`` (null group included).

    Rows are first reduced to distinct (group, value) pairs with their
    multiplicity.  Ranks are then running counts over the pairs in value
    order: the rank of a value is 1 plus the number of rows before it, the
    dense rank the number of distinct values up to it.  Groups holding a
    large share of the rows are split into ``pieces`` value ranges (from
    approximate quantiles of that group) and the running counts are stitched
    across the ranges, so no group is ranked in a single task.
    """
    from salesflow.operators.joins import hot_keys
    gkey = F.concat(F.col(group).isNull().cast("string"), F.lit(":"), F.coalesce(F.col(group).cast("string"), F.lit("")))
    pairs = (df.withColumn("_g", gkey).groupBy("_g", value).agg(F.count(F.lit(1)).alias("_cnt"))
             .withColumn("_one", F.lit(1)))
    order = F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last()
    hot = hot_keys(df.select(gkey.alias("_g")), "_g", share)
    chunk = F.lit(0)
    if hot:
        qs = [i / pieces for i in range(1, pieces)]
        bounds = (df.withColumn("_g", gkey).where(F.col("_g").isin(hot)).groupBy("_g")
                  .agg(F.percentile_approx(value, qs, 10_000).alias("_b")).collect())
        for row in bounds:
            edges = sorted({b for b in (row["_b"] or []) if b is not None})
            if not edges:
                continue
            beyond = F.lit(0)
            for e in edges:
                beyond = beyond + ((F.col(value) < F.lit(e)) if ascending else (F.col(value) > F.lit(e))).cast("int")
            position = (F.lit(len(edges)) - beyond) if not ascending else (F.lit(len(edges)) - beyond)
            piece = F.when(F.col(value).isNull(), F.lit(len(edges) + 1)).otherwise(position)
            chunk = F.when(F.col("_g") == F.lit(row["_g"]), piece).otherwise(chunk)
    ranked = running_sum(pairs, "_g", [order], "_cnt", "_upto", chunk, dtype="bigint")
    if dense_name:
        ranked = running_sum(ranked, "_g", [order], "_one", "_dense", chunk, dtype="bigint")
    cols = [F.col("r._g").alias("_rg"), F.col(f"r.{value}").alias("_rv")]
    if rank_name:
        cols.append((F.col("r._upto") - F.col("r._cnt") + 1).cast("int").alias(rank_name))
    if dense_name:
        cols.append(F.col("r._dense").cast("int").alias(dense_name))
    ranks = ranked.alias("r").select(*cols)
    rows = df.withColumn("_g", gkey)
    joined = rows.join(ranks, (rows["_g"] == ranks["_rg"]) & rows[value].eqNullSafe(ranks["_rv"]))
    return joined.drop("_g", "_rg", "_rv")


def forward_fill(df: DataFrame, key: str, order: Sequence[str | Column], value: str, name: str,
                 chunk: Column) -> DataFrame:
    """Append, per key, the last non-null ``value`` at or before each row in ``order``.

    This is the building block of as-of joins: put the versions and the
    events in one frame, order them on a shared timeline and carry the latest
    version forward onto every event.  No pairs of rows are formed.
    """
    oc = _order_cols(order)
    d = df.withColumn(_CHUNK, chunk).withColumn("_sort", F.struct(*oc))
    local = (Window.partitionBy(key, _CHUNK).orderBy(*oc)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_local", F.last(value, ignorenulls=True).over(local))
    last_in_chunk = d.groupBy(key, _CHUNK).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col("_sort"))).alias("_chunk_last"))
    before = Window.partitionBy(key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_chunk.select(key, _CHUNK, F.last("_chunk_last", ignorenulls=True).over(before).alias("_carry"))
    return (d.join(carry, [key, _CHUNK])
            .withColumn(name, F.coalesce("_local", "_carry"))
            .drop(_CHUNK, "_sort", "_local", "_carry"))


def hot_only_chunk(hot: list, key: str, fine: Column, cold_value) -> Column:
    """Chunk only the hot keys: ``fine`` for them, one constant chunk for every other key.

    Ordinary keys then run as one window each (one summary row per key);
    only keys holding a large share of the rows are split.
    """
    if not hot:
        return F.lit(cold_value)
    return F.when(F.coalesce(F.col(key).isin(hot), F.lit(False)), fine).otherwise(F.lit(cold_value))
