"""Stable integer surrogate keys.

New natural keys are numbered after the current maximum, in natural-key
order.  Numbering is distributed: keys are grouped into fixed-width buckets
of the natural key, each bucket is numbered on its own (a bucket holds at
most ``bucket_width`` distinct keys) and the bucket sizes are turned into
offsets by a prefix sum over a hierarchy of buckets: ``fanout`` neighbouring
buckets form a parent, parents are summed and offset the same way, and only
the top level (at most ``fanout`` rows) is summed in one task.  Every other
window is partitioned by its parent and so holds at most ``fanout`` rows,
however many keys there are.  The result depends only on the set of keys,
never on partitioning, and existing keys never move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from salesflow.sinks.store import TableStore
from salesflow.workspace import shared_root


def assign_keys(key_map: DataFrame | None, natural_keys: DataFrame, natural: str, surrogate: str,
                bucket_width: int = 4096, fanout: int = 4096) -> DataFrame:
    """Return ``key_map`` extended with keys for the natural keys it lacks.

    ``natural_keys`` may hold repeats and nulls; nulls get no key.
    """
    new = new_keys(key_map, natural_keys, [natural], surrogate, bucket_width, fanout)
    if new is None:
        return key_map if key_map is not None else natural_keys.select(natural, F.lit(0).cast("bigint").alias(surrogate)).limit(0)
    return new if key_map is None else key_map.select(natural, surrogate).unionByName(new)


def new_keys(key_map: DataFrame | None, natural_keys: DataFrame, natural: list[str], surrogate: str,
             bucket_width: int = 4096, fanout: int = 4096) -> DataFrame | None:
    """Keys for the natural keys that ``key_map`` lacks, numbered after its largest one; None if it lacks none.

    A natural key of one integer column is numbered by its ranges.  Several columns are numbered in as many ranges of their
    hash as there are ``bucket_width`` new keys, so their numbers follow no order.
    """
    ids = natural_keys.select(*natural).dropna().distinct()
    start = 0
    if key_map is not None:
        start = key_map.agg(F.max(surrogate)).first()[0] or 0
        ids = ids.join(key_map.select(*natural), natural, "left_anti")
    if len(natural) == 1 and isinstance(ids.schema[natural[0]].dataType, IntegralType):
        bucket = F.floor(F.col(natural[0]) / F.lit(bucket_width))
    else:
        bucket = F.pmod(F.xxhash64(*natural), F.lit(ids.count() // bucket_width + 1))
    new = ids.withColumn("_bucket", bucket)
    sizes = new.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    lo, hi = sizes.agg(F.min("_bucket"), F.max("_bucket")).first()
    if lo is None:
        return None
    offsets = _exclusive_prefix_sum(sizes, "_bucket", hi - lo, fanout)
    within = Window.partitionBy("_bucket").orderBy(*natural)
    return (new.withColumn("_rn", F.row_number().over(within)).join(offsets, "_bucket")
            .select(*natural, (F.lit(start) + F.col("_offset") + F.col("_rn")).cast("bigint").alias(surrogate)))


def _exclusive_prefix_sum(sizes: DataFrame, bucket: str, span: int, fanout: int) -> DataFrame:
    """For each row of ``sizes`` (bucket, _n), the sum of ``_n`` over all smaller buckets.

    ``span`` is the largest minus the smallest bucket.  When it is below
    ``fanout`` the buckets are few and one window sums them; otherwise
    buckets are grouped into parents of ``fanout`` neighbours, parent totals
    are offset recursively and each bucket adds the sizes before it within its
    parent.
    """
    if span < fanout:
        before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        return sizes.select(bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias("_offset"))
    parent = f"{bucket}_up"
    with_parent = sizes.withColumn(parent, F.floor(F.col(bucket) / F.lit(fanout)))
    totals = with_parent.groupBy(parent).agg(F.sum("_n").alias("_n"))
    parent_offsets = _exclusive_prefix_sum(totals, parent, span // fanout + 1, fanout).withColumnRenamed(
        "_offset", "_parent_offset")
    before = Window.partitionBy(parent).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    local = with_parent.select(bucket, parent, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_local"))
    return local.join(parent_offsets, parent).select(
        bucket, (F.col("_parent_offset") + F.col("_local")).cast("bigint").alias("_offset"))


def stored_keys(home: str, natural_keys: DataFrame, natural: str | list[str], surrogate: str) -> DataFrame:
    """The key map in folder ``home``, extended by the natural keys it lacks.

    Only new keys are written, and they count once all of them are, so a key that was once given never changes and a failed
    or empty load leaves the map as it was.
    """
    natural = [natural] if isinstance(natural, str) else natural
    store = TableStore(natural_keys.sparkSession, home)
    known = store.read("keys") if "keys" in store.manifest()["tables"] else None
    new = new_keys(known, natural_keys, natural, surrogate)
    if new is not None:
        return store.append("keys", new)
    if known is None:
        return store.replace("keys", natural_keys.select(*natural, F.lit(0).cast("bigint").alias(surrogate)).limit(0))
    return known


def keys_home(spark: SparkSession, base: str) -> str:
    """Where the key maps of the raw tables in ``base`` are kept from run to run, unless a job is given a folder."""
    return f"{shared_root(spark)}/keys/{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:16]}"
