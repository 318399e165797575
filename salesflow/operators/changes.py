"""Slowly changing dimensions and change-feed application.

A dimension's history per key is its snapshot row (ranked below every change)
followed by the key's changes in commit order (``seq``).  Winners are picked
with grouped ``max_by`` aggregations, which combine on the map side; ordered
steps (finding real changes, closing validity intervals) use the chunked
windows of ``salesflow.operators.windows`` so a key with very many changes is
spread over many tasks.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.operators.joins import hot_keys
from salesflow.operators.windows import hot_only_chunk, neighbours, number_chunk

ATTRIBUTES = ("customer_name", "email", "city", "country")
KEY = "customer_id"
# Chunk of the snapshot row: before the chunk of any change.
FIRST_CHUNK = -(2**63)


def _chunk(hot: list, width: int):
    """Snapshot row first; hot keys' changes in fixed-width ``seq`` buckets; other keys' changes in one chunk."""
    changes_chunk = hot_only_chunk(hot, KEY, number_chunk("seq", width), 0)
    return F.when(F.col("_src") == 1, changes_chunk).otherwise(F.lit(FIRST_CHUNK))


def seq_chunk_width(changes: DataFrame, target_chunks: int = 4096) -> int:
    """A chunk width for ``seq`` that splits its range into about ``target_chunks`` pieces."""
    lo, hi = changes.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return 1
    return max(1, (int(hi) - int(lo)) // target_chunks + 1)


def _history(snapshot: DataFrame, changes: DataFrame, attrs: Sequence[str], snapshot_from: Column,
             keep_deletes: bool) -> DataFrame:
    """Snapshot rows and changes as one frame of candidates with a rank column ``_src``."""
    base = snapshot.select(KEY, F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("seq"),
                           F.lit("S").alias("op"), snapshot_from.alias("changed_at"), *attrs)
    ch = changes if keep_deletes else changes.where(F.col("op") != "D")
    ch = ch.select(KEY, F.lit(1).alias("_src"), "seq", "op", "changed_at", *attrs).distinct()
    return base.unionByName(ch)


def latest_image(snapshot: DataFrame, changes: DataFrame, attrs: Sequence[str] = ATTRIBUTES,
                 keep_deletes: bool = True) -> DataFrame:
    """Per key, the winning candidate: the change with the highest seq, else the snapshot row.

    Returns key, ``op`` of the winner ('S' for the snapshot row), ``seq``
    (null for the snapshot row) and the attributes it carries.
    """
    cand = _history(snapshot, changes, attrs, F.lit(None).cast("timestamp"), keep_deletes)
    win = cand.groupBy(KEY).agg(
        F.max_by(F.struct("op", "seq", *attrs), F.struct("_src", "seq")).alias("_w"))
    return win.select(KEY, "_w.*")


def scd_type1(snapshot: DataFrame, changes: DataFrame, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Latest attributes per key from snapshot and insert/update changes; no history."""
    return latest_image(snapshot, changes, attrs, keep_deletes=False).select(KEY, *attrs)


def changed_rows(changes: DataFrame, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Changes as rows of a state with tombstones (``merge_state``); a key may have several."""
    return changes.select(KEY, F.lit(1).alias("_src"), "seq", "op", *attrs, F.lit(None).cast("string").alias("created_date"))


def merge_state(rows: DataFrame, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One row per key from the rows of any number of states.

    A state has for each key ``_src`` (0 snapshot row, 1 change), ``seq``, ``op``, the attributes and ``created_date``.  The
    highest (``_src``, ``seq``) wins, so deletes persist against older changes that arrive later.  States may be merged in
    any order, any grouping and repeatedly, with the same result.
    """
    merged = rows.groupBy(KEY).agg(
        F.max_by(F.struct("_src", "seq", "op", *attrs), F.struct("_src", "seq")).alias("_w"),
        F.max("created_date").alias("created_date"))
    return merged.select(KEY, "_w.*", "created_date")


def apply_changes(state: DataFrame, changes: DataFrame, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Merge a batch of changes into a state (``merge_state``); applying a batch twice changes nothing."""
    return merge_state(state.select(KEY, "_src", "seq", "op", *attrs, "created_date").unionByName(changed_rows(changes, attrs)), attrs)


def initial_state(snapshot: DataFrame, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """A change-apply state holding only the snapshot rows."""
    return snapshot.select(KEY, F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("seq"),
                           F.lit("S").alias("op"), *attrs, "created_date")


def visible(state: DataFrame, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Rows of a change-apply state that are not tombstones, with the winning seq."""
    return (state.where(F.col("op") != "D")
            .select(KEY, *attrs, "created_date", F.col("seq").alias("last_seq")))


def scd_type2(snapshot: DataFrame, changes: DataFrame, snapshot_from: str, attrs: Sequence[str] = ATTRIBUTES,
              seq_width: int | None = None, with_seq: bool = False) -> DataFrame:
    """Validity intervals per key, one version per real change of the attributes.

    ``snapshot_from`` is the UTC time ('YYYY-MM-DD HH:MM:SS') from which the
    snapshot rows are valid.
    A change opens a version only when an attribute differs (null-safe) from
    the version before it.  ``valid_to`` is the next version's ``valid_from``,
    null for the current one.  Changes are placed by ``seq`` whatever their
    arrival order, so a late change rebuilds the history exactly.  ``with_seq`` adds
    the ``seq`` of the change that opened each version, -1 for a snapshot row.
    """
    hot = hot_keys(changes.select(KEY), KEY)
    width = seq_width or (seq_chunk_width(changes) if hot else 1)
    start = _dt.datetime.fromisoformat(snapshot_from).replace(tzinfo=_dt.timezone.utc)
    hist = _history(snapshot, changes, attrs, F.timestamp_micros(F.lit(int(start.timestamp() * 1_000_000))),
                    keep_deletes=False)
    chunk = _chunk(hot, width) if hot else None
    with_prev = neighbours(hist, KEY, ["_src", "seq"], ["_src", *attrs], chunk=chunk, want_next=False)
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.col("prev_" + a))
    opens = with_prev.where(F.col("prev__src").isNull() | ~same).select(KEY, "_src", "seq", "changed_at", *attrs)
    versions = neighbours(opens, KEY, ["_src", "seq"], ["changed_at"], chunk=chunk, want_prev=False)
    return versions.select(KEY, F.col("changed_at").alias("valid_from"), F.col("next_changed_at").alias("valid_to"),
                           *attrs, F.col("next_changed_at").isNull().alias("is_current"),
                           *([F.coalesce("seq", F.lit(-1)).alias("seq")] if with_seq else []))


def scd_type3(snapshot: DataFrame, changes: DataFrame, attr: str = "city",
              seq_width: int | None = None) -> DataFrame:
    """Current value of ``attr`` and the value before its last change, with that change's time."""
    hot = hot_keys(changes.select(KEY), KEY)
    width = seq_width or (seq_chunk_width(changes) if hot else 1)
    hist = _history(snapshot, changes, [attr], F.lit(None).cast("timestamp"), keep_deletes=False)
    chunk = _chunk(hot, width)
    with_prev = neighbours(hist, KEY, ["_src", "seq"], ["_src", attr], chunk=chunk, want_next=False)
    order = F.struct("_src", "seq")
    current = with_prev.groupBy(KEY).agg(F.max_by(attr, order).alias("current_" + attr))
    changed = with_prev.where(F.col("prev__src").isNotNull() & ~F.col(attr).eqNullSafe(F.col("prev_" + attr)))
    last_change = changed.groupBy(KEY).agg(
        F.max_by(F.struct(F.col("prev_" + attr).alias("previous_" + attr), F.col("changed_at").alias(attr + "_changed_at")),
                 order).alias("_c"))
    return (current.join(last_change, KEY, "left")
            .select(KEY, "current_" + attr, F.col("_c.previous_" + attr), F.col("_c." + attr + "_changed_at")))
