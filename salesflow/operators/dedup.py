"""Keeping one row per key.

``latest_per_key`` is written as a grouped ``max_by`` instead of a
``row_number`` window: the aggregate combines on the map side, so a key with
millions of versions never has to be sorted or held in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cs: str | Column | Sequence[str | Column]) -> list[Column]:
    if isinstance(cs, (str, Column)):
        cs = [cs]
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order: str | Column | Sequence[str | Column],
                   earliest: bool = False, few_repeats: bool = False) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` value.

    Rows tied on the key and the order value must be identical; which of them
    is kept is then irrelevant.  Column order and types are preserved.

    ``few_repeats`` says that most keys have one row and none has very many.
    Combining before the shuffle would then save nothing, so rows are dealt
    out by key first and sorted once instead of twice.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if few_repeats:
        df = df.repartition(*keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = _cols(order)
    ord_expr = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    pick = F.min_by if earliest else F.max_by
    picked = df.groupBy(*keys).agg(pick(F.struct(*rest), ord_expr).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats once."""
    return df.distinct()


def top_distinct(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` distinct rows of ``df`` in ``order`` (a total order up to exact repeats).

    Instead of de-duplicating the whole frame, the first m rows are taken
    with a per-task top-m (no full shuffle) and de-duplicated; m doubles until
    they hold n distinct rows or the frame is exhausted.  The first n distinct
    rows overall are then exactly the first n distinct rows among them.
    """
    m = max(n, 1) * 2
    while True:
        head = df.orderBy(*order).limit(m)
        distinct = head.distinct()
        found, taken = distinct.count(), head.count()
        if found >= n or taken < m:
            return distinct.orderBy(*order).limit(n)
        m *= 4
