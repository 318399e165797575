"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, about: int) -> DataFrame:
    """All of ``rows``, or about ``about`` of them, chosen by a hash of ``key``, so the same each time."""
    share = min(1.0, about / max(1, rows.count()))
    return rows if share == 1 else rows.where(F.shiftrightunsigned(F.xxhash64(key), 1) < int(share * (1 << 63)))
