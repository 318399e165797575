"""Text tidying: trimming, white-space runs and case folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(text: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def collapse_spaces(text: str | Column) -> Column:
    """Trim white space and replace each inner run of it by one space."""
    return F.regexp_replace(strip_blanks(text), r"\s+", " ")


def blank_to_null(text: str | Column) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = strip_blanks(text)
    return F.when(t != "", t)


def lower_trimmed(text: str | Column) -> Column:
    """Trimmed and lower-cased text; null stays null."""
    return F.lower(strip_blanks(text))


def fold_key(text: str | Column) -> Column:
    """Text folded for grouping: white space tidied, lower case, blank as null.

    ' Ann  LEE\t' and 'ann lee' give the same key.
    """
    t = F.lower(collapse_spaces(text))
    return F.when(t != "", t)

