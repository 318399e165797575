"""Date parsing and formatting for the landed text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.text import strip_blanks

# A calendar date written as four-digit year, then one- or two-digit month and day.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(text: str | Column) -> Column:
    """Parse ``Y-M-D`` text (blanks trimmed) into a date; null unless it is a real date.

    '2024-03-7' and '2024-3-07' give 7 March 2024; '2024-02-30', '07/03/2024'
    and text with a time part give null.
    """
    t = strip_blanks(_col(text))
    return F.when(t.rlike(YMD_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def month_start(date: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(date), "month")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def ymd_text(date: str | Column) -> Column:
    """Date as text with a padded month and an unpadded day, such as '2024-03-7'."""
    d = _col(date)
    return F.concat_ws("-", F.year(d).cast("string"), F.lpad(F.month(d).cast("string"), 2, "0"),
                       F.dayofmonth(d).cast("string"))
