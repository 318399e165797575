"""Scalar column builders: money, dates, text and JSON parsing.

All of them return ``Column`` expressions made of built-in Spark functions,
so they run inside whole-stage code generation with no Python per row.
"""

from salesflow.functions.money import cents, line_total, money_sum
from salesflow.functions.dates import month_start, parse_ymd, utc_date, ymd_text
from salesflow.functions.text import collapse_spaces, lower_trimmed, strip_blanks

__all__ = [
    "cents", "line_total", "money_sum", "month_start", "parse_ymd", "utc_date", "ymd_text",
    "collapse_spaces", "lower_trimmed", "strip_blanks",
]
