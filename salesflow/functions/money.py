"""Money arithmetic: line totals in whole units and exact cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(price: str | Column = "price", quantity: str | Column = "quantity") -> Column:
    """price × quantity as bigint; null when either side is null.

    Both sides are widened to 64 bits first so 32-bit inputs cannot overflow.
    """
    return _col(price).cast("bigint") * _col(quantity).cast("bigint")


def cents(amount: str | Column, precision: int = 18) -> Column:
    """Round a money value half-up to cents as ``decimal(precision, 2)``.

    Doubles are rounded on their shortest decimal form, so 2.675 becomes 2.68.
    """
    return F.round(_col(amount), 2).cast(f"decimal({precision},2)")


def money_sum(amount: str | Column, zero_when_empty: bool = True) -> Column:
    """Exact sum of cent amounts as ``decimal(28,2)``; 0 instead of null when asked."""
    total = F.sum(_col(amount).cast("decimal(28,2)")).cast("decimal(28,2)")
    return F.coalesce(total, F.lit(0).cast("decimal(28,2)")) if zero_when_empty else total
