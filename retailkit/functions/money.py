"""Exact decimal arithmetic for revenue, cost and averages.

Money never passes through floating point.  Two details keep sums exact:

* the NULL discount is replaced by a ``decimal(5,4)`` zero, not an integer
  zero; coalescing with an integer widens the type so far that the product
  overflows 38 digits and Spark drops a digit of scale;
* rounding uses ``round`` on decimals, which rounds half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _zero_discount() -> Column:
    return F.lit(0).cast("decimal(5,4)")


def _one() -> Column:
    return F.lit(1).cast("decimal(1,0)")


def line_revenue(qty: Column, price: Column, discount: Column) -> Column:
    """qty * price * (1 - discount), a NULL discount counting as 0: decimal(30,8)."""
    return qty * price * (_one() - F.coalesce(discount, _zero_discount()))


def line_cost(qty: Column, cost: Column) -> Column:
    return qty * cost


def cents(c: Column, precision: int = 14) -> Column:
    """Round half away from zero to 2 decimals and cast to decimal(precision,2)."""
    return F.round(c, 2).cast(f"decimal({precision},2)")


def exact_mean(total: Column, count: Column, scale: int) -> Column:
    """``total / count`` rounded half away from zero to 2 decimals.

    ``count`` is a small row count (the moving-average frame holds at most 3
    rows).  Dividing by a one-digit decimal keeps the quotient's scale at
    ``scale + 2``, so a remainder of thirds can never be rounded onto a half
    cent before the final rounding: the result is the exact mean rounded
    once.
    """
    num = total.cast(f"decimal({min(38, 24 + scale)},{scale})")
    return cents(num / count.cast("decimal(1,0)"))
