"""Month offsets between a cohort anchor and an order time.

Three definitions are in use (``a`` is the anchor, ``b`` the order time):

* ``calendar``: 12 * (year b - year a) + month b - month a, counting month
  boundaries only;
* ``elapsed``: whole elapsed months, i.e. the calendar count minus one when
  b's (day of month, time of day) falls before a's for a positive count, plus
  one when it falls after a's for a negative count;
* ``wrapped``: the month field of an age interval, which is ``elapsed``
  truncated toward zero modulo 12 (13 -> 1, 12 -> 0, -14 -> -2).

All three are built from date-part extraction on ``timestamp_ntz`` values,
so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_MODES = ("calendar", "elapsed", "wrapped")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_months(a: Column | str, b: Column | str) -> Column:
    a, b = _col(a), _col(b)
    return (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)


def _day_time_key(ts: Column) -> Column:
    """(day of month, time of day) as one comparable decimal number of seconds."""
    whole = F.dayofmonth(ts) * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return whole.cast("decimal(12,0)") + F.extract(F.lit("SECOND"), ts)


def elapsed_months(a: Column | str, b: Column | str) -> Column:
    a, b = _col(a), _col(b)
    cal = calendar_months(a, b)
    ka, kb = _day_time_key(a), _day_time_key(b)
    return (
        F.when((cal > 0) & (kb < ka), cal - 1)
        .when((cal < 0) & (kb > ka), cal + 1)
        .otherwise(cal)
    )


def wrapped_months(a: Column | str, b: Column | str) -> Column:
    # Java's remainder truncates toward zero and keeps the dividend's sign.
    return elapsed_months(a, b) % 12


def month_offset(a: Column | str, b: Column | str, mode: str) -> Column:
    if mode == "calendar":
        return calendar_months(a, b)
    if mode == "elapsed":
        return elapsed_months(a, b)
    if mode == "wrapped":
        return wrapped_months(a, b)
    raise ValueError(f"unknown month mode {mode!r}; expected one of {MONTH_MODES}")


def month_start(c: Column | str) -> Column:
    """First day of the month as a date (``trunc`` keeps timestamp_ntz local)."""
    return F.trunc(_col(c), "month")
