"""Text forms of key values used in data-quality reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus ``.ffffff`` when the microseconds are not zero.

    Built from the string cast of ``timestamp_ntz`` (time-zone independent)
    and the fractional seconds, not from ``date_format``, which passes
    ``timestamp_ntz`` through the session time zone.
    """
    base = F.substring(ts.cast("string"), 1, 19)
    micros = ((F.extract(F.lit("SECOND"), ts) * 1000000) % 1000000).cast("int")
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(base, frac)


def value_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return timestamp_text(c)
    return c.cast("string")


def key_text(schema: T.StructType, key: tuple[str, ...]) -> Column:
    """The key columns as text joined by ``|`` (NULL parts become empty text)."""
    types = {f.name: f.dataType for f in schema.fields}
    parts = [F.coalesce(value_text(F.col(k), types[k]), F.lit("")) for k in key]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)
