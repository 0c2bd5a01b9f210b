"""Tables stored by ranges of a time column, with any bounds, that grow and are split.

A store has two parts.  ``data`` holds folders of rows, one for each write and
range; they never change.  ``ranges`` holds versions of a list that says which
folders make up each range.  Adding rows or splitting a range writes new folders
and then the next version of the list, so readers see all of a change or nothing,
and ranges that it does not concern keep their files.

Each bound belongs to the range after it.  Rows without a time are in the first
range.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.sources import versions

LIST_SCHEMA = "number int, range_from timestamp_ntz, range_to timestamp_ntz, part string, place int"


def range_number(col: Column, bounds: list[dt.datetime]) -> Column:
    """How many of the sorted ``bounds`` a time has reached; 0 for NULL.  A tree of comparisons, so its cost grows slowly with them."""

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        middle = (lo + hi) // 2
        return F.when(col < F.lit(bounds[middle]).cast("timestamp_ntz"), search(lo, middle)).otherwise(search(middle + 1, hi))

    return F.when(col.isNull(), F.lit(0)).otherwise(search(0, len(bounds)))


def _sorted(bounds) -> list[dt.datetime]:
    return sorted({dt.datetime.fromisoformat(str(b)) for b in bounds})


def _list(spark: SparkSession, path: str) -> list[dict]:
    """The current list of ranges: a row for each folder of each range, or one without folder."""
    return [r.asDict() for r in versions.read_latest(spark, f"{path}/ranges", LIST_SCHEMA).orderBy("number").collect()]


def _bounds(ranges: list[dict]) -> list[dt.datetime]:
    return sorted({r["range_from"] for r in ranges if r["range_from"] is not None})


def _write(rows: DataFrame, path: str, bounds: list[dt.datetime], col: str) -> list[dict]:
    """Store rows in folders of their own, by range; returns the list's rows for them."""
    part = f"w{uuid.uuid4().hex}"
    placed = rows.withColumn("place", range_number(F.col(col), bounds))
    # Large ranges are spread over several tasks, small ones share a task.
    placed.hint("rebalance", "place").sortWithinPartitions("place", col).write.partitionBy("place").parquet(f"{path}/data/part={part}")
    spark = rows.sparkSession
    edges = [None, *bounds, None]
    made = [k for k in range(len(bounds) + 1) if versions.exists(spark, f"{path}/data/part={part}/place={k}")]
    return [{"range_from": edges[k], "range_to": edges[k + 1], "part": part, "place": k} for k in made]


def _commit(spark: SparkSession, path: str, bounds: list[dt.datetime], folders: list[dict]) -> None:
    """Write the next version of the list, with every range of ``bounds``."""
    edges = [None, *bounds, None]
    rows = []
    for number, (lo, hi) in enumerate(zip(edges, edges[1:])):
        own = [f for f in folders if f["range_from"] == lo and f["range_to"] == hi]
        rows += [(number, lo, hi, f["part"], f["place"]) for f in own] or [(number, lo, hi, None, None)]
    versions.write_next(spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1), f"{path}/ranges", ["number"])


def create(rows: DataFrame, path: str, bounds, col: str = "created_at") -> None:
    """Store ``rows`` in a new store whose ranges meet at ``bounds``, in any order and repeated or not."""
    bounds = _sorted(bounds)
    _commit(rows.sparkSession, path, bounds, _write(rows, path, bounds, col))


def add(rows: DataFrame, path: str, col: str = "created_at") -> None:
    """Add rows to the ranges that they fall in."""
    ranges = _list(rows.sparkSession, path)
    _commit(rows.sparkSession, path, _bounds(ranges), [r for r in ranges if r["part"]] + _write(rows, path, _bounds(ranges), col))


def split(spark: SparkSession, path: str, bounds, col: str = "created_at") -> None:
    """Split ranges at further ``bounds``; only the ranges that these fall in are written anew."""
    ranges = _list(spark, path)
    old = _bounds(ranges)
    new = [b for b in _sorted(bounds) if b not in old]
    inside = lambda r: any((r["range_from"] is None or r["range_from"] < b) and (r["range_to"] is None or b < r["range_to"]) for b in new)
    folders = [r for r in ranges if r["part"]]
    changed = [r for r in folders if inside(r)]
    every = sorted({*old, *new})
    written = _write(_folders(spark, path, changed).drop("part", "place"), path, every, col) if changed else []
    _commit(spark, path, every, [r for r in folders if r not in changed] + written)


def _folders(spark: SparkSession, path: str, ranges: list[dict]) -> DataFrame:
    paths = [f"{path}/data/part={r['part']}/place={r['place']}" for r in ranges]
    return spark.read.option("basePath", f"{path}/data").parquet(*paths)


def read(spark: SparkSession, path: str, lo=None, hi=None, col: str = "created_at") -> DataFrame | None:
    """Stored rows with ``range_from`` and ``range_to``, NULL on an open side; with ``lo`` or ``hi``, those from ``lo`` to before ``hi``.

    Folders of ranges outside are not opened.  None if no folder can hold such rows.
    """
    lo, hi = (None if v is None else dt.datetime.fromisoformat(str(v)) for v in (lo, hi))
    meets = lambda r: (lo is None or r["range_to"] is None or r["range_to"] > lo) and (hi is None or r["range_from"] is None or r["range_from"] < hi)
    ranges = [r for r in _list(spark, path) if r["part"] and meets(r)]
    if not ranges:
        return None
    names = spark.createDataFrame([(r["part"], r["place"], r["range_from"], r["range_to"]) for r in ranges], "part string, place int, range_from timestamp_ntz, range_to timestamp_ntz")
    rows = _folders(spark, path, ranges)
    if lo is not None:
        rows = rows.where(F.col(col) >= F.lit(lo).cast("timestamp_ntz"))
    if hi is not None:
        rows = rows.where(F.col(col) < F.lit(hi).cast("timestamp_ntz"))
    return rows.join(F.broadcast(names), ["part", "place"]).drop("part", "place")  # one row for each folder
