"""Range-partitioned order storage with partition-pruned range reads.

A partition scheme maps ``created_at`` to a partition label with a ``when``
chain; the stored table is written with ``partitionBy('partition')``, so each
partition is a folder and a range read adds the labels of the overlapping
partitions as a predicate on the partition column, which Spark resolves by
listing only those folders (``PartitionFilters`` in the plan).  Rows no
partition accepts are rejected into a side table instead of being stored.

Schemes, after the three dialects:

* ``postgres``: one partition ``orders_2025q1`` for [2025-01-01, 2025-04-01);
* ``mysql``: one partition ``p2025`` for years before 2026;
* ``sqlserver``: bounds 2025-01-01, 2025-04-01, 2025-07-01, 2025-10-01,
  2026-01-01, each belonging to the partition on its right, give partitions
  1 to 6; nothing is rejected and a NULL time goes to partition 1.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailkit.schemas import SHOP_ORDERS, check_profile


@dataclass(frozen=True)
class RangePartition:
    label: str | int
    lo: dt.datetime | None  # inclusive; None = unbounded
    hi: dt.datetime | None  # exclusive; None = unbounded
    takes_null: bool = False


def _d(y, m, d):
    return dt.datetime(y, m, d)


SCHEMES: dict[str, list[RangePartition]] = {
    "postgres": [RangePartition("orders_2025q1", _d(2025, 1, 1), _d(2025, 4, 1))],
    "mysql": [RangePartition("p2025", None, _d(2026, 1, 1))],
    "sqlserver": [
        RangePartition(1, None, _d(2025, 1, 1), takes_null=True),
        RangePartition(2, _d(2025, 1, 1), _d(2025, 4, 1)),
        RangePartition(3, _d(2025, 4, 1), _d(2025, 7, 1)),
        RangePartition(4, _d(2025, 7, 1), _d(2025, 10, 1)),
        RangePartition(5, _d(2025, 10, 1), _d(2026, 1, 1)),
        RangePartition(6, _d(2026, 1, 1), None),
    ],
}


def _ts(v: dt.datetime) -> Column:
    return F.lit(v).cast("timestamp_ntz")


def _label_type(parts: list[RangePartition]) -> T.DataType:
    return T.IntegerType() if isinstance(parts[0].label, int) else T.StringType()


def partition_label(col: Column, parts: list[RangePartition]) -> Column:
    """Label of the partition holding each value; NULL when none accepts it."""
    expr = None
    for p in parts:
        cond = F.lit(True)
        if p.lo is not None:
            cond = cond & (col >= _ts(p.lo))
        if p.hi is not None:
            cond = cond & (col < _ts(p.hi))
        if p.takes_null:
            cond = cond | col.isNull()
        expr = F.when(cond, F.lit(p.label)) if expr is None else expr.when(cond, F.lit(p.label))
    return expr.cast(_label_type(parts))


def write_range_partitioned(df: DataFrame, path: str, rejected_path: str, profile: str = "postgres", col: str = "created_at") -> None:
    """Store the rows of ``df`` by partition; rows outside every partition go to ``rejected_path``.

    Both outputs read the source with complementary predicates on the same
    label, so a row lands in exactly one of them.  There is no shuffle: each
    task writes one file per partition label it holds, sorted by time so
    Parquet row-group statistics also narrow reads within a partition.
    """
    parts = SCHEMES[check_profile(profile)]
    labelled = df.withColumn("partition", partition_label(F.col(col), parts))
    stored = labelled.where(F.col("partition").isNotNull())
    stored.sortWithinPartitions("partition", col).write.mode("overwrite").partitionBy("partition").parquet(path)
    labelled.where(F.col("partition").isNull()).drop("partition").write.mode("overwrite").parquet(rejected_path)


def stored_schema(profile: str) -> T.StructType:
    parts = SCHEMES[check_profile(profile)]
    return T.StructType(SHOP_ORDERS.schema.fields + [T.StructField("partition", _label_type(parts), True)])


def read_partitioned(spark: SparkSession, path: str, profile: str = "postgres") -> DataFrame:
    return spark.read.schema(stored_schema(profile)).parquet(path)


def overlapping(parts: list[RangePartition], lo: dt.datetime | None, hi: dt.datetime | None) -> list:
    """Labels of the partitions whose range meets [lo, hi)."""
    out = []
    for p in parts:
        if hi is not None and p.lo is not None and p.lo >= hi:
            continue
        if lo is not None and p.hi is not None and p.hi <= lo:
            continue
        out.append(p.label)
    return out


def read_range(spark: SparkSession, path: str, lo, hi, profile: str = "postgres", col: str = "created_at") -> DataFrame:
    """Stored rows with ``lo <= created_at < hi``, reading only overlapping partitions."""
    lo = dt.datetime.fromisoformat(str(lo)) if lo is not None and not isinstance(lo, dt.datetime) else lo
    hi = dt.datetime.fromisoformat(str(hi)) if hi is not None and not isinstance(hi, dt.datetime) else hi
    parts = SCHEMES[check_profile(profile)]
    labels = overlapping(parts, lo, hi)
    df = read_partitioned(spark, path, profile).where(F.col("partition").isin(labels))
    if lo is not None:
        df = df.where(F.col(col) >= _ts(lo))
    if hi is not None:
        df = df.where(F.col(col) < _ts(hi))
    return df
