"""Reading the stored tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailkit.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table as Parquet under its declared schema.

    The explicit schema keeps column pruning and filter pushdown intact (no
    inference pass over the files) and fails fast when a file disagrees with
    the declaration.
    """
    spec = TABLES[name]
    return spark.read.schema(spec.schema).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Name -> DataFrame mapping for the requested tables (all by default)."""
    return {n: read_table(spark, root, n) for n in (names or TABLES)}


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id, for events or any projection of them.

    Redelivered events are exact copies of the original row, so removing
    equal rows leaves one per id.  ``distinct`` groups by every column with no
    aggregate buffer, which keeps the deduplication in hash aggregation
    (``dropDuplicates(["id"])`` keeps a ``first`` of every other column and
    falls back to sort-based aggregation for text).  The grouping includes
    ``id``, which is close to unique, so it is never skewed.
    """
    return events.distinct()
