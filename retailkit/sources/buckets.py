"""Tables kept in buckets of a key, so that a change rewrites few of them and a lookup opens few.

A key's bucket follows from its hash.  ``rows`` holds a folder for each write, with
the buckets that it wrote; ``places`` holds versions of a list that says in which
folder each bucket is.  The list is written last, so readers see all of a write or
nothing.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.sources import versions

BUCKETS = 32  # of a new table; large ones want about one for each file


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _places(spark: SparkSession, path: str) -> dict[int, str]:
    return dict(versions.read_latest(spark, f"{path}/places", "bucket int, part string").collect())  # one row for each bucket


def _write(rows: DataFrame, path: str, key: str, places: dict[int, str], touched) -> None:
    part = f"w{uuid.uuid4().hex}"
    placed = rows.withColumn("bucket", _bucket(key, len(places))).hint("rebalance", "bucket").sortWithinPartitions("bucket", key)
    placed.write.partitionBy("bucket").parquet(f"{path}/rows/part={part}")
    listed = rows.sparkSession.createDataFrame(list((places | dict.fromkeys(touched, part)).items()), "bucket int, part string")
    versions.write_next(listed.coalesce(1), f"{path}/places", ["bucket"])


def create(rows: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> None:
    """Store ``rows`` as the table's whole content.

    A bucket is sorted by ``key``, and one that a key with many rows makes large
    has several files.
    """
    _write(rows, path, key, dict.fromkeys(range(buckets), ""), range(buckets))


def read(spark: SparkSession, path: str, only=None) -> DataFrame:
    """All rows, or those of the buckets ``only``."""
    places = {b: part for b, part in _places(spark, path).items() if only is None or b in only}
    parts = sorted(set(places.values()))
    stored = spark.read.option("basePath", f"{path}/rows").parquet(*(f"{path}/rows/part={p}" for p in parts))
    return stored.where(F.concat_ws("/", "part", "bucket").isin([f"{part}/{b}" for b, part in places.items()])).drop("part", "bucket")


def replace(rows: DataFrame, keys: DataFrame, path: str, key: str) -> None:
    """Let ``rows`` take the place of all rows with one of ``keys``; a key without a new row goes.

    Only the buckets that hold ``keys`` are written anew.
    """
    spark = rows.sparkSession
    places = _places(spark, path)
    touched = [r[0] for r in keys.select(_bucket(key, len(places))).distinct().collect()]
    if touched:
        kept = read(spark, path, set(touched)).join(keys, key, "left_anti")
        _write(kept.unionByName(rows), path, key, places, touched)


def read_key(spark: SparkSession, path: str, key: str, value: int) -> DataFrame:
    """The rows of one key; files of other buckets are not opened, and most of its bucket's are skipped by their statistics."""
    places = _places(spark, path)
    bucket = spark.range(1).select(F.lit(value).cast("bigint").alias(key)).select(_bucket(key, len(places))).first()[0]
    folder = f"{path}/rows/part={places[bucket]}"
    stored = spark.read.schema(spark.read.parquet(folder).schema).option("basePath", f"{path}/rows")
    own = stored.parquet(f"{folder}/bucket={bucket}") if versions.exists(spark, f"{folder}/bucket={bucket}") else spark.read.parquet(folder).where(F.lit(False))
    return own.where(F.col(key) == F.lit(value).cast("bigint")).drop("part", "bucket")
