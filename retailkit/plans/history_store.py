"""Campaign history kept as a stored table that grows by applications.

Closed history rows never change again, and a batch of events changes the open
rows of few customers.  So the store keeps closed rows apart from open ones, and
open rows in buckets of customers.  Application ``N`` (the initial load, or one
applied batch) is written once to ``app=NNNNNNNNNN``:

* ``current=false``: rows closed by that application; they stay valid forever;
* ``current=true/bucket=B``: all open rows of each bucket that it touched.

The table ``buckets`` says, for each application, which one holds the open rows
of each bucket.  It is written last: an application counts once it is complete
there.  Readers take the latest such application ``V``, the closed rows of all up
to ``V`` and the open rows of every bucket, so they never see a partial one.  The
work per batch follows the batch and the buckets it touches, however long the
history and however many the other customers are.

Application numbers are supplied by the caller (a micro-batch id, say), and
replaying an application that completed leaves the store unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.operators.history import apply_prepared_events, prepared_events
from retailkit.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from retailkit.sources import versions

BUCKETS = 32  # of a new store; large ones want about one for each file of open rows
CLOSED = -1  # bucket of closed rows
HISTORY_SORT = ["customer_id", "valid_from"]
_DATA_SCHEMA = "customer_id bigint, campaign string, valid_from timestamp_ntz, valid_to timestamp_ntz, app bigint, current boolean, bucket int"


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")


def applications(spark: SparkSession, base: str) -> list[int]:
    """Numbers of the completed applications, ascending."""
    return versions.versions(spark, f"{base}/buckets")


def committed(spark: SparkSession, base: str, before: int | None = None) -> int | None:
    """Latest completed application number (below ``before`` if given)."""
    return versions.latest(spark, f"{base}/buckets", before)


def open_places(spark: SparkSession, base: str, version: int) -> dict[int, int]:
    """For each bucket the application that holds its open rows, as of application ``version``."""
    stored = spark.read.schema("bucket int, app bigint").parquet(versions.version_path(f"{base}/buckets", version))
    return dict(stored.collect())  # one row for each bucket


def _read(spark: SparkSession, base: str, apps, wanted: Column) -> DataFrame:
    paths = [f"{base}/app={n:010d}" for n in sorted(set(apps))]
    if not paths:
        return empty_history(spark)
    return spark.read.schema(_DATA_SCHEMA).option("basePath", base).parquet(*paths).where(wanted).select(*HISTORY_COLUMNS)


def _read_places(spark: SparkSession, base: str, places: dict[int, int]) -> DataFrame:
    held = F.concat_ws("/", "app", "bucket").isin([f"{app}/{bucket}" for bucket, app in places.items()])
    return _read(spark, base, places.values(), F.col("current") & held)


def read_open(spark: SparkSession, base: str, before: int | None = None) -> DataFrame:
    v = committed(spark, base, before)
    return empty_history(spark) if v is None else _read_places(spark, base, open_places(spark, base, v))


def read_history(spark: SparkSession, base: str, before: int | None = None) -> DataFrame:
    """The whole history as of the latest completed application."""
    v = committed(spark, base, before)
    if v is None:
        return empty_history(spark)
    closed = _read(spark, base, [n for n in applications(spark, base) if n <= v], ~F.col("current"))
    return closed.unionByName(_read_places(spark, base, open_places(spark, base, v)))


def _write(rows: DataFrame, base: str, version: int, places: dict[int, int]) -> str:
    spark = rows.sparkSession
    path = f"{base}/app={version:010d}"
    placed = rows.select(*HISTORY_COLUMNS, F.when(F.col("current"), _bucket(len(places))).otherwise(CLOSED).alias("bucket"))
    # A bucket's rows meet in one task unless they are many, so that it has few files.
    placed = placed.hint("rebalance", "current", "bucket").sortWithinPartitions("current", "bucket", *HISTORY_SORT)
    placed.write.mode("overwrite").partitionBy("current", "bucket").parquet(path)
    versions.write_version(spark.createDataFrame(list(places.items()), "bucket int, app bigint").coalesce(1), f"{base}/buckets", version)
    return path


def write_history(history: DataFrame, base: str, version: int, buckets: int = BUCKETS) -> str:
    """Store a whole history as application ``version``."""
    if is_applied(history.sparkSession, base, version):
        return f"{base}/app={version:010d}"
    return _write(history, base, version, dict.fromkeys(range(buckets), version))


def is_applied(spark: SparkSession, base: str, version: int) -> bool:
    """True once application ``version`` has been written completely."""
    return versions.is_complete(spark, versions.version_path(f"{base}/buckets", version))


def apply_to_store(spark: SparkSession, base: str, batch: DataFrame, version: int, mode: str = "row", buckets: int = BUCKETS) -> str:
    """Apply ``batch`` to the stored history as application ``version``.

    The batch is evaluated once.  Only open rows in the buckets of its customers
    take part and are written anew.  ``buckets`` counts for a new store.
    """
    if is_applied(spark, base, version):
        return f"{base}/app={version:010d}"
    last = committed(spark, base, before=version)
    places = dict.fromkeys(range(buckets), version) if last is None else open_places(spark, base, last)
    events = prepared_events(batch, mode)
    touched = [r[0] for r in events.select(_bucket(len(places))).distinct().collect()]  # one row for each bucket at most
    before = empty_history(spark) if last is None else _read_places(spark, base, {b: places[b] for b in touched})
    return _write(apply_prepared_events(before, events, mode), base, version, places | dict.fromkeys(touched, version))
