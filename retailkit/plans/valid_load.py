"""Loading tables that may hold bad rows into stored tables that keep every declared rule.

A row is set aside if it breaks a rule by itself, if it refers to a row that is
absent or set aside, or if another row with its key is loaded.  Tables are loaded
after those that they refer to, so one join with the loaded keys settles each
reference.  Customers refer to each other: what a bad row takes with it there is
found by following references in steps that double their length, so that a chain
of a million referrals takes about twenty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.functions.text import key_text
from retailkit.operators.quality import names_of_broken, row_rules
from retailkit.schemas import TABLES, TableSpec
from retailkit.session import checkpoint_dir
from retailkit.sources import storage


def upheld_keys(rows: DataFrame) -> DataFrame:
    """Keys (``key``) whose references hold, from rows ``key, parent`` of a table that refers to itself.

    A row holds if it has no parent or if a row with its parent's key holds.  Rows
    that refer to themselves or to each other in a circle hold.  Several rows may
    share a key; one that holds is enough.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.where("key IS NOT NULL").distinct().checkpoint()
    held = rows.where("parent IS NULL").select("key").distinct()
    open_rows = rows.join(held, "key", "left_anti").checkpoint()
    left = open_rows.count()
    while left:
        # Where a key has one parent, whatever refers to it may refer to that parent instead.
        steps = open_rows.groupBy("key").agg(F.when(F.count("*") == 1, F.min("parent")).otherwise(F.col("key")).alias("next"))
        known = held.select(F.col("key").alias("of"), F.lit(None).cast("bigint").alias("next")).union(steps)
        moved = open_rows.join(known, F.col("parent") == F.col("of")).select("key", F.col("next").alias("parent")).distinct().checkpoint()
        found = moved.where("parent IS NULL").select("key")
        held = held.union(found).checkpoint()
        open_rows = moved.join(found, "key", "left_anti").checkpoint()
        before, left = left, open_rows.count()
        if left == before:  # only circles and what refers to them are left
            break
    return held.union(open_rows.select("key").distinct())


def _check_references(checked: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    """Add a reason to ``reasons`` for each reference that names no loaded row."""
    for column, parent, parent_key in spec.references:
        if parent == spec.name:
            keys = upheld_keys(checked.where(F.size("reasons") == 0).select(F.col(parent_key).alias("key"), F.col(column).alias("parent")))
        else:
            keys = storage.read_stored(checked.sparkSession, path, parent).select(F.col(parent_key).alias("key"))
        joined = checked.join(keys, F.col(column) == F.col("key"), "left")
        missing = F.col(column).isNotNull() & F.col("key").isNull()
        reasons = F.when(missing, F.array_append("reasons", F.lit(f"references:{column}"))).otherwise(F.col("reasons"))
        checked = joined.withColumn("reasons", reasons).drop("key")
    return checked


def load_valid_tables(tables: dict[str, DataFrame], path: str) -> None:
    """Store the valid rows of all tables in the new folder ``path``, one for each key, with their values unchanged.

    The other rows go to ``path/quarantine/<table>`` as they were, each with all its
    ``reasons``.  Which of several valid rows with one key is loaded is open.
    """
    for name, spec in TABLES.items():  # declared after the tables that they refer to
        checked = tables[name].select(*spec.columns, names_of_broken(row_rules(spec)).alias("reasons"))
        # Written once, so that each row keeps its number.
        _check_references(checked, spec, path).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/checked/{name}")
        checked = tables[name].sparkSession.read.parquet(f"{path}/checked/{name}")
        valid = F.size("reasons") == 0
        # Few keys repeat.  Stored, their size is known, and the rows need no shuffle to meet them.
        repeated = checked.where(valid).groupBy(*(F.col(k).alias(f"_{k}") for k in spec.key)).agg(F.min("row").alias("first"), F.count("*").alias("n"))
        repeated.where("n > 1").drop("n").write.parquet(f"{path}/repeated/{name}")
        repeated = checked.sparkSession.read.parquet(f"{path}/repeated/{name}")
        same_key = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in spec.key))
        checked = checked.join(repeated, same_key, "left")
        loaded = valid & F.coalesce(F.col("row") == F.col("first"), F.lit(True))
        storage.store_table(checked.where(loaded), path, name)
        reasons = F.when(valid, F.array(F.lit("unique"))).otherwise(F.col("reasons"))
        checked.where(~loaded).select(*spec.columns, reasons.alias("reasons")).write.parquet(f"{path}/quarantine/{name}")


def loaded_keys(spark: SparkSession, path: str) -> DataFrame:
    """``table, key`` of every loaded row, with the key as text."""
    keys = (storage.read_stored(spark, path, n).select(F.lit(n).alias("table"), key_text(s.schema, s.key).alias("key")) for n, s in TABLES.items())
    return reduce(DataFrame.unionByName, keys)


def read_quarantine(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The rows of a table that were not loaded, with their ``reasons``."""
    return spark.read.parquet(f"{path}/quarantine/{name}")
