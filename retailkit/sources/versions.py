"""Versioned table folders: readers only ever see complete versions.

A table is a folder of numbered versions ``v=0000000000``, ``v=0000000001``,
... Each version is written in full by one Spark job; Spark's output
committer writes ``_SUCCESS`` only after every task has committed, so a
version counts as complete once that marker exists.  Readers pick the highest
complete version; a writer never touches an existing version, so a reader is
never exposed to a partial or mixed table, and replaying a write of the same
version number is a no-op.  Writers that run side by side and choose their
numbers themselves use :func:`write_next`, whose folders also have a name of
their own, so that none overwrites another.

File-system access goes through Hadoop's ``FileSystem`` of the session, so
the same code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from retailkit.session import checkpoint_dir

_NUMBERED = r"^{prefix}(\d{{10,}})(-[0-9a-f]+)?$"
_own: set[str] = set()  # folders that write_next made in this process


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _complete(spark: SparkSession, base: str, prefix: str = "v=") -> list[tuple[int, str]]:
    """Number and path of the complete versions under ``base``, ascending."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    pattern = re.compile(_NUMBERED.format(prefix=re.escape(prefix)))
    out = []
    for st in fs.listStatus(p):
        m = pattern.match(st.getPath().getName())
        if m and st.isDirectory() and is_complete(spark, st.getPath().toString()):
            out.append((int(m.group(1)), st.getPath().toString()))
    return sorted(out)


def versions(spark: SparkSession, base: str, prefix: str = "v=") -> list[int]:
    """Complete version numbers under ``base`` (folders ``<prefix>NNNNNNNNNN``), ascending."""
    return [n for n, _ in _complete(spark, base, prefix)]


def version_path(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/v={version:010d}"


def latest(spark: SparkSession, base: str, before: int | None = None) -> int | None:
    vs = [v for v in versions(spark, base) if before is None or v < before]
    return vs[-1] if vs else None


def write_version(df: DataFrame, base: str, version: int, sort_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``version`` unless that version is already complete."""
    spark = df.sparkSession
    path = version_path(base, version)
    if is_complete(spark, path):
        return path
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)
    return path


def write_next(df: DataFrame, base: str, sort_by: list[str]) -> str:
    """Write ``df`` as the version after the latest one, in a folder that no other writer uses."""
    last = latest(df.sparkSession, base)
    path = f"{version_path(base, 0 if last is None else last + 1)}-{uuid.uuid4().hex}"
    fs, p = _fs(df.sparkSession, path)
    _own.add(p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString())
    df.sortWithinPartitions(*sort_by).write.parquet(path)
    return path


def remove_superseded(spark: SparkSession, base: str) -> list[str]:
    """Delete the versions before the latest one that :func:`write_next` made in this process.

    Returns the paths of older versions that others made: these stay, for their
    owner to delete.  Nobody may still be reading the deleted ones.
    """
    left = []
    for _, found in _complete(spark, base)[:-1]:
        if found in _own:
            fs, p = _fs(spark, found)
            fs.delete(p, True)
            _own.discard(found)
        else:
            left.append(found)
    return left


def read_latest(spark: SparkSession, base: str, schema=None) -> DataFrame | None:
    found = _complete(spark, base)
    if not found:
        return None
    r = spark.read.schema(schema) if schema is not None else spark.read
    return r.parquet(found[-1][1])


def store_root(spark: SparkSession) -> str:
    """Folder for the tables jobs store: ``spark.retailkit.store.dir`` if set,
    else a folder inside the shared checkpoint folder."""
    d = spark.conf.get("spark.retailkit.store.dir", None)
    return d.rstrip("/") if d else f"{checkpoint_dir(spark).rstrip('/')}/retailkit-store"


def new_location(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job that stores a table."""
    return f"{store_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
