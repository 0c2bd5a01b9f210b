"""The stored cohort overview: a snapshot readers query, refreshed in full.

The snapshot is a versioned folder (see ``sources.versions``): readers take
the latest complete version, so a refresh writing the next version is never
seen half-written, and the previous version stays readable until the new one
is complete.  Rows are sorted by ``cohort_month, campaign`` within files, so
Parquet statistics skip row groups for month or campaign lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailkit.plans.ltv import ltv_by_cohort
from retailkit.schemas import LTV_COLUMNS
from retailkit.sources import versions

SNAPSHOT_SORT = ["cohort_month", "campaign"]


def read_overview(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete snapshot, or None when none was stored yet."""
    return versions.read_latest(spark, path)


def materialize_overview(spark: SparkSession, tables: dict[str, DataFrame], path: str, start, end) -> DataFrame:
    """Store the report as the snapshot unless one exists; return the stored rows.

    An existing snapshot is returned as it is, even if the tables changed
    since: it stays stale until refreshed.
    """
    current = read_overview(spark, path)
    if current is not None:
        return current.select(*LTV_COLUMNS)
    versions.write_next(ltv_by_cohort(tables, start, end), path, SNAPSHOT_SORT)
    return read_overview(spark, path).select(*LTV_COLUMNS)


def refresh_overview(spark: SparkSession, tables: dict[str, DataFrame], path: str, start, end) -> DataFrame:
    """Recompute the report in full into a version of its own and return it.

    Refreshes may overlap: each writes its own folder, and readers get one of
    them whole.
    """
    written = versions.write_next(ltv_by_cohort(tables, start, end), path, SNAPSHOT_SORT)
    return spark.read.parquet(written).select(*LTV_COLUMNS)
