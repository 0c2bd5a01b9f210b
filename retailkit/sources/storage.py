"""Stored tables: create when absent, read under the declared schema, append.

A stored table is a folder of Parquet files written by Spark.  Creation is
idempotent: a table whose folder holds a completed write (``_SUCCESS``) is
left untouched, so running the load again changes nothing.  Appends validate
the new rows first and refuse the whole write when any row breaks a rule.

Stored events also have the column ``campaigns``, read from the payload when they
are written (see ``functions.json.campaigns``).  Reports over :func:`read_events`
use it and never parse a payload.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.functions.json import campaigns
from retailkit.operators import quality
from retailkit.operators.sequence import assign_ids
from retailkit.schemas import TABLES
from retailkit.sources import versions
from retailkit.sources.tables import read_table


class RejectedWrite(ValueError):
    """An append refused because rows break the table's rules.

    ``report`` is the folder that lists every violation, ``count`` their number
    and ``violations`` a few examples.
    """

    def __init__(self, table: str, report: str, count: int, violations: list):
        self.report, self.count, self.violations = report, count, violations
        shown = ", ".join(f"{r['rule']}@{r['key']}" for r in violations)
        super().__init__(f"append to {table} refused: {count} violations, listed in {report} ({shown}, ...)")


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _as_stored(rows: DataFrame, name: str) -> DataFrame:
    return rows.withColumn("campaigns", campaigns("payload")) if name == "web_events" else rows


def store_table(rows: DataFrame, target_root: str, name: str) -> None:
    """Store rows as the new table ``name``."""
    _as_stored(rows.select(*TABLES[name].columns), name).write.parquet(table_location(target_root, name))


def create_tables(spark: SparkSession, source_root: str, target_root: str, names=None) -> list[str]:
    """Create each stored table under ``target_root`` from the input rows if absent.

    Input rows are read under the declared schema and stored unchanged: no row
    is dropped, deduplicated or repaired.  Returns the names created now.
    """
    created = []
    for name in names or TABLES:
        loc = table_location(target_root, name)
        if versions.is_complete(spark, loc):
            continue
        _as_stored(read_table(spark, source_root, name), name).write.mode("overwrite").parquet(loc)
        created.append(name)
    return created


def read_stored(spark: SparkSession, target_root: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name].schema).parquet(table_location(target_root, name))


def read_events(spark: SparkSession, target_root: str) -> DataFrame:
    """The stored web events with the campaigns that were read from their payloads."""
    stored = spark.createDataFrame([], TABLES["web_events"].schema).withColumn("campaigns", campaigns("payload"))
    return spark.read.schema(stored.schema).parquet(table_location(target_root, "web_events"))


def row_counts(spark: SparkSession, target_root: str, names=None) -> DataFrame:
    """``table, rows`` for each stored table, read back under its declared schema."""
    parts = [
        read_stored(spark, target_root, n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows")
        for n in (names or TABLES)
    ]
    return reduce(DataFrame.unionByName, parts)


def _default(expr: str, now: dt.datetime) -> Column:
    if expr == "now":
        return F.lit(now).cast("timestamp_ntz")
    return F.expr(expr)


def with_defaults(rows: DataFrame, table: str, now: dt.datetime | None = None) -> DataFrame:
    """Complete rows given by column list: omitted columns take their defaults
    (``now`` for creation times, 0 for the discount, NULL otherwise); columns
    given explicitly keep their values, NULLs included."""
    spec = TABLES[table]
    now = now or dt.datetime.now().replace(microsecond=0)
    cols = []
    for f in spec.schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in spec.defaults:
            cols.append(_default(spec.defaults[f.name], now).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def append_rows(
    spark: SparkSession,
    rows: DataFrame,
    target_root: str,
    table: str,
    now: dt.datetime | None = None,
    parents: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Append ``rows`` to a stored table after validating them; returns the table.

    The new rows are checked against the not-null, value, length and JSON
    rules, the key (within the batch and against stored rows) and, for the
    parents given (by default the stored tables under ``target_root``), the
    references.  The violations are listed in a report folder; any raises
    :class:`RejectedWrite` and no row is appended.  The check is one Spark job
    over the new rows and the stored keys in their range, not a scan of whole rows.

    Web events may omit their ``id``: they get the numbers after the largest
    stored one, without gaps, in order of time, customer and payload.  Appends to
    one table must follow each other.
    """
    spec = TABLES[table]
    full = with_defaults(rows, table, now)
    stored = read_stored(spark, target_root, table)
    if spec.numbered_by and spec.key[0] not in rows.columns:
        last = stored.agg(F.max(spec.key[0])).first()[0] or 0
        full = assign_ids(full.drop(spec.key[0]), list(spec.numbered_by), last + 1, spec.key[0]).select(*spec.columns)
    if parents is None:
        parents = {p: read_stored(spark, target_root, p) for _, p, _ in spec.references}
    # Stored keys outside the range of the new ones cannot repeat them: their row groups are skipped.
    first = spec.key[0]
    lo, hi = full.agg(F.min(first), F.max(first)).first()
    near = stored.select(*spec.key).where(F.col(first).between(F.lit(lo), F.lit(hi)))
    checks = [
        quality.check_not_null(full, spec),
        quality.check_rules(full, spec),
        quality.check_types(full, spec),
        quality.check_unique(full, spec, existing=near),
    ]
    if spec.references:
        # A self-reference may also point at a row of the same batch.
        ps = dict(parents)
        for col, p, pc in spec.references:
            if p == table:
                ps[p] = ps[p].select(pc).unionByName(full.select(pc))
        checks.append(quality.check_references(full, spec, ps))
    report = versions.new_location(spark, f"append-violations/{table}")
    reduce(DataFrame.unionByName, checks).write.parquet(report)
    bad = spark.read.parquet(report)
    if count := bad.count():
        raise RejectedWrite(table, report, count, [r.asDict() for r in bad.take(10)])
    _as_stored(full, table).write.mode("append").parquet(table_location(target_root, table))
    return read_stored(spark, target_root, table)
