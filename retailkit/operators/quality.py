"""Data-quality checks: the tables' declared rules, reported as violations.

Every check returns ``table, rule, key`` rows, one per offending row and
broken rule (one per repeated key value for uniqueness).  ``key`` is the row's
key as text (see ``functions.text.key_text``).

* Row-level rules (not-null, value rules, lengths, JSON) are one narrow scan:
  each row yields an array of the rules it breaks, exploded into rows; no
  shuffle.
* Uniqueness is a partially aggregated count per key value.
* References are a left anti join of the child's non-NULL references with the
  parent's keys; a hot reference value sits on the child side only, which
  adaptive skew handling splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailkit.functions.json import is_json_value
from retailkit.functions.text import key_text
from retailkit.schemas import TABLES, VALUE_RULES, TableSpec

REPORT_COLUMNS = ["table", "rule", "key"]
TASK_ROWS = 500_000  # about the rows that one task compares by key


def _spec(table: str | TableSpec) -> TableSpec:
    return table if isinstance(table, TableSpec) else TABLES[table]


def names_of_broken(rules: list[tuple[str, Column]]) -> Column:
    """Names of the rules (name, broken-condition) that a row breaks, as an array; a NULL condition is not broken."""
    names = F.array(*(F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules)).cast("array<string>")
    return F.filter(names, lambda x: x.isNotNull())


def _row_rules(df: DataFrame, spec: TableSpec, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows breaking any of ``rules`` (name, broken-condition), one output row per broken rule."""
    if not rules:
        return _empty(df)
    hits = df.select(key_text(spec.schema, spec.key).alias("key"), names_of_broken(rules).alias("_r"))
    return hits.where(F.size("_r") > 0).select(
        F.lit(spec.name).alias("table"), F.explode("_r").alias("rule"), "key"
    )


def _empty(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "table string, rule string, key string")


def not_null_rules(spec: TableSpec, cols=None) -> list[tuple[str, Column]]:
    cols = spec.required if cols is None else cols
    return [(f"not_null:{c}", F.col(c).isNull()) for c in cols]


def value_rules(spec: TableSpec, rules=None) -> list[tuple[str, Column]]:
    rules = [(n, p) for t, n, p in VALUE_RULES if t == spec.name] if rules is None else rules
    return [(n, ~F.expr(p)) for n, p in rules]


def type_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    rules = [(f"max_length:{c}", F.length(F.col(c)) > n) for c, n in spec.max_length]
    if spec.name == "web_events":
        rules.append(("json:payload", ~is_json_value(F.col("payload"))))
    return rules


def row_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    """All rules that a row keeps or breaks by itself."""
    return not_null_rules(spec) + value_rules(spec) + type_rules(spec)


def check_not_null(df: DataFrame, table: str | TableSpec, cols=None) -> DataFrame:
    """Rows holding NULL in a required column (empty text is not NULL)."""
    spec = _spec(table)
    return _row_rules(df, spec, not_null_rules(spec, cols))


def check_rules(df: DataFrame, table: str | TableSpec, rules=None) -> DataFrame:
    """Rows breaking a declared value rule; a NULL value passes."""
    spec = _spec(table)
    return _row_rules(df, spec, value_rules(spec, rules))


def check_types(df: DataFrame, table: str | TableSpec) -> DataFrame:
    """Text longer than its declared maximum (in characters) and payloads that are not JSON."""
    spec = _spec(table)
    return _row_rules(df, spec, type_rules(spec))


def check_row_rules(df: DataFrame, table: str | TableSpec) -> DataFrame:
    """Not-null, value and type rules together, in one scan of the table."""
    spec = _spec(table)
    return _row_rules(df, spec, row_rules(spec))


def check_unique(df: DataFrame, table: str | TableSpec, key=None, existing: DataFrame | None = None) -> DataFrame:
    """Key values held by more than one row, or (with ``existing``) already stored.

    ``existing`` holds rows already in the table; a key value of ``df`` that
    is present there is reported even if it occurs once in ``df``.  Values
    only in ``existing`` are not reported.
    """
    spec = _spec(table)
    key = tuple(spec.key if key is None else key)
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    if existing is None:
        dup = counts.where(F.col("_n") > 1)
    else:
        stored = existing.select(*key).distinct().withColumn("_stored", F.lit(True))
        dup = counts.join(stored, list(key), "left").where((F.col("_n") > 1) | F.col("_stored").isNotNull())
    return dup.select(F.lit(spec.name).alias("table"), F.lit("unique").alias("rule"), key_text(spec.schema, key).alias("key"))


def check_references(child: DataFrame, table: str | TableSpec, parents: dict[str, DataFrame], deal=lambda df, key: df) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row; ``deal`` may spread them by their reference first."""
    spec = _spec(table)
    out = []
    for col, parent_name, parent_col in spec.references:
        keys = parents[parent_name].select(F.col(parent_col).alias(col))
        orphans = deal(child.where(F.col(col).isNotNull()), col).join(keys, col, "left_anti")
        out.append(
            orphans.select(
                F.lit(spec.name).alias("table"), F.lit(f"references:{col}").alias("rule"), key_text(spec.schema, spec.key).alias("key")
            )
        )
    return reduce(DataFrame.unionByName, out) if out else _empty(child)


def spread(df: DataFrame, *key: str) -> DataFrame:
    """A stored table dealt by ``key`` to as many tasks as its rows need.

    Numbers take little room when they are shuffled and much when they are sorted or
    counted, so the shuffled size says little about the memory of a task.
    """
    return df.repartition(1 + df.count() // TASK_ROWS, *key)


def validate(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every declared rule over the given stored tables, as one list."""
    parts = []
    for name, df in tables.items():
        spec = TABLES[name]
        parts += [check_row_rules(df, spec), check_unique(spread(df, *spec.key), spec)]
        if all(p in tables for _, p, _ in spec.references):
            parts.append(check_references(df, spec, tables, spread))
    return reduce(DataFrame.unionByName, parts)
