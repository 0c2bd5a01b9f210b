"""Loading only valid rows, against a plain fixpoint and the declared rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailkit.operators import quality
from retailkit.plans import valid_load
from retailkit.schemas import TABLES
from retailkit.sources import storage
from retailkit.sources.tables import read_tables


def _upheld(rows: set) -> set:
    """Drop rows whose parent is no key of the others until none is left to drop."""
    while True:
        keys = {k for k, _ in rows}
        kept = {(k, p) for k, p in rows if p is None or p in keys}
        if kept == rows:
            return keys
        rows = kept


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 1), (2, 3), (3, 2), (4, 3), (5, 99), (6, 5), (7, None), (8, 7)],  # circles, an absent parent, a root
        [(i, i - 1) for i in range(1, 60)] + [(100, None)] + [(i, i - 1) for i in range(101, 160)],  # long chains
        [(1, 98), (1, 2), (2, 99), (3, 1), (4, 5), (4, 3), (5, None), (6, 4), (7, 6), (7, 99), (None, None)],  # repeated keys
        [(1, 98), (1, 1), (2, 1), (3, 2), (3, 97)],
    ],
)
def test_upheld_keys(spark, rows):
    got = [r.key for r in valid_load.upheld_keys(spark.createDataFrame(rows, "key bigint, parent bigint")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _upheld({r for r in rows if r[0] is not None})


def test_loaded_tables_keep_every_rule(spark, tables_dir, tmp_path):
    tables = read_tables(spark, tables_dir)
    path = f"{tmp_path}/valid"
    valid_load.load_valid_tables(tables, path)
    loaded = {n: storage.read_stored(spark, path, n) for n in TABLES}
    assert quality.validate(loaded).count() == 0
    for name, rows in tables.items():
        aside = valid_load.read_quarantine(spark, path, name)
        assert aside.where(F.size("reasons") == 0).count() == 0
        assert loaded[name].unionByName(aside.drop("reasons")).exceptAll(rows).count() == 0
        assert loaded[name].count() + aside.count() == rows.count()
        # Every key whose rows are set aside for repetition alone is loaded.
        key = list(TABLES[name].key)
        same = [aside[k].eqNullSafe(loaded[name][k]) for k in key]
        assert aside.where(F.array_contains("reasons", "unique")).join(loaded[name], same, "left_anti").count() == 0
    assert valid_load.loaded_keys(spark, path).count() == sum(t.count() for t in loaded.values())


def test_only_repeated_keys_are_looked_up(spark, tables_dir, tmp_path):
    valid_load.load_valid_tables(read_tables(spark, tables_dir), f"{tmp_path}/valid")
    aside = valid_load.read_quarantine(spark, f"{tmp_path}/valid", "web_events").where(F.array_contains("reasons", "unique"))
    assert spark.read.parquet(f"{tmp_path}/valid/repeated/web_events").count() == aside.select("id").distinct().count()
