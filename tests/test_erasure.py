"""Erasing customers: nothing of theirs is left in any file, and everything else stays as it was."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailkit.operators.history import campaign_history
from retailkit.plans import erasure
from retailkit.sources.tables import read_tables

ERASED = (10000000001, 10000000002, 77)


@pytest.fixture
def stored(spark, tables_dir, tmp_path):
    tables = read_tables(spark, tables_dir, ["customers", "shop_orders", "order_items", "payments", "web_events"])
    tables["customer_campaign_history"] = campaign_history(tables["web_events"], order_by="id")
    for name, rows in tables.items():
        erasure.store(rows, f"{tmp_path}/shop", name)
    return tables, f"{tmp_path}/shop"


def test_erased_customers_leave_every_file(spark, stored):
    tables, path = stored
    ids = spark.createDataFrame([(i,) for i in (*ERASED, ERASED[0])], "customer_id long")
    report, others = erasure.erase_customers(spark, path, ids)
    assert others == []
    counts = {r.table: (r.removed, r.changed, r.kept) for r in report.collect()}
    orders = [r.id for r in tables["shop_orders"].where(F.col("customer_id").isin(*ERASED)).collect()]
    assert orders
    for name, column in erasure.OWNED.items():
        rows = tables[name]
        gone = F.coalesce(F.col(column).isin(*(orders if column == "order_id" else ERASED)), F.lit(False))
        want, changed = rows.where(~gone), 0
        if name == "customers":
            referred = F.coalesce(F.col("referrer_id").isin(*ERASED), F.lit(False))
            changed = want.where(referred).count()
            want = want.withColumn("referrer_id", F.when(~referred, F.col("referrer_id")))
        # Every file under the table's folder, whatever version it belongs to.
        files = spark.read.schema(rows.schema).option("recursiveFileLookup", "true").parquet(f"{path}/{name}")
        assert files.exceptAll(want).count() == want.exceptAll(files).count() == 0
        assert counts[name] == (rows.count() - want.count(), changed, want.count())

    again = erasure.erase_customers(spark, path, ids)[0].collect()
    assert {r.table: (r.removed, r.changed, r.kept) for r in again} == {n: (0, 0, kept) for n, (_, _, kept) in counts.items()}


def test_versions_of_other_processes_stay(spark, tmp_path):
    # A version as another process would have left it.
    events = erasure.SPECS["customers"].schema
    for name in erasure.OWNED:
        erasure.store(spark.createDataFrame([], erasure.SPECS[name].schema), f"{tmp_path}/shop", name)
    old = f"{tmp_path}/shop/customers/v=0000000001-aa"
    spark.createDataFrame([(77, None, None), (78, 77, None)], events).write.parquet(old)
    report, others = erasure.erase_customers(spark, f"{tmp_path}/shop", spark.createDataFrame([(77,)], "customer_id long"))
    assert [p.rsplit("/", 1)[1] for p in others] == ["v=0000000001-aa"]
    assert spark.read.parquet(old).count() == 2
    assert [tuple(r) for r in erasure.read(spark, f"{tmp_path}/shop", "customers").collect()] == [(78, None, None)]
    assert report.where("removed > 0").count() == 1
