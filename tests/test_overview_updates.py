"""The stored overview after updates equals a full computation."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from retailkit.plans import ltv, overview_store
from retailkit.sources import versions
from retailkit.sources.tables import read_tables

from helpers import assert_same_rows, rows_of

SPAN = ("2025-01-01", "2025-12-31")


def test_updates_in_parts_equal_a_full_refresh(spark, tables_dir, scratch):
    path = str(scratch / f"overview-{uuid.uuid4().hex[:8]}")
    now = read_tables(spark, tables_dir, ["customers", "products", "shop_orders", "order_items", "web_events"])
    cut = F.lit(dt.datetime(2025, 9, 1)).cast("timestamp_ntz")
    late = {"customers": F.col("created_at") >= cut, "web_events": F.col("happened_at") >= cut, "shop_orders": (F.col("created_at") >= cut) | (F.col("id") % 50 == 0)}
    late = {name: F.coalesce(rule, F.lit(False)) for name, rule in late.items()}
    before = now | {name: now[name].where(~rule) for name, rule in late.items()}
    overview_store.start_overview(spark, before, path, *SPAN)
    for name in ("web_events", "customers", "shop_orders"):
        last = overview_store.update_overview(spark, now, path, {name: now[name].where(late[name])}, *SPAN)
    assert_same_rows(rows_of(last), rows_of(ltv.ltv_by_cohort(now, *SPAN)))

    # Nothing changed: no new snapshot.  One order again: one bucket of customers is written.
    count = len(versions.versions(spark, path))
    same = overview_store.update_overview(spark, now, path, {"shop_orders": now["shop_orders"].limit(0)}, *SPAN)
    assert len(versions.versions(spark, path)) == count and same.count() == last.count()
    parts = lambda: {p.name: len(list(p.glob("bucket=*"))) for p in Path(path, "customers", "rows").iterdir()}
    old = parts()
    order = now["shop_orders"].where("created_at > '2025-06-01'").orderBy("id").limit(1)
    again = overview_store.update_overview(spark, now, path, {"shop_orders": order}, *SPAN)
    assert [n for p, n in parts().items() if p not in old] == [1]
    assert_same_rows(rows_of(again), rows_of(last))
