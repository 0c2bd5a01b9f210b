"""Campaign history: reference SQL, hot-customer splitting, batch application."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from retailkit.operators.history import apply_campaign_events, campaign_history
from retailkit.schemas import HISTORY_SCHEMA, WEB_EVENTS
from retailkit.sources.tables import read_table

from helpers import assert_same_rows, rows_of


@pytest.mark.parametrize("order_by", ["id", "happened_at"])
def test_chunks_of_any_width_give_same_history(spark, tables_dir, order_by):
    ev = read_table(spark, tables_dir, "web_events")
    one_chunk = campaign_history(ev, order_by=order_by, width=10**12)
    assert_same_rows(rows_of(campaign_history(ev, order_by=order_by, width=50)), rows_of(one_chunk))
    assert_same_rows(rows_of(campaign_history(ev, order_by=order_by)), rows_of(one_chunk))


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, c, dt.datetime.fromisoformat(t), p) for i, c, t, p in rows], WEB_EVENTS.schema
    )


# Made-up events of one customer: A on 01-01, no campaign on 01-02, A on 01-05,
# then a late B on 01-03.
LATE = [
    (1, 7, "2025-01-01 00:00:00", '{"utm_campaign":"A"}'),
    (2, 7, "2025-01-02 00:00:00", '{"page":"/"}'),
    (3, 7, "2025-01-05 00:00:00", '{"utm_campaign":"A"}'),
    (4, 7, "2025-01-03 00:00:00", '{"campaign":"B"}'),
]


def _hist(df):
    return sorted((r.campaign, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.current) for r in df.collect())


def test_row_mode_any_batching_follows_arrival(spark):
    full = campaign_history(_events(spark, LATE))
    assert _hist(full) == [("A", 1, 5, False), ("A", 5, 3, False), ("B", 3, None, True)]
    h = spark.createDataFrame([], HISTORY_SCHEMA)
    for row in LATE:
        h = apply_campaign_events(h, _events(spark, [row]), "row")
    assert _hist(h) == _hist(full)


def test_statement_mode_one_event_per_batch(spark):
    h = spark.createDataFrame([], HISTORY_SCHEMA)
    for row in LATE:
        h = apply_campaign_events(h, _events(spark, [row]), "statement")
    assert _hist(h) == [("A", 1, 2, False), ("A", 5, 3, False), ("B", 3, None, True)]


def test_statement_mode_single_batch_leaves_all_open(spark):
    h = apply_campaign_events(spark.createDataFrame([], HISTORY_SCHEMA), _events(spark, LATE), "statement")
    assert _hist(h) == [("A", 1, None, True), ("A", 5, None, True), ("B", 3, None, True)]


def test_row_mode_split_into_consecutive_batches_equals_full_history(spark, tables_dir):
    ev = read_table(spark, tables_dir, "web_events").where(F.col("customer_id") % 7 == 0)
    full = campaign_history(ev)
    bounds = ev.agg(F.min("id"), F.max("id")).first()
    lo, hi = bounds[0], bounds[1]
    cuts = [lo + (hi - lo) * k // 3 for k in range(1, 3)]
    h = spark.createDataFrame([], HISTORY_SCHEMA)
    prev = lo - 1
    for c in cuts + [hi]:
        h = apply_campaign_events(h, ev.where((F.col("id") > prev) & (F.col("id") <= c)), "row")
        h = spark.createDataFrame(h.collect(), HISTORY_SCHEMA)
        prev = c
    assert_same_rows(rows_of(h), rows_of(full))


def test_store_keeps_closed_rows_apart_and_applies_batches(spark, tables_dir, scratch):
    from retailkit.plans import history_store

    ev = read_table(spark, tables_dir, "web_events")
    base = str(scratch / "history-store")
    cut1, cut2 = dt.datetime(2024, 6, 1), dt.datetime(2025, 3, 1)
    ts = F.col("happened_at")
    history_store.write_history(campaign_history(ev.where(ts < F.lit(cut1))), base, 0)
    history_store.apply_to_store(spark, base, ev.where((ts >= F.lit(cut1)) & (ts < F.lit(cut2))), 1)
    history_store.apply_to_store(spark, base, ev.where(ts >= F.lit(cut2)), 2)
    # Replaying an application that completed changes nothing.
    history_store.apply_to_store(spark, base, ev.where(ts >= F.lit(cut2)), 2)
    assert history_store.applications(spark, base) == [0, 1, 2]
    got = history_store.read_history(spark, base)
    period = F.when(ts < F.lit(cut1), 0).when(ts < F.lit(cut2), 1).otherwise(2)
    # Row mode equals the history with events ordered by application, then id.
    want = campaign_history(ev.withColumn("id2", period * F.lit(10**12) + F.col("id")).drop("id").withColumnRenamed("id2", "id"))
    assert_same_rows(rows_of(got), rows_of(want))
    assert history_store.read_open(spark, base).where(~F.col("current")).count() == 0
    # The state as of an earlier application is still readable.
    assert history_store.read_history(spark, base, before=2).count() < got.count()
