"""Stores that grow: events without ids, history in buckets, orders by range."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from retailkit.operators.history import campaign_history
from retailkit.plans import event_store, history_store, ltv
from retailkit.schemas import WEB_EVENTS
from retailkit.sources import ranges, storage
from retailkit.sources.tables import distinct_events, read_table, read_tables

from helpers import assert_same_rows, rows_of


@pytest.fixture
def store(scratch):
    return str(scratch / f"store-{uuid.uuid4().hex[:8]}")


def _customers(spark, ids):
    return spark.createDataFrame([(i, None, dt.datetime(2024, 1, 1)) for i in ids], "id bigint, referrer_id bigint, created_at timestamp_ntz")


def _events(spark, rows):
    """Made-up events: customer, day of January 2025, payload."""
    return spark.createDataFrame([(c, dt.datetime(2025, 1, d), p) for c, d, p in rows], "customer_id bigint, happened_at timestamp_ntz, payload string")


def test_appended_events_get_the_next_ids_and_continue_the_history(spark, store):
    storage.store_table(_customers(spark, [1, 2]), store, "customers")
    first = _events(spark, [(1, 1, '{"utm_campaign":"A"}'), (2, 2, '{"page":"/"}')])
    storage.store_table(first.withColumn("id", F.col("customer_id") + 40), store, "web_events")
    history = f"{store}/history"
    event_store.record_events(spark, _events(spark, [(2, 9, '{"campaign":"B"}'), (1, 5, '{"utm_campaign":"C"}'), (1, 5, '{"utm_campaign":"C"}')]), store, history)
    event_store.record_events(spark, _events(spark, [(1, 3, '{"campaign":1.50}')]), store, history)
    stored = storage.read_events(spark, store)
    got = sorted((r.id, r.customer_id, r.happened_at.day, r.campaigns.postgres) for r in stored.collect())
    assert got == [(41, 1, 1, "A"), (42, 2, 2, None), (43, 1, 5, "C"), (44, 1, 5, "C"), (45, 2, 9, "B"), (46, 1, 3, "1.50")]
    assert_same_rows(rows_of(history_store.read_history(spark, history)), rows_of(campaign_history(stored)))

    # A batch with an unknown customer and a truncated payload leaves nothing behind.
    for bad in ((9, 10, "{}"), (1, 10, '{"a":')):
        with pytest.raises(storage.RejectedWrite):
            event_store.record_events(spark, _events(spark, [(1, 10, '{"campaign":"D"}'), bad]), store, history)
    assert storage.read_events(spark, store).count() == 6 and history_store.committed(spark, history) == 46


def test_history_catches_up_with_events_stored_by_a_run_that_ended_early(spark, store):
    storage.store_table(_customers(spark, [1]), store, "customers")
    storage.store_table(_events(spark, []).withColumn("id", F.lit(0).cast("long")), store, "web_events")
    storage.append_rows(spark, _events(spark, [(1, 1, '{"campaign":"A"}')]), store, "web_events")
    event_store.record_events(spark, _events(spark, [(1, 2, '{"campaign":"B"}')]), store, f"{store}/history")
    rows = history_store.read_history(spark, f"{store}/history").collect()
    assert sorted((r.campaign, r.current) for r in rows) == [("A", False), ("B", True)]


def test_reports_on_stored_events_parse_no_payload(spark, tables_dir, store):
    t = read_tables(spark, tables_dir, ["customers", "products", "shop_orders", "order_items", "web_events"])
    storage.create_tables(spark, tables_dir, store, ["web_events"])
    stored = t | {"web_events": storage.read_events(spark, store)}
    for profile, span in (("postgres", ("2025-01-01", "2025-12-31")), ("mysql", ()), ("sqlserver", ())):
        report = ltv.ltv_by_cohort(stored, *span, profile=profile)
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "from_json" not in plan and "payload" not in plan
        if profile != "mysql":
            assert_same_rows(rows_of(report), rows_of(ltv.ltv_by_cohort(t, *span, profile=profile)))


def test_a_small_batch_leaves_other_buckets_alone(spark, tables_dir, store):
    events = distinct_events(read_table(spark, tables_dir, "web_events"))
    history_store.write_history(campaign_history(events), store, 0, buckets=8)
    top = events.agg(F.max("id")).first()[0]
    one = spark.createDataFrame([(top + 1, 77, dt.datetime(2026, 1, 1), '{"campaign":"new"}')], WEB_EVENTS.schema)
    history_store.apply_to_store(spark, store, one, 1)
    written = {p.parent.name for p in Path(store, "app=0000000001").glob("current=true/bucket=*/*.parquet")}
    assert len(written) == 1 and sorted(history_store.open_places(spark, store, 1).values()) == [0] * 7 + [1]
    assert_same_rows(rows_of(history_store.read_history(spark, store)), rows_of(campaign_history(events.unionByName(one))))


ORDERS = "id bigint, customer_id bigint, status string, created_at timestamp_ntz"


def _labelled(rows, bounds):
    edges = [None, *sorted(map(dt.datetime.fromisoformat, set(bounds))), None]
    place = lambda t: 0 if t is None else sum(t >= b for b in edges[1:-1])
    return [(*r, edges[place(r[3])], edges[place(r[3]) + 1]) for r in rows]


def test_ranges_grow_and_split(spark, tables_dir, store):
    orders = read_table(spark, tables_dir, "shop_orders")
    early = F.coalesce(F.col("created_at") < F.lit("2025-07-01").cast("timestamp_ntz"), F.lit(True))
    bounds = ["2025-07-01", "2025-01-01", "2025-04-01", "2025-04-01", "2027-01-01"]
    ranges.create(orders.where(early), store, bounds)
    files = lambda: {p for p in Path(store, "data").rglob("*.parquet")}
    first = files()
    ranges.add(orders.where(~early), store)
    assert first < files()
    assert_same_rows(rows_of(ranges.read(spark, store).select(*orders.columns, "range_from", "range_to")), _labelled(rows_of(orders), bounds))
    before = files()
    ranges.split(spark, store, ["2024-02-01", "2025-01-01"])
    assert {p.parent.name for p in files() - before} == {"place=0", "place=1"}
    got = ranges.read(spark, store).select(*orders.columns, "range_from", "range_to")
    assert_same_rows(rows_of(got), _labelled(rows_of(orders), [*bounds, "2024-02-01"]))

    part = ranges.read(spark, store, "2025-02-10", "2025-03-05")
    opened = {Path(f).parent.name for f in part.inputFiles()}
    assert opened == {"place=1"}  # as it was numbered when written
    lo, hi = dt.datetime(2025, 2, 10), dt.datetime(2025, 3, 5)
    assert_same_rows(rows_of(part.select(*orders.columns)), [r for r in rows_of(orders) if r[3] and lo <= r[3] < hi])
    assert ranges.read(spark, store, "2027-02-01") is None


def test_ranges_without_bounds_or_rows(spark, store):
    none = spark.createDataFrame([], ORDERS)
    ranges.create(none, store, [])
    assert ranges.read(spark, store) is None
    ranges.add(spark.createDataFrame([(1, 1, "paid", None), (1, 1, "paid", None)], ORDERS), store)
    ranges.split(spark, store, ["2025-01-01"])
    assert rows_of(ranges.read(spark, store).select("id", "range_from", "range_to")) == [(1, None, dt.datetime(2025, 1, 1))] * 2


def test_one_customers_events_open_few_files(spark, tables_dir, store):
    from retailkit.operators.visibility import customer_events
    from retailkit.sources import buckets

    events = read_table(spark, tables_dir, "web_events")
    buckets.create(events, store, "customer_id", buckets=16)
    every = list(Path(store, "rows").rglob("*.parquet"))
    busiest = events.groupBy("customer_id").count().orderBy(F.desc("count")).first().customer_id
    for customer in (busiest, events.agg(F.max("customer_id")).first()[0]):
        mine = buckets.read_key(spark, store, "customer_id", customer)
        assert 0 < len(mine.inputFiles()) <= len(every) / 8
        assert_same_rows(rows_of(customer_events(mine, customer)), rows_of(customer_events(events, customer)))
    assert buckets.read_key(spark, store, "customer_id", -5).count() == 0


def test_an_append_reads_stored_keys_near_its_own_only(spark, store):
    storage.store_table(_customers(spark, range(1, 2000)), store, "customers")
    seen = []
    original = storage.quality.check_unique
    storage.quality.check_unique = lambda df, spec, existing=None: seen.append(existing.count()) or original(df, spec, existing=existing)
    try:
        storage.append_rows(spark, _customers(spark, [5000, 5001]), store, "customers")
        with pytest.raises(storage.RejectedWrite):
            storage.append_rows(spark, _customers(spark, [1998, 2001]), store, "customers")
    finally:
        storage.quality.check_unique = original
    assert seen == [0, 2] and storage.read_stored(spark, store, "customers").count() == 2001


def test_unknown_customers_follow_both_streams(spark, scratch, store):
    from retailkit.streaming import jobs as streaming

    # Made-up events and sign-ups that arrive in two rounds: customer 2 signs up in time but late in the feed, 3 too late.
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    events = [[(1, 1, day(5), "{}"), (2, 2, day(5), "{}"), (3, 3, day(5), "{}")], [(3, 3, day(5), "{}"), (2, 2, day(5), "{}"), (4, 4, day(9), "{}")]]
    signups = [[(1, None, day(0))], [(2, None, day(35)), (3, None, day(36))]]
    want = [{2, 3}, {3, 4}]
    for i in range(2):
        spark.createDataFrame(events[i], WEB_EVENTS.schema).coalesce(1).write.parquet(f"{store}/events/part{i}")
        spark.createDataFrame(signups[i], "id bigint, referrer_id bigint, created_at timestamp_ntz").coalesce(1).write.parquet(f"{store}/customers/part{i}")
        for _ in range(2):  # a restart without new rows changes nothing
            feeds = streaming.read_event_stream(spark, f"{store}/events/*", 1), streaming.read_customer_stream(spark, f"{store}/customers/*", 1)
            streaming.stream_unknown_customers(*feeds, f"{store}/out", f"{store}/checkpoint").awaitTermination()
            assert {r.id for r in streaming.read_unknown_customers(spark, f"{store}/out").collect()} == want[i]
