"""Visits, baskets, sales facts, forecast, referral networks and history checks on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections import defaultdict
from decimal import Decimal as D

import pytest

from retailkit import jobs
from retailkit.operators import baskets, credit, history, sales, visits
from retailkit.operators.orders import order_revenue
from retailkit.plans import ltv
from retailkit.schemas import HISTORY_SCHEMA, TABLES
from retailkit.sources import snapshots, versions
from retailkit.streaming import jobs as streaming

from test_added_reports import shop

T = dt.datetime


def _df(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*(order or df.columns)).collect()]


def test_visits_split_after_the_pause_only(spark):
    day = lambda h, m, s=0: T(2025, 3, 1, h, m, s)
    events = _df(spark, "web_events", [
        (5, 1, day(10, 0), "{}"),
        (2, 1, day(10, 30), '{"campaign":"B"}'),  # exactly the pause later: same visit
        (1, 1, day(10, 30), '{"campaign":"A"}'),  # same time, smaller id
        (3, 1, day(11, 0, 1), "{}"),  # a second too late
        (3, 1, day(11, 0, 1), "{}"),  # redelivered copy
        (4, 2, day(23, 50), "{}"),
        (6, 2, T(2025, 3, 2, 0, 10), "{}"),  # a visit over midnight
    ])
    orders = _df(spark, "shop_orders", [
        (1, 1, "paid", day(11, 0)), (2, 1, "paid", day(11, 0, 1)), (3, 1, "open", day(10, 5)), (4, 2, "paid", T(2025, 3, 2, 0, 40)),
        (5, 2, "paid", T(2025, 3, 2, 0, 40, 1)), (6, 2, "paid", None), (7, 3, "paid", day(10, 0)),
    ])
    assert _rows(visits.customer_visits(events, orders), "customer_id", "started_at") == [
        (1, day(10, 0), day(10, 30), 3, "A", 1),
        (1, day(11, 0, 1), day(11, 0, 1), 1, None, 1),
        (2, day(23, 50), T(2025, 3, 2, 0, 10), 2, None, 1),
    ]


def test_orders_are_credited_to_the_campaign_at_their_time(spark):
    at = lambda day, h: T(2025, 3, day, h)
    events = _df(spark, "web_events", [
        (1, 1, at(1, 9), '{"campaign":"A"}'),
        (7, 1, at(3, 10), '{"campaign":"C"}'),  # same time as the next, larger id
        (6, 1, at(3, 10), '{"campaign":"B"}'),
        (6, 1, at(3, 10), '{"campaign":"B"}'),  # redelivered copy
        (8, 1, at(3, 11), "{}"),
        (2, 1, at(5, 9), '{"campaign":"A"}'),  # later, though it arrived early
        (9, 2, at(1, 9), '{"campaign":""}'),
    ])
    orders = [
        (1, at(1, 8)), (1, at(1, 9)), (1, at(2, 0)), (1, at(3, 9)), (1, at(3, 10)), (1, at(4, 23)), (1, at(5, 10)), (1, None),
        (2, at(9, 9)), (3, at(1, 1)),
    ]
    df = spark.createDataFrame([(c, t, D(2 ** i), D(1)) for i, (c, t) in enumerate(orders)], "customer_id long, created_at timestamp_ntz, gross_revenue decimal(14,2), cogs decimal(14,2)")
    assert _rows(credit.campaign_revenue(events, df), "campaign") == [
        (None, 3, 2, D(1 + 128 + 512), D(638)), ("", 1, 1, D(256), D(255)), ("A", 4, 1, D(2 + 4 + 8 + 64), D(74)), ("C", 2, 1, D(16 + 32), D(46)),
    ]


def test_campaign_revenue_equals_a_search_per_order(spark, tables_dir):
    named = defaultdict(list)
    for r in jobs.event_campaign(spark, tables_dir).where("campaign IS NOT NULL").collect():
        named[r.customer_id].append((r.happened_at, r.id, r.campaign))
    want = defaultdict(lambda: [0, set(), D(0), D(0)])
    for own in named.values():
        own.sort()
    for r in jobs._paid_revenue(spark, tables_dir).collect():
        own = named[r.customer_id]
        before = bisect_right(own, r.created_at, key=lambda e: e[0]) if r.created_at else 0
        group = want[own[before - 1][2] if before else None]
        group[0] += 1
        group[1].add(r.customer_id)
        group[2] += r.gross_revenue
        group[3] += r.gross_revenue - r.cogs
    got = jobs.campaign_revenue(spark, tables_dir).collect()
    assert {r.campaign: tuple(r)[1:] for r in got} == {c: (n, len(who), a, b) for c, (n, who, a, b) in want.items()} and len(got) == len(want)


def test_lift_of_pairs(spark):
    orders = _df(spark, "shop_orders", [(i, 1, "paid" if i < 5 else "open", T(2025, 1, 1)) for i in range(1, 6)])
    lines = [(1, 10), (1, 11), (1, 11), (2, 10), (2, 11), (3, 10), (4, 12), (5, 10), (5, 12)]
    items = _df(spark, "order_items", [(o, p, 1, D(1), None) for o, p in lines])
    assert _rows(baskets.bought_together(orders, items)) == [(10, 11, 2, 3, 2, 2 * 4 / (3 * 2))]


def test_sales_facts_and_quarantine_hold_every_sold_line(spark, scratch):
    orders = _df(spark, "shop_orders", [(1, 7, "paid", T(2025, 2, 3)), (2, 7, "open", T(2025, 1, 5)), (3, 7, "paid", None)])
    products = _df(spark, "products", [(10, D("0.5000"))])
    items = _df(spark, "order_items", [
        (1, 10, 2, D("1.2500"), D("0.1000")), (1, 10, 2, D("1.2500"), D("0.1000")), (1, 99, 0, D("-1"), D("1.5")), (2, 10, 1, D(1), None), (3, 10, 1, D(1), None),
    ])
    path = f"{scratch}/sales-facts"
    sales.write_sales(sales.sold_lines(orders, items, products), path)
    fact = (1, 10, 7, dt.date(2025, 2, 3), dt.date(2025, 1, 1), 2, D("2.25"), D("1.00"), D("1.25"))
    assert _rows(sales.read_facts(spark, path)) == [fact, fact]
    reasons = {r.order_id: r.reasons for r in sales.read_quarantine(spark, path).collect()}
    assert reasons == {1: ["quantity not above 0", "price below 0", "discount outside 0 to 1", "unknown product"], 3: ["no order time"]}


def test_validate_history_reports_each_broken_rule(spark):
    at = T(2025, 1, 1, 8, 0, 0, 5)
    rows = [(1, "a", at, None, True), (1, "a", at, at, False), (2, "b", at, None, True), (1, None, at, None, None)]
    found = history.validate_history(spark.createDataFrame(rows, HISTORY_SCHEMA), _df(spark, "customers", [(1, None, at)]))
    when = "2025-01-01 08:00:00.000005"
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("unique", f"1|a|{when}"), ("references:customer_id", f"2|b|{when}"), ("not_null:campaign", f"1||{when}"), ("not_null:current", f"1||{when}"),
    }


def test_daily_sales_survive_a_restart(spark, scratch):
    t, base = shop(spark), f"{scratch}/daily-sales"
    revenue = order_revenue(t["order_items"], t["products"])

    def run():
        feed = streaming.read_order_stream(spark, f"{base}/feed", max_files_per_trigger=1)
        streaming.stream_daily_sales(feed, revenue, f"{base}/daily", f"{base}/checkpoint").awaitTermination()
        return _rows(streaming.read_daily_sales(spark, f"{base}/daily"), "day")

    t["shop_orders"].where("id < 102").coalesce(1).write.parquet(f"{base}/feed")
    first = run()
    assert first == run() == [(dt.date(2025, 1, 10), 1, D("18.81"), D("11.81")), (dt.date(2025, 2, 14), 1, D("4.50"), D("3.30"))]
    late = _df(spark, "shop_orders", [(106, 3, "paid", T(2025, 1, 10, 5)), (107, 3, "paid", None), (103, 2, "paid", T(2025, 3, 1))])
    late.coalesce(1).write.mode("append").parquet(f"{base}/feed")
    assert run() == [(dt.date(2025, 1, 10), 2, D("27.81"), D("18.41")), first[1]]


@pytest.mark.parametrize("job, last", [(jobs.ltv_by_cohort, True), (jobs.ltv_by_cohort_mysql, False), (jobs.ltv_by_cohort_sqlserver, False)])
def test_report_order(job, last, spark, tables_dir):
    """By month and campaign; campaigns that are NULL come last or first."""
    rows = [(r.cohort_month, (r.campaign is None) == last, r.campaign or "", r.direct_refs, r.indirect_refs) for r in job(spark, tables_dir).collect()]
    assert rows == sorted(rows) and any(r[2] == "" for r in rows)


def test_additive_rollup_reads_the_lines_once(spark, tables_dir):
    plan = jobs.cohort_rollup_additive(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("discount_pct#") and sum("Relation" in line and "discount_pct" in line for line in plan.splitlines()) == 1


def test_overlapping_refreshes_leave_whole_snapshots(spark, scratch, monkeypatch):
    t, path = shop(spark), f"{scratch}/overlapping"
    inner = []
    report = ltv.ltv_by_cohort

    def slow_report(*args):  # while one refresh computes its report, another one runs from start to end
        if not inner:
            inner.append(None)
            inner[0] = snapshots.refresh_overview(spark, t, path, "2025-01-01", "2025-12-31")
        return report(*args)

    monkeypatch.setattr(snapshots, "ltv_by_cohort", slow_report)
    outer = snapshots.refresh_overview(spark, t, path, "2025-01-01", "2025-12-31")
    assert _rows(outer) == _rows(inner[0]) == _rows(snapshots.read_overview(spark, path)) != []
    assert len(set(outer.inputFiles()) & set(inner[0].inputFiles())) == 0 and len(versions.versions(spark, path)) == 2
