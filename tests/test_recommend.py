"""Recommendations: complete, new to the customer, and as good as best sellers; groups get what their members buy."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from helpers import data_root
from retailkit import jobs
from retailkit.operators import recommend
from retailkit.sources.tables import read_tables

CUT = dt.datetime(2025, 10, 1)


def test_recommendations_find_later_purchases(spark):
    root = str(data_root() / "sf0.1")
    t = read_tables(spark, root, ["shop_orders", "order_items", "products"])
    before, after = defaultdict(set), defaultdict(set)
    for r in recommend.purchases(t["shop_orders"], t["order_items"], t["products"]).collect():
        (before if r.ordered_at < CUT else after)[r.customer_id].add(r.product_id)
    got = defaultdict(dict)
    for r in jobs.recommend_products(spark, root).collect():
        got[r.customer_id][r.place] = r.product_id
    assert got.keys() == before.keys()
    assert all(sorted(places) == list(range(1, 11)) and len(set(places.values())) == 10 for places in got.values())
    assert all(before[c].isdisjoint(places.values()) for c, places in got.items())

    buyers = Counter(p for own in before.values() for p in own)
    best = sorted(buyers, key=lambda p: (-buyers[p], p))
    common = {c: [p for p in best[: len(own) + 10] if p not in own][:10] for c, own in before.items()}
    hits = sum(not after[c].isdisjoint(places.values()) for c, places in got.items())
    print("hits", hits, "of best sellers", sum(not after[c].isdisjoint(own) for c, own in common.items()))
    assert hits >= 0.9 * sum(not after[c].isdisjoint(own) for c, own in common.items())


def test_groups_get_their_own_products(spark):
    # Made-up purchases: a large group with best sellers and two small ones, each with products of its own.
    rng, rows = random.Random(3), []
    for group, (customers, skew) in enumerate([(600, 3), (100, 1), (100, 1)]):
        for c in range(customers):
            own = {int(60 * rng.random() ** skew) for _ in range(40)}
            rows += [(group * 1000 + c, group * 1000 + p, CUT) for p in sorted(own, key=lambda _: rng.random())[:5]]
    bought = spark.createDataFrame(rows, "customer_id long, product_id long, ordered_at timestamp_ntz")
    products = spark.createDataFrame([(g * 1000 + p,) for g in range(3) for p in range(60)], "id long")
    got = recommend.recommend_products(bought, products).collect()
    assert len(got) == 8000
    for group in range(3):
        places = [r for r in got if r.customer_id // 1000 == group]
        assert sum(r.product_id // 1000 == group for r in places) >= 0.95 * len(places)


def test_customers_who_have_nearly_everything(spark):
    rows = [(1, p, CUT) for p in range(8)] + [(2, p, CUT) for p in range(10)] + [(3, 0, CUT), (3, 0, CUT)]
    bought = spark.createDataFrame(rows, "customer_id long, product_id long, ordered_at timestamp_ntz")
    products = spark.createDataFrame([(p,) for p in range(10)], "id long")
    got = Counter(r.customer_id for r in recommend.recommend_products(bought, products).collect())
    assert got == {1: 2, 3: 9}
    assert recommend.recommend_products(bought.limit(0), products).count() == 0


def test_tasks_grow_with_the_purchases(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PURCHASES", 10)
    bought = spark.range(370).selectExpr("id % 37 AS customer_id", "id DIV 37 AS product_id", "TIMESTAMP_NTZ '2025-01-01' AS ordered_at")
    got = recommend.recommend_products(bought, spark.range(25))
    assert "hashpartitioning(customer_id" in (plan := got._jdf.queryExecution().executedPlan().toString()) and ", 37), REPARTITION_BY_NUM" in plan
    assert got.count() == 370
