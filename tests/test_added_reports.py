"""Payments reconciliation, campaign conversion and churn on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from retailkit.operators import attribution, orders, payments
from retailkit.plans import ltv
from retailkit.schemas import TABLES

T = dt.datetime
JAN = dt.date(2025, 1, 1)


def _df(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def shop(spark):
    """Four customers, orders in several states (one with a dirty status), lines and events."""
    return {
        "customers": _df(spark, "customers", [(i, None, T(2024, 1, 1)) for i in (1, 2, 3, 4)]),
        "products": _df(spark, "products", [(10, D("3.50")), (11, D("1.20"))]),
        "shop_orders": _df(spark, "shop_orders", [
            (100, 1, "paid", T(2025, 1, 10)),
            (101, 1, "paid", T(2025, 2, 14)),
            (102, 2, "refunded", T(2025, 1, 20)),
            (103, 2, "paid", T(2025, 3, 1)),  # no order line
            (104, 3, "pending", T(2025, 5, 5)),
            (105, 3, "PAID", T(2025, 6, 1)),  # not exactly "paid"
            (106, 3, "paid", T(2025, 4, 1)),
        ]),
        "order_items": _df(spark, "order_items", [
            (100, 10, 2, D("9.90"), D("0.05")),
            (101, 11, 1, D("4.50"), D("0.00")),
            (102, 10, 3, D("9.50"), D("0.10")),
            (106, 11, 2, D("4.50"), None),
        ]),
        "payments": _df(spark, "payments", [
            (100, D("10.00"), T(2025, 1, 10, 10)),
            (100, D("8.81"), T(2025, 1, 11, 9)),
            (101, D("5.00"), T(2025, 2, 14, 12)),
            (102, D("25.65"), T(2025, 1, 20, 8)),
            (102, D("-25.65"), T(2025, 1, 25)),
            (103, D("7.00"), T(2025, 3, 1, 1)),
            (103, D("3.00"), T(2025, 3, 1, 1)),  # same time, other amount
            (104, D("1.00"), T(2025, 5, 5, 1)),
            (105, D("2.00"), T(2025, 6, 1, 1)),
            (999, D("2.00"), T(2025, 6, 1, 1)),  # unknown order
        ]),
        "web_events": _df(spark, "web_events", [
            (1, 1, T(2025, 1, 5), '{"utm_campaign":"Launch"}'),
            (2, 2, T(2025, 3, 1), '{"campaign":"PromoA"}'),
            (3, 3, T(2025, 5, 1), '{"utm_campaign":"Launch"}'),
            (4, 4, T(2025, 1, 1), '{"utm_campaign":null}'),
            (5, 9, T(2025, 1, 1), '{"utm_campaign":"Launch"}'),  # unknown customer
            (6, 1, T(2025, 6, 1), '{"utm_campaign":"Later"}'),
            (6, 1, T(2025, 6, 1), '{"utm_campaign":"Later"}'),  # redelivered copy
        ]),
    }


def test_payments_reconciliation(spark):
    t = shop(spark)
    rev = orders.order_revenue(t["order_items"], t["products"])
    got = [tuple(r) for r in payments.payments_reconciliation(t["shop_orders"], t["payments"], rev).orderBy("order_id").collect()]
    assert got == [
        (100, 1, "paid", D("18.81"), 2, D("18.81"), D("0.00"), T(2025, 1, 10, 10), T(2025, 1, 11, 9)),
        (101, 1, "paid", D("4.50"), 1, D("5.00"), D("0.50"), T(2025, 2, 14, 12), T(2025, 2, 14, 12)),
        (102, 2, "refunded", D("25.65"), 2, D("0.00"), D("-25.65"), T(2025, 1, 20, 8), T(2025, 1, 25)),
        (103, 2, "paid", None, 2, D("10.00"), D("10.00"), T(2025, 3, 1, 1), T(2025, 3, 1, 1)),
        (106, 3, "paid", D("9.00"), 0, D("0.00"), D("-9.00"), None, None),
    ]


def test_campaign_conversion(spark):
    t = shop(spark)
    got = {r.campaign: (r.customers, r.converted) for r in attribution.campaign_conversion(t["customers"], t["web_events"], t["shop_orders"]).collect()}
    # Customer 1 orders after its touch, customer 2 at the very instant of it;
    # customer 3's only paid order precedes its touch; customer 4's first
    # touch has a JSON null value and no order; customer 9 is unknown.
    assert got == {"Launch": (2, 1), "PromoA": (1, 1), None: (1, 0)}


def test_churned_customers(spark):
    t = shop(spark)
    # May 31 minus three months is the last day of February.
    got = [tuple(r) for r in ltv.churned_customers(t, T(2025, 5, 31, 12)).orderBy("customer_id").collect()]
    assert got == [(1, JAN, 2, T(2025, 2, 14), "Launch"), (2, JAN, 0, None, "PromoA")]
    # An order exactly at the cutoff keeps the customer active.
    got = [tuple(r) for r in ltv.churned_customers(t, T(2025, 5, 14)).collect()]
    assert got == [(2, JAN, 0, None, "PromoA")]


def test_latest_order_at(spark):
    assert orders.latest_order_at(shop(spark)["shop_orders"]) == T(2025, 6, 1)
