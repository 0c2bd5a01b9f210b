"""Payments against order revenue.

Payments are recorded apart from the order lines, in one or more
instalments, and nothing ties their amounts to the line totals; the
reconciliation sets the two side by side per order so that differences
(partial payments, refunds, overpayments, duplicate instalments) show up.

Both sides are reduced to one row per order before they meet: the payments by
a partial aggregation on ``order_id`` and the revenue by the per-order line
sum.  Each result is hash-partitioned on ``order_id``, which is unique, so the
joins are one-to-one, never skewed, and only the orders side is shuffled to
meet them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECONCILED_STATUSES = ("paid", "refunded")  # order states whose payments are reconciled


def payment_totals(payments: DataFrame) -> DataFrame:
    """``order_id, payments, paid_amount, first_paid_at, last_paid_at`` per order.

    Every stored payment row counts, including instalments sharing a time and
    negative amounts; the sum is exact.
    """
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(22,2)").alias("paid_amount"),
        F.min("paid_at").alias("first_paid_at"),
        F.max("paid_at").alias("last_paid_at"),
    )


def payments_reconciliation(orders: DataFrame, payments: DataFrame, revenue: DataFrame) -> DataFrame:
    """One row per order whose status is exactly ``paid`` or ``refunded``.

    Columns: ``order_id, customer_id, status, revenue`` (the order's revenue
    rounded to cents, NULL without priced lines), ``payments`` (number of
    payment rows, 0 without any), ``paid_amount`` (their exact sum, 0 without
    any), ``difference`` (paid amount minus revenue, a missing revenue taken
    as 0), ``first_paid_at`` and ``last_paid_at``.  ``revenue`` is the output
    of :func:`retailkit.operators.orders.order_revenue`.
    """
    o = orders.where(F.col("status").isin(*RECONCILED_STATUSES)).select(
        F.col("id").alias("order_id"), "customer_id", "status"
    )
    rev = revenue.select("order_id", F.col("gross_revenue").alias("revenue"))
    joined = o.join(payment_totals(payments), "order_id", "left").join(rev, "order_id", "left")
    paid = F.coalesce(F.col("paid_amount"), F.lit(0).cast("decimal(22,2)"))
    return joined.select(
        "order_id",
        "customer_id",
        "status",
        "revenue",
        F.coalesce(F.col("payments"), F.lit(0)).alias("payments"),
        paid.alias("paid_amount"),
        (paid - F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(14,2)"))).cast("decimal(23,2)").alias("difference"),
        "first_paid_at",
        "last_paid_at",
    )


def refunds_by_cohort(cohort: DataFrame, orders: DataFrame, payments: DataFrame, revenue: DataFrame) -> DataFrame:
    """Refunds of each cohort month beside its paid revenue.

    Columns: ``cohort_month, refunded_orders, refunded_revenue, net_payments``
    (of the refunded orders, negative amounts subtracting) and ``paid_revenue``.
    ``cohort`` has one row per customer.  A month without refunds has zeros.
    Refunded and paid orders are read and joined to their revenue once.
    """
    o = orders.where(F.col("status").isin(*RECONCILED_STATUSES)).select(F.col("id").alias("order_id"), "customer_id", "status")
    rev = revenue.select("order_id", "gross_revenue")
    refunded = F.col("status") == "refunded"
    valued = o.join(rev, "order_id", "left").join(payment_totals(payments).select("order_id", "paid_amount"), "order_id", "left")
    per_customer = valued.groupBy("customer_id").agg(
        F.count_if(refunded).alias("refunded_orders"),
        F.sum(F.when(refunded, F.col("gross_revenue"))).alias("refunded_revenue"),
        F.sum(F.when(refunded, F.col("paid_amount"))).alias("net_payments"),
        F.sum(F.when(~refunded, F.col("gross_revenue"))).alias("paid_revenue"),
    )
    money = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(24,2)").alias(c) for c in ("refunded_revenue", "net_payments", "paid_revenue")]
    count = F.coalesce(F.sum("refunded_orders"), F.lit(0)).cast("bigint").alias("refunded_orders")
    return cohort.join(per_customer, "customer_id", "left").groupBy("cohort_month").agg(count, *money)
