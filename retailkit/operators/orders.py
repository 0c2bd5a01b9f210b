"""Order-level building blocks of the cohort reports.

* ``first_orders``: the cohort anchor of each customer (date range or all time);
* ``paid_orders``: paid orders of cohort customers with their month offset;
* ``order_revenue``: per-order revenue and cost of goods;
* ``order_margin``: paid orders joined to their revenue (the metric orders).

Joins here are many-to-one on unique keys (``order_id`` of the per-order
revenue, ``customer_id`` of the per-customer anchor).  A customer holding a
large share of orders is a skewed key on the many side only, which adaptive
execution splits (skew join) without replicating more than one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.functions.money import cents, line_cost, line_revenue
from retailkit.functions.months import month_offset, month_start
from retailkit.schemas import check_profile

PAID = "paid"


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def first_orders(orders: DataFrame, start=None, end=None) -> DataFrame:
    """Earliest order of any status per customer.

    With ``start``/``end`` (inclusive dates) only orders with
    ``start <= created_at < end + 1 day`` count and the result is
    ``customer_id, first_order_date`` (a date).  Without a range every order
    counts and the result is ``customer_id, first_order_at`` (a timestamp).

    The range predicate compares the raw column with literals, so it is pushed
    into the Parquet scan.  The aggregation is partial (map-side ``min``), so a
    customer with many orders costs one row per map task in the shuffle.
    """
    # customer_id is a required column; stating it keeps this subtree identical
    # wherever it is used, so a plan that needs it twice shares one shuffle.
    rows = orders.where(F.col("created_at").isNotNull() & F.col("customer_id").isNotNull())
    if start is None and end is None:
        return rows.groupBy("customer_id").agg(F.min("created_at").alias("first_order_at"))
    lo = dt.datetime.combine(_as_date(start), dt.time())
    hi = dt.datetime.combine(_as_date(end) + dt.timedelta(days=1), dt.time())
    rows = rows.where((F.col("created_at") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("created_at") < F.lit(hi).cast("timestamp_ntz")))
    return rows.groupBy("customer_id").agg(F.to_date(F.min("created_at")).alias("first_order_date"))


def latest_order_at(orders: DataFrame) -> dt.datetime | None:
    """Creation time of the newest order: the point the data reaches.

    One global aggregation whose single value comes back to the driver, so
    that reports measured against the end of the data get it as a constant.
    """
    return orders.agg(F.max("created_at")).first()[0]


def paid_orders(orders: DataFrame, first: DataFrame, months: str = "wrapped") -> DataFrame:
    """Paid orders (status exactly ``paid``) of the customers in ``first``.

    ``first`` is the output of :func:`first_orders`; its anchor column
    (``first_order_date`` or ``first_order_at``) is carried along.  Orders of
    any date count, also before a cohort range, so offsets can be negative.
    ``months`` picks the offset definition (see ``functions.months``).
    """
    anchor = "first_order_date" if "first_order_date" in first.columns else "first_order_at"
    a = F.col(anchor).cast("timestamp_ntz") if anchor == "first_order_date" else F.col(anchor)
    paid = orders.where(F.col("status") == PAID).select("id", "customer_id", "status", "created_at")
    return paid.join(first, "customer_id", "inner").select(
        "id",
        "customer_id",
        "status",
        "created_at",
        anchor,
        month_start("created_at").alias("order_month"),
        month_offset(a, F.col("created_at"), months).cast("int").alias("months_since_first"),
    )


def order_revenue(items: DataFrame, products: DataFrame, rounded: bool = True) -> DataFrame:
    """Per-order gross revenue after discount and cost of goods.

    Every stored line counts as it is (repeats, odd quantities and prices).
    Lines naming an unknown product drop out (inner join).  Sums are exact;
    with ``rounded`` each is rounded once to cents (``decimal(14,2)``),
    otherwise all digits are kept (``decimal(38,8)`` and ``decimal(38,4)``).

    ``products`` is a catalogue that does not grow with the orders; the join
    is many-to-one and adaptive execution broadcasts it when its measured size
    is under the broadcast threshold, else it is a sort-merge join.
    """
    lines = items.select("order_id", "product_id", "qty", "price", "discount_pct").join(
        products.select(F.col("id").alias("product_id"), "cost"), "product_id", "inner"
    )
    agg = lines.groupBy("order_id").agg(
        F.sum(line_revenue(F.col("qty"), F.col("price"), F.col("discount_pct"))).alias("gross_revenue"),
        F.sum(line_cost(F.col("qty"), F.col("cost"))).alias("cogs"),
    )
    if rounded:
        return agg.select("order_id", cents(F.col("gross_revenue")).alias("gross_revenue"), cents(F.col("cogs")).alias("cogs"))
    return agg.select(
        "order_id",
        F.col("gross_revenue").cast("decimal(38,8)").alias("gross_revenue"),
        F.col("cogs").cast("decimal(38,4)").alias("cogs"),
    )


def order_margin(paid: DataFrame, revenue: DataFrame) -> DataFrame:
    """Paid orders that have a revenue row, with ``gross_margin = revenue - cogs``.

    Orders without priced lines drop out.  With rounded revenue the margin is
    the difference of the two rounded values.
    """
    rev_type = dict(revenue.dtypes)["gross_revenue"]
    if rev_type == "decimal(14,2)":
        margin = (F.col("gross_revenue") - F.col("cogs")).cast("decimal(14,2)")
    else:
        # Subtracting two decimal(38,s) values would exceed 38 digits and cost
        # scale; 22 integer digits are far beyond any order total.
        margin = (
            F.col("gross_revenue").cast("decimal(30,8)") - F.col("cogs").cast("decimal(30,4)")
        ).cast("decimal(38,8)")
    return paid.join(revenue.withColumnRenamed("order_id", "id"), "id", "inner").withColumn(
        "gross_margin", margin
    )


def metric_orders(tables: dict[str, DataFrame], start=None, end=None, profile: str = "postgres", wrap_months: bool = True) -> DataFrame:
    """The metric orders of one profile: paid cohort orders with revenue and margin."""
    check_profile(profile)
    orders = tables["shop_orders"]
    if profile == "postgres":
        first = first_orders(orders, start, end)
        paid = paid_orders(orders, first, "wrapped" if wrap_months else "elapsed")
        rev = order_revenue(tables["order_items"], tables["products"], rounded=True)
    else:
        first = first_orders(orders)
        paid = paid_orders(orders, first, "elapsed" if profile == "mysql" else "calendar")
        rev = order_revenue(tables["order_items"], tables["products"], rounded=False)
    return order_margin(paid, rev)
