"""Cohort lifetime-value reports, per-customer value, RFM and the rollup.

Plan shape (all profiles):

1. metric orders = paid cohort orders joined to per-order revenue
   (shuffles on ``order_id`` and ``customer_id``);
2. one partial aggregation to *customer grain*: order count, revenue,
   margin, last order and one retention flag per month offset;
3. customer-grain left joins on ``customer_id`` with the attribution and the
   referral counts (all inputs unique on the key, so the joins are 1:1 and
   reuse one hash partitioning);
4. one grouping to the report grain; month-grain values (revenue, moving
   average, retention) are sums over the grouped rows, which hold at most
   months x campaigns x referral-count rows, and the month frame (at most one
   row per calendar month, a bound set by the calendar rather than the data)
   is broadcast back.

The grain of the default report is (cohort month, campaign, direct referrals,
indirect referrals) and its revenue, margin, averages and retention are
whole-cohort values repeated on every row of the month, as the original report
defines them.  ``additive=True`` gives one row per (month, campaign) whose
measures belong to that group alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailkit.functions.money import cents, exact_mean
from retailkit.operators.attribution import attribute_campaign, first_touch
from retailkit.operators.cohorts import RETENTION_MONTHS, cohorts
from retailkit.operators.orders import first_orders, metric_orders
from retailkit.operators.referrals import referral_closure, referral_influence
from retailkit.schemas import LTV_COLUMNS, check_profile
from retailkit.session import checkpoint_dir

DEFAULT_START = "2025-01-01"
DEFAULT_END = "2025-12-31"


def _cohort_customers(tables, start, end, profile):
    orders = tables["shop_orders"]
    first = first_orders(orders, start, end) if profile == "postgres" else first_orders(orders)
    return cohorts(first)


def customer_metrics(metrics: DataFrame, months: int = RETENTION_MONTHS) -> DataFrame:
    """Metric orders reduced to one row per customer (partial aggregation).

    Grouping by ``customer_id`` alone (the cohort month is an aggregate of the
    anchor, which is the same on all of a customer's rows) leaves the result
    hash-partitioned on ``customer_id``, so the customer-grain joins that
    follow reuse that partitioning.  ``f0..f3`` flag a metric order at that
    month offset; they give retention as counts of flagged customers without
    a second distinct pass.
    """
    anchor = "first_order_date" if "first_order_date" in metrics.columns else "first_order_at"
    return metrics.groupBy("customer_id").agg(
        F.min(F.trunc(anchor, "month")).alias("cohort_month"),
        F.count("id").alias("n_orders"),
        F.sum("gross_revenue").alias("revenue"),
        F.sum("gross_margin").alias("margin"),
        F.max("created_at").alias("last_order_at"),
        *[F.coalesce(F.max(F.col("months_since_first") == i), F.lit(False)).alias(f"f{i}") for i in range(months)],
    )


def _influence(customers: DataFrame) -> DataFrame:
    return referral_influence(referral_closure(customers)).withColumnRenamed("root_id", "customer_id")


def _final_types(df: DataFrame) -> DataFrame:
    money = {"revenue", "margin", "rev_ma3", "mar_ma3"}
    cols = []
    for c in LTV_COLUMNS:
        if c in money:
            cols.append(F.col(c).cast("decimal(14,2)").alias(c))
        elif c in ("cohort_month", "campaign"):
            cols.append(F.col(c))
        else:
            cols.append(F.col(c).cast("int").alias(c))
    return df.select(*cols)


def customer_rows(
    tables: dict[str, DataFrame], start=DEFAULT_START, end=DEFAULT_END, profile: str = "postgres", wrap_months: bool = True, influence: DataFrame | None = None
) -> DataFrame:
    """One row per cohort customer with all that the report needs of it.

    ``influence`` holds the customers' referral counts if they are known already.
    """
    cust = customer_metrics(metric_orders(tables, start, end, profile, wrap_months))
    cohort = _cohort_customers(tables, start, end, profile)
    attribution = attribute_campaign(tables["customers"], tables["web_events"], profile)
    influence = _influence(tables["customers"]) if influence is None else influence
    return (
        cohort.join(cust.drop("cohort_month"), "customer_id", "left")
        .join(attribution, "customer_id", "left")
        .join(influence, "customer_id", "left")
        .withColumn("campaign", F.when(F.col("n_orders").isNotNull(), F.col("campaign")))
    )


def report_of(customers: DataFrame, profile: str = "postgres", additive: bool = False) -> DataFrame:
    """The report over :func:`customer_rows`."""
    out = _additive(customers) if additive else _whole_cohort(customers)
    campaign = F.col("campaign").asc_nulls_last() if profile == "postgres" else F.col("campaign").asc_nulls_first()
    return _final_types(out).orderBy(F.col("cohort_month").asc_nulls_last(), campaign, "direct_refs", "indirect_refs")


def ltv_by_cohort(
    tables: dict[str, DataFrame],
    start=DEFAULT_START,
    end=DEFAULT_END,
    profile: str = "postgres",
    wrap_months: bool = True,
    additive: bool = False,
) -> DataFrame:
    """The cohort lifetime-value report (14 columns, see ``schemas.LTV_COLUMNS``).

    ``profile``: ``postgres`` uses the ``start``/``end`` cohort range, a date
    anchor, wrapped month offsets, per-order rounding and first-touch
    attribution, NULL campaigns last; ``mysql`` and ``sqlserver`` use all-time
    cohorts, a timestamp anchor, elapsed or calendar offsets, exact per-order
    sums and smallest-campaign attribution, NULL campaigns first.
    ``wrap_months=False`` stops the wrap of offsets at twelve (``postgres``).
    """
    check_profile(profile)
    return report_of(customer_rows(tables, start, end, profile, wrap_months), profile, additive)


def _sold_rank(order_key: Column, sold: Column, partition: tuple[str, ...] = ()) -> Column:
    """1, 2, ... over the rows that have a metric order, in ``order_key`` order; NULL otherwise.

    Unsold rows sort after all sold ones, so they never shift a sold rank.
    """
    w = Window.partitionBy(*partition).orderBy(F.when(sold, order_key).asc_nulls_last())
    return F.when(sold, F.dense_rank().over(w))


def _trailing_mean(value: str, rank: str, scale: int, partition: tuple[str, ...] = ()) -> Column:
    """Mean of ``value`` summed over the ranks ``rank-2 .. rank``; NULL without a rank."""
    w = Window.partitionBy(*partition).orderBy(rank).rangeBetween(-2, 0)
    n = F.least(F.col(rank), F.lit(3))
    return F.when(F.col(rank).isNotNull(), exact_mean(F.sum(value).over(w), n, scale))


def _whole_cohort(base: DataFrame) -> DataFrame:
    """Report grain with whole-cohort month values repeated on each row.

    One aggregation of the customer frame gives, per report row, the customer
    and order counts plus that row's share of revenue, margin and retention
    (every customer belongs to exactly one row).  These rows are checkpointed,
    then summed to months.  Ranks and moving averages run over the months, of
    which the calendar bounds the number, and are broadcast back to the rows.
    """
    checkpoint_dir(base.sparkSession)
    flags = [f"m{i}" for i in range(RETENTION_MONTHS)]
    grouped = base.groupBy("cohort_month", "campaign", "direct_refs", "indirect_refs").agg(
        F.count("n_orders").alias("customers"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("margin"), F.lit(0)).alias("margin"),
        *[F.count_if(F.coalesce(F.col(f"f{i}"), F.lit(False))).alias(m) for i, m in enumerate(flags)],
    ).checkpoint()
    scale = max(grouped.schema["revenue"].dataType.scale, grouped.schema["margin"].dataType.scale)
    months = grouped.groupBy("cohort_month").agg(*(F.sum(c).alias(c) for c in ("customers", "revenue", "margin", *flags)))
    months = months.withColumn("_rank", _sold_rank(F.col("cohort_month"), F.col("customers") > 0)).select(
        "cohort_month",
        cents(F.col("revenue")).alias("revenue"),
        cents(F.col("margin")).alias("margin"),
        _trailing_mean("revenue", "_rank", scale).alias("rev_ma3"),
        _trailing_mean("margin", "_rank", scale).alias("mar_ma3"),
        *flags,
    )
    rows = grouped.select(
        "cohort_month",
        "campaign",
        "customers",
        "orders",
        F.coalesce(F.col("direct_refs"), F.lit(0)).alias("direct_refs"),
        F.coalesce(F.col("indirect_refs"), F.lit(0)).alias("indirect_refs"),
    )
    return rows.join(F.broadcast(months), "cohort_month")


def _additive(base: DataFrame) -> DataFrame:
    """One row per (month, campaign) with measures of that group alone.

    The moving average runs per campaign over its rows that have a metric
    order, as one window chain on the grouped result.
    """
    grouped = base.groupBy("cohort_month", "campaign").agg(
        F.count("n_orders").alias("customers"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("_rev"),
        F.coalesce(F.sum("margin"), F.lit(0)).alias("_mar"),
        *[F.count_if(F.coalesce(F.col(f"f{i}"), F.lit(False))).alias(f"m{i}") for i in range(RETENTION_MONTHS)],
        F.coalesce(F.sum("direct_refs"), F.lit(0)).alias("direct_refs"),
        F.coalesce(F.sum("indirect_refs"), F.lit(0)).alias("indirect_refs"),
    )
    scale = max(grouped.schema["_rev"].dataType.scale, grouped.schema["_mar"].dataType.scale)
    ranked = grouped.withColumn("_rank", _sold_rank(F.col("cohort_month"), F.col("customers") > 0, ("campaign",)))
    return ranked.select(
        "cohort_month",
        "campaign",
        "customers",
        "orders",
        cents(F.col("_rev")).alias("revenue"),
        cents(F.col("_mar")).alias("margin"),
        _trailing_mean("_rev", "_rank", scale, ("campaign",)).alias("rev_ma3"),
        _trailing_mean("_mar", "_rank", scale, ("campaign",)).alias("mar_ma3"),
        *[F.col(f"m{i}") for i in range(RETENTION_MONTHS)],
        "direct_refs",
        "indirect_refs",
    )


def customer_value(tables: dict[str, DataFrame], start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per customer with a metric order: cohort, orders, spend, margin,
    last order, first-touch campaign and referral counts."""
    metrics = metric_orders(tables, start, end, "postgres")
    cust = customer_metrics(metrics)
    ft = first_touch(tables["customers"], tables["web_events"])
    inf = _influence(tables["customers"])
    out = cust.join(ft, "customer_id", "left").join(inf, "customer_id", "left")
    return out.select(
        "customer_id",
        "cohort_month",
        F.col("n_orders").cast("bigint").alias("orders"),
        F.col("revenue").cast("decimal(24,2)").alias("revenue"),
        F.col("margin").cast("decimal(24,2)").alias("margin"),
        "last_order_at",
        "campaign",
        F.coalesce(F.col("direct_refs"), F.lit(0)).cast("bigint").alias("direct_refs"),
        F.coalesce(F.col("indirect_refs"), F.lit(0)).cast("bigint").alias("indirect_refs"),
    )


CHURN_MONTHS = 3  # months without a metric order after which a customer counts as churned


def churned_customers(tables: dict[str, DataFrame], as_of, months: int = CHURN_MONTHS, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Cohort customers without a metric order in the ``months`` months up to ``as_of``.

    Columns: ``customer_id, cohort_month, orders`` (metric orders ever, 0 when
    none), ``last_order_at`` (the latest metric order, NULL when none) and
    ``campaign`` (first touch).  A customer is churned when it has no metric
    order or its latest one was created before ``as_of`` minus ``months``
    calendar months (a day past the end of a shorter month becomes its last
    day).  Metric orders are reduced to one row per customer by a partial
    aggregation before the one-to-one joins on ``customer_id``.
    """
    cohort = _cohort_customers(tables, start, end, "postgres")
    per = metric_orders(tables, start, end, "postgres").groupBy("customer_id").agg(
        F.count("id").alias("orders"), F.max("created_at").alias("last_order_at")
    )
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_ym_interval(F.lit(0), F.lit(months))
    lapsed = cohort.join(per, "customer_id", "left").where(F.col("last_order_at").isNull() | (F.col("last_order_at") < cutoff))
    ft = first_touch(tables["customers"], tables["web_events"])
    return lapsed.join(ft, "customer_id", "left").select(
        "customer_id",
        "cohort_month",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        "last_order_at",
        "campaign",
    )


def rfm(metrics: DataFrame, attribution: DataFrame) -> DataFrame:
    """Frequency, recency and monetary value per customer with its campaign; no scoring."""
    per = metrics.groupBy("customer_id").agg(
        F.count("id").cast("bigint").alias("freq"),
        F.max("created_at").alias("recency_date"),
        F.sum("gross_revenue").cast("decimal(14,2)").alias("monetary"),
    )
    return per.join(attribution, "customer_id", "left").select("customer_id", "freq", "recency_date", "monetary", "campaign")


def cohort_rollup(overview: DataFrame, with_level: bool = False) -> DataFrame:
    """Revenue and margin summed per (month, campaign), per month and overall.

    Over the default report the sums add whole-cohort values repeated on each
    row, so they over-count; that is kept.  The grand total has a row (of NULLs)
    also for an empty input.
    ``with_level`` adds ``level`` 0/1/2 so that a NULL-campaign group and a
    month subtotal stay apart.
    """
    sums = [F.sum(c).cast("decimal(24,2)").alias(c) for c in ("revenue", "margin")]
    level = F.when(F.grouping_id() == 3, 2).otherwise(F.grouping_id()).cast("int")
    out = overview.rollup("cohort_month", "campaign").agg(level.alias("level"), *sums)
    # The overview is computed once; a row of NULLs stands for the grand total of an empty one.
    nothing = overview.sparkSession.range(1).select(
        F.lit(None).cast("date"), F.lit(None).cast("string"), F.lit(2), *[F.lit(None).cast("decimal(24,2)")] * 2
    )
    out = out.union(nothing).groupBy("cohort_month", "campaign", "level").agg(*sums)
    out = out.orderBy(F.col("cohort_month").asc_nulls_last(), F.col("campaign").asc_nulls_last(), "level")
    cols = ["cohort_month", "campaign", "level", "revenue", "margin"] if with_level else ["cohort_month", "campaign", "revenue", "margin"]
    return out.select(*cols)
