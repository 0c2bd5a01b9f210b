"""Cohort assignment, retention, cohort revenue and its moving average.

A cohort is the month of a customer's first order.  Everything here works on
customer- or month-grain frames: per-customer work is a partial aggregation
(map-side combine, safe for heavy customers) and per-month frames are tiny
(at most one row per calendar month of the data), so the moving-average
window over a single partition is bounded by the calendar, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailkit.functions.money import exact_mean
from retailkit.functions.months import month_start

RETENTION_MONTHS = 4  # offsets 0..3 reported as m0..m3
HLL_LG_K = 14  # log2 of HyperLogLog buckets for approximate distinct counts


def cohorts(first: DataFrame) -> DataFrame:
    """``customer_id, cohort_month`` from a first-order frame (date or timestamp anchor)."""
    anchor = "first_order_date" if "first_order_date" in first.columns else "first_order_at"
    return first.select("customer_id", month_start(anchor).alias("cohort_month"))


def cohort_orders(metrics: DataFrame) -> DataFrame:
    """Metric orders tagged with their customer's cohort month.

    The metric orders already carry the customer's first-order anchor (they
    were joined to it to compute the month offset), so the cohort month is a
    projection of that column rather than a second join with the cohorts.
    """
    anchor = "first_order_date" if "first_order_date" in metrics.columns else "first_order_at"
    return metrics.select(
        month_start(anchor).alias("cohort_month"),
        "customer_id",
        F.col("id").alias("order_id"),
        "months_since_first",
        "gross_revenue",
        "gross_margin",
    )


def retention(cohort_orders_df: DataFrame, months: int = RETENTION_MONTHS, approx: bool = False, offset_col: str = "months_since_first") -> DataFrame:
    """Distinct buying customers per cohort month at offsets ``0 .. months-1``.

    Exact mode first reduces to distinct ``(cohort_month, customer, offset)``
    triples (one partial aggregation), then counts per month.  Approximate
    mode keeps one HyperLogLog sketch per month and offset (``lg_k`` 14:
    about 0.8% relative error, exact for small counts), whose size is fixed
    however many orders there are, so only sketches cross the shuffle; an
    offset with no buyer is 0.
    """
    # Out-of-range offsets become NULL rather than being filtered, so a month
    # whose orders all fall outside 0..months-1 still gets its row of zeros.
    k = F.when(F.col(offset_col).between(0, months - 1), F.col(offset_col))
    rows = cohort_orders_df.select("cohort_month", "customer_id", k.alias("k"))
    if approx:
        aggs = [
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("k") == i, F.col("customer_id")), HLL_LG_K)), F.lit(0))
            .cast("bigint")
            .alias(f"m{i}")
            for i in range(months)
        ]
        return rows.groupBy("cohort_month").agg(*aggs)
    triples = rows.distinct()
    return triples.groupBy("cohort_month").agg(
        *[F.count_if(F.col("k") == i).cast("int").alias(f"m{i}") for i in range(months)]
    )


def cohort_revenue(cohort_orders_df: DataFrame) -> DataFrame:
    """Lifetime revenue and margin per cohort month (exact sums)."""
    return cohort_orders_df.groupBy("cohort_month").agg(
        F.sum("gross_revenue").alias("revenue"), F.sum("gross_margin").alias("margin")
    )


def moving_average(rev: DataFrame, n: int = 3, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Mean of each row's revenue and margin with up to ``n - 1`` rows before it.

    Rows are counted, not months: a month without a row is skipped by the
    frame.  Means are exact and rounded half away from zero to cents.  The
    window has no partition key by default: its input has one row per cohort
    month, which the calendar bounds.  ``n`` is at most 9, so that means stay exact.
    """
    if not 1 <= n <= 9:
        raise ValueError("n must lie between 1 and 9")
    w = Window.partitionBy(*partition_by).orderBy("cohort_month").rowsBetween(-(n - 1), 0)
    scale = max(_scale(rev, "revenue"), _scale(rev, "margin"))
    cnt = F.count(F.lit(1)).over(w)
    return rev.withColumns(
        {
            "rev_ma3": exact_mean(F.sum("revenue").over(w), cnt, scale),
            "mar_ma3": exact_mean(F.sum("margin").over(w), cnt, scale),
        }
    )


def _scale(df: DataFrame, col: str) -> int:
    t = df.schema[col].dataType
    return getattr(t, "scale", 0)
