"""Approximate distinct counts stay within the stated error of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from retailkit import jobs


def _within(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= max(2, 0.05 * exact) and (approx == 0) == (exact == 0)


def test_retention_approx_close_to_exact(spark, tables_dir):
    exact = {r.cohort_month: r for r in jobs.retention(spark, tables_dir).collect()}
    approx = {r.cohort_month: r for r in jobs.retention_approx(spark, tables_dir).collect()}
    assert set(exact) == set(approx) and exact
    for m, e in exact.items():
        for i in range(4):
            assert _within(approx[m][f"m{i}"], e[f"m{i}"]), (m, i)


def test_campaign_reach_close_to_exact(spark, tables_dir):
    camp = jobs.event_campaign(spark, tables_dir).where(F.col("campaign").isNotNull())
    exact = {r.campaign: r.n for r in camp.groupBy("campaign").agg(F.countDistinct("customer_id").alias("n")).collect()}
    approx = {r.campaign: r.customers for r in jobs.campaign_reach_approx(spark, tables_dir).collect()}
    assert set(exact) == set(approx) and exact
    assert all(_within(approx[c], n) and approx[c] >= 1 for c, n in exact.items())
