"""Properties: batch splits, partitioning, additivity, and plan shape."""

from __future__ import annotations

import datetime as dt
import inspect

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailkit import jobs
from retailkit.operators import orders
from retailkit.operators.history import apply_campaign_events, campaign_history
from retailkit.plans import ltv
from retailkit.schemas import HISTORY_SCHEMA, WEB_EVENTS
from retailkit.sources.tables import read_tables

from helpers import assert_same_rows, data_root, rows_of

# Made-up payloads for generated events, including a JSON null, a payload
# without campaign and a truncated (malformed) one.
PAYLOADS = [
    '{"utm_campaign":"A"}',
    '{"campaign":"B"}',
    '{"utm_campaign":null}',
    '{"page":"/"}',
    '{"utm_campaign":"C"',
    '{"utm_campaign":"A","campaign":"Z"}',
]

events_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 20), st.sampled_from(PAYLOADS)), min_size=1, max_size=12
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events_strategy, cuts=st.lists(st.integers(0, 12), max_size=3))
def test_row_mode_any_consecutive_split_equals_one_history(spark, rows, cuts):
    base = dt.datetime(2025, 1, 1)
    data = [(i + 1, c, base + dt.timedelta(hours=h), p) for i, (c, h, p) in enumerate(rows)]
    full = campaign_history(spark.createDataFrame(data, WEB_EVENTS.schema))
    bounds = sorted({min(c, len(data)) for c in cuts} | {0, len(data)})
    h = spark.createDataFrame([], HISTORY_SCHEMA)
    for lo, hi in zip(bounds, bounds[1:]):
        h = apply_campaign_events(h, spark.createDataFrame(data[lo:hi], WEB_EVENTS.schema), "row")
        h = spark.createDataFrame(h.collect(), HISTORY_SCHEMA)
    assert_same_rows(rows_of(h), rows_of(full))


RETAIL = ["customers", "products", "shop_orders", "order_items", "web_events"]


def test_repartitioning_changes_nothing(spark, tables_dir):
    t = read_tables(spark, tables_dir, RETAIL)
    shuffled = {n: df.repartition(5) for n, df in t.items()}
    for profile in ("postgres", "mysql"):
        assert_same_rows(rows_of(ltv.ltv_by_cohort(shuffled, profile=profile)), rows_of(ltv.ltv_by_cohort(t, profile=profile)))


def test_additive_report_adds_up_to_metric_orders(spark, tables_dir):
    t = read_tables(spark, tables_dir, RETAIL)
    add = ltv.ltv_by_cohort(t, additive=True).agg(F.sum("revenue"), F.sum("margin"), F.sum("orders")).first()
    metrics = orders.metric_orders(t, "2025-01-01", "2025-12-31")
    want = metrics.agg(F.sum("gross_revenue"), F.sum("gross_margin"), F.count("id")).first()
    assert tuple(add) == tuple(want)


def test_report_orders_equal_metric_orders(spark, tables_dir):
    t = read_tables(spark, tables_dir, RETAIL)
    got = ltv.ltv_by_cohort(t).agg(F.sum("orders")).first()[0]
    assert got == orders.metric_orders(t, "2025-01-01", "2025-12-31").count()


ANALYTIC_JOBS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and name not in {
        "stream_campaign_history", "stream_campaign_history_statement", "ingest_events", "stream_event_checks", "stream_daily_sales",
        "load_tables", "materialize_overview", "refresh_overview", "cohort_rollup", "validate_tables",
        "campaign_history", "customer_events_session", "assign_ids",
    }
    and not name.startswith("range_partitions")
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


@pytest.mark.parametrize("name", ANALYTIC_JOBS)
def test_plans_stay_in_the_jvm(name, spark):
    folder = str(data_root() / "sf0.01")
    df = getattr(jobs, name)(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]
    # These jobs read their tables once, into a checkpoint that the plan starts from.  What leads to the
    # whole-cohort reports' checkpoint is seen in the plan of the additive report, which shares it.
    from_checkpoint = name in (
        "campaign_history_by_time", "history_key_violations", "bought_together", "campaign_revenue",
        "ltv_by_cohort", "ltv_by_cohort_mysql", "ltv_by_cohort_sqlserver", "ltv_by_cohort_unwrapped",
    )
    assert ("Scan ExistingRDD" if from_checkpoint else "FileScan parquet") in plan


def test_cohort_range_reaches_the_scan(spark):
    folder = str(data_root() / "sf0.01")
    plan = jobs.first_orders(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), IsNotNull(customer_id), GreaterThanOrEqual(created_at" in plan
