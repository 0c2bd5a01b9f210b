"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every job reads the stored tables (``{root}/{name}.parquet``) under their
declared schemas and returns a lazy DataFrame; nothing is collected.  The
parameters the reports are defined with (the 2025 cohort range, the example
customer, the reference date of open projects) are the defaults below and can
be changed by calling the underlying operators directly.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.operators import (
    attribution, baskets, cohorts, credit, forecast, history, orders, payments, portfolio, quality, recommend, referrals, sales, sequence, visibility, visits,
)
from retailkit.plans import history_store, ltv, valid_load
from retailkit.schemas import TABLES
from retailkit.sources import partitions, snapshots, storage, versions
from retailkit.sources.tables import distinct_events, read_table, read_tables
from retailkit.streaming import jobs as streaming_jobs

COHORT_START = "2025-01-01"
COHORT_END = "2025-12-31"

_RETAIL = ["customers", "products", "shop_orders", "order_items", "web_events"]


def _tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    return read_tables(spark, root, names or _RETAIL)


# Campaign of each event and attribution per customer -------------------------


def event_campaign(spark: SparkSession, root: str) -> DataFrame:
    return attribution.event_campaign(read_table(spark, root, "web_events"), "postgres")


def event_campaign_mysql(spark: SparkSession, root: str) -> DataFrame:
    return attribution.event_campaign(read_table(spark, root, "web_events"), "mysql")


def event_campaign_sqlserver(spark: SparkSession, root: str) -> DataFrame:
    return attribution.event_campaign(read_table(spark, root, "web_events"), "sqlserver")


def first_touch(spark: SparkSession, root: str) -> DataFrame:
    return attribution.first_touch(read_table(spark, root, "customers"), read_table(spark, root, "web_events"))


def min_campaign(spark: SparkSession, root: str) -> DataFrame:
    return attribution.min_campaign(read_table(spark, root, "customers"), read_table(spark, root, "web_events"), "mysql")


def campaign_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    return attribution.campaign_reach_approx(read_table(spark, root, "web_events"))


def current_campaign(spark: SparkSession, root: str) -> DataFrame:
    return attribution.current_campaign(read_table(spark, root, "web_events"))


# Orders, revenue and cohorts ---------------------------------------------------


def first_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.first_orders(read_table(spark, root, "shop_orders"), COHORT_START, COHORT_END)


def first_orders_all_time(spark: SparkSession, root: str) -> DataFrame:
    return orders.first_orders(read_table(spark, root, "shop_orders"))


def paid_orders(spark: SparkSession, root: str) -> DataFrame:
    o = read_table(spark, root, "shop_orders")
    return orders.paid_orders(o, orders.first_orders(o, COHORT_START, COHORT_END), "wrapped")


def paid_orders_mysql(spark: SparkSession, root: str) -> DataFrame:
    o = read_table(spark, root, "shop_orders")
    return orders.paid_orders(o, orders.first_orders(o), "elapsed")


def paid_orders_sqlserver(spark: SparkSession, root: str) -> DataFrame:
    o = read_table(spark, root, "shop_orders")
    return orders.paid_orders(o, orders.first_orders(o), "calendar")


def order_revenue(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_revenue(read_table(spark, root, "order_items"), read_table(spark, root, "products"), rounded=True)


def order_revenue_unrounded(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_revenue(read_table(spark, root, "order_items"), read_table(spark, root, "products"), rounded=False)


def order_margin(spark: SparkSession, root: str) -> DataFrame:
    return orders.metric_orders(_tables(spark, root), COHORT_START, COHORT_END, "postgres")


def cohorts_2025(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohorts(orders.first_orders(read_table(spark, root, "shop_orders"), COHORT_START, COHORT_END))


def cohort_orders(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_orders(order_margin(spark, root))


def retention(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.retention(cohort_orders(spark, root))


def retention_approx(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.retention(cohort_orders(spark, root), approx=True)


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    rev = cohorts.cohort_revenue(cohort_orders(spark, root))
    return rev.select("cohort_month", rev.revenue.cast("decimal(24,2)").alias("revenue"), rev.margin.cast("decimal(24,2)").alias("margin"))


def cohort_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.moving_average(cohort_revenue(spark, root))


def rfm(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    metrics = orders.metric_orders(t, COHORT_START, COHORT_END, "postgres")
    return ltv.rfm(metrics, attribution.first_touch(t["customers"], t["web_events"]))


def customer_value(spark: SparkSession, root: str) -> DataFrame:
    return ltv.customer_value(_tables(spark, root), COHORT_START, COHORT_END)


def churned_customers(spark: SparkSession, root: str) -> DataFrame:
    """2025-cohort customers without a metric order in the last three months of the data."""
    t = _tables(spark, root)
    return ltv.churned_customers(t, orders.latest_order_at(t["shop_orders"]), ltv.CHURN_MONTHS, COHORT_START, COHORT_END)


def campaign_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, ["customers", "web_events", "shop_orders"])
    return attribution.campaign_conversion(t["customers"], t["web_events"], t["shop_orders"])


def payments_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, ["shop_orders", "payments", "order_items", "products"])
    revenue = orders.order_revenue(t["order_items"], t["products"], rounded=True)
    return payments.payments_reconciliation(t["shop_orders"], t["payments"], revenue)


def refunds_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Refunded orders, their revenue and net payments per 2025 cohort month, beside the paid revenue."""
    t = _tables(spark, root, ["shop_orders", "payments", "order_items", "products"])
    revenue = orders.order_revenue(t["order_items"], t["products"])
    return payments.refunds_by_cohort(cohorts_2025(spark, root), t["shop_orders"], t["payments"], revenue)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products in one paid order, with their lift over chance."""
    return baskets.bought_together(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_items"))


def customer_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits of every customer, with the campaign that brought them and the paid orders they led to."""
    return visits.customer_visits(read_table(spark, root, "web_events"), read_table(spark, root, "shop_orders"))


def sales_facts(spark: SparkSession, root: str) -> DataFrame:
    """Store every sold line, unusable ones in quarantine, and return the usable ones."""
    t = _tables(spark, root, ["shop_orders", "order_items", "products"])
    path = versions.new_location(spark, "sales_facts")
    sales.write_sales(sales.sold_lines(t["shop_orders"], t["order_items"], t["products"]), path)
    return sales.read_facts(spark, path)


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """What each product sells and earns, and the share of revenue that it and better ones bring."""
    return sales.product_sales(sales_facts(spark, root), read_table(spark, root, "products"))


def _paid_revenue(spark: SparkSession, root: str) -> DataFrame:
    """``customer_id, created_at, gross_revenue, cogs`` of every paid order with priced lines."""
    t = _tables(spark, root, ["shop_orders", "order_items", "products"])
    paid = t["shop_orders"].where(F.col("status") == orders.PAID).select(F.col("id").alias("order_id"), "customer_id", "created_at")
    return paid.join(orders.order_revenue(t["order_items"], t["products"]), "order_id").drop("order_id")


def campaign_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and margin of every campaign, from the orders of customers who were in it when ordering."""
    return credit.campaign_revenue(read_table(spark, root, "web_events"), _paid_revenue(spark, root))


def customer_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Revenue expected from each customer in the last quarter of 2025, beside what came."""
    sold = _paid_revenue(spark, root).where("created_at IS NOT NULL")
    return forecast.customer_value_forecast(sold, dt.date(2025, 10, 1), dt.date(2025, 12, 31))


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for every customer that it had not bought by the last quarter of 2025."""
    t = _tables(spark, root, ["shop_orders", "order_items", "products"])
    bought = recommend.purchases(t["shop_orders"], t["order_items"], t["products"]).where(F.col("ordered_at") < F.lit(dt.datetime(2025, 10, 1)).cast("timestamp_ntz"))
    return recommend.recommend_products(bought, t["products"])


# Referrals --------------------------------------------------------------------


def referral_networks(spark: SparkSession, root: str) -> DataFrame:
    """Customers joined by referrals at any distance, with their origin and revenue."""
    spending = _paid_revenue(spark, root).groupBy("customer_id").agg(F.sum("gross_revenue").alias("revenue"))
    return referrals.referral_networks(read_table(spark, root, "customers"), spending)


def referral_closure(spark: SparkSession, root: str) -> DataFrame:
    return referrals.referral_closure(read_table(spark, root, "customers"))


def referral_influence(spark: SparkSession, root: str) -> DataFrame:
    return referrals.referral_influence(referral_closure(spark, root))


# Cohort lifetime-value reports -----------------------------------------------


def ltv_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return ltv.ltv_by_cohort(_tables(spark, root), COHORT_START, COHORT_END, "postgres")


def ltv_by_cohort_mysql(spark: SparkSession, root: str) -> DataFrame:
    return ltv.ltv_by_cohort(_tables(spark, root), profile="mysql")


def ltv_by_cohort_sqlserver(spark: SparkSession, root: str) -> DataFrame:
    return ltv.ltv_by_cohort(_tables(spark, root), profile="sqlserver")


def ltv_by_cohort_additive(spark: SparkSession, root: str) -> DataFrame:
    return ltv.ltv_by_cohort(_tables(spark, root), COHORT_START, COHORT_END, "postgres", additive=True)


def ltv_by_cohort_unwrapped(spark: SparkSession, root: str) -> DataFrame:
    return ltv.ltv_by_cohort(_tables(spark, root), COHORT_START, COHORT_END, "postgres", wrap_months=False)


def cohort_rollup_additive(spark: SparkSession, root: str) -> DataFrame:
    return ltv.cohort_rollup(ltv_by_cohort_additive(spark, root), with_level=True)


# Campaign history -----------------------------------------------------------


def _stored_history(spark: SparkSession, history: DataFrame, name: str) -> DataFrame:
    base = versions.new_location(spark, name)
    history_store.write_history(history, base, 0)
    return history_store.read_history(spark, base)


def campaign_history(spark: SparkSession, root: str) -> DataFrame:
    """Build the history in arrival order, store it, and return the stored rows."""
    h = history.campaign_history(read_table(spark, root, "web_events"), order_by="id")
    return _stored_history(spark, h, "campaign_history")


def campaign_history_by_time(spark: SparkSession, root: str) -> DataFrame:
    return history.campaign_history(read_table(spark, root, "web_events"), order_by="happened_at")


def history_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return history.history_key_violations(history.campaign_history(read_table(spark, root, "web_events")))


def validate_history(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the campaign history's declared key, reference and required columns."""
    return history.validate_history(campaign_history(spark, root), read_table(spark, root, "customers"))


# Portfolio reports ----------------------------------------------------------

PROJECTS_AS_OF = "2026-01-01"


def person_profile(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.person_profile(read_table(spark, root, "people"))


def top_skills(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.top_skills(read_table(spark, root, "skills"))


def ranked_skills(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.ranked_skills(read_table(spark, root, "skills"))


def project_durations(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.project_durations(read_table(spark, root, "projects"), PROJECTS_AS_OF)


def projects_by_domain(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.projects_by_domain(read_table(spark, root, "projects"))


def search_projects(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.search_projects(read_table(spark, root, "projects"))


def technology_coverage(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.technology_coverage(read_table(spark, root, "skills"), read_table(spark, root, "projects"))


def project_staffing(spark: SparkSession, root: str) -> DataFrame:
    """For every open project the five people who know most of its technologies."""
    return portfolio.project_staffing(*(read_table(spark, root, n) for n in ("projects", "skills", "people")))


# Data quality -----------------------------------------------------------------


def _each_table(spark: SparkSession, root: str, check) -> DataFrame:
    t = read_tables(spark, root)
    return reduce(DataFrame.unionByName, [check(df, name, t) for name, df in t.items()])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return _each_table(spark, root, lambda df, n, t: quality.check_not_null(df, n))


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    return _each_table(spark, root, lambda df, n, t: quality.check_rules(df, n))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return _each_table(spark, root, lambda df, n, t: quality.check_unique(quality.spread(df, *TABLES[n].key), n))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    return _each_table(spark, root, lambda df, n, t: quality.check_references(df, n, t, quality.spread))


def check_types(spark: SparkSession, root: str) -> DataFrame:
    return _each_table(spark, root, lambda df, n, t: quality.check_types(df, n))


def validate_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every violation over the nine tables, written as a report table and read back."""
    report = quality.validate(read_tables(spark, root))
    path = versions.write_version(report, versions.new_location(spark, "validation_report"), 0)
    return spark.read.schema("table string, rule string, key string").parquet(path)


def load_valid_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the rows of all tables that keep every rule, the others in quarantine; return the keys of the loaded ones."""
    path = versions.new_location(spark, "valid_tables")
    valid_load.load_valid_tables(read_tables(spark, root), path)
    return valid_load.loaded_keys(spark, path)


# Per-customer event views ---------------------------------------------------

EXAMPLE_CUSTOMER = 10000000001


def customer_events(spark: SparkSession, root: str) -> DataFrame:
    return visibility.customer_events(read_table(spark, root, "web_events"), EXAMPLE_CUSTOMER, "postgres")


def customer_events_sqlserver(spark: SparkSession, root: str) -> DataFrame:
    return visibility.customer_events(read_table(spark, root, "web_events"), EXAMPLE_CUSTOMER, "sqlserver")


def customer_events_session(spark: SparkSession, root: str) -> DataFrame:
    """Register the session-driven view, set the customer, and read the view."""
    view = visibility.register_customer_view(spark, read_table(spark, root, "web_events"))
    visibility.set_view_customer(spark, EXAMPLE_CUSTOMER)
    return spark.table(view)


# Storage: tables, keys, partitions, snapshots ---------------------------------


def _store_for(spark: SparkSession, root: str, name: str) -> str:
    """A folder of the job store tied to the input folder, stable within the store."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{versions.store_root(spark)}/{name}/{digest}"


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the nine stored tables when absent, then count each read back."""
    target = _store_for(spark, root, "tables")
    storage.create_tables(spark, root, target)
    return storage.row_counts(spark, target)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    ev = distinct_events(read_table(spark, root, "web_events").select("id", "happened_at"))
    return sequence.assign_ids(ev, ["happened_at", "id"]).select("id", "seq")


def _range_partitions(spark: SparkSession, root: str, profile: str) -> DataFrame:
    base = versions.new_location(spark, f"orders_by_range_{profile}")
    partitions.write_range_partitioned(read_table(spark, root, "shop_orders"), f"{base}/stored", f"{base}/rejected", profile)
    return partitions.read_partitioned(spark, f"{base}/stored", profile)


def range_partitions(spark: SparkSession, root: str) -> DataFrame:
    return _range_partitions(spark, root, "postgres")


def range_partitions_mysql(spark: SparkSession, root: str) -> DataFrame:
    return _range_partitions(spark, root, "mysql")


def range_partitions_sqlserver(spark: SparkSession, root: str) -> DataFrame:
    return _range_partitions(spark, root, "sqlserver")


def materialize_overview(spark: SparkSession, root: str) -> DataFrame:
    """The stored 2025 overview: written on the first run, returned as stored after."""
    return snapshots.materialize_overview(spark, _tables(spark, root), _store_for(spark, root, "overview"), COHORT_START, COHORT_END)


def refresh_overview(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.refresh_overview(spark, _tables(spark, root), _store_for(spark, root, "overview"), COHORT_START, COHORT_END)


def cohort_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Three-level rollup of the stored overview snapshot."""
    return ltv.cohort_rollup(materialize_overview(spark, root))


# Streaming -----------------------------------------------------------------------


# A micro-batch has fixed costs and rewrites what its rows touch, so it takes many files of a feed at once.
FEED_BYTES = 1024**3


def _feed_path(root: str, name: str) -> str:
    """A glob naming exactly the table's file or folder: a stream source needs a pattern or a folder, not a single file path."""
    return f"{root.rstrip('/')}/{name}[.]parquet"


def _event_feed(spark: SparkSession, root: str) -> DataFrame:
    return streaming_jobs.read_event_stream(spark, _feed_path(root, "web_events"), max_bytes_per_trigger=FEED_BYTES)


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def _stream_history(spark: SparkSession, root: str, mode: str) -> DataFrame:
    base = versions.new_location(spark, f"stream_history_{mode}")
    _await(streaming_jobs.stream_campaign_history(_event_feed(spark, root), f"{base}/history", f"{base}/checkpoint", mode))
    return history_store.read_history(spark, f"{base}/history")


def stream_campaign_history(spark: SparkSession, root: str) -> DataFrame:
    """Run the history stream over the event table until caught up; return the history."""
    return _stream_history(spark, root, "row")


def stream_campaign_history_statement(spark: SparkSession, root: str) -> DataFrame:
    return _stream_history(spark, root, "statement")


def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the event table as a stream; return the stored, date-partitioned events."""
    base = versions.new_location(spark, "ingest_events")
    _await(streaming_jobs.ingest_events(_event_feed(spark, root), f"{base}/events", f"{base}/quarantine", f"{base}/checkpoint"))
    return streaming_jobs.read_ingested(spark, f"{base}/events")


def stream_event_checks(spark: SparkSession, root: str) -> DataFrame:
    """Check the event table as a stream; return the running violation list."""
    base = versions.new_location(spark, "stream_event_checks")
    _await(
        streaming_jobs.stream_event_checks(
            _event_feed(spark, root), read_table(spark, root, "customers"), f"{base}/report", f"{base}/checkpoint"
        )
    )
    return streaming_jobs.read_event_checks(spark, f"{base}/report")


def stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Read the orders as a stream until caught up; return the sales of every day."""
    base = versions.new_location(spark, "stream_daily_sales")
    t = _tables(spark, root, ["order_items", "products"])
    stored = versions.write_version(orders.order_revenue(t["order_items"], t["products"]), f"{base}/order_revenue", 0)
    feed = streaming_jobs.read_order_stream(spark, _feed_path(root, "shop_orders"), max_bytes_per_trigger=FEED_BYTES)
    _await(streaming_jobs.stream_daily_sales(feed, spark.read.parquet(stored), f"{base}/daily", f"{base}/checkpoint"))
    return streaming_jobs.read_daily_sales(spark, f"{base}/daily")


def stream_unknown_customers(spark: SparkSession, root: str) -> DataFrame:
    """Read events and customers as streams until caught up; return the events whose customer did not sign up in time."""
    base = versions.new_location(spark, "stream_unknown_customers")
    signups = streaming_jobs.read_customer_stream(spark, _feed_path(root, "customers"), max_bytes_per_trigger=FEED_BYTES)
    _await(streaming_jobs.stream_unknown_customers(_event_feed(spark, root), signups, base, f"{base}/checkpoint"))
    return streaming_jobs.read_unknown_customers(spark, base)
