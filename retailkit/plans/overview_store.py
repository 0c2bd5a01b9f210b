"""The stored cohort overview brought up to date from changes.

Beside the snapshot that readers query (see ``sources.snapshots``), one row per
cohort customer is stored: all that the report needs of a customer.  An update
computes these rows anew for customers that a change touches, and the report from
the stored rows.  It reads the orders, lines and events of touched customers only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.operators.referrals import MAX_DEPTH, ancestors
from retailkit.plans import ltv
from retailkit.schemas import LTV_COLUMNS
from retailkit.session import checkpoint_dir
from retailkit.sources import buckets, versions
from retailkit.sources.snapshots import SNAPSHOT_SORT


def _publish(spark: SparkSession, path: str) -> DataFrame:
    report = ltv.report_of(buckets.read(spark, f"{path}/customers"))
    return spark.read.parquet(versions.write_next(report, path, SNAPSHOT_SORT)).select(*LTV_COLUMNS)


def start_overview(spark: SparkSession, tables: dict[str, DataFrame], path: str, start, end) -> DataFrame:
    """Compute the overview in full and store what later updates need; returns the snapshot."""
    buckets.create(ltv.customer_rows(tables, start, end), f"{path}/customers", "customer_id")
    return _publish(spark, path)


def touched_customers(customers: DataFrame, changes: dict[str, DataFrame]) -> DataFrame:
    """``customer_id`` of every customer whose row can differ after ``changes``.

    A customer that is new, or was referred anew, also changes the referral
    counts of those up to :data:`MAX_DEPTH` referrals above.
    """
    columns = {"customers": "id", "shop_orders": "customer_id", "web_events": "customer_id"}
    if unknown := changes.keys() - columns.keys():
        raise ValueError(f"changes of {sorted(unknown)} need a full refresh")
    ids = [rows.select(F.col(columns[name]).alias("customer_id")) for name, rows in changes.items()]
    if "customers" in changes:
        above = ancestors(customers).join(changes["customers"].select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
        ids.append(above.select(F.explode(F.array(*(f"a{k}" for k in range(1, MAX_DEPTH + 1)))).alias("customer_id")))
    return reduce(DataFrame.union, ids).where("customer_id IS NOT NULL").distinct()


def referral_counts(customers: DataFrame, roots: DataFrame) -> DataFrame:
    """``customer_id, direct_refs, indirect_refs`` of ``roots``, by walking down from them."""
    links = customers.select("id", "referrer_id")
    level = roots.select(F.col("customer_id").alias("root"), F.col("customer_id").alias("at"))
    counts = []
    for depth in range(1, MAX_DEPTH + 1):
        level = links.join(level, F.col("referrer_id") == F.col("at")).select("root", F.col("id").alias("at"))
        counts.append(level.groupBy("root").agg(F.count("*").alias("n")).withColumn("direct", F.lit(depth == 1)))
    n = lambda direct: F.coalesce(F.sum(F.when(F.col("direct") == direct, F.col("n"))), F.lit(0))
    found = reduce(DataFrame.union, counts).groupBy(F.col("root").alias("customer_id")).agg(n(True).alias("direct_refs"), n(False).alias("indirect_refs"))
    known = customers.select(F.col("id").alias("customer_id")).join(roots, "customer_id", "left_semi")
    return known.join(found, "customer_id", "left").fillna(0, ["direct_refs", "indirect_refs"])


def update_overview(spark: SparkSession, tables: dict[str, DataFrame], path: str, changes: dict[str, DataFrame], start, end) -> DataFrame:
    """Take ``changes`` into the stored overview and return the new snapshot.

    ``tables`` are the present ones.  ``changes`` holds rows of ``customers``,
    ``shop_orders`` or ``web_events`` that are new or different since the last
    update; of an order that went to another customer, both states.  Changes may
    come in several parts and in any order, and again.  Changed products or
    order lines need their orders among the changes.
    """
    checkpoint_dir(spark)
    touched = touched_customers(tables["customers"], changes).checkpoint()
    if touched.isEmpty():
        return versions.read_latest(spark, path).select(*LTV_COLUMNS)
    own = lambda name, key: tables[name].join(touched.withColumnRenamed("customer_id", "touched"), F.col(key) == F.col("touched"), "left_semi")
    part = tables | {"customers": own("customers", "id"), "shop_orders": own("shop_orders", "customer_id"), "web_events": own("web_events", "customer_id")}
    orders = part["shop_orders"].select(F.col("id").alias("order_id"))
    part["order_items"] = tables["order_items"].join(orders, "order_id", "left_semi")
    rows = ltv.customer_rows(part, start, end, influence=referral_counts(tables["customers"], touched))
    buckets.replace(rows, touched, f"{path}/customers", "customer_id")
    return _publish(spark, path)
