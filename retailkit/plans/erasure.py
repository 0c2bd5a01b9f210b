"""Erasing customers from the stored shop tables and the campaign history.

Each table is a folder of versions.  Erasing writes a version without the customers'
rows and then deletes the earlier ones, so that no file holds them any longer.
Tables that hold no row of theirs are left alone.  As the others are written in full,
requests are best collected and erased together.

Lines and payments are found through the customers' orders, so they go before the
orders, and the customers go last.  An erasure that was interrupted can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.schemas import CAMPAIGN_HISTORY, TABLES
from retailkit.sources import versions

SPECS = TABLES | {CAMPAIGN_HISTORY.name: CAMPAIGN_HISTORY}
OWNED = {"order_items": "order_id", "payments": "order_id", CAMPAIGN_HISTORY.name: "customer_id", "web_events": "customer_id", "shop_orders": "customer_id", "customers": "id"}


def store(rows: DataFrame, path: str, name: str) -> None:
    """Store all ``rows`` as the next version of a table, sorted by its key."""
    versions.write_next(rows.select(*SPECS[name].columns), f"{path}/{name}", list(SPECS[name].key))


def read(spark: SparkSession, path: str, name: str) -> DataFrame:
    return versions.read_latest(spark, f"{path}/{name}", SPECS[name].schema)


def erase_customers(spark: SparkSession, path: str, customers: DataFrame) -> tuple[DataFrame, list[str]]:
    """Erase everything about ``customers`` (``customer_id``) from the tables stored in ``path``.

    Customers that they referred stay, without a referrer.  Returns ``table, removed,
    changed, kept`` with the rows of each table, and the folders of earlier versions
    that other processes wrote: they still hold the erased rows until they are deleted.
    """
    erased = customers.where("customer_id IS NOT NULL").select(F.col("customer_id").alias("erased")).distinct()
    report = []
    for name, column in OWNED.items():
        rows = read(spark, path, name)
        keys = erased
        if column == "order_id":
            orders = read(spark, path, "shop_orders")
            keys = orders.join(erased, F.col("customer_id") == F.col("erased"), "left_semi").select(F.col("id").alias("erased")).distinct()
        kept, changed = rows.join(keys, F.col(column) == F.col("erased"), "left_anti"), 0
        if name == "customers":
            referred = kept.join(keys, F.col("referrer_id") == F.col("erased"), "left")
            changed = referred.where("erased IS NOT NULL").count()
            kept = referred.withColumn("referrer_id", F.when(F.col("erased").isNull(), F.col("referrer_id"))).drop("erased")
        before, after = rows.count(), kept.count()
        if changed or after < before:
            store(kept, path, name)
        report.append((name, before - after, changed, read(spark, path, name).count()))
    others = [p for name in OWNED for p in versions.remove_superseded(spark, f"{path}/{name}")]
    return spark.createDataFrame(report, "table string, removed bigint, changed bigint, kept bigint"), others
