"""Revenue credited to the campaign that a customer was in when ordering.

An order belongs to its customer's latest campaign event up to its own time.
Events and orders are lined up per customer and day, so that no task holds all
events of one customer.  An order without an earlier event on its day takes the
last campaign of the days before, found over one row per customer and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailkit.operators.attribution import event_campaign
from retailkit.session import checkpoint_dir


def credited_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """``orders`` with ``campaign``: that of the customer's latest campaign event at or before ``created_at``.

    Of events at one time, the largest id counts; redelivered copies change
    nothing.  The campaign is NULL without such an event or without a time.
    """
    checkpoint_dir(events.sparkSession)
    named = event_campaign(events, distinct=False).where("campaign IS NOT NULL AND happened_at IS NOT NULL")
    entry = F.struct(F.col("happened_at").alias("at"), "id", "campaign")
    both = named.select("customer_id", F.col("happened_at").alias("at"), entry.alias("event"), F.lit(None).alias("order")).unionByName(
        orders.select("customer_id", F.col("created_at").alias("at"), F.lit(None).alias("event"), F.struct("*").alias("order"))
    )
    undated = F.lit("0001-01-01").cast("date")  # before all events
    both = both.withColumn("day", F.coalesce(F.to_date("at"), undated)).checkpoint()  # read twice below

    line = Window.partitionBy("customer_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = both.withColumn("latest", F.max("event").over(line)).where("order IS NOT NULL")
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("customer_id", "day").agg(F.max("event").alias("last"))
    carried = days.select("customer_id", "day", F.max("last").over(before).alias("carried"))
    joined = same_day.join(carried, ["customer_id", "day"], "left")
    return joined.select("order.*", F.coalesce("latest", "carried").getField("campaign").alias("campaign"))


def campaign_revenue(events: DataFrame, orders: DataFrame) -> DataFrame:
    """``campaign, orders, customers, revenue, margin`` of every campaign with orders.

    ``orders`` holds ``customer_id, created_at, gross_revenue, cogs``, one row
    an order.  Orders that no campaign preceded form the group of campaign NULL.
    """
    margin = F.col("gross_revenue") - F.col("cogs")
    per_customer = credited_orders(events, orders).groupBy("campaign", "customer_id").agg(
        F.count("*").alias("orders"), F.sum("gross_revenue").alias("revenue"), F.sum(margin).alias("margin")
    )
    money = [F.sum(c).cast("decimal(24,2)").alias(c) for c in ("revenue", "margin")]
    return per_customer.groupBy("campaign").agg(F.sum("orders").alias("orders"), F.count("*").alias("customers"), *money)
