"""Visits: runs of a customer's web events without a long pause.

All events of a customer within one half-hour slot of the clock belong to the
same visit, as none can be more than the allowed pause apart.  So events are
first reduced to one row per customer and slot by a partial aggregation, which
splits a customer owning a large share of all events over every task.  The
ordered part then runs over slots, of which a customer has at most 48 a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailkit.operators.attribution import event_campaign
from retailkit.operators.orders import PAID

PAUSE = "INTERVAL 30 MINUTES"  # longest pause within a visit; a slot of the clock is as long


def visits(events: DataFrame) -> DataFrame:
    """``customer_id, started_at, ended_at, events, campaign`` of every visit.

    A visit starts with a customer's first event or one that comes more than
    the pause after the event before it, in order of time.  ``campaign`` is that
    of the earliest event that has one (ties: the smallest id).  Redelivered
    events count once.
    """
    at = F.col("happened_at")
    slot = [F.to_date(at).alias("day"), (F.hour(at) * 2 + F.floor(F.minute(at) / 30)).alias("slot")]
    first_campaign = F.min(F.when(F.col("campaign").isNotNull(), F.struct("happened_at", "id", "campaign")))
    slots = event_campaign(events).groupBy("customer_id", *slot).agg(
        F.min(at).alias("first_at"), F.max(at).alias("last_at"), F.count("*").alias("n"), first_campaign.alias("named")
    )
    line = Window.partitionBy("customer_id").orderBy("first_at")
    opens = F.coalesce(F.col("first_at") > F.lag("last_at").over(line) + F.expr(PAUSE), F.lit(True))
    numbered = slots.withColumn("opens", opens.cast("int")).withColumn("visit", F.sum("opens").over(line))
    return numbered.groupBy("customer_id", "visit").agg(
        F.min("first_at").alias("started_at"), F.max("last_at").alias("ended_at"), F.sum("n").alias("events"), F.min("named").getField("campaign").alias("campaign")
    ).drop("visit")


def customer_visits(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Every visit with ``paid_orders``: the customer's paid orders from its start to one pause after its end.

    Visits and orders meet by customer and day, so that an order is compared
    with the few visits of its day only.
    """
    found = visits(events)
    until = F.col("ended_at") + F.expr(PAUSE)
    days = found.withColumn("day", F.explode(F.sequence(F.to_date("started_at"), F.to_date(until))))
    paid = orders.where((F.col("status") == PAID) & F.col("created_at").isNotNull()).select(
        F.col("customer_id").alias("buyer"), "created_at", F.to_date("created_at").alias("order_day")
    )
    within = F.col("created_at").between(F.col("started_at"), until)
    joined = days.join(paid, (F.col("customer_id") == F.col("buyer")) & (F.col("day") == F.col("order_day")) & within, "left")
    visit = ["customer_id", "started_at", "ended_at", "events", "campaign"]
    return joined.groupBy(*visit).agg(F.count("created_at").alias("paid_orders"))
