"""Campaign of each web event and campaign attribution per customer.

Every per-customer result here is a grouped aggregation (``min_by``, ``min``,
``max_by``) with map-side partial aggregation: a customer owning a large
share of events costs one partial row per map task, never one huge task.
The payload is parsed before any shuffle, so shuffles carry the short
campaign text instead of the payload.  Stored events that have the column
``campaigns`` (see ``functions.json.campaigns``) are not parsed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailkit.functions.json import campaign_expr, campaign_from_map, campaign_map, has_campaign_key
from retailkit.operators.orders import PAID
from retailkit.schemas import check_profile
from retailkit.sources.tables import distinct_events


def campaign_of(events: DataFrame, profile: str = "postgres") -> Column:
    """Campaign of each event: the stored one where the events have it, else read from the payload."""
    check_profile(profile)
    return F.col(f"campaigns.{profile}") if "campaigns" in events.columns else campaign_expr("payload", profile)


def event_campaign(events: DataFrame, profile: str = "postgres", distinct: bool = True) -> DataFrame:
    """``id, customer_id, happened_at, campaign`` for each event.

    With ``distinct`` (the default) one row per event id: redelivered copies
    are equal rows, and deduplicating after the parse keeps the payload out of
    the shuffle.
    """
    out = events.select("id", "customer_id", "happened_at", campaign_of(events, profile).alias("campaign"))
    return distinct_events(out) if distinct else out


def first_touch(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Campaign of each customer's earliest event that carries a campaign key.

    Candidates hold ``utm_campaign`` or ``campaign`` at the top level whatever
    the value (a JSON null included); the earliest ``(happened_at, id)`` wins
    and its value may be NULL.  Redelivered copies are equal, so they cannot
    change a minimum and need no deduplication.  One row per customers row.
    """
    touch = first_touch_events(events).select("customer_id", "campaign")
    return _per_customer(customers, touch)


def first_touch_events(events: DataFrame) -> DataFrame:
    """``customer_id, campaign, touched_at`` of each customer's first-touch event.

    The candidates and the winner are those of :func:`first_touch`; only
    customers with a candidate event get a row.  One partial aggregation.
    """
    if "campaigns" in events.columns:
        has_key, campaign = F.col("campaigns.has_key"), F.col("campaigns.postgres")
    else:
        m = campaign_map("payload")
        has_key, campaign = has_campaign_key(m), campaign_from_map(m, "postgres")
    cand = events.select("customer_id", "happened_at", "id", has_key.alias("has_key"), campaign.alias("campaign"))
    # Events without a key have no place in the order and are passed over.  A filter would parse each payload again.
    order = F.when(F.col("has_key"), F.struct("happened_at", "id"))
    touch = cand.groupBy("customer_id").agg(F.min_by(F.struct("campaign", "happened_at"), order).alias("_t")).where("_t IS NOT NULL")
    return touch.select("customer_id", F.col("_t.campaign").alias("campaign"), F.col("_t.happened_at").alias("touched_at"))


def campaign_conversion(customers: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per first-touch campaign: ``campaign, customers, converted``.

    ``customers`` counts the known customers whose first touch names the
    campaign (a first touch whose value is NULL forms the NULL group);
    ``converted`` counts those with an order of status exactly ``paid``
    created at or after the first-touch time.  Whether a customer converted
    only depends on its latest paid order, so orders are reduced to one row
    per customer (a partial ``max``, safe for customers with many orders)
    before the one-to-one joins on ``customer_id``.
    """
    known = customers.select(F.col("id").alias("customer_id"))
    last_paid = (
        orders.where((F.col("status") == PAID) & F.col("created_at").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("created_at").alias("last_paid_at"))
    )
    touched = first_touch_events(events).join(known, "customer_id", "left_semi").join(last_paid, "customer_id", "left")
    return touched.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.coalesce(F.col("last_paid_at") >= F.col("touched_at"), F.lit(False))).alias("converted"),
    )


def min_campaign(customers: DataFrame, events: DataFrame, profile: str = "mysql") -> DataFrame:
    """Smallest non-NULL campaign per customer (binary string order), time ignored.

    ``profile`` picks how the campaign is read from the payload: ``mysql``
    keeps a JSON null as the text ``null``; ``sqlserver`` counts scalar values
    only.  One row per customers row.
    """
    check_profile(profile)
    camp = events.select("customer_id", campaign_of(events, profile).alias("campaign"))
    smallest = camp.groupBy("customer_id").agg(F.min("campaign").alias("campaign"))
    return _per_customer(customers, smallest)


def attribute_campaign(customers: DataFrame, events: DataFrame, profile: str = "postgres") -> DataFrame:
    """The attribution rule of a profile: first touch, or the smallest campaign."""
    check_profile(profile)
    if profile == "postgres":
        return first_touch(customers, events)
    return min_campaign(customers, events, profile)


def _per_customer(customers: DataFrame, per_customer: DataFrame) -> DataFrame:
    ids = customers.select(F.col("id").alias("customer_id"))
    return ids.join(per_customer, "customer_id", "left").select("customer_id", "campaign")


def campaign_reach_approx(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct customers per campaign (HyperLogLog sketches).

    The set of campaigns is exact; each count has a relative error of about
    ``1.04 / 2**(lg_k/2)`` (0.8% for 14) and is exact for small counts.  The
    per-campaign sketch has a fixed size, so a campaign reaching most
    customers costs no more memory or shuffle than a small one.
    """
    camp = events.select("customer_id", campaign_of(events).alias("campaign"))
    reach = F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)), F.lit(1)).cast("bigint")
    return camp.groupBy("campaign").agg(reach.alias("customers")).where(F.col("campaign").isNotNull())


def current_campaign(events: DataFrame) -> DataFrame:
    """The open campaign-history row of each customer: its last campaign event by id.

    Equal to the ``current`` rows of the campaign history, computed as one
    partial aggregation (``max_by`` over the arrival id) instead of building
    the whole history.
    """
    camp = event_campaign(events, distinct=False)
    order = F.when(F.col("campaign").isNotNull(), F.col("id"))
    last = camp.groupBy("customer_id").agg(F.max_by(F.struct("campaign", "happened_at"), order).alias("last")).where("last IS NOT NULL")
    return last.select("customer_id", F.col("last.campaign").alias("campaign"), F.col("last.happened_at").alias("valid_from"))
