"""Type-2 (SCD2) campaign history per customer, derived from web events.

Every campaign event closes the customer's open row and opens a new one; there
is no change detection, so repeating a campaign opens a new row, and a late
event can leave ``valid_to`` before ``valid_from``.  Events without a campaign
change nothing (``row`` mode).

Two application modes:

* ``row``: events are applied one by one in arrival (``id``) order;
  applying a batch equals building the history over old and new events with
  old events first, whatever the split into consecutive batches;
* ``statement``: a batch is applied at once: every customer with any batch
  event has its open rows closed at the time of its lowest-id batch event,
  and every batch event with a (scalar) campaign adds an open row, so a
  customer can end with several current rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.operators import quality
from retailkit.operators.attribution import event_campaign
from retailkit.operators.sequence import DAY, ID_BLOCK, next_in_group, time_position
from retailkit.schemas import CAMPAIGN_HISTORY, HISTORY_COLUMNS
from retailkit.session import checkpoint_dir

MODES = ("row", "statement")


def _history_rows(camp: DataFrame, order_by: str, width: int | None) -> DataFrame:
    """Chain campaign events (one row per event) into validity intervals."""
    if order_by == "id":
        order, position, chunk = ["id"], F.col("id"), ID_BLOCK
    elif order_by == "happened_at":
        order, position, chunk = ["happened_at", "id"], time_position(F.col("happened_at")), DAY
    else:
        raise ValueError("order_by must be 'id' or 'happened_at'")
    chained = next_in_group(camp, "customer_id", order, position, ["happened_at"], width or chunk, dedup_key="id")
    return chained.select(
        "customer_id",
        "campaign",
        F.col("happened_at").alias("valid_from"),
        F.col("next_happened_at").alias("valid_to"),
        F.col("next_happened_at").isNull().alias("current"),
    )


def campaign_events(events: DataFrame, profile: str = "postgres") -> DataFrame:
    """Events that carry a campaign (copies not yet removed), read and parsed once.

    They go to the shared checkpoint folder, as everything that follows reads
    them more than once.
    """
    checkpoint_dir(events.sparkSession)
    found = event_campaign(events, profile, distinct=False)
    # Drops events without a campaign, as a filter does, which would parse each payload again.
    named = F.explode(F.array_compact(F.array("campaign"))).alias("campaign")
    return found.select("id", "customer_id", "happened_at", named).checkpoint()


def campaign_history(events: DataFrame, order_by: str = "id", width: int | None = None) -> DataFrame:
    """The history left by applying all events in ``order_by`` order.

    ``order_by='id'`` follows arrival; ``'happened_at'`` orders by event time
    (ties by id), so late events slot into place.  Redelivered copies are
    dropped inside the per-customer ordering, so no separate shuffle on the
    event id is needed.  ``width`` overrides the chunks of the ordering.
    """
    return _history_rows(campaign_events(events), order_by, width)


def prepared_events(batch: DataFrame, mode: str = "row") -> DataFrame:
    """What an application needs of a batch of web events (copies allowed), computed once: its events with their campaign.

    Events without a campaign count in ``statement`` mode only.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if mode == "row":
        return campaign_events(batch)
    checkpoint_dir(batch.sparkSession)
    return event_campaign(batch, "sqlserver").checkpoint()


def apply_campaign_events(history: DataFrame, batch: DataFrame, mode: str = "row", width: int | None = None) -> DataFrame:
    """Apply a batch of web events to an existing history; returns the new history."""
    return apply_prepared_events(history, prepared_events(batch, mode), mode, width)


def apply_prepared_events(history: DataFrame, events: DataFrame, mode: str = "row", width: int | None = None) -> DataFrame:
    """Apply the :func:`prepared_events` of a batch to an existing history; returns the new history.

    Only the customers touched by the batch change.  The open rows of the
    history (at most one per customer in ``row`` mode) are joined to one row
    per touched customer, so the join is one-to-one; closed rows pass through
    untouched.
    """
    history = history.select(*HISTORY_COLUMNS)
    # Any event of the batch closes in statement mode, at the time of the customer's lowest-id event.
    touched = events.groupBy("customer_id").agg(F.min_by("happened_at", "id").alias("close_at"))
    if mode == "row":
        added = _history_rows(events, "id", width)
    else:
        added = events.where(F.col("campaign").isNotNull()).select(
            "customer_id",
            "campaign",
            F.col("happened_at").alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
            F.lit(True).alias("current"),
        )
    open_rows = history.where(F.col("current"))
    closed_rows = history.where(~F.col("current") | F.col("current").isNull())
    reopened = open_rows.join(touched, "customer_id", "left").select(
        "customer_id",
        "campaign",
        "valid_from",
        F.when(F.col("close_at").isNotNull(), F.col("close_at")).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(F.col("close_at").isNotNull(), F.lit(False)).otherwise(F.col("current")).alias("current"),
    )
    return closed_rows.unionByName(reopened).unionByName(added.select(*HISTORY_COLUMNS))


def history_key_violations(history: DataFrame) -> DataFrame:
    """(customer_id, campaign, valid_from) values held by more than one history row."""
    return (
        history.groupBy("customer_id", "campaign", "valid_from")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def validate_history(history: DataFrame, customers: DataFrame) -> DataFrame:
    """``table, rule, key`` for every violation of the history's declared key, reference and required columns.

    ``history`` is read once per kind of rule, so it should be stored.
    """
    spec = CAMPAIGN_HISTORY
    found = quality.check_row_rules(history, spec).unionByName(quality.check_unique(history, spec))
    return found.unionByName(quality.check_references(history, spec, {"customers": customers}))
