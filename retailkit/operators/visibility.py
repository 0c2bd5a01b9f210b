"""Per-customer event visibility.

A filter, not a security boundary: anyone who can read the files can read
every row.  The customer predicate compares the raw column with a literal,
so it is pushed into the Parquet scan and only then are redelivered copies
removed (a shuffle over that customer's rows only).  Events stored in buckets of
``customer_id`` (``sources.buckets``) can be read with ``buckets.read_key`` first,
which opens that customer's bucket only.

Two policies for an unset customer:

* ``postgres``: reading fails with an error;
* ``sqlserver``: the result is empty.

Neither ever returns all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.schemas import check_profile
from retailkit.sources.tables import distinct_events

VIEW_COLUMNS = ["id", "happened_at", "payload"]
SESSION_VARIABLE = "retailkit_customer_id"


class CustomerNotSet(ValueError):
    """Raised when a per-customer read has no customer."""


def customer_events(events: DataFrame, customer_id: int | None, profile: str = "postgres") -> DataFrame:
    """The events of one customer: ``id, happened_at, payload``, one row per id."""
    check_profile(profile)
    if customer_id is None:
        if profile == "sqlserver":
            return events.where(F.lit(False)).select(*VIEW_COLUMNS)
        raise CustomerNotSet("no customer id given for a per-customer event read")
    mine = events.where(F.col("customer_id") == F.lit(int(customer_id)).cast("bigint"))
    return distinct_events(mine.select(*VIEW_COLUMNS))


def register_customer_view(spark: SparkSession, events: DataFrame, view: str = "customer_events") -> str:
    """Register a temp view whose customer is the session variable
    ``retailkit_customer_id``.

    Each read of the view uses the variable's value at that time (``SET
    VARIABLE retailkit_customer_id = ...``), so a later change of the setting
    changes what the same view returns.  Reading while the variable is NULL
    raises an error instead of returning rows.
    """
    source = f"__{view}_source"
    events.createOrReplaceTempView(source)
    spark.sql(f"DECLARE OR REPLACE VARIABLE {SESSION_VARIABLE} BIGINT DEFAULT NULL")
    spark.sql(
        f"""CREATE OR REPLACE TEMP VIEW {view} AS
        SELECT id, happened_at, payload FROM (
          SELECT DISTINCT id, happened_at, payload FROM {source}
          WHERE customer_id = CASE WHEN {SESSION_VARIABLE} IS NULL
                                   THEN CAST(raise_error('customer id not set for the event view') AS BIGINT)
                                   ELSE {SESSION_VARIABLE} END
        )"""
    )
    return view


def set_view_customer(spark: SparkSession, customer_id: int | None) -> None:
    value = "NULL" if customer_id is None else str(int(customer_id))
    spark.sql(f"SET VARIABLE {SESSION_VARIABLE} = {value}")
