"""New web events added to the stored table, with the campaign history following.

The history's application numbers are event ids: application ``N`` covers the
events up to id ``N``.  Appended events have ids above all earlier ones, so what
the history lacks is found by id.  If a run ends after events were stored and
before the history took them in, the next one catches up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.plans import history_store
from retailkit.sources import storage


def continue_history(spark: SparkSession, root: str, history_path: str) -> None:
    """Apply the stored events that the campaign history has not seen yet, in order of their ids."""
    done = history_store.committed(spark, history_path)
    events = storage.read_events(spark, root)
    new = events if done is None else events.where(F.col("id") > done)
    last = new.agg(F.max("id")).first()[0]
    if last is not None:
        history_store.apply_to_store(spark, history_path, new, last)


def record_events(spark: SparkSession, rows: DataFrame, root: str, history_path: str, now: dt.datetime | None = None) -> None:
    """Append events without ids to the stored ones under ``root`` and continue the history at ``history_path``.

    A batch with a row that breaks a rule, such as an unknown customer or a
    malformed payload, is refused as a whole (``storage.RejectedWrite``).
    """
    storage.append_rows(spark, rows.drop("id"), root, "web_events", now)
    continue_history(spark, root, history_path)
