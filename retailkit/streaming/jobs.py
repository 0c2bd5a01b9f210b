"""Structured Streaming jobs over the feeds of web events and orders.

All jobs are restartable: progress lives in the checkpoint folder, and
every write is either a file sink (exactly-once through its commit log) or a
``foreachBatch`` write keyed by the micro-batch id that is skipped when that
batch already committed, so replaying a batch after a failure changes
nothing.

Redelivered events (same ``id``) are found by a join with the ids that earlier
micro-batches stored, so they are noticed however late they come, also after a
restart, and no state has to fit in memory.  No watermark is used: late events
are applied whenever they arrive, as the batch jobs do.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailkit.functions.json import campaign_from_map, payload_map
from retailkit.functions.text import key_text
from retailkit.operators import quality
from retailkit.operators.orders import PAID
from retailkit.plans import history_store
from retailkit.schemas import CUSTOMERS, SHOP_ORDERS, WEB_EVENTS
from retailkit.sources import versions

REPORT_SCHEMA = "table string, rule string, key string"


def _read_stream(spark: SparkSession, schema, path: str, max_files: int | None, max_bytes: int | None) -> DataFrame:
    """Stream Parquet files; a micro-batch takes at most ``max_files`` files or about ``max_bytes`` bytes of them."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    if max_bytes:
        r = r.option("maxBytesPerTrigger", str(max_bytes))
    return r.parquet(path)


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream web events from Parquet files under ``path`` (a folder or a glob)."""
    return _read_stream(spark, WEB_EVENTS.schema, path, max_files_per_trigger, max_bytes_per_trigger)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    trig = trigger or {"availableNow": True}
    return writer.trigger(**trig).start()


# Redelivered ids -----------------------------------------------------------------


def _among(seen: DataFrame, batch: DataFrame) -> DataFrame:
    """The ids of ``seen`` that can occur in ``batch``: files keep the range of their ids, so old ones are skipped."""
    low, high = batch.agg(F.min("id"), F.max("id")).first()
    return seen.select(F.col("id").alias("seen_id")).where(F.col("seen_id").between(low, high) | F.col("seen_id").isNull())


def _new_events(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """One row for each id of ``batch`` that is not in ``seen``."""
    earlier = _among(seen, batch)
    return batch.dropDuplicates(["id"]).join(earlier, F.col("id").eqNullSafe(F.col("seen_id")), "left_anti")


def _keep_ids(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store the distinct ids of a micro-batch under ``path``; return those of the batches before it."""
    spark = batch.sparkSession
    own = _batch_path(path, batch_id)
    if not versions.is_complete(spark, own):
        batch.select("id").distinct().write.mode("overwrite").parquet(own)
    return _read_batches(spark, path, "id bigint", before=batch_id)


# Campaign history --------------------------------------------------------------


def stream_campaign_history(
    events: DataFrame, history_path: str, checkpoint: str, mode: str = "row", trigger: dict | None = None
) -> StreamingQuery:
    """Keep the versioned campaign history at ``history_path`` current.

    Micro-batch ``b`` reads the latest history version below ``b + 1``,
    applies the batch (deduplicated across batches) and writes version
    ``b + 1``; version 0 may hold an initial history.  Within a batch events
    apply in id order, across batches in arrival order.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        if history_store.is_applied(batch.sparkSession, history_path, batch_id + 1):
            return
        new = _new_events(batch, _keep_ids(batch, f"{history_path}/ids", batch_id))
        history_store.apply_to_store(batch.sparkSession, history_path, new, batch_id + 1, mode)

    w = events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _start(w, trigger)


# Ingest -------------------------------------------------------------------------


def _parsed(events: DataFrame) -> DataFrame:
    parsed = events.select("*", payload_map("payload").alias("_map"))  # a column of its own, so that it is parsed once
    return parsed.select(*WEB_EVENTS.columns, F.col("_map").isNotNull().alias("_is_object"), campaign_from_map(F.col("_map"), "postgres").alias("campaign"))


def ingest_events(
    events: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Store distinct events with their campaign, partitioned by event date.

    One query reads the feed and leaves out ids that earlier batches stored or
    quarantined.  Each micro-batch ``b`` is written to
    ``batch=<b>`` folders: under ``table_path`` the events whose payload is a
    JSON object (with ``campaign`` and ``event_date`` added, partitioned by
    ``event_date``), under ``quarantine_path`` the rest.  A batch folder
    counts once its write completed; a replayed batch skips the folders that
    are complete and rewrites one that a failed attempt left partial, so every
    id is stored (or quarantined) once, also across restarts.  Returns the
    query in a list.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = _batch_path(table_path, batch_id)
        quarantined = _batch_path(quarantine_path, batch_id)
        if versions.is_complete(spark, stored) and versions.is_complete(spark, quarantined):
            return
        # Both outputs come from the same micro-batch: keep it (on executor
        # disk, as payloads are long) for the two writes instead of reading the
        # source and removing redelivered ids twice.
        seen = _read_batches(spark, table_path, "id bigint", before=batch_id).union(_read_batches(spark, quarantine_path, "id bigint", before=batch_id))
        parsed = _parsed(_new_events(batch, seen)).persist(StorageLevel.DISK_ONLY)
        try:
            if not versions.is_complete(spark, stored):
                # The rows of a date meet in one task unless they are many, so a batch
                # writes about one file per date and a heavy day spreads over several tasks.
                good = (
                    parsed.where("_is_object")
                    .select(*WEB_EVENTS.columns, "campaign", F.to_date("happened_at").alias("event_date"))
                    .hint("rebalance", "event_date")
                    .sortWithinPartitions("event_date", "id")
                )
                good.write.mode("overwrite").partitionBy("event_date").parquet(stored)
            if not versions.is_complete(spark, quarantined):
                parsed.where(~F.col("_is_object")).select(*WEB_EVENTS.columns).write.mode("overwrite").parquet(quarantined)
        finally:
            parsed.unpersist()

    w = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return [_start(w, trigger)]


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id:010d}"


def _complete_batches(spark: SparkSession, base: str, before: int | None = None) -> list[str]:
    return [_batch_path(base, b) for b in versions.versions(spark, base, prefix="batch=") if before is None or b < before]


INGESTED_SCHEMA = "id bigint, customer_id bigint, happened_at timestamp_ntz, payload string, campaign string, event_date date"


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored events of every completed micro-batch."""
    return _read_batches(spark, table_path, INGESTED_SCHEMA)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantined events of every completed micro-batch."""
    return _read_batches(spark, quarantine_path, WEB_EVENTS.schema)


def _read_batches(spark: SparkSession, base: str, schema, before: int | None = None) -> DataFrame:
    empty = spark.createDataFrame([], schema)
    paths = _complete_batches(spark, base, before)
    if not paths:
        return empty
    return spark.read.schema(empty.schema).option("basePath", base.rstrip("/")).parquet(*paths).select(*empty.columns)


# Daily sales --------------------------------------------------------------------


DAILY_SCHEMA = "day date, orders bigint, revenue decimal(24,2), margin decimal(24,2)"


def read_order_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream shop orders from Parquet files under ``path`` (a folder or a glob)."""
    return _read_stream(spark, SHOP_ORDERS.schema, path, max_files_per_trigger, max_bytes_per_trigger)


def stream_daily_sales(orders: DataFrame, revenue: DataFrame, daily_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the daily sales at ``daily_path`` current with the orders that arrive.

    ``revenue`` holds ``order_id, gross_revenue, cogs`` of every order; as each
    micro-batch is joined with it, it should be a stored table.  Micro-batch
    ``b`` is reduced to one row per day and added to the latest version below
    ``b + 1``, which gives version ``b + 1``.  A replayed batch whose version is
    complete is left alone, so no order counts twice.  The table has one row per
    calendar day, whatever the number of orders.
    """
    paid = orders.where((F.col("status") == PAID) & F.col("created_at").isNotNull()).select("id", F.to_date("created_at").alias("day"))

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if versions.is_complete(spark, versions.version_path(daily_path, batch_id + 1)):
            return
        sold = batch.join(revenue, F.col("id") == F.col("order_id"))
        new = sold.select("day", F.lit(1).cast("bigint").alias("orders"), F.col("gross_revenue").alias("revenue"), (F.col("gross_revenue") - F.col("cogs")).alias("margin"))
        before = versions.latest(spark, daily_path, before=batch_id + 1)
        if before is not None:
            new = new.unionByName(spark.read.schema(DAILY_SCHEMA).parquet(versions.version_path(daily_path, before)))
        sums = [F.sum("orders").alias("orders"), *(F.sum(c).cast("decimal(24,2)").alias(c) for c in ("revenue", "margin"))]
        versions.write_version(new.groupBy("day").agg(*sums), daily_path, batch_id + 1)

    return _start(paid.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), trigger)


def read_daily_sales(spark: SparkSession, daily_path: str) -> DataFrame:
    """``day, orders, revenue, margin`` as of the latest complete micro-batch."""
    stored = versions.read_latest(spark, daily_path, DAILY_SCHEMA)
    return spark.createDataFrame([], DAILY_SCHEMA) if stored is None else stored


# Events of unknown customers ------------------------------------------------------


_SEEN_SCHEMA = "customer_id bigint, signed_up timestamp_ntz"
_UNKNOWN_SCHEMA = "id bigint, customer_id bigint, happened_at timestamp_ntz"
GRACE_DAYS = 30


def read_customer_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream customers from Parquet files under ``path`` (a folder or a glob)."""
    return _read_stream(spark, CUSTOMERS.schema, path, max_files_per_trigger, max_bytes_per_trigger)


def stream_unknown_customers(
    events: DataFrame, customers: DataFrame, base: str, checkpoint: str, grace_days: int = GRACE_DAYS, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a report of events whose customer has not signed up, at most ``grace_days`` after the event.

    Both feeds are read by one query.  Micro-batch ``b`` stores its sign-ups and
    then version ``b + 1`` of the report: the events reported before and the new
    ones, without those whose customer is known in time by now.  Either side may
    arrive first and however late, which the watermark of a stream-stream join
    would not allow.  Only reported events and the sign-up times are kept, and a
    replayed batch changes nothing.
    """
    signups = customers.select(F.col("id").alias("customer_id"), F.col("created_at").alias("signed_up"), F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("timestamp_ntz").alias("happened_at"))
    happened = events.select("customer_id", F.lit(None).cast("timestamp_ntz").alias("signed_up"), "id", "happened_at", F.lit(True).alias("is_event"))
    feed = happened.unionByName(signups.withColumn("is_event", F.lit(False)))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        report = f"{base}/report"
        if versions.is_complete(spark, versions.version_path(report, batch_id + 1)):
            return
        new = batch.where("NOT is_event AND customer_id IS NOT NULL").groupBy("customer_id").agg(F.min("signed_up").alias("signed_up"))
        new.write.mode("overwrite").parquet(_batch_path(f"{base}/signups", batch_id))
        known = _read_batches(spark, f"{base}/signups", _SEEN_SCHEMA).groupBy("customer_id").agg(F.min("signed_up").alias("signed_up"))
        open_events = batch.where("is_event").select("id", "customer_id", "happened_at")
        before = versions.latest(spark, report, before=batch_id + 1)
        if before is not None:
            open_events = open_events.unionByName(spark.read.schema(_UNKNOWN_SCHEMA).parquet(versions.version_path(report, before)))
        limit = F.col("happened_at") + F.make_dt_interval(F.lit(grace_days))
        left = open_events.distinct().join(known, "customer_id", "left").where(~F.coalesce(F.col("signed_up") <= limit, F.lit(False)))
        versions.write_version(left.select("id", "customer_id", "happened_at"), report, batch_id + 1)

    return _start(feed.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint), trigger)


def read_unknown_customers(spark: SparkSession, base: str) -> DataFrame:
    """``id, customer_id, happened_at`` of the events reported as of the latest complete micro-batch."""
    stored = versions.read_latest(spark, f"{base}/report", _UNKNOWN_SCHEMA)
    return spark.createDataFrame([], _UNKNOWN_SCHEMA) if stored is None else stored


# Running rule checks --------------------------------------------------------------


def stream_event_checks(
    events: DataFrame, customers: DataFrame, report_path: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Check arriving events against the event table's rules.

    * Row rules (required columns, JSON payload, known customer) are checked
      per arriving row, the reference with a stream-static left anti join on
      the customers; violations go to a file sink (exactly-once).
    * Repeated ids are those that a micro-batch holds twice or that an earlier
      one held; each micro-batch writes its own into a folder named by its
      batch id, overwritten on replay.  Readers take the distinct ids, so an id
      is reported once however many copies arrive.
    """
    spec = WEB_EVENTS
    rows = events.select(
        key_text(spec.schema, spec.key).alias("key"),
        *spec.columns,
    )
    row_rules = quality.check_row_rules(rows, spec)
    refs = quality.check_references(rows, spec, {"customers": customers})
    q_rows = _start(
        row_rules.unionByName(refs).writeStream.format("parquet")
        .option("path", f"{report_path}/rows").option("checkpointLocation", f"{checkpoint}/rows"),
        trigger,
    )

    def write_repeats(batch: DataFrame, batch_id: int) -> None:
        target = _batch_path(f"{report_path}/unique", batch_id)
        if versions.is_complete(batch.sparkSession, target):
            return
        earlier = _among(_keep_ids(batch, f"{report_path}/ids", batch_id), batch)
        counts = batch.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        again = counts.join(earlier, F.col("id").eqNullSafe(F.col("seen_id")), "left_semi")
        counts.where(F.col("n") > 1).union(again).select("id").write.mode("overwrite").parquet(target)

    q_unique = _start(events.select("id").writeStream.foreachBatch(write_repeats).option("checkpointLocation", f"{checkpoint}/unique"), trigger)
    return [q_rows, q_unique]


def read_event_checks(spark: SparkSession, report_path: str) -> DataFrame:
    rows = spark.read.schema(REPORT_SCHEMA).parquet(f"{report_path}/rows")
    ids = _read_batches(spark, f"{report_path}/unique", "id bigint").distinct()
    repeats = ids.select(F.lit("web_events").alias("table"), F.lit("unique").alias("rule"), F.col("id").cast("string").alias("key"))
    return rows.unionByName(repeats)
