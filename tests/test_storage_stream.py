"""Stored tables, snapshots, partitions, visibility and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from retailkit import jobs
from retailkit.operators import visibility
from retailkit.operators.history import apply_campaign_events, campaign_history
from retailkit.operators.sequence import assign_ids
from retailkit.plans import ltv
from retailkit.plans.history_store import applications, read_history
from retailkit.schemas import HISTORY_SCHEMA, LTV_COLUMNS, WEB_EVENTS
from retailkit.sources import partitions, snapshots, storage, versions
from retailkit.sources.tables import read_table, read_tables
from retailkit.streaming import jobs as streaming

from helpers import assert_same_rows, rows_of


def _fresh(scratch, name):
    p = scratch / f"{name}-{uuid.uuid4().hex[:8]}"
    return str(p)


# Visibility ---------------------------------------------------------------------


def test_unset_customer_fails_or_is_empty(spark, tables_dir):
    ev = read_table(spark, tables_dir, "web_events")
    with pytest.raises(visibility.CustomerNotSet):
        visibility.customer_events(ev, None, "postgres")
    assert visibility.customer_events(ev, None, "sqlserver").count() == 0
    assert visibility.customer_events(ev, -5, "postgres").count() == 0


def test_session_view_follows_the_setting(spark, tables_dir):
    ev = read_table(spark, tables_dir, "web_events")
    view = visibility.register_customer_view(spark, ev, "events_for_test")
    ids = [r.customer_id for r in ev.groupBy("customer_id").count().orderBy(F.desc("count")).limit(2).collect()]
    for cid in ids:
        visibility.set_view_customer(spark, cid)
        got = {r.id for r in spark.table(view).collect()}
        want = {r.id for r in ev.where(F.col("customer_id") == cid).select("id").distinct().collect()}
        assert got == want and got
    visibility.set_view_customer(spark, None)
    with pytest.raises(Exception, match="not set"):
        spark.table(view).collect()


# Stored tables and appends ------------------------------------------------------


def test_create_tables_is_idempotent(spark, tables_dir, scratch):
    target = _fresh(scratch, "tables")
    assert sorted(storage.create_tables(spark, tables_dir, target)) == sorted(
        ["customers", "products", "shop_orders", "order_items", "payments", "web_events", "people", "skills", "projects"]
    )
    first = dict(rows_of(storage.row_counts(spark, target)))
    assert storage.create_tables(spark, tables_dir, target) == []
    assert dict(rows_of(storage.row_counts(spark, target))) == first
    src = read_tables(spark, tables_dir)
    assert first == {n: df.count() for n, df in src.items()}


def test_append_fills_defaults_and_refuses_bad_batches(spark, tables_dir, scratch):
    target = _fresh(scratch, "append")
    storage.create_tables(spark, tables_dir, target, ["customers", "web_events"])
    before = storage.read_stored(spark, target, "web_events").count()
    known = storage.read_stored(spark, target, "customers").select("id").first()[0]
    now = dt.datetime(2026, 2, 1, 8, 0)
    # Made-up event rows for the test: happened_at omitted, so it takes ``now``.
    good = spark.createDataFrame([(9_000_000_001, known, '{"utm_campaign":"x"}')], "id bigint, customer_id bigint, payload string")
    out = storage.append_rows(spark, good, target, "web_events", now=now)
    row = out.where("id = 9000000001").first()
    assert row.happened_at == now and out.count() == before + 1
    # Unknown customer, repeated id and malformed payload: the whole batch is refused.
    bad = spark.createDataFrame(
        [(9_000_000_002, known, '{"utm_campaign":"y"}'), (9_000_000_003, -1, "{bad"), (9_000_000_001, known, "{}")],
        "id bigint, customer_id bigint, payload string",
    )
    with pytest.raises(storage.RejectedWrite) as err:
        storage.append_rows(spark, bad, target, "web_events", now=now)
    rules = {v["rule"] for v in err.value.violations}
    assert {"references:customer_id", "json:payload", "unique"} <= rules
    assert storage.read_stored(spark, target, "web_events").count() == before + 1


def test_refused_append_reports_every_violation(spark, tables_dir, scratch):
    target = _fresh(scratch, "append-many")
    storage.create_tables(spark, tables_dir, target, ["customers", "web_events"])
    known = storage.read_stored(spark, target, "customers").select("id").first()[0]
    # Made-up malformed payloads for the test.
    bad = spark.range(9_100_000_000, 9_100_000_500).select("id", F.lit(known).alias("customer_id"), F.lit("{bad").alias("payload"))
    with pytest.raises(storage.RejectedWrite) as err:
        storage.append_rows(spark, bad, target, "web_events", now=dt.datetime(2026, 2, 1))
    assert err.value.count == 500 == spark.read.parquet(err.value.report).count()


def test_explicit_null_stays_null(spark):
    rows = spark.createDataFrame([(1, 2, 3, None)], "order_id bigint, product_id bigint, qty int, discount_pct decimal(5,4)")
    full = storage.with_defaults(rows.withColumn("price", F.lit(1)), "order_items")
    assert full.first().discount_pct is None
    omitted = storage.with_defaults(rows.drop("discount_pct").withColumn("price", F.lit(1)), "order_items")
    assert omitted.first().discount_pct == 0


# Identifiers ----------------------------------------------------------------------


def test_assign_ids_gap_free_in_time_order(spark, tables_dir):
    ev = read_table(spark, tables_dir, "web_events").select("id", "happened_at").dropDuplicates(["id"])
    out = assign_ids(ev, ["happened_at", "id"], partitions=7).collect()
    seqs = sorted(r.seq for r in out)
    assert seqs == list(range(1, len(out) + 1))
    by_seq = sorted(out, key=lambda r: r.seq)
    keys = [(r.happened_at, r.id) for r in by_seq]
    assert keys == sorted(keys)


# Range partitions -------------------------------------------------------------------


@pytest.mark.parametrize("profile", ["postgres", "mysql", "sqlserver"])
def test_range_partitions_store_reject_and_prune(spark, tables_dir, scratch, profile):
    base = _fresh(scratch, f"ranges-{profile}")
    orders = read_table(spark, tables_dir, "shop_orders")
    partitions.write_range_partitioned(orders, f"{base}/stored", f"{base}/rejected", profile)
    stored = partitions.read_partitioned(spark, f"{base}/stored", profile)
    rejected = spark.read.parquet(f"{base}/rejected")
    assert stored.count() + rejected.count() == orders.count()
    assert stored.join(rejected, "id", "inner").count() == 0
    lo, hi = dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 15)
    got = partitions.read_range(spark, f"{base}/stored", lo, hi, profile)
    want = stored.where((F.col("created_at") >= F.lit(lo)) & (F.col("created_at") < F.lit(hi)))
    assert_same_rows(rows_of(got), rows_of(want))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition" in plan or "PartitionFilters: [partition" in plan
    if profile == "sqlserver":
        assert partitions.overlapping(partitions.SCHEMES[profile], lo, hi) == [2]
        assert rejected.count() == 0


def test_quarter_boundary(spark, scratch):
    base = _fresh(scratch, "boundary")
    rows = spark.createDataFrame(
        [(1, 1, "paid", dt.datetime(2025, 3, 31, 23, 59, 59)), (2, 1, "paid", dt.datetime(2025, 4, 1))],
        "id bigint, customer_id bigint, status string, created_at timestamp_ntz",
    )
    partitions.write_range_partitioned(rows, f"{base}/pg", f"{base}/pg_rej", "postgres")
    assert [r.id for r in spark.read.parquet(f"{base}/pg_rej").collect()] == [2]
    partitions.write_range_partitioned(rows, f"{base}/ms", f"{base}/ms_rej", "sqlserver")
    got = {r.id: r.partition for r in partitions.read_partitioned(spark, f"{base}/ms", "sqlserver").collect()}
    assert got == {1: 2, 2: 3}


# Snapshots ------------------------------------------------------------------------------


def test_snapshot_stays_stale_until_refreshed(spark, tables_dir, scratch):
    path = _fresh(scratch, "overview")
    t = read_tables(spark, tables_dir, ["customers", "products", "shop_orders", "order_items", "web_events"])
    first = snapshots.materialize_overview(spark, t, path, "2025-01-01", "2025-12-31")
    expected = rows_of(ltv.ltv_by_cohort(t, "2025-01-01", "2025-12-31"))
    assert_same_rows(rows_of(first), expected)
    assert first.columns == LTV_COLUMNS
    # Drop every order of January: the stored snapshot must not change...
    changed = dict(t)
    changed["shop_orders"] = t["shop_orders"].where(F.month("created_at") != 1)
    again = snapshots.materialize_overview(spark, changed, path, "2025-01-01", "2025-12-31")
    assert_same_rows(rows_of(again), expected)
    assert versions.versions(spark, path) == [0]
    # ...until a refresh writes a new complete version, which readers then see.
    fresh = snapshots.refresh_overview(spark, changed, path, "2025-01-01", "2025-12-31")
    assert versions.versions(spark, path) == [0, 1]
    assert_same_rows(rows_of(fresh), rows_of(ltv.ltv_by_cohort(changed, "2025-01-01", "2025-12-31")))
    assert_same_rows(rows_of(snapshots.read_overview(spark, path)), rows_of(fresh))


def test_incomplete_version_is_invisible(spark, scratch):
    path = _fresh(scratch, "partial")
    spark.range(3).write.parquet(versions.version_path(path, 0))
    spark.range(5).write.parquet(versions.version_path(path, 1))
    # A version folder without its completion marker (a write in progress).
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(versions.version_path(path, 2))
    assert versions.read_latest(spark, path).count() == 5


def test_rollup_of_empty_snapshot_is_one_null_row(spark):
    empty = spark.createDataFrame([], "cohort_month date, campaign string, revenue decimal(14,2), margin decimal(14,2)")
    assert [tuple(r) for r in ltv.cohort_rollup(empty).collect()] == [(None, None, None, None)]
    assert [tuple(r) for r in ltv.cohort_rollup(empty, with_level=True).collect()] == [(None, None, 2, None, None)]


# Streaming --------------------------------------------------------------------------------

# Made-up events for the tests, delivered as files in arrival order: a copy of
# event 3 arrives again in a later file, event 6 is truncated JSON.
STREAM_FILES = [
    [(1, 1, "2025-01-01 10:00:00", '{"utm_campaign":"A"}'), (2, 2, "2025-01-01 11:00:00", '{"campaign":"B"}'),
     (3, 1, "2025-01-02 10:00:00", '{"utm_campaign":"C"}')],
    [(4, 1, "2024-12-30 09:00:00", '{"campaign":"late"}'), (3, 1, "2025-01-02 10:00:00", '{"utm_campaign":"C"}'),
     (5, 2, "2025-01-03 00:00:00", '{"page":"/x"}')],
    [(6, 3, "2025-01-04 00:00:00", '{"utm_campaign":"D"'), (7, 3, "2025-01-05 00:00:00", '{"utm_campaign":null}'),
     (8, 99, "2025-01-06 00:00:00", '{"utm_campaign":"E"}')],
]


def _stage(spark, folder, files):
    for i, rows in enumerate(files):
        df = spark.createDataFrame([(a, b, dt.datetime.fromisoformat(c), d) for a, b, c, d in rows], WEB_EVENTS.schema)
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")


def _all_events(spark, files):
    return spark.createDataFrame(
        [(a, b, dt.datetime.fromisoformat(c), d) for rows in files for a, b, c, d in rows], WEB_EVENTS.schema
    )


def test_stream_history_restart_equals_batch_history(spark, scratch):
    base = _fresh(scratch, "stream-history")
    src = f"{base}/source"
    # First run sees the first two files only; the restart sees the third.
    _stage(spark, src, STREAM_FILES[:2])
    q = streaming.stream_campaign_history(streaming.read_event_stream(spark, f"{src}/*", 1), f"{base}/h", f"{base}/ck")
    q.awaitTermination()
    assert applications(spark, f"{base}/h") == [1, 2]
    _stage_extra(spark, src, STREAM_FILES[2], 2)
    q = streaming.stream_campaign_history(streaming.read_event_stream(spark, f"{src}/*", 1), f"{base}/h", f"{base}/ck")
    q.awaitTermination()
    assert applications(spark, f"{base}/h") == [1, 2, 3]
    got = rows_of(read_history(spark, f"{base}/h"))
    assert_same_rows(got, rows_of(campaign_history(_all_events(spark, STREAM_FILES))))
    # A run with nothing new leaves the history as it is.
    q = streaming.stream_campaign_history(streaming.read_event_stream(spark, f"{src}/*", 1), f"{base}/h", f"{base}/ck")
    q.awaitTermination()
    assert applications(spark, f"{base}/h") == [1, 2, 3]


def test_statement_stream_equals_batch_by_batch_application(spark, scratch):
    base = _fresh(scratch, "stream-statement")
    src = f"{base}/source"
    _stage(spark, src, STREAM_FILES)
    q = streaming.stream_campaign_history(
        streaming.read_event_stream(spark, f"{src}/*", 1), f"{base}/h", f"{base}/ck", mode="statement"
    )
    q.awaitTermination()
    assert applications(spark, f"{base}/h") == [1, 2, 3]
    # The same three batches applied one after another, ids seen before dropped.
    expected = spark.createDataFrame([], HISTORY_SCHEMA)
    seen = set()
    for rows in STREAM_FILES:
        fresh = [r for r in dict.fromkeys(rows) if r[0] not in seen]
        seen |= {r[0] for r in rows}
        batch = spark.createDataFrame([(a, b, dt.datetime.fromisoformat(c), d) for a, b, c, d in fresh], WEB_EVENTS.schema)
        expected = apply_campaign_events(expected, batch, "statement")
    got = rows_of(read_history(spark, f"{base}/h"))
    # Customer 3 only sends a truncated payload and a JSON null: no campaign.
    assert {r[0] for r in got} == {1, 2, 99}
    assert_same_rows(got, rows_of(expected))


def _stage_extra(spark, folder, rows, i):
    df = spark.createDataFrame([(a, b, dt.datetime.fromisoformat(c), d) for a, b, c, d in rows], WEB_EVENTS.schema)
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")


def test_ingest_stores_each_id_once_and_quarantines(spark, scratch):
    base = _fresh(scratch, "ingest")
    src = f"{base}/source"
    _stage(spark, src, STREAM_FILES[:2])
    def feed():
        return streaming.read_event_stream(spark, f"{src}/*", 1)

    for q in streaming.ingest_events(feed(), f"{base}/t", f"{base}/q", f"{base}/ck"):
        q.awaitTermination()
    _stage_extra(spark, src, STREAM_FILES[2], 2)
    for q in streaming.ingest_events(feed(), f"{base}/t", f"{base}/q", f"{base}/ck"):
        q.awaitTermination()
    stored = streaming.read_ingested(spark, f"{base}/t")
    assert sorted(r.id for r in stored.collect()) == [1, 2, 3, 4, 5, 7, 8]
    camp = {r.id: r.campaign for r in stored.collect()}
    assert camp[3] == "C" and camp[7] is None and camp[5] is None
    assert [r.id for r in streaming.read_quarantine(spark, f"{base}/q").collect()] == [6]
    assert {r.event_date for r in stored.collect()} >= {dt.date(2024, 12, 30)}
    assert any(p.name.startswith("event_date=") for p in Path(base, "t").glob("batch=*/*"))


def test_ingest_replayed_batches_change_nothing(spark, scratch):
    base = _fresh(scratch, "ingest-replay")
    src = f"{base}/source"
    _stage(spark, src, STREAM_FILES)
    def run(checkpoint):
        for q in streaming.ingest_events(streaming.read_event_stream(spark, f"{src}/*", 1), f"{base}/t", f"{base}/q", checkpoint):
            q.awaitTermination()

    run(f"{base}/ck1")
    before = sorted(rows_of(streaming.read_ingested(spark, f"{base}/t")))
    # A fresh checkpoint delivers the same files as the same batches again;
    # their outputs are complete, yet the batches must still run.
    run(f"{base}/ck2")
    assert sorted(rows_of(streaming.read_ingested(spark, f"{base}/t"))) == before
    assert sorted(r[0] for r in before) == [1, 2, 3, 4, 5, 7, 8]
    assert [r.id for r in streaming.read_quarantine(spark, f"{base}/q").collect()] == [6]


def test_history_and_checks_replayed_batches_change_nothing(spark, scratch):
    base = _fresh(scratch, "replay")
    src = f"{base}/source"
    _stage(spark, src, STREAM_FILES)
    def feed():
        return streaming.read_event_stream(spark, f"{src}/*", 1)

    for ck in ("ck1", "ck2"):
        streaming.stream_campaign_history(feed(), f"{base}/h", f"{base}/{ck}/h").awaitTermination()
        for q in streaming.stream_event_checks(feed(), _customers(spark), f"{base}/r", f"{base}/{ck}/r"):
            q.awaitTermination()
        if ck == "ck1":
            history = sorted(rows_of(read_history(spark, f"{base}/h")))
            repeats = sorted(r.key for r in streaming.read_event_checks(spark, f"{base}/r").where("rule = 'unique'").collect())
    assert applications(spark, f"{base}/h") == [1, 2, 3]
    assert sorted(rows_of(read_history(spark, f"{base}/h"))) == history
    assert sorted(r.key for r in streaming.read_event_checks(spark, f"{base}/r").where("rule = 'unique'").collect()) == repeats == ["3"]


def _customers(spark):
    return spark.createDataFrame([(1, None, dt.datetime(2024, 1, 1)), (2, None, dt.datetime(2024, 1, 1)), (3, None, dt.datetime(2024, 1, 1))], "id bigint, referrer_id bigint, created_at timestamp_ntz")


def test_stream_checks_report_each_violation_once(spark, scratch):
    base = _fresh(scratch, "checks")
    src = f"{base}/source"
    _stage(spark, src, STREAM_FILES[:2])
    customers = _customers(spark)
    def feed():
        return streaming.read_event_stream(spark, f"{src}/*", 1)

    for q in streaming.stream_event_checks(feed(), customers, f"{base}/r", f"{base}/ck"):
        q.awaitTermination()
    _stage_extra(spark, src, STREAM_FILES[2] + [STREAM_FILES[0][2]], 2)
    for q in streaming.stream_event_checks(feed(), customers, f"{base}/r", f"{base}/ck"):
        q.awaitTermination()
    got = sorted(tuple(r) for r in streaming.read_event_checks(spark, f"{base}/r").collect())
    assert got == sorted([
        ("web_events", "json:payload", "6"),
        ("web_events", "references:customer_id", "8"),
        ("web_events", "unique", "3"),
    ])


@pytest.mark.parametrize("name", ["stream_event_checks", "ingest_events", "stream_campaign_history", "stream_campaign_history_statement", "stream_unknown_customers"])
def test_small_files_of_a_feed_share_a_micro_batch(spark, scratch, monkeypatch, name):
    root = _fresh(scratch, "many-files")
    _all_events(spark, STREAM_FILES).repartition(3).write.parquet(f"{root}/web_events.parquet")
    _customers(spark).repartition(3).write.parquet(f"{root}/customers.parquet")
    monkeypatch.setattr(versions, "new_location", lambda spark, name: f"{root}/stored")
    assert getattr(jobs, name)(spark, root).count() > 0
    commits = {p.name for p in Path(root).rglob("commits/*") if p.name.isdigit()}
    assert commits == {"0"}
