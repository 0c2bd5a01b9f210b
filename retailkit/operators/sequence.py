"""Ordered operations within groups that stay balanced when one group is huge.

``lead`` over ``Window.partitionBy(group)`` sends a whole group to one task;
with a customer owning a third of all events that task would hold a third of
the data.  :func:`next_in_group` cuts every group into chunks of fixed width
along its ordering (a block of arrival ids, or a day), runs the window per
``(group, chunk)`` and stitches the chunks together: the last row of a chunk
takes the first row of the group's next chunk, found by a window over one row
per chunk.  A block of ids bounds the rows of a task even for a burst of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailkit.session import checkpoint_dir

ID_BLOCK = 1_000_000  # arrival ids of a chunk
DAY = 86_400  # seconds of a chunk in time order


def time_position(ts: Column) -> Column:
    """Seconds since 1970-01-01 of a ``timestamp_ntz``, as a decimal.

    Built from the local date and time fields, so it is monotone in the
    timestamp whatever the session time zone.
    """
    day = F.unix_date(F.to_date(ts)).cast("decimal(20,0)")
    tod = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("decimal(20,0)") + F.extract(F.lit("SECOND"), ts)
    return day * 86400 + tod


def next_in_group(
    df: DataFrame, group: str, order: list[str], position: Column, values: list[str], width: int, dedup_key: str | None = None
) -> DataFrame:
    """Add ``next_<v>`` for each ``v`` in ``values``: the value on the next row
    of the same ``group`` in ``order`` order, NULL on the group's last row.

    ``position`` is a numeric expression that never decreases along ``order``
    within a group (for instance the arrival id, or :func:`time_position`), and
    ``width`` the range of it that forms a chunk.  With ``dedup_key``, rows
    repeating the previous row's key (exact copies, adjacent because the key is
    the last ordering column) are dropped first.  ``df`` is read twice, so it
    should be stored or checkpointed if it is costly to compute.
    """
    chunked = df.withColumn("_chunk", F.floor(position / width).cast("bigint"))
    w = Window.partitionBy(group, "_chunk").orderBy(*order)
    rows = chunked
    if dedup_key is not None:
        rows = rows.withColumn("_prev_key", F.lag(dedup_key).over(w)).where(
            F.col("_prev_key").isNull() | (F.col("_prev_key") != F.col(dedup_key))
        ).drop("_prev_key")
    inner = rows.withColumns({f"next_{v}": F.lead(v).over(w) for v in values} | {"_last": F.lead(F.lit(True)).over(w).isNull()})

    # First row of every chunk: copies are equal, so the minimum needs no deduplication.
    heads = chunked.groupBy(group, "_chunk").agg(F.min_by(F.struct(*values), F.struct(*order)).alias("_head"))
    follow = heads.select(group, "_chunk", F.lead("_head").over(Window.partitionBy(group).orderBy("_chunk")).alias("_follow"))
    joined = inner.join(follow, [group, "_chunk"], "left")
    out = joined.withColumns(
        {f"next_{v}": F.when(F.col("_last"), F.col(f"_follow.{v}")).otherwise(F.col(f"next_{v}")) for v in values}
    )
    return out.drop("_chunk", "_last", "_follow")


def assign_ids(df: DataFrame, order: list[str], start: int = 1, name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Number the rows ``start, start+1, ...`` without gaps in ``order`` order.

    No global window (which would move every row into one task): the rows are
    range-partitioned on ``order`` (sampled bounds split even a heavy value
    of the first column, as later columns break ties), sorted within each
    partition and checkpointed, so that the partition contents are fixed.
    Then one small aggregate gives the row count of every partition, a
    running sum over those few rows gives each partition's first number, and
    a broadcast join of that table (one row per partition) adds the offset to
    each row's position within its partition.  ``order`` must identify rows
    uniquely for the numbering to be deterministic.

    The checkpoint goes to the session's shared checkpoint folder, so the
    fixed partitioning survives the loss of executors.
    """
    checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_pos"),
    ).checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    out = local.join(F.broadcast(offsets), "_part", "left")
    seq = F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos") + F.lit(start)
    return out.select(*df.columns, seq.cast("bigint").alias(name))
