"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

STREAMING_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings every job expects.  Adaptive execution re-plans joins from measured
# sizes (broadcast only under the threshold) and splits skewed partitions;
# timestamps are kept without time zone, the session zone only matters for
# display.  Checkpoints are removed once nothing refers to them.  The state of
# streaming queries that keep any lives in RocksDB on local disk rather than on the JVM heap, and each
# micro-batch checkpoints only its changes instead of the whole state.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **STREAMING_STATE_CONF,
}


def build_session(master: str | None = None, app: str = "retailkit", conf: dict | None = None) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` applied."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Reliable checkpoints and job state must live on storage every executor
    can reach, so on a cluster the folder is taken from the session and never
    invented.  Only a single-machine ``local`` session without the setting
    gets a fresh folder of its own, as every task runs on that machine.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: configure a shared folder for checkpoints")
        d = tempfile.mkdtemp(prefix="retailkit-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return sc.getCheckpointDir()
