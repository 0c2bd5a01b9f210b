"""Shared fixtures: one local Spark session, table folders and a DuckDB view set."""

from __future__ import annotations

import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from helpers import data_root
from retailkit.session import STREAMING_STATE_CONF

TABLE_NAMES = [
    "customers", "products", "shop_orders", "order_items", "payments",
    "web_events", "people", "skills", "projects",
]


@pytest.fixture(scope="session")
def scratch():
    return Path(tempfile.mkdtemp(prefix="retailkit-test-"))


@pytest.fixture(scope="session")
def spark(scratch):
    s = (
        SparkSession.builder.master("local[4]")
        .appName("retailkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .config(map=STREAMING_STATE_CONF)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield s
    s.stop()


def table_dirs():
    root = data_root()
    dirs = [root / "sf0.01"]
    if (root / "odd").is_dir():
        dirs.append(root / "odd")
    return dirs


@pytest.fixture(scope="session", params=[str(d) for d in table_dirs()], ids=lambda p: Path(p).name)
def tables_dir(request):
    return request.param


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    return {}


@pytest.fixture
def duck(tables_dir, duck_cache):
    if tables_dir not in duck_cache:
        duck_cache[tables_dir] = duck_for(tables_dir)
    return duck_cache[tables_dir]
