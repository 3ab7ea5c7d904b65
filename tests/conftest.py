"""Shared fixtures: one local Spark session, data folders and a DuckDB oracle runner."""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import SparkSession

from sonicat.schemas import INPUT_TABLES

PLANS_DIR = Path(__file__).resolve().parent.parent / "sonicat"


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="sonicat-tests-"))


@pytest.fixture(scope="session")
def spark(scratch: Path) -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sonicat-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def bare_cluster(spark, scratch, monkeypatch):
    """The session as on a cluster with a shared checkpoint folder, its warehouse left at the default."""
    default = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir") + "/spark-warehouse"
    get = spark.conf.get
    conf = SimpleNamespace(set=spark.conf.set, unset=spark.conf.unset, get=lambda key, *other: (
        f"file:{default}" if key == "spark.sql.warehouse.dir" else get(key, *other)))
    monkeypatch.setattr(spark, "conf", conf)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: f"file:{scratch}/shared/application")
    return spark


@pytest.fixture
def checkpoints_only(bare_cluster, scratch, monkeypatch):
    """The session as on one machine, with a checkpoint folder configured and the warehouse left at the default."""
    get = bare_cluster.conf.get
    monkeypatch.setattr(bare_cluster.conf, "get", lambda key, *other: (
        f"{scratch}/shared" if key == "spark.checkpoint.dir" else get(key, *other)))
    monkeypatch.setattr(bare_cluster.sparkContext, "master", "local[4]")
    return bare_cluster


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def sql_file(name: str) -> str:
    matches = list(PLANS_DIR.rglob(f"{name}.sql"))
    assert matches, f"no SQL for {name}"
    return matches[0].read_text()


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in (*INPUT_TABLES, "work_dump"):
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def canon(rows) -> list[tuple]:
    """Rows as sortable tuples (None sorts first, floats rounded)."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is not None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same_as_oracle(df, folder: str, name: str):
    cols, expected = duck_rows(folder, sql_file(name))
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert canon(got) == canon(expected)
