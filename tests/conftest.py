"""Shared fixtures: one local Spark session and DuckDB comparisons."""

from __future__ import annotations

import collections
import decimal
import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("carespark-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carespark-ckpt-", dir="/tmp"))
    yield session


def normalize(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(records) -> collections.Counter:
    return collections.Counter(tuple(normalize(v) for v in r) for r in records)


def duck_rows(folder: str, sql: str) -> collections.Counter:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return rows_of(con.execute(sql).fetchall())


def assert_matches_sql(df, folder: str, sql: str) -> None:
    got = rows_of(df.collect())
    want = duck_rows(folder, sql)
    assert got == want, (
        f"only in Spark: {list((got - want).elements())[:5]}; only in SQL: {list((want - got).elements())[:5]}"
    )
