"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("attribute_lines", "pair_lines", "narrow_lines")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(data_dir(), scale)


def make_spark() -> SparkSession:
    """The local session the tests share; a fresh checkpoint folder when none is configured."""
    session = (
        SparkSession.builder.master("local[4]")
        .appName("rescon-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    elif not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    return session


@pytest.fixture(scope="session")
def spark():
    yield make_spark()


@pytest.fixture
def scratch():
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="run-")


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def duck(scale_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{scale_dir}/{t}.parquet')")
    return con


def assert_same_rows(df, sql: str, scale_dir: str):
    got = sorted_rows(df.collect())
    want = sorted_rows(duck(scale_dir).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


DUCK_TYPES = {
    "INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string", "BOOLEAN": "boolean",
    "FLOAT": "float", "DATE": "date", "TIMESTAMP": "timestamp", "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}


def assert_same_schema(df, sql: str, scale_dir: str):
    """Column names and types of the job equal those of the SQL statement."""
    want = [(r[0], DUCK_TYPES.get(r[1], r[1])) for r in duck(scale_dir).execute(f"DESCRIBE {sql}").fetchall()]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == want
