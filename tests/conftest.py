"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB runner for stated results."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ("places", "listings", "reviews", "business_profiles", "category_mappings", "publisher_list")


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="placepulse-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("placepulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        # A zone with daylight saving, to show that results do not depend on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="placepulse-run-")


def duck(source_dir: str, sql: str):
    """Run ``sql`` in DuckDB over views named like the tables in ``source_dir``; rows as tuples."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if v is None:
        return ("0", "")
    return (type(v).__name__, v)


def canon(rows):
    """A multiset of rows in canonical, comparable form."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, expected, columns=None):
    got = spark_rows(df)
    if columns is not None:
        assert df.columns == list(columns)
    g, e = canon(got), canon(expected)
    if g != e:
        missing = [r for r in e if r not in g][:5]
        extra = [r for r in g if r not in e][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
