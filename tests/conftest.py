"""Shared fixtures: one local Spark session and DuckDB views of the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

TABLES = [
    "etl_runs", "fuentes", "payloads", "listings", "eventos", "chat_messages",
    "model_replies", "queries_log", "errors_log", "error_events",
]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="cartelera-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("cartelera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(sf: str = "sf0.01"):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir(sf), f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_for("sf0.01")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def canon(rows):
    """Order-free multiset of rows, with floats rounded and time zones dropped."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, con, sql, columns=None):
    """The Spark result equals the DuckDB reference SQL, as multisets of rows."""
    cols = columns or df.columns
    got = canon(df.select(*cols).collect())
    rel = con.sql(sql)
    exp_rows = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    exp = canon(exp_rows)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    assert got == exp, _diff(got, exp)
    return rel


def _diff(got, exp):
    g, e = set(got), set(exp)
    return f"only spark: {sorted(g - e, key=repr)[:5]}\nonly duckdb: {sorted(e - g, key=repr)[:5]}"
