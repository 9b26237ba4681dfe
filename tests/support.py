"""Helpers shared by the tests: a local Spark session, the test tables and a DuckDB connection over them."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
from pyspark.sql import SparkSession


LANDING_TABLES = ("flight_rows", "archive_members", "panel_selections")


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def local_session() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("aerostar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aerostar-test-checkpoints-"))
    return session


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDING_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return float(value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalize(v) for v in r) for r in df.collect()]


def sort_key(row: tuple):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets of rows."""
    a, e = sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(f"{len(a)} rows vs {len(e)} expected; missing {missing}; unexpected {extra}")


# Spark type names as DuckDB spells the same types.
SQL_TYPE_NAMES = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "smallint": "SMALLINT",
                  "double": "DOUBLE", "date": "DATE", "boolean": "BOOLEAN", "timestamp_ntz": "TIMESTAMP"}


def sql_types(df) -> list[str]:
    """A DataFrame's column types in DuckDB's spelling, e.g. DECIMAL(7,2)."""
    return [SQL_TYPE_NAMES.get(t, t.upper()) for _, t in df.dtypes]
