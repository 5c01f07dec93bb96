"""Helpers to compare Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

from strata.plans.model import SOURCE_TABLES


def duckdb_over(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the six source tables as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=_sort_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
