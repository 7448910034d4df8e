"""Comparing Spark results with DuckDB results of the same SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tests.conftest import PROJECT_TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(spark_df, con, sql: str, ordered: bool | tuple[int, ...] = False):
    """Equal rows, in the same order if ``ordered``, or ordered alike in the columns that it numbers."""
    got = rows_of(spark_df)
    want = [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]
    if isinstance(ordered, tuple):
        assert [[r[i] for i in ordered] for r in got] == [[r[i] for i in ordered] for r in want]
    if ordered is not True:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
