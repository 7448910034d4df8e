"""Bronze flattening checked against a plain Python reading of the rules."""

import datetime as dt
import math
import re

import pytest

from stormledger.operators.flatten import flatten_daily_text, junk_cell_report, silver_from_bronze
from stormledger.schemas import DAILY_VARIABLES, SILVER_NAME
from stormledger.sources.tables import read_table

DECIMAL = re.compile(r"^[ \t\n\r\f\v]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\r\f\v]*$")
INF = re.compile(r"^[ \t\n\r\f\v]*([+-]?)(inf|infinity)[ \t\n\r\f\v]*$", re.IGNORECASE)
INTEGER = re.compile(r"^[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*$")


def py_number(text):
    if text is None:
        return None
    m = DECIMAL.match(text)
    if m:
        return float(m.group(1))
    m = INF.match(text)
    if m:
        return -math.inf if m.group(1) == "-" else math.inf
    return None


def py_cells(row):
    daily = row.raw_response.daily if row.raw_response is not None else None
    if daily is None or daily.time is None:
        return
    for pos, day in enumerate(daily.time):
        cells = {}
        for v in DAILY_VARIABLES:
            arr = daily[v]
            cells[v] = ("padded", None) if arr is None or pos >= len(arr) else ("value", arr[pos])
        yield pos, day, cells


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def bronze(request, spark, data_root):
    return read_table(spark, f"{data_root}/{request.param}", "bronze_forecasts")


def test_flatten_text(bronze):
    want = []
    for row in bronze.collect():
        for pos, day, cells in py_cells(row):
            want.append((row.city, row.extracted_at, pos, day) + tuple(cells[v][1] for v in DAILY_VARIABLES))
    got = [tuple(r) for r in flatten_daily_text(bronze).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_silver(bronze):
    want = []
    for row in bronze.collect():
        for pos, day, cells in py_cells(row):
            measures = []
            for v in DAILY_VARIABLES:
                if v == "weather_code":
                    continue
                x = py_number(cells[v][1])
                measures.append(0.0 if x is None or math.isnan(x) else x)
            code_text = cells["weather_code"][1]
            m = INTEGER.match(code_text) if code_text is not None else None
            code = int(m.group(1)) if m and -(2**31) <= int(m.group(1)) < 2**31 else None
            date = dt.date.fromisoformat(day) if day else None
            ts = dt.datetime.fromisoformat(row.extracted_at)
            want.append((row.city, row.lat, row.lng, date, *measures, code, ts))
    got = [tuple(r) for r in silver_from_bronze(bronze).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_junk_report(bronze):
    counts = {v: [0, 0, 0, 0, 0] for v in DAILY_VARIABLES}
    for row in bronze.collect():
        for _, _, cells in py_cells(row):
            for v in DAILY_VARIABLES:
                kind, value = cells[v]
                c = counts[v]
                c[0] += 1
                if kind == "padded":
                    c[1] += 1
                elif value is None:
                    c[2] += 1
                elif py_number(value) is None:
                    c[3] += 1
                else:
                    c[4] += 1
    got = {r.measure: [r.cells, r.padded, r.nulls, r.junk, r.numeric] for r in junk_cell_report(bronze).collect()}
    assert got == counts
