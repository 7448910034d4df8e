"""Records, corrected forecasts and resolved places, each against SQL that compares all rows."""

import datetime as dt

import pytest

from stormledger.operators import measured, places
from stormledger.plans import reports
from stormledger.sources.tables import read_table
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    assert_same(reports.record_forecasts(spark, tables), con, measured.RECORD_FORECASTS_SQL)
    assert_same(reports.resolve_fetched_places(spark, tables), con, places.RESOLVE_FETCHED_PLACES_SQL)
    silver, cities, observed = (read_table(spark, tables, t) for t in ("silver_forecasts", "dim_cities", "observed_weather"))
    found = measured.correction_gain(measured.corrected_forecasts(silver, cities, observed))
    assert_same(found, con, measured.CORRECTION_GAIN_SQL)


def test_corrections_use_only_what_was_reported_before_the_fetch_day(spark):
    """Two made-up fetches a day apart: the first error is known to neither, then to the last one."""
    day = dt.datetime(2025, 3, 1, 6)
    fetched = [(day + dt.timedelta(days=k), (day + dt.timedelta(days=k)).date(), 5.0 + k, 1.0, 0.5) for k in range(3)]
    forecasts = spark.createDataFrame(
        [("Aa", d, at, high, low, rain) for at, d, high, low, rain in fetched],
        "city string, date date, extracted_at timestamp_ntz, temperature_max double, temperature_min double, precipitation_sum double",
    )
    observed = spark.createDataFrame(
        [(k, 1, d, 3.0, 1.0, 0.0, at + dt.timedelta(days=1)) for k, (at, d, *_) in enumerate(fetched)],
        "observation_id long, city_id long, observed_date date, temperature_max double, temperature_min double, precipitation_sum double, reported_at timestamp_ntz",
    )
    cities = spark.createDataFrame([(1, "Aa")], "city_id long, city_name string")
    rows = measured.corrected_forecasts(forecasts, cities, observed).orderBy("date").collect()
    assert [(r.temperature_max.known, r.temperature_max.corrected) for r in rows] == [(0, 5.0), (0, 6.0), (1, 5.0)]
    assert [r.precipitation_sum.corrected for r in rows] == [0.5, 0.5, 0.0]


def test_backtest_reads_bronze(spark, sf001):
    rows = reports.bias_correction_backtest(spark, sf001).collect()
    plain = {(r.days_ahead, r.measure): (r.pairs, r.mean_abs_error) for r in reports.forecast_error_by_horizon(spark, sf001).collect()}
    assert {(r.days_ahead, r.measure): (r.pairs, pytest.approx(r.mean_abs_error)) for r in rows} == plain
