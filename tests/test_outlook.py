"""Forecast trends, checks against measured weather and regional risk, each against SQL."""

import pytest

from stormledger.operators import outlook
from stormledger.operators.flatten import silver_from_bronze
from stormledger.plans import reports
from stormledger.sources.tables import read_table
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    silver, cities, observed = (read_table(spark, tables, t) for t in ("silver_forecasts", "dim_cities", "observed_weather"))
    assert_same(reports.regional_risk_summary(spark, tables), con, outlook.REGIONAL_RISK_SUMMARY_SQL)
    assert_same(outlook.city_risk_trend(silver), con, outlook.CITY_RISK_TREND_SQL)
    assert_same(outlook.forecast_error_by_horizon(silver, cities, observed), con, outlook.FORECAST_ERROR_BY_HORIZON_SQL)
    assert_same(outlook.alert_verification(silver, cities, observed), con, outlook.ALERT_VERIFICATION_SQL)


def test_stored_repeats_leave_the_trend_as_it_is(spark, sf001):
    bronze = read_table(spark, sf001, "bronze_forecasts").limit(300)
    once, twice = (outlook.city_risk_trend(silver_from_bronze(b)) for b in (bronze, bronze.union(bronze)))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


@pytest.mark.parametrize("job", [reports.forecast_error_by_horizon, reports.alert_verification, reports.city_risk_trend])
def test_jobs_read_bronze(spark, sf001, job):
    assert job(spark, sf001).count() > 0
