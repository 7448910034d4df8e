"""Physical plan shapes: pruned scans, pushed filters, no needless shuffle,
no Python in the hot paths, top-k operators where a limit is the feature."""

import contextlib
import io

import pytest

from stormledger.plans import reports


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_silver_flatten_has_no_shuffle_and_no_python(spark, sf001):
    from stormledger.operators.flatten import silver_from_bronze
    from stormledger.sources.tables import read_table

    p = plan(silver_from_bronze(read_table(spark, sf001, "bronze_forecasts")))
    assert "Exchange" not in p
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_scoring_stays_in_codegen(spark, sf001):
    df = reports.risk_category_counts(spark, sf001)
    df.collect()
    p = plan(df)
    assert "EvalPython" not in p
    assert "* HashAggregate" in p and "* Project" in p


def test_hottest_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan(reports.hottest_forecasts(spark, sf001))


def test_peak_day_is_a_partial_aggregate_not_a_window(spark, sf001):
    p = plan(reports.peak_risk_by_city(spark, sf001))
    assert "Window" not in p
    assert "partial_min" in p


def test_top_three_per_day_limits_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan(reports.top_risk_cities_per_day(spark, sf001))


def test_view_reads_only_needed_columns(spark, sf001):
    p = plan(reports.forecast_view(spark, sf001))
    fact_scan = [line for line in p.splitlines() if "ReadSchema" in line and "forecast_date" in line][0]
    assert "updated_at" not in fact_scan and "weather_code" not in fact_scan


def test_date_filter_reaches_the_scan(spark, sf001):
    p = plan(reports.filtered_forecast_view(spark, sf001))
    pushed = [line for line in p.splitlines() if "PushedFilters" in line and "forecast_date" in line]
    assert pushed and "GreaterThanOrEqual(forecast_date" in pushed[0]
