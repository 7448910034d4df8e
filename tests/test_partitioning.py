"""Results do not depend on how the input is partitioned."""

import pytest

from stormledger.operators import analyses, dashboard, flatten, star
from stormledger.sources.tables import read_table
from tests.compare import rows_of


def layouts(df):
    return [df.coalesce(1), df.repartition(7), df.repartition(5, df.columns[0])]


def same_everywhere(make):
    results = [sorted(map(repr, rows_of(make(i)))) for i in range(3)]
    assert results[0] == results[1] == results[2]


def test_star_queries(spark, odd):
    fact, dim = read_table(spark, odd, "fact_weather_forecasts"), read_table(spark, odd, "dim_cities")
    facts = layouts(fact)
    same_everywhere(lambda i: analyses.peak_risk_by_city(star.star(facts[i], dim)))
    same_everywhere(lambda i: dashboard.kpi_summary(star.forecast_view(facts[i], dim)))


def test_bronze_reports(spark, odd):
    parts = layouts(read_table(spark, odd, "bronze_forecasts"))
    same_everywhere(lambda i: flatten.junk_cell_report(parts[i]))
