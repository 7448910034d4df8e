"""Approximate figures stay within their stated error of the exact answers."""

import math

from stormledger.plans import reports
from tests.compare import duck


def test_daily_fetched_cities_within_5_percent(spark, sf001):
    got = {r.fetch_date: r.cities_estimate for r in reports.approx_daily_fetched_cities(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT CAST(CAST(extracted_at AS TIMESTAMP) AS DATE), COUNT(DISTINCT city) FROM bronze_forecasts GROUP BY 1"
    ).fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_distinct_cities_within_2_percent(spark, sf001):
    got = reports.approx_distinct_cities_kpi(spark, sf001).first()[0]
    n = duck(sf001).execute(
        "SELECT COUNT(DISTINCT c.city_name) FROM fact_weather_forecasts f JOIN dim_cities c ON f.city_id = c.city_id"
    ).fetchone()[0]
    assert abs(got - n) <= 0.02 * n


def test_quantiles_rank_within_tolerance(spark, sf001):
    got = {r.city_name: (r.p50, r.p90) for r in reports.approx_risk_quantiles_by_city(spark, sf001).collect()}
    rows = duck(sf001).execute(
        "SELECT c.city_name, list(f.risk_score ORDER BY f.risk_score) FILTER (WHERE f.risk_score IS NOT NULL)"
        " FROM fact_weather_forecasts f JOIN dim_cities c ON f.city_id = c.city_id GROUP BY 1"
    ).fetchall()
    assert set(got) == {r[0] for r in rows}
    for city, values in rows:
        values = values or []
        n = len(values)
        for q, est in zip((0.5, 0.9), got[city]):
            if n == 0:
                assert est is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_fetch_cities(spark, sf001):
    got = {r.city: r.rows_estimate for r in reports.approx_heavy_fetch_cities(spark, sf001).collect()}
    con = duck(sf001)
    total = con.execute("SELECT COUNT(*) FROM bronze_forecasts").fetchone()[0]
    counts = dict(con.execute("SELECT city, COUNT(*) FROM bronze_forecasts WHERE city IS NOT NULL GROUP BY 1").fetchall())
    assert {c for c, n in counts.items() if n >= 0.05 * total} <= set(got)
    assert all(counts[c] >= 0.04 * total and abs(got[c] - counts[c]) <= 0.005 * total for c in got)
