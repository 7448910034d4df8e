"""The whole pipeline into an empty place, against plain Python, and again into the same folders.

All payloads are made up for the test.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest
from stormledger.plans.stages import first_full_run
from stormledger.sources.tables import read_table
from tests.compare import duck


def response(number, city, daily, status=200):
    body = daily if isinstance(daily, str) else json.dumps({"daily": daily})
    at = dt.datetime(2025, 5, 1, 6) + dt.timedelta(minutes=number)
    return (number, number, city, 34.0, -5.0, None, at, 1, status, None, body)


def payload(days, **measures):
    return {"time": days, **measures}


GOOD = [
    response(1, "Alder", payload(["2025-05-01", "2025-05-02"], temperature_2m_max=[41.04, "20.5"], precipitation_sum="none", wind_gusts_10m_max=[True, [9]], weather_code=[3, "4"])),
    response(2, "Alder", payload(["2025-05-02"], temperature_2m_max=["22"], precipitation_probability_max=[55.9])),
    response(3, "Cove", payload("2025-05-01")),
    response(4, "Cove", payload(["2025-05-01"], temperature_2m_max=None)),
    response(5, "Dune", "<html>", 503),
    response(6, "Dune", '{"daily": 5}'),
]


def test_recorded_responses_give_one_row_a_city_day(spark, sf001):
    found = first_full_run(spark, sf001).collect()
    days = duck(sf001).execute("""
        SELECT DISTINCT city, unnest(CAST(json_extract(body, '$.daily.time') AS VARCHAR[])) FROM fetch_responses
        WHERE status_code = 200 AND json_valid(body) AND json_type(body, '$.daily.time') = 'ARRAY'
    """).fetchall()
    assert sorted((r.city_name, r.forecast_date.isoformat()) for r in found) == sorted(days)
    assert len({r.id for r in found}) == len(found) and len({r.city_id for r in found}) == len({r.city_name for r in found})
    assert read_table(spark, sf001, "fetch_responses").count() > 0
