"""Storm events against a search through all pairs of risky city-days."""

import datetime as dt
import math

import pytest

from stormledger.operators.storms import storm_events
from stormledger.sources.tables import read_table


def km(a, b):
    p, q, turn = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1])
    return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(turn / 2) ** 2)))


def expected(facts, cities):
    days = {}
    for r in facts:
        if r.city_id in cities:
            days.setdefault((r.city_id, r.forecast_date), []).append(r)
    days = {k: [r.risk_score for r in rows if r.risk_score is not None] for k, rows in days.items() if any(r.risk_level in ("modere", "eleve", "critique") for r in rows)}
    on = {}
    for city, date in days:
        on.setdefault(date, set()).add(city)
    close = {a: {b for b in cities if a == b or None not in (*cities[a], *cities[b]) and km(cities[a], cities[b]) <= 200} for a in {c for c, _ in days}}
    rows, left = [], set(days)
    while left:
        event, waiting = [], [left.pop()]
        while waiting:
            city, date = waiting.pop()
            event.append((date, city))
            for k in (-1, 0, 1):
                d = date + dt.timedelta(days=k)
                found = {(c, d) for c in close[city] & on.get(d, set())} & left
                left -= found
                waiting += found
        scores = [s for date, city in event for s in days[city, date]]
        rows.append((*min(event), max(event)[0], len({c for _, c in event}), len(event), max(scores, default=None)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equal_a_search_through_all_pairs(spark, data_root, folder):
    fact, cities = (read_table(spark, f"{data_root}/{folder}", t) for t in ("fact_weather_forecasts", "dim_cities"))
    places = {r.city_id: tuple(None if v is None else float(v) for v in (r.lat, r.lng)) for r in cities.collect()}
    assert sorted(map(tuple, storm_events(fact, cities).collect()), key=str) == expected(fact.collect(), places)


def test_across_the_date_line_and_without_coordinates(spark):
    cities = spark.createDataFrame([(1, 0.0, 179.9), (2, 0.0, -179.9), (3, None, None), (4, None, None), (5, 89.9, 0.0), (6, 89.9, 180.0)], "city_id long, lat double, lng double")
    day = dt.date(2025, 1, 1)
    rows = [(c, day + dt.timedelta(days=c % 2), "eleve", None) for c in (1, 2, 3, 4, 5, 6)] + [(9, day, "eleve", None), (None, day, "eleve", None), (1, day + dt.timedelta(days=3), "modere", None)]
    fact = spark.createDataFrame(rows, "city_id long, forecast_date date, risk_level string, risk_score decimal(5,2)")
    found = storm_events(fact, cities).collect()
    assert sorted((r.start_city_id, r.cities, r.city_days) for r in found) == [(1, 1, 1), (2, 2, 2), (3, 1, 1), (4, 1, 1), (6, 2, 2)]
    assert storm_events(fact.limit(0), cities).count() == 0
