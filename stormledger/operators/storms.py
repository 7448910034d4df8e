"""Storms: risky city-days that are close in space and time, as one event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.geo import EARTH_RADIUS_KM, haversine_km
from stormledger.operators.components import components
from stormledger.operators.rollups import RISKY_LEVELS

#: Cities this close share a storm.
NEAR_KM = 200.0


def _cells(cities: DataFrame, near_km: float) -> DataFrame:
    """(city_id, lat, lng, x, y, z, cell): cities by cubes so small that any two in one are near each other.

    Cubes know neither poles nor a date line.  A city without coordinates has a cell of its own.
    """
    side = near_km / 1.8  # the diagonal is 1.73 sides; an arc is hardly longer than its chord
    lat, lng = F.radians(F.col("lat").cast("double")), F.radians(F.col("lng").cast("double"))
    places = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    found = cities.select("city_id", "lat", "lng", *[F.floor(v * EARTH_RADIUS_KM / side).alias(k) for k, v in places.items()])
    own = F.concat(F.lit("city "), F.col("city_id").cast("string"))
    return found.withColumn("cell", F.when(F.col("x").isNull() | F.col("y").isNull(), own).otherwise(F.concat_ws(" ", "x", "y", "z")))


def _near_cities(cells: DataFrame, near_km: float) -> DataFrame:
    """(city_id, other): near cities of different cells, each pair once."""
    around = "explode(sequence({0} - 2, {0} + 2)) as {0}"
    asked = cells.where("x is not null and y is not null").select("city_id", "cell", "lat", "lng", "x", "y", "z")
    for axis in "xyz":
        asked = asked.select(*[c for c in asked.columns if c != axis], F.expr(around.format(axis)))
    a, b = asked.alias("a"), cells.alias("b")
    same = F.expr("a.x = b.x and a.y = b.y and a.z = b.z and a.cell < b.cell")
    return a.join(b, same & (haversine_km("a.lat", "a.lng", "b.lat", "b.lng") <= near_km)).select("a.city_id", F.col("b.city_id").alias("other"))


def storm_events(fact: DataFrame, cities: DataFrame, near_km: float = NEAR_KM) -> DataFrame:
    """One row per event: risky city-days that lead to each other, a day and ``near_km`` apart at most.

    The risky days of a cell that follow each other are one event already, so
    only such spells are linked, not single city-days.  A city without
    coordinates is near itself alone.
    """
    cells = _cells(cities, near_km)
    days = fact.groupBy("city_id", F.col("forecast_date").alias("date")).agg(F.max(F.coalesce(F.col("risk_level").isin(RISKY_LEVELS), F.lit(False))).alias("risky"), F.max("risk_score").alias("score"))
    days = days.where("risky").join(cells.select("city_id", "cell"), "city_id")
    in_order = F.row_number().over(Window.partitionBy("cell").orderBy("date"))
    spells = days.select("cell", "date").distinct().withColumn("spell", F.concat_ws(" ", "cell", F.date_sub("date", in_order)))
    days = days.join(spells, ["cell", "date"]).select("city_id", "date", "score", "spell")

    near = days.select("city_id", "spell", F.explode(F.expr("sequence(date - 1, date + 1)")).alias("date")).join(_near_cities(cells, near_km), "city_id")
    links = near.join(days.select(F.col("city_id").alias("other"), "date", F.col("spell").alias("b")), ["other", "date"]).select(F.col("spell").alias("a"), "b").distinct()
    events = components(links).toDF("spell", "event")
    # Cities are counted as rows, so that a wide storm needs no list of them.
    found = days.join(events, "spell", "left").groupBy(F.coalesce("event", "spell").alias("event"), "city_id")
    found = found.agg(F.min("date").alias("first"), F.max("date").alias("last"), F.count("*").alias("days"), F.max("score").alias("score"))
    found = found.groupBy("event").agg(F.min(F.struct("first", "city_id")).alias("start"), F.max("last").alias("end_date"), F.count("*").alias("cities"), F.sum("days").alias("city_days"), F.max("score").alias("max_score"))
    return found.select(F.col("start.first").alias("start_date"), F.col("start.city_id").alias("start_city_id"), "end_date", "cities", "city_days", "max_score")
