"""Finding the registered city that a fetched place stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.geo import haversine_km
from stormledger.functions.text import name_key

#: A registered city farther away than this is another one of the same name.
NEAR_KM = 50.0


def resolve_fetched_places(bronze: DataFrame, registry: DataFrame, near_km: float = NEAR_KM) -> DataFrame:
    """The registered city of each fetched (city, lat, lng), or why there is none.

    Names are compared without case, outer white space and Unicode form; of the
    cities of that name the nearest one counts, if it is near enough.  Reasons:
    ``unknown_name``, ``no_coordinates``, ``too_far``.
    """
    place = ["city", "lat", "lng"]
    places = bronze.groupBy(*place).agg(F.count("*").alias("fetches"))
    known = registry.select("city_id", name_key("city").alias("key"), F.col("lat").alias("its_lat"), F.col("lng").alias("its_lng"))
    distance = haversine_km("lat", "lng", "its_lat", "its_lng")
    near = F.when(distance <= near_km, F.struct(distance.alias("km"), "city_id"))
    found = places.withColumn("key", name_key("city")).join(known, "key", "left").groupBy(*place, "fetches")
    found = found.agg(F.min(near)["city_id"].alias("city_id"), F.count("city_id").alias("candidates"))
    missing = F.col("lat").isNull() | F.isnan("lat") | F.col("lng").isNull() | F.isnan("lng")
    reason = F.when(F.col("city_id").isNotNull(), None).when(F.col("candidates") == 0, "unknown_name").when(missing, "no_coordinates").otherwise("too_far")
    return found.select(*place, "fetches", "city_id", reason.alias("reason"))


RESOLVE_FETCHED_PLACES_SQL = f"""
WITH places AS (SELECT city, lat, lng, COUNT(*) AS fetches FROM bronze_forecasts GROUP BY ALL),
candidates AS (
  SELECT p.*, r.city_id,
    2 * 6371 * asin(sqrt(sin(radians(r.lat - p.lat) / 2) ** 2 + cos(radians(p.lat)) * cos(radians(r.lat)) * sin(radians(r.lng - p.lng) / 2) ** 2)) AS km
  FROM places p LEFT JOIN city_registry r ON lower(nfc_normalize(regexp_replace(p.city, '^\\s+|\\s+$', '', 'g'))) = lower(nfc_normalize(regexp_replace(r.city, '^\\s+|\\s+$', '', 'g'))))
SELECT city, lat, lng, fetches, arg_min(city_id, (km, city_id)) FILTER (km <= {NEAR_KM}) AS city_id,
  CASE WHEN COUNT(*) FILTER (km <= {NEAR_KM}) > 0 THEN NULL WHEN COUNT(city_id) = 0 THEN 'unknown_name'
    WHEN lat IS NULL OR isnan(lat) OR lng IS NULL OR isnan(lng) THEN 'no_coordinates' ELSE 'too_far' END AS reason
FROM candidates GROUP BY city, lat, lng, fetches
"""
