"""Repairing restored warehouse tables so that they meet the schema's constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.schemas import FACT_COLUMNS


def judged_cities(dim: DataFrame) -> DataFrame:
    """``dim`` with ``reason`` (null for cities that stay) and ``stays_as``, the id that a city's facts take.

    A city needs a name of at most 100 characters.  Of cities with the same
    exact name the one with the least id stays.
    """
    first = F.min("city_id").over(Window.partitionBy("city_name"))
    named = F.col("city_name").isNotNull() & (F.char_length("city_name") <= 100)
    reason = F.when(F.col("city_name").isNull(), "null_name").when(~named, "name_too_long").when(F.col("city_id") != first, "duplicate_name")
    return dim.select("*", reason.alias("reason"), F.when(named, first).alias("stays_as"))


def judged_facts(fact: DataFrame, cities: DataFrame) -> DataFrame:
    """``fact`` keyed by the cities that stay, with ``reason``: null for facts that stay, else the first rule broken.

    ``cities`` comes from ``judged_cities``.  Of facts with the same city and
    date the one updated last stays, then the one with the least id.  A fact
    without a city stays.
    """
    owners = cities.where("stays_as is not null").select("city_id", "stays_as")
    known = fact.join(owners, "city_id", "left")
    broken = F.when(F.col("city_id").isNotNull() & F.col("stays_as").isNull(), "unknown_city").when(F.char_length("risk_level") > 20, "level_too_long")
    known = known.withColumn("reason", broken).withColumn("city_id", F.coalesce("stays_as", "city_id"))
    # Rows that cannot be duplicates get a group of their own, so no group holds more than the repeats of one key.
    alone = F.when(F.col("reason").isNotNull() | F.col("city_id").isNull(), F.col("id"))
    group = Window.partitionBy("city_id", "forecast_date", alone).orderBy(F.desc_nulls_last("updated_at"), "id")
    repeated = alone.isNull() & (F.row_number().over(group) > 1)
    return known.withColumn("reason", F.when(repeated, "duplicate_key").otherwise(F.col("reason"))).select(*FACT_COLUMNS, "reason")


WAREHOUSE_REPAIR_SQL = """
WITH named AS (SELECT city_id, city_name FROM dim_cities WHERE length(city_name) <= 100),
owners AS (SELECT city_id, MIN(city_id) OVER (PARTITION BY city_name) AS stays_as FROM named),
f AS (
  SELECT f.* REPLACE (coalesce(o.stays_as, f.city_id) AS city_id),
    CASE WHEN f.city_id IS NOT NULL AND o.stays_as IS NULL THEN 'unknown_city'
         WHEN length(f.risk_level) > 20 THEN 'level_too_long' END AS reason
  FROM fact_weather_forecasts f LEFT JOIN owners o ON f.city_id = o.city_id
)
SELECT f.* REPLACE (coalesce(f.reason, CASE WHEN EXISTS (
  SELECT 1 FROM f g WHERE g.reason IS NULL AND g.city_id = f.city_id AND g.forecast_date = f.forecast_date AND g.id <> f.id
    AND (coalesce(g.updated_at, TIMESTAMP '0001-01-01') > coalesce(f.updated_at, TIMESTAMP '0001-01-01')
      OR g.updated_at IS NOT DISTINCT FROM f.updated_at AND g.id < f.id)
) THEN 'duplicate_key' END) AS reason)
FROM f
"""
