"""Silver to Gold: categories, risk score and level; and their distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions import scoring


def gold_from_silver(silver: DataFrame) -> DataFrame:
    """Silver with coordinates renamed to lat/lng and five scored columns."""
    score = scoring.risk_score("precipitation_sum", "wind_gusts_max", "wind_speed_max", "temperature_max")
    return (
        silver.withColumnsRenamed({"latitude": "lat", "longtitude": "lng"})
        .withColumn("temp_category", scoring.temp_category("temperature_max"))
        .withColumn("precip_category", scoring.precip_category("precipitation_sum"))
        .withColumn("wind_category", scoring.wind_category("wind_speed_max"))
        .withColumn("risk_score", score)
        .withColumn("risk_level", scoring.risk_level(F.col("risk_score")))
    )


def risk_category_counts(gold: DataFrame) -> DataFrame:
    return gold.groupBy("temp_category", "precip_category", "wind_category", "risk_level").agg(
        F.count(F.lit(1)).alias("rows")
    )


def risk_score_distribution(gold: DataFrame) -> DataFrame:
    """Count and share per distinct score; the share's denominator is summed
    over the (at most 27) aggregated rows, not over the data."""
    per_score = gold.groupBy("risk_score", "risk_level").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per_score.withColumn("share", F.col("rows") / total)


def score_sql(p: str, g: str, w: str, t: str) -> str:
    return (
        f"LEAST((CASE WHEN {p} >= 25 THEN 40 WHEN {p} >= 10 THEN 20 ELSE 0 END)"
        f" + (CASE WHEN {g} >= 70 THEN 30 WHEN {g} >= 45 THEN 15 ELSE 0 END)"
        f" + (CASE WHEN {w} > 50 THEN 15 WHEN {w} >= 30 THEN 7.5 ELSE 0 END)"
        f" + (CASE WHEN {t} > 40 OR {t} < 2 THEN 15 WHEN {t} >= 35 THEN 7.5 ELSE 0 END), 100)"
    )


def level_sql(s: str) -> str:
    return (
        f"(CASE WHEN {s} >= 80 THEN 'critique' WHEN {s} >= 50 THEN 'eleve'"
        f" WHEN {s} >= 35 THEN 'modere' ELSE 'faible' END)"
    )


def _nan_null(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


SCORED_SILVER_SQL = f"""
SELECT city, latitude AS lat, longtitude AS lng, date, temperature_max, temperature_min,
  precipitation_sum, precipitation_probability_max, wind_speed_max, wind_gusts_max,
  weather_code, extracted_at,
  CASE WHEN {_nan_null('temperature_max')} >= 40 THEN 'temperature eleve'
       WHEN {_nan_null('temperature_max')} >= 30 THEN 'temperature moderee'
       ELSE 'temperature bien' END AS temp_category,
  CASE WHEN {_nan_null('precipitation_sum')} >= 25 THEN 'fortes pluies'
       WHEN {_nan_null('precipitation_sum')} >= 5 THEN 'pluie moderee'
       ELSE 'faibles pluies' END AS precip_category,
  CASE WHEN {_nan_null('wind_speed_max')} >= 50 THEN 'Vent violent'
       WHEN {_nan_null('wind_speed_max')} >= 30 THEN 'Vent modéré'
       ELSE 'Calme' END AS wind_category,
  CAST({score_sql(_nan_null('precipitation_sum'), _nan_null('wind_gusts_max'), _nan_null('wind_speed_max'), _nan_null('temperature_max'))} AS DOUBLE) AS risk_score
FROM silver_forecasts
"""

GOLD_FROM_SILVER_SQL = f"""
SELECT *, {level_sql('risk_score')} AS risk_level FROM ({SCORED_SILVER_SQL})
"""

RISK_CATEGORY_COUNTS_SQL = f"""
SELECT temp_category, precip_category, wind_category, risk_level, COUNT(*) AS rows
FROM ({GOLD_FROM_SILVER_SQL}) GROUP BY 1, 2, 3, 4
"""

RISK_SCORE_DISTRIBUTION_SQL = f"""
SELECT risk_score, risk_level, COUNT(*) AS rows, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM ({GOLD_FROM_SILVER_SQL}) GROUP BY 1, 2
"""

CRITICAL_ALERTS_SQL = f"""
SELECT city, date, MIN(extracted_at) AS alerted_at,
       arg_min(risk_score, (extracted_at, -risk_score)) AS risk_score
FROM ({GOLD_FROM_SILVER_SQL}) WHERE risk_level = 'critique'
GROUP BY city, date
"""

GOLD_TO_FACT_ROWS_SQL = f"""
SELECT d.city_id, g.date AS forecast_date,
  CAST(g.temperature_max AS DECIMAL(4,1)) AS temp_max, CAST(g.temperature_min AS DECIMAL(4,1)) AS temp_min,
  CAST(g.precipitation_sum AS DECIMAL(5,1)) AS precipitation_sum,
  CAST(trunc(g.precipitation_probability_max) AS INTEGER) AS precipitation_probability_max,
  CAST(g.wind_speed_max AS DECIMAL(5,1)) AS wind_speed_max, CAST(g.wind_gusts_max AS DECIMAL(5,1)) AS wind_gusts_max,
  g.weather_code, CAST(g.risk_score AS DECIMAL(5,2)) AS risk_score, g.risk_level
FROM ({GOLD_FROM_SILVER_SQL}) g JOIN dim_cities d ON g.city = d.city_name
"""
