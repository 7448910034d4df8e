"""Forecast revisions: the same city-day is fetched many times.

Both operators group by the exact (city, date) and pick rows with ``min`` or
``max`` over a struct whose first field is ``extracted_at``.  The aggregate
combines map-side, so a hot city is reduced inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators.gold import GOLD_FROM_SILVER_SQL
from stormledger.schemas import SILVER_COLUMNS

# Silver columns after the key, in table order: the tie-break order.
_ORDER = ["extracted_at"] + [c for c in SILVER_COLUMNS if c not in ("city", "date", "extracted_at")]


def latest_forecast_per_city_day(silver: DataFrame) -> DataFrame:
    """The newest row per (city, date); ties go to the greatest other values
    in table order (nulls lowest).  ``fetches`` counts the group's rows."""
    best = silver.groupBy("city", "date").agg(
        F.max(F.struct(*_ORDER)).alias("row"), F.count(F.lit(1)).alias("fetches")
    )
    return best.select(
        *[F.col(f"row.{c}").alias(c) if c not in ("city", "date") else F.col(c) for c in SILVER_COLUMNS],
        "fetches",
    )


def forecast_revision_changes(silver: DataFrame) -> DataFrame:
    """Earliest versus latest fetch of each city-day fetched at least twice.

    Stage one reduces to one row per (city, date, extracted_at) keeping the
    greatest values at that time; stage two takes the first and last fetch.
    """
    per_fetch = silver.groupBy("city", "date", "extracted_at").agg(
        F.max("temperature_max").alias("t"), F.max("precipitation_sum").alias("p")
    )
    per_day = per_fetch.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min(F.struct("extracted_at", "t", "p")).alias("first"),
        F.max(F.struct("extracted_at", "t", "p")).alias("last"),
    )
    return per_day.where(F.col("fetches") >= 2).select(
        "city",
        "date",
        "fetches",
        F.col("first.extracted_at").alias("first_fetched"),
        F.col("last.extracted_at").alias("last_fetched"),
        F.col("first.t").alias("first_temp_max"),
        F.col("last.t").alias("last_temp_max"),
        (F.col("last.t") - F.col("first.t")).alias("temp_change"),
        F.col("first.p").alias("first_precip"),
        F.col("last.p").alias("last_precip"),
        (F.col("last.p") - F.col("first.p")).alias("precip_change"),
    )


LATEST_FORECAST_PER_CITY_DAY_SQL = """
SELECT city, latitude, longtitude, date, temperature_max, temperature_min, precipitation_sum,
       precipitation_probability_max, wind_speed_max, wind_gusts_max, weather_code, extracted_at,
       fetches
FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY city, date) AS fetches,
         ROW_NUMBER() OVER (PARTITION BY city, date ORDER BY extracted_at DESC NULLS LAST,
           latitude DESC NULLS LAST, longtitude DESC NULLS LAST, temperature_max DESC NULLS LAST,
           temperature_min DESC NULLS LAST, precipitation_sum DESC NULLS LAST,
           precipitation_probability_max DESC NULLS LAST, wind_speed_max DESC NULLS LAST,
           wind_gusts_max DESC NULLS LAST, weather_code DESC NULLS LAST) AS rn
  FROM silver_forecasts
) WHERE rn = 1
"""

FORECAST_REVISION_CHANGES_SQL = """
WITH per_fetch AS (
  SELECT city, date, extracted_at, MAX(temperature_max) AS t, MAX(precipitation_sum) AS p
  FROM silver_forecasts GROUP BY 1, 2, 3
)
SELECT city, date, COUNT(*) AS fetches, MIN(extracted_at) AS first_fetched, MAX(extracted_at) AS last_fetched,
       arg_min(t, extracted_at) AS first_temp_max, arg_max(t, extracted_at) AS last_temp_max,
       arg_max(t, extracted_at) - arg_min(t, extracted_at) AS temp_change,
       arg_min(p, extracted_at) AS first_precip, arg_max(p, extracted_at) AS last_precip,
       arg_max(p, extracted_at) - arg_min(p, extracted_at) AS precip_change
FROM per_fetch GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""


def risk_level_revisions(gold: DataFrame) -> DataFrame:
    """How the risk level of each city-day moved across its fetches.

    Per exact (city, date) of scored Silver rows: fetches (rows), the number
    of distinct levels seen, the level of the earliest and of the latest
    fetch (ties at one fetch time go to the higher score), and whether the
    latest level ranks above the earliest one (an escalation that a
    multi-day alert should not miss).  One map-side-combined aggregation.
    """
    rank = (
        F.when(F.col("risk_level") == "critique", 3)
        .when(F.col("risk_level") == "eleve", 2)
        .when(F.col("risk_level") == "modere", 1)
        .otherwise(0)
    )
    scored = gold.withColumn("_rank", rank)
    per_day = scored.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("risk_level").alias("levels_seen"),
        F.min(F.struct("extracted_at", (-F.col("risk_score")).alias("neg"), "_rank", "risk_level")).alias("first"),
        F.max(F.struct("extracted_at", "risk_score", "_rank", "risk_level")).alias("last"),
    )
    return per_day.select(
        "city",
        "date",
        "fetches",
        "levels_seen",
        F.col("first.risk_level").alias("first_level"),
        F.col("last.risk_level").alias("last_level"),
        (F.col("last._rank") > F.col("first._rank")).alias("escalated"),
    )


def risk_by_lead_time(gold: DataFrame) -> DataFrame:
    """Risk by forecast lead time: days from the fetch date to the forecast
    date (negative when a fetch reports past days).

    Per lead time: rows, the exact mean score rounded once to two decimals,
    and the share of rows at each of the two highest levels.  A single
    map-side-combined aggregation over a bounded number of lead times.
    """
    lead = F.date_diff(F.col("date"), F.to_date("extracted_at"))
    scored = gold.where(F.col("date").isNotNull()).withColumn("lead_days", lead)
    out = scored.groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("risk_score").alias("_sum"),
        F.count_if(F.col("risk_level") == "eleve").alias("_high"),
        F.count_if(F.col("risk_level") == "critique").alias("_critical"),
    )
    return out.select(
        "lead_days",
        "rows",
        F.round(F.col("_sum").cast("decimal(38,2)") / F.col("rows"), 2).cast("decimal(7,2)").alias("mean_score"),
        (F.col("_high") / F.col("rows")).alias("high_share"),
        (F.col("_critical") / F.col("rows")).alias("critical_share"),
    )


RISK_BY_LEAD_TIME_SQL = f"""
SELECT CAST(date - CAST(extracted_at AS DATE) AS INTEGER) AS lead_days, COUNT(*) AS rows,
       CAST(CAST((2 * CAST(SUM(risk_score * 100) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(7,2)) AS mean_score,
       COUNT(*) FILTER (WHERE risk_level = 'eleve') / COUNT(*) AS high_share,
       COUNT(*) FILTER (WHERE risk_level = 'critique') / COUNT(*) AS critical_share
FROM ({GOLD_FROM_SILVER_SQL}) WHERE date IS NOT NULL
GROUP BY 1
"""

RISK_LEVEL_REVISIONS_SQL = f"""
WITH g AS (
  SELECT *, CASE risk_level WHEN 'critique' THEN 3 WHEN 'eleve' THEN 2 WHEN 'modere' THEN 1 ELSE 0 END AS rk
  FROM ({GOLD_FROM_SILVER_SQL})
)
SELECT city, date, COUNT(*) AS fetches, COUNT(DISTINCT risk_level) AS levels_seen,
       arg_min(risk_level, (extracted_at, -risk_score)) AS first_level,
       arg_max(risk_level, (extracted_at, risk_score)) AS last_level,
       arg_max(rk, (extracted_at, risk_score)) > arg_min(rk, (extracted_at, -risk_score)) AS escalated
FROM g GROUP BY city, date
"""
