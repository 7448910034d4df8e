"""The five warehouse analyses: hottest days, rain, mean risk, ranking, peaks.

All read the star (``operators.star.star``).  Ties the questions leave open
are broken by date, where it is output, then by city name (code point order);
a null score or temperature ranks above every value under a descending order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators.star import STAR_SQL


def hottest_forecasts(star: DataFrame, k: int = 5) -> DataFrame:
    """The k hottest city-days; a city may appear more than once (top-k)."""
    return (
        star.orderBy(F.col("temp_max").desc_nulls_first(), "city_name", "forecast_date")
        .limit(k)
        .select("temp_max", "city_name")
    )


def max_precipitation_by_city(star: DataFrame) -> DataFrame:
    """Highest daily rain per city, largest first (nulls first)."""
    return (
        star.groupBy("city_name")
        .agg(F.max("precipitation_sum").alias("precipitation_max"))
        .orderBy(F.col("precipitation_max").desc_nulls_first(), "city_name")
    )


def exact_mean(values, scale: int = 2):
    """Sum over count of the non-null values, rounded once half up.

    Spark's decimal ``avg`` rounds to a few more places first, which can move
    the second decimal; dividing the exact sum avoids that.
    """
    v = F.col(values) if isinstance(values, str) else values
    return F.round(F.sum(v) / F.count(v), scale).cast(f"decimal(5,{scale})")


def mean_risk_by_city(star: DataFrame) -> DataFrame:
    """Mean risk score per city, two decimals, highest first (nulls first)."""
    return (
        star.groupBy("city_name")
        .agg(exact_mean("risk_score").alias("risque_moyen"))
        .orderBy(F.col("risque_moyen").desc_nulls_first(), "city_name")
    )


def periods_by_risk(star: DataFrame) -> DataFrame:
    """Every city-day by descending score (nulls first), then date, then city."""
    return star.select("forecast_date", "city_name", "risk_score", "risk_level").orderBy(
        F.col("risk_score").desc_nulls_first(), "forecast_date", "city_name"
    )


def peak_rank_key() -> F.Column:
    """Sort key whose minimum is a city's worst day.

    A null score first, then the highest score, then the earliest date, then
    the smallest level text.
    """
    return F.struct(
        F.col("risk_score").isNotNull().alias("has_score"),
        (-F.col("risk_score")).alias("neg_score"),
        F.col("forecast_date"),
        F.col("risk_level"),
    )


def peak_risk_by_city(star: DataFrame) -> DataFrame:
    """One worst day per city.

    Expressed as a grouped ``min`` over a struct key instead of a window:
    the aggregate combines map-side, so a city holding a large share of the
    rows never lands whole in one task.
    """
    best = star.groupBy("city_name").agg(F.min(peak_rank_key()).alias("k"))
    return best.select(
        "city_name",
        F.col("k.forecast_date").alias("forecast_date"),
        (-F.col("k.neg_score")).cast("decimal(5,2)").alias("risk_score"),
        F.col("k.risk_level").alias("risk_level"),
    ).orderBy(F.col("risk_score").desc_nulls_first(), "forecast_date", "city_name")


HOTTEST_FORECASTS_SQL = f"""
SELECT f.temp_max, c.city_name
FROM {STAR_SQL}
ORDER BY f.temp_max DESC NULLS FIRST, c.city_name, f.forecast_date
LIMIT 5
"""

MAX_PRECIPITATION_BY_CITY_SQL = f"""
SELECT c.city_name, MAX(f.precipitation_sum) AS precipitation_max
FROM {STAR_SQL}
GROUP BY c.city_name
ORDER BY precipitation_max DESC NULLS FIRST, c.city_name
"""

def exact_mean_sql(column: str) -> str:
    """SQL for the exact mean of a non-negative two-decimal column, rounded
    once half up: integer hundredths, so no floating-point division."""
    hundredths = f"CAST(SUM({column} * 100) AS HUGEINT)"
    return (
        f"CAST(CAST((2 * {hundredths} + COUNT({column})) // (2 * COUNT({column})) AS DECIMAL(18,0))"
        f" * 0.01 AS DECIMAL(5,2))"
    )


MEAN_RISK_BY_CITY_SQL = f"""
SELECT c.city_name, {exact_mean_sql("f.risk_score")} AS risque_moyen
FROM {STAR_SQL}
GROUP BY c.city_name
ORDER BY risque_moyen DESC NULLS FIRST, c.city_name
"""

PERIODS_BY_RISK_SQL = f"""
SELECT f.forecast_date, c.city_name, f.risk_score, f.risk_level
FROM {STAR_SQL}
ORDER BY f.risk_score DESC NULLS FIRST, f.forecast_date, c.city_name
"""

PEAK_RISK_BY_CITY_SQL = f"""
WITH ranked AS (
  SELECT c.city_name, f.forecast_date, f.risk_score, f.risk_level,
         ROW_NUMBER() OVER (PARTITION BY c.city_name
                            ORDER BY f.risk_score DESC NULLS FIRST, f.forecast_date, f.risk_level) AS rn
  FROM {STAR_SQL}
)
SELECT city_name, forecast_date, risk_score, risk_level
FROM ranked WHERE rn = 1
ORDER BY risk_score DESC NULLS FIRST, forecast_date, city_name
"""
