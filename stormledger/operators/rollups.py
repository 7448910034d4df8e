"""Risk rollups over the star: by week, by level, by day, streaks, coverage.

Every rollup is a grouped aggregate that combines map-side first, so a city
holding a large share of the facts is reduced inside each task before any
shuffle.  Windows are used only over per-day rows, whose count per city is
bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.operators.analyses import exact_mean, exact_mean_sql
from stormledger.operators.star import STAR_SQL
from stormledger.schemas import RISK_LEVELS

# Levels that make a forecast day risky for streak alerts.
RISKY_LEVELS = ["modere", "eleve", "critique"]


def week_start(date_col) -> F.Column:
    """The Monday on or before the date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def weekly_risk_rollup(star: DataFrame) -> DataFrame:
    return (
        star.withColumn("week_start", week_start("forecast_date"))
        .groupBy("city_name", "week_start")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            exact_mean("risk_score").alias("mean_score"),
            F.max("risk_score").alias("max_score"),
            F.count_if(F.col("risk_level") == "critique").alias("critical_rows"),
        )
    )


def level_counts_by_city(star: DataFrame) -> DataFrame:
    """Rows per exact level, and one bucket for null or any other text."""
    known = F.col("risk_level").isin(RISK_LEVELS)
    return star.groupBy("city_name").agg(
        *[F.count_if(F.col("risk_level") == lvl).alias(lvl) for lvl in RISK_LEVELS],
        F.count_if(~F.coalesce(known, F.lit(False))).alias("other_level"),
    )


def daily_level_counts(star: DataFrame) -> DataFrame:
    return star.groupBy("forecast_date", "risk_level").agg(
        F.count_distinct("city_name").alias("cities"), F.count(F.lit(1)).alias("rows")
    )


def top_risk_cities_per_day(star: DataFrame, k: int = 3) -> DataFrame:
    """The k riskiest rows per date (null scores left out).

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most k rows per date.
    """
    w = Window.partitionBy("forecast_date").orderBy(F.col("risk_score").desc(), "city_name", "risk_level")
    return (
        star.where(F.col("risk_score").isNotNull())
        .select("forecast_date", "city_name", "risk_score", "risk_level")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("forecast_date", "rank", "city_name", "risk_score")
    )


def risk_streaks_by_city(star: DataFrame) -> DataFrame:
    """Maximal runs of consecutive risky days per city (gaps and islands).

    Rows are first reduced to one per (city, day); a run is then identified by
    ``day number - row number`` over the city's risky days.
    """
    days = star.groupBy("city_name", "forecast_date").agg(
        F.max(F.coalesce(F.col("risk_level").isin(RISKY_LEVELS), F.lit(False))).alias("risky"),
        F.max("risk_score").alias("max_score"),
    )
    w = Window.partitionBy("city_name").orderBy("forecast_date")
    islands = days.where("risky").withColumn(
        "island", F.unix_date("forecast_date") - F.row_number().over(w)
    )
    return islands.groupBy("city_name", "island").agg(
        F.min("forecast_date").alias("start_date"),
        F.max("forecast_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("max_score").alias("max_score"),
    ).select("city_name", "start_date", "end_date", "days", "max_score")


def city_forecast_coverage(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Per dimension city: covered days, span, missing days, repeated keys."""
    per_day = fact.where(F.col("city_id").isNotNull()).groupBy("city_id", "forecast_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_city = per_day.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("forecast_date").alias("first_date"),
        F.max("forecast_date").alias("last_date"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
    )
    out = dim.select("city_id", "city_name").join(per_city, "city_id", "left")
    span = F.date_diff("last_date", "first_date") + 1
    return out.select(
        "city_id",
        "city_name",
        F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        "first_date",
        "last_date",
        F.coalesce(span - F.col("days"), F.lit(0)).cast("bigint").alias("missing_days"),
        F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
    )


WEEKLY_RISK_ROLLUP_SQL = f"""
SELECT c.city_name,
       CAST(f.forecast_date - CAST((isodow(f.forecast_date) - 1) AS INTEGER) AS DATE) AS week_start,
       COUNT(*) AS rows,
       {exact_mean_sql("f.risk_score")} AS mean_score,
       MAX(f.risk_score) AS max_score,
       COUNT(*) FILTER (WHERE f.risk_level = 'critique') AS critical_rows
FROM {STAR_SQL}
GROUP BY 1, 2
"""

LEVEL_COUNTS_BY_CITY_SQL = f"""
SELECT c.city_name,
       COUNT(*) FILTER (WHERE f.risk_level = 'faible') AS faible,
       COUNT(*) FILTER (WHERE f.risk_level = 'modere') AS modere,
       COUNT(*) FILTER (WHERE f.risk_level = 'eleve') AS eleve,
       COUNT(*) FILTER (WHERE f.risk_level = 'critique') AS critique,
       COUNT(*) FILTER (WHERE f.risk_level IS NULL
                        OR f.risk_level NOT IN ('faible', 'modere', 'eleve', 'critique')) AS other_level
FROM {STAR_SQL}
GROUP BY 1
"""

DAILY_LEVEL_COUNTS_SQL = f"""
SELECT f.forecast_date, f.risk_level, COUNT(DISTINCT c.city_name) AS cities, COUNT(*) AS rows
FROM {STAR_SQL}
GROUP BY 1, 2
"""

TOP_RISK_CITIES_PER_DAY_SQL = f"""
SELECT forecast_date, rank, city_name, risk_score FROM (
  SELECT f.forecast_date, c.city_name, f.risk_score,
         CAST(ROW_NUMBER() OVER (PARTITION BY f.forecast_date
              ORDER BY f.risk_score DESC, c.city_name, f.risk_level) AS INTEGER) AS rank
  FROM {STAR_SQL} WHERE f.risk_score IS NOT NULL
) WHERE rank <= 3
"""

RISK_STREAKS_BY_CITY_SQL = f"""
WITH days AS (
  SELECT c.city_name, f.forecast_date,
         bool_or(coalesce(f.risk_level IN ('modere', 'eleve', 'critique'), false)) AS risky,
         MAX(f.risk_score) AS max_score
  FROM {STAR_SQL} GROUP BY 1, 2
), isl AS (
  SELECT *, (forecast_date - DATE '1970-01-01')
            - ROW_NUMBER() OVER (PARTITION BY city_name ORDER BY forecast_date) AS island
  FROM days WHERE risky
)
SELECT city_name, MIN(forecast_date) AS start_date, MAX(forecast_date) AS end_date,
       CAST(COUNT(*) AS INTEGER) AS days, MAX(max_score) AS max_score
FROM isl GROUP BY city_name, island
"""

CITY_FORECAST_COVERAGE_SQL = """
WITH per_day AS (
  SELECT city_id, forecast_date, COUNT(*) AS n FROM fact_weather_forecasts
  WHERE city_id IS NOT NULL GROUP BY 1, 2
), per_city AS (
  SELECT city_id, COUNT(*) AS days, MIN(forecast_date) AS first_date, MAX(forecast_date) AS last_date,
         COUNT(*) FILTER (WHERE n > 1) AS repeated_keys
  FROM per_day GROUP BY 1
)
SELECT d.city_id, d.city_name, coalesce(p.days, 0) AS days, p.first_date, p.last_date,
       coalesce((p.last_date - p.first_date) + 1 - p.days, 0) AS missing_days,
       coalesce(p.repeated_keys, 0) AS repeated_keys
FROM dim_cities d LEFT JOIN per_city p ON d.city_id = p.city_id
"""
