"""How forecasts move, whether they came true, and the risk of whole regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions import scoring
from stormledger.functions.numbers import parse_number
from stormledger.operators.flatten import flatten_daily_text
from stormledger.operators.gold import GOLD_FROM_SILVER_SQL, gold_from_silver, level_sql, score_sql
from stormledger.schemas import SILVER_NAME

COMPARED = ["temperature_max", "temperature_min", "precipitation_sum"]
#: The measures that the risk score is made from, in the order it takes them.
SCORED = ["precipitation_sum", "wind_gusts_max", "wind_speed_max", "temperature_max"]


def city_risk_trend(silver: DataFrame) -> DataFrame:
    """Per city and fetch day, how scores moved since each date's last fetch day before.

    The last fetch of a day counts; of several at that moment, the highest score.
    """
    scored = gold_from_silver(silver).where("date is not null").withColumn("fetch_day", F.to_date("extracted_at"))
    daily = scored.groupBy("city", "date", "fetch_day").agg(F.max(F.struct("extracted_at", "risk_score"))["risk_score"].alias("score"))
    before = F.lag("score").over(Window.partitionBy("city", "date").orderBy("fetch_day"))
    changes = daily.withColumn("change", F.col("score") - before).where("change is not null")
    return changes.groupBy("city", "fetch_day").agg(
        F.count("*").alias("dates"), F.avg("change").alias("mean_change"), F.max("change").alias("max_change")
    )


def forecast_measures(bronze: DataFrame) -> DataFrame:
    """(city, date, extracted_at, compared measures) per forecast day; missing or junk measures are null."""
    text = flatten_daily_text(bronze)
    source = {name: variable for variable, name in SILVER_NAME.items()}
    return text.select(
        "city",
        F.col("day_text").try_cast("date").alias("date"),
        F.col("extracted_at").try_cast("timestamp_ntz").alias("extracted_at"),
        *[parse_number(source[m]).alias(m) for m in COMPARED],
    )


def last_reports(observed: DataFrame, measures: list[str]) -> DataFrame:
    """(city_id, date, seen): the last report on each city and day."""
    return observed.groupBy("city_id", F.col("observed_date").alias("date")).agg(
        F.max(F.struct("reported_at", "observation_id", *measures)).alias("seen")
    )


def with_observation(forecasts: DataFrame, cities: DataFrame, observed: DataFrame, measures: list[str]) -> DataFrame:
    """Forecasts with ``days_ahead`` and, as ``seen``, the last report on their city and day."""
    keyed = forecasts.join(cities.select("city_id", F.col("city_name").alias("city")), "city")
    return keyed.join(last_reports(observed, measures), ["city_id", "date"]).withColumn("days_ahead", F.datediff("date", F.to_date("extracted_at")))


def forecast_error_by_horizon(forecasts: DataFrame, cities: DataFrame, observed: DataFrame) -> DataFrame:
    """Mean absolute error by days ahead and measure, over pairs of finite values."""
    pairs = with_observation(forecasts, cities, observed, COMPARED)

    def error(measure: str) -> Column:
        forecast, seen = F.col(measure), F.col(f"seen.{measure}")
        return F.when((F.abs(forecast) < float("inf")) & (F.abs(seen) < float("inf")), F.abs(forecast - seen))

    sums = pairs.groupBy("days_ahead").agg(
        *[F.struct(F.lit(m).alias("measure"), F.count(error(m)).alias("pairs"), F.avg(error(m)).alias("mean_abs_error")).alias(m) for m in COMPARED]
    )
    return sums.select("days_ahead", F.inline(F.array(*COMPARED))).where("pairs > 0")


def alert_verification(silver: DataFrame, cities: DataFrame, observed: DataFrame) -> DataFrame:
    """Forecasts by days ahead, forecast risk level and the level of the weather that came."""
    forecasts = gold_from_silver(silver).select("city", "date", "extracted_at", F.col("risk_level").alias("forecast_level"))
    matched = with_observation(forecasts, cities, observed, SCORED)
    for measure in SCORED:
        matched = matched.where(F.col(f"seen.{measure}").isNotNull() & ~F.isnan(f"seen.{measure}"))
    level = scoring.risk_level(scoring.risk_score(*[F.col(f"seen.{m}") for m in SCORED]))
    return matched.groupBy("days_ahead", "forecast_level", level.alias("observed_level")).agg(F.count("*").alias("forecasts"))


def regional_risk_summary(fact: DataFrame, cities: DataFrame, registry: DataFrame) -> DataFrame:
    """Daily risk per administrative region and per country.

    Facts are reduced to city-days first, so regions count rows, not distinct ids.
    """
    days = fact.groupBy("city_id", "forecast_date").agg(
        F.max(~F.col("risk_level").eqNullSafe(scoring.LEVEL_LOW)).alias("risky"),
        F.sum((F.col("risk_score") * 100).cast("long")).alias("hundredths"),
        F.count("risk_score").alias("n"),
        F.max("risk_score").alias("score"),
    )
    placed = days.join(cities.select("city_id", "city_name"), "city_id")
    placed = placed.join(registry.select("city_id", "country", "admin_name"), "city_id", "left")
    scopes = "inline(array(named_struct('scope', 'region', 'admin_name', admin_name), named_struct('scope', 'country', 'admin_name', null)))"
    spread = placed.select(F.expr(scopes), "country", "forecast_date", "risky", "hundredths", "n", "score", "city_name")
    found = spread.groupBy("scope", "country", "admin_name", "forecast_date").agg(
        F.count("*").alias("cities"),
        F.count_if("risky").alias("risky_cities"),
        F.sum("hundredths").alias("hundredths"),
        F.sum("n").alias("n"),
        F.max("score").alias("max_score"),
        F.min(F.when(F.col("score").isNotNull(), F.struct((-F.col("score")).alias("s"), "city_name")))["city_name"].alias("peak_city"),
    )
    # Whole numbers round the exact mean once, half away from zero.
    mean = F.expr("if(n > 0, cast(sign(hundredths) as int) * ((2 * abs(hundredths) + n) div (2 * n)), null)")
    return found.select(
        "scope", "country", "admin_name", "forecast_date", "cities", "risky_cities",
        (mean.cast("decimal(10,0)") / 100).cast("decimal(5,2)").alias("mean_score"), "max_score", "peak_city",
    )


CITY_RISK_TREND_SQL = f"""
WITH daily AS (
  SELECT city, date, CAST(extracted_at AS DATE) AS fetch_day, risk_score,
         ROW_NUMBER() OVER (PARTITION BY city, date, CAST(extracted_at AS DATE) ORDER BY extracted_at DESC, risk_score DESC) AS k
  FROM ({GOLD_FROM_SILVER_SQL}) WHERE date IS NOT NULL),
changes AS (
  SELECT city, fetch_day, risk_score - LAG(risk_score) OVER (PARTITION BY city, date ORDER BY fetch_day) AS change
  FROM daily WHERE k = 1)
SELECT city, fetch_day, COUNT(*), AVG(change), MAX(change) FROM changes WHERE change IS NOT NULL GROUP BY 1, 2
"""

LAST_REPORTS_SQL = """
SELECT * FROM observed_weather
QUALIFY ROW_NUMBER() OVER (PARTITION BY city_id, observed_date ORDER BY reported_at DESC, observation_id DESC) = 1
"""

FORECAST_ERROR_BY_HORIZON_SQL = "\nUNION ALL\n".join(
    f"""SELECT date_diff('day', CAST(s.extracted_at AS DATE), s.date) AS days_ahead, '{m}' AS measure,
  COUNT(*) AS pairs, AVG(ABS(s.{m} - o.{m})) AS mean_abs_error
FROM silver_forecasts s JOIN dim_cities c ON s.city = c.city_name
JOIN ({LAST_REPORTS_SQL}) o ON o.city_id = c.city_id AND o.observed_date = s.date
WHERE isfinite(s.{m}) AND isfinite(o.{m}) GROUP BY 1"""
    for m in COMPARED
)

ALERT_VERIFICATION_SQL = f"""
SELECT date_diff('day', CAST(s.extracted_at AS DATE), s.date) AS days_ahead, s.risk_level AS forecast_level,
  {level_sql(score_sql(*[f'o.{m}' for m in SCORED]))} AS observed_level, COUNT(*) AS forecasts
FROM ({GOLD_FROM_SILVER_SQL}) s JOIN dim_cities c ON s.city = c.city_name
JOIN ({LAST_REPORTS_SQL}) o ON o.city_id = c.city_id AND o.observed_date = s.date
WHERE {' AND '.join(f'NOT isnan(o.{m})' for m in SCORED)} GROUP BY 1, 2, 3
"""

REGIONAL_RISK_SUMMARY_SQL = """
WITH placed AS (
  SELECT f.*, c.city_name, r.country, r.admin_name
  FROM fact_weather_forecasts f JOIN dim_cities c USING (city_id) LEFT JOIN city_registry r USING (city_id)),
scoped AS (
  SELECT 'region' AS scope, country, admin_name, * EXCLUDE (country, admin_name) FROM placed
  UNION ALL SELECT 'country', country, NULL, * EXCLUDE (country, admin_name) FROM placed)
SELECT scope, country, admin_name, forecast_date, COUNT(DISTINCT city_id) AS cities,
  COUNT(DISTINCT city_id) FILTER (risk_level IS DISTINCT FROM 'faible') AS risky_cities,
  CAST((2 * CAST(SUM(risk_score) * 100 AS BIGINT) + COUNT(risk_score)) // (2 * NULLIF(COUNT(risk_score), 0)) / 100 AS DECIMAL(5,2)) AS mean_score,
  MAX(risk_score) AS max_score,
  arg_min(city_name, (-risk_score, city_name)) FILTER (risk_score IS NOT NULL) AS peak_city
FROM scoped GROUP BY ALL
"""
