"""What measured weather adds to forecasts: broken records and corrected errors.

Both questions look back from each forecast over all that was measured before
it.  The days of a city are added up once, in order, so a forecast reads one
row of sums instead of all earlier measurements.  A city's rows in a window are
its days, however many forecasts it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.operators.outlook import COMPARED, LAST_REPORTS_SQL, last_reports, with_observation

#: Measured value and the forecast that could break its record.
RECORDS = {"temperature_max": "temp_max", "precipitation_sum": "precipitation_sum", "wind_gusts_max": "wind_gusts_max"}
#: Fewer measured days than these make no record.
LEAST_DAYS = 30


def _finite(value: str) -> Column:
    return F.when(F.abs(value) < float("inf"), F.col(value))


def _days_before(*keys: str):
    """All rows of the same keys with an earlier ``day``."""
    return Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)


def _day(date: str) -> Column:
    return F.unix_date(F.to_date(date))


def record_forecasts(fact: DataFrame, cities: DataFrame, observed: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """Forecasts above everything measured in their city before their date.

    One row per fact and measure, where at least ``least_days`` days were
    measured.  Days without a finite value do not count.
    """
    measured = last_reports(observed, list(RECORDS)).select("city_id", _day("date").alias("day"), *[_finite(f"seen.{m}").alias(m) for m in RECORDS])
    asked = fact.where("city_id is not null").select("city_id", _day("forecast_date").alias("day")).distinct().withColumn("asked", F.lit(True))
    before = _days_before("city_id")

    def record(m: str) -> Column:
        # Of equal values the earliest day is the record's.
        best = F.max(F.when(F.col(m).isNotNull(), F.struct(F.col(m).alias("record"), (-F.col("day")).alias("since")))).over(before)
        return F.struct(best.alias("best"), F.count(m).over(before).alias("days")).alias(m)

    records = measured.unionByName(asked, allowMissingColumns=True).select("city_id", "day", "asked", *map(record, RECORDS)).where("asked")
    found = fact.withColumn("day", _day("forecast_date")).alias("f").join(records.alias("r"), ["city_id", "day"]).join(cities.select("city_id", "city_name"), "city_id")
    rows = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"f.{forecast}").cast("decimal(5,1)").alias("forecast"),
            F.col(f"r.{m}.best.record").alias("record"),
            F.date_from_unix_date(-F.col(f"r.{m}.best.since")).alias("record_date"),
            F.col(f"r.{m}.days").alias("measured_days"),
        )
        for m, forecast in RECORDS.items()
    ]
    found = found.select("id", "city_name", "forecast_date", F.inline(F.array(*rows)))
    found = found.where((F.col("measured_days") >= least_days) & (F.col("forecast").cast("double") > F.col("record")))
    return found.select("id", "measure", "city_name", "forecast_date", "forecast", "record", "record_date", "measured_days")


def corrected_forecasts(forecasts: DataFrame, cities: DataFrame, observed: DataFrame) -> DataFrame:
    """Forecasts less the mean error that earlier ones of their city and lead time had shown by then.

    An error is known from the day after its measurement was reported.  One row
    per forecast with a measured day: (city_id, city, date, extracted_at,
    days_ahead) and, for each measure, a struct of ``forecast``, ``observed``,
    ``corrected`` and ``known`` (how many errors the correction rests on); it is
    null without a pair of finite values.  Rain is never corrected below 0.
    """
    pairs = with_observation(forecasts, cities, observed, COMPARED)
    both = [F.when(_finite(m).isNotNull() & _finite(f"seen.{m}").isNotNull(), F.struct(F.col(m).alias("forecast"), F.col(f"seen.{m}").alias("observed"))).alias(m) for m in COMPARED]
    pairs = pairs.select("city_id", "city", "date", "extracted_at", "days_ahead", _day("extracted_at").alias("day"), _day("seen.reported_at").alias("reported"), *both)

    keys = ["city_id", "days_ahead"]
    sums = [x for m in COMPARED for x in (F.sum(F.col(f"{m}.forecast") - F.col(f"{m}.observed")).alias(f"{m}_error"), F.count(m).alias(f"{m}_n"))]
    errors = pairs.groupBy(*keys, F.col("reported").alias("day")).agg(*sums)
    asked = pairs.select(*keys, "day").where("day is not null").distinct().withColumn("asked", F.lit(True))
    before = _days_before(*keys)
    known = errors.unionByName(asked, allowMissingColumns=True).select(
        *keys, "day", "asked", *[F.sum(f"{m}_{x}").over(before).alias(f"{m}_{x}") for m in COMPARED for x in ("error", "n")]
    )

    def corrected(m: str) -> Column:
        n = F.coalesce(f"{m}_n", F.lit(0))
        value = F.col(f"{m}.forecast") - F.when(n > 0, F.col(f"{m}_error") / n).otherwise(0.0)
        if m == "precipitation_sum":
            value = F.when(n > 0, F.greatest(value, F.lit(0.0))).otherwise(value)
        return F.when(F.col(m).isNotNull(), F.struct(f"{m}.forecast", f"{m}.observed", value.alias("corrected"), n.alias("known"))).alias(m)

    found = pairs.join(known.where("asked").drop("asked"), [*keys, "day"], "left")
    return found.select("city_id", "city", "date", "extracted_at", "days_ahead", *map(corrected, COMPARED))


def correction_gain(corrected: DataFrame) -> DataFrame:
    """Mean absolute error by days ahead and measure, before and after correction."""

    def row(m: str) -> Column:
        return F.struct(
            F.lit(m).alias("measure"),
            F.count(m).alias("pairs"),
            F.count_if(F.col(f"{m}.known") > 0).alias("corrected_pairs"),
            F.avg(F.abs(F.col(f"{m}.forecast") - F.col(f"{m}.observed"))).alias("mean_abs_error"),
            F.avg(F.abs(F.col(f"{m}.corrected") - F.col(f"{m}.observed"))).alias("corrected_mean_abs_error"),
        ).alias(m)

    return corrected.groupBy("days_ahead").agg(*map(row, COMPARED)).select("days_ahead", F.inline(F.array(*COMPARED))).where("pairs > 0")


RECORD_FORECASTS_SQL = f"WITH reports AS ({LAST_REPORTS_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT f.id, '{m}' AS measure, c.city_name, f.forecast_date, CAST(f.{forecast} AS DECIMAL(5,1)) AS forecast,
  MAX(o.{m}) AS record, arg_min(o.observed_date, (-o.{m}, o.observed_date)) AS record_date, COUNT(*) AS measured_days
FROM fact_weather_forecasts f JOIN dim_cities c USING (city_id)
JOIN reports o ON o.city_id = f.city_id AND o.observed_date < f.forecast_date
WHERE isfinite(o.{m}) GROUP BY ALL HAVING COUNT(*) >= {LEAST_DAYS} AND MAX(o.{m}) < CAST(f.{forecast} AS DOUBLE)"""
    for m, forecast in RECORDS.items()
)

#: Over forecasts in the form of ``silver_forecasts``.
CORRECTION_GAIN_SQL = f"WITH reports AS ({LAST_REPORTS_SQL}),\npairs AS (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure, c.city_id, date_diff('day', CAST(s.extracted_at AS DATE), s.date) AS days_ahead,
  CAST(s.extracted_at AS DATE) AS fetched, CAST(o.reported_at AS DATE) AS reported, s.{m} AS forecast, o.{m} AS observed
FROM silver_forecasts s JOIN dim_cities c ON s.city = c.city_name JOIN reports o ON o.city_id = c.city_id AND o.observed_date = s.date
WHERE isfinite(s.{m}) AND isfinite(o.{m})"""
    for m in COMPARED
) + """),
numbered AS (SELECT *, ROW_NUMBER() OVER () AS k FROM pairs),
corrected AS (
  SELECT p.k, p.measure, p.days_ahead, p.forecast, p.observed, COUNT(q.k) AS known, p.forecast - COALESCE(AVG(q.forecast - q.observed), 0) AS value
  FROM numbered p LEFT JOIN numbered q ON q.measure = p.measure AND q.city_id = p.city_id AND q.days_ahead = p.days_ahead AND q.reported < p.fetched
  GROUP BY p.k, p.measure, p.days_ahead, p.forecast, p.observed)
SELECT days_ahead, measure, COUNT(*) AS pairs, COUNT(*) FILTER (known > 0) AS corrected_pairs, AVG(ABS(forecast - observed)) AS mean_abs_error,
  AVG(ABS(CASE WHEN measure = 'precipitation_sum' AND known > 0 THEN GREATEST(value, 0) ELSE value END - observed)) AS corrected_mean_abs_error
FROM corrected GROUP BY 1, 2
"""
