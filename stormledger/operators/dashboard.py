"""Dashboard computations: options, filters, headline figures and alerts.

A selection is three lists: cities, dates and risk levels.  An empty (or
null) city or level list keeps every row; the date list applies only when it
has exactly two elements and keeps ``first <= forecast_date <= second`` in
list order.  A selection that keeps no rows yields no figures at all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.text import one_decimal
from stormledger.operators.keys import assign_dense_ids
from stormledger.operators.star import STAR_SQL

def city_options(view: DataFrame) -> DataFrame:
    """Sorted distinct city names of the unfiltered view."""
    return view.select("city_name").distinct().orderBy("city_name")


def date_bounds(view: DataFrame) -> DataFrame:
    """First and last forecast date (one row; nulls when the view is empty)."""
    return view.agg(F.min("forecast_date").alias("min_date"), F.max("forecast_date").alias("max_date"))


def filter_view(
    view: DataFrame,
    cities: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
    levels: Sequence[str] | None = None,
) -> DataFrame:
    """One selection applied to the detail rows (the three filters AND-ed)."""
    out = view
    if cities:
        out = out.where(F.col("city_name").isin(list(cities)))
    if dates is not None and len(dates) == 2:
        out = out.where((F.col("forecast_date") >= F.lit(dates[0])) & (F.col("forecast_date") <= F.lit(dates[1])))
    if levels:
        out = out.where(F.col("risk_level").isin(list(levels)))
    return out


def _peak_key() -> Column:
    """Smallest for the row with the greatest non-null score, then earliest
    date, then smallest city name; null (skipped) when the score is null."""
    return F.when(
        F.col("risk_score").isNotNull(),
        F.struct(
            (-F.col("risk_score")).alias("neg_score"),
            F.col("forecast_date").alias("date"),
            F.col("city_name").alias("city"),
            F.col("risk_level").alias("level"),
        ),
    )


def _kpi_from_peak(peak: str = "peak") -> list[Column]:
    return [
        F.col(f"{peak}.city").alias("peak_city"),
        F.col(f"{peak}.date").alias("peak_date"),
        (-F.col(f"{peak}.neg_score")).cast("decimal(5,2)").alias("peak_score"),
        F.col(f"{peak}.level").alias("peak_level"),
    ]


def kpi_summary(view: DataFrame) -> DataFrame:
    """Headline figures over the given rows in one aggregation pass.

    No row when there are no rows (a global aggregate would return one).
    """
    agg = view.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("city_name").alias("city_count"),
        F.max("temp_max").alias("max_temp"),
        F.max("precipitation_sum").alias("max_precip"),
        F.count_if(~F.col("risk_level").eqNullSafe("faible")).alias("risky_periods"),
        F.min(_peak_key()).alias("peak"),
    )
    return agg.where(F.col("n") > 0).select(
        "city_count", "max_temp", "max_precip", "risky_periods", *_kpi_from_peak()
    )


#: Dates are numbered from 1 January of the year 1; this many doublings of a day span all of them.
_DAY_ZERO, _DOUBLINGS = -719162, 22


def _blocks_of_range(first: Column, after: Column) -> Column:
    """The blocks (size, block) that cover the days from ``first`` up to ``after``, no day twice.

    Block b of size k holds the 2**k days from b * 2**k on.  A range needs two
    blocks of each size at most: one where it begins and one where it ends.
    """

    def ends(k: Column) -> Column:
        width = F.call_function("shiftleft", F.lit(1), k)
        low, high = F.ceil(first / width).cast("int"), F.floor(after / width).cast("int")
        left = F.when((low < high) & (low % 2 == 1), F.struct(k.alias("size"), low.alias("block")))
        right = F.when((low + low % 2 < high) & (high % 2 == 1), F.struct(k.alias("size"), (high - 1).alias("block")))
        return F.array_compact(F.array(left, right))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(_DOUBLINGS)), ends))


def _partial_figures() -> list[Column]:
    """Figures merged from partial ones, the risky periods first."""
    return [F.sum("risky").alias("risky"), F.max("max_temp").alias("max_temp"), F.max("max_precip").alias("max_precip"), F.min("peak").alias("peak")]


def _figures_by_block(cells: DataFrame) -> DataFrame:
    """Figures of all cities for each block of days and risk level, with the cities as a bitmap.

    Cities are numbered, and ``part`` says which stretch of the numbers a row's
    bitmap holds, so bitmaps have a fixed size however many cities there are.
    """
    figures = _partial_figures()
    numbers = assign_dense_ids(cells.select("city_name").distinct(), ["city_name"], 0, "number")
    part = F.bitmap_bucket_number("number").alias("part")
    days = cells.join(numbers, "city_name").groupBy("forecast_date", "risk_level", part)
    days = days.agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("cities"), *figures)
    size = F.explode(F.sequence(F.lit(0), F.lit(_DOUBLINGS))).alias("size")
    sized = days.select("*", (F.unix_date("forecast_date") - _DAY_ZERO).alias("day"), size)
    block = F.expr("shiftright(day, size)").alias("block")
    return sized.groupBy("size", block, "risk_level", "part").agg(F.bitmap_or_agg("cities").alias("cities"), *figures)


def kpi_by_filter(view: DataFrame, filters: DataFrame) -> DataFrame:
    """Headline figures for every saved selection, without a cross join.

    The view is first reduced to cells of (city, date, level), whose partial
    figures merge exactly.  A selection with a city list is joined to the
    cells of its cities.  A selection of all cities is joined to figures of
    whole blocks of days: about two blocks for each doubling of its range,
    whatever the number of cities.  Distinct cities are counted exactly, as
    the bits set in merged bitmaps.
    """
    cells = (
        view.where(F.col("city_name").isNotNull() & F.col("forecast_date").isNotNull())
        .groupBy("city_name", "forecast_date", "risk_level")
        .agg(
            F.sum(F.when(~F.col("risk_level").eqNullSafe("faible"), 1).otherwise(0)).alias("risky"),
            F.max("temp_max").alias("max_temp"),
            F.max("precipitation_sum").alias("max_precip"),
            F.min(_peak_key()).alias("peak"),
        )
    )
    f = filters.select(
        "filter_id",
        F.coalesce(F.col("cities"), F.array().cast("array<string>")).alias("cities"),
        F.coalesce(F.size("dates") == 2, F.lit(False)).alias("ranged"),
        F.get("dates", 0).alias("d1"),
        F.get("dates", 1).alias("d2"),
        F.coalesce(F.col("levels"), F.array().cast("array<string>")).alias("levels"),
    )
    kept_level = (F.size("levels") == 0) | F.coalesce(F.array_contains("levels", F.col("risk_level")), F.lit(False))
    partial = _partial_figures()
    figures = [x.alias("risky_periods") if i == 0 else x for i, x in enumerate(partial)]

    in_range = F.coalesce((F.col("forecast_date") >= F.col("d1")) & (F.col("forecast_date") <= F.col("d2")), F.lit(False))
    by_city = (
        f.where(F.size("cities") > 0)
        .select("filter_id", "ranged", "d1", "d2", "levels", F.explode(F.array_distinct("cities")).alias("city_name"))
        .join(cells, "city_name")
        .where((~F.col("ranged") | in_range) & kept_level)
        .groupBy("filter_id")
        .agg(F.count_distinct("city_name").alias("city_count"), *figures)
    )

    first = F.when(F.col("ranged"), F.unix_date("d1") - _DAY_ZERO).otherwise(0)
    after = F.when(F.col("ranged"), F.unix_date("d2") - _DAY_ZERO + 1).otherwise(1 << _DOUBLINGS)
    by_date = (
        f.where(F.size("cities") == 0)
        .select("filter_id", "levels", F.inline(_blocks_of_range(first, after)))
        .join(_figures_by_block(cells), ["size", "block"])
        .where(kept_level)
        .groupBy("filter_id", "part")
        .agg(F.bitmap_count(F.bitmap_or_agg("cities")).alias("cities"), *partial)
        .groupBy("filter_id")
        .agg(F.sum("cities").alias("city_count"), *figures)
    )
    out = by_city.unionByName(by_date)
    return out.select("filter_id", "city_count", "max_temp", "max_precip", "risky_periods", *_kpi_from_peak())


def risk_alert(kpis: DataFrame, keys: Sequence[str] = ("filter_id",)) -> DataFrame:
    """Alert line and extreme-value captions from headline figures.

    ``Ville : <city> | Date : <YYYY-MM-DD> | Score : <score> | Niveau : <level>``
    plus ``<max_temp> °C`` and ``<max_precip> mm``, numbers with one decimal.
    """
    alert = F.concat(
        F.lit("Ville : "),
        F.col("peak_city"),
        F.lit(" | Date : "),
        F.date_format("peak_date", "yyyy-MM-dd"),
        F.lit(" | Score : "),
        one_decimal("peak_score"),
        F.lit(" | Niveau : "),
        F.col("peak_level"),
    )
    return kpis.select(
        *keys,
        alert.alias("alert"),
        F.concat(one_decimal("max_temp"), F.lit(" °C")).alias("temp_text"),
        F.concat(one_decimal("max_precip"), F.lit(" mm")).alias("precip_text"),
    )


CITY_OPTIONS_SQL = f"SELECT DISTINCT c.city_name FROM {STAR_SQL} ORDER BY 1"

DATE_BOUNDS_SQL = f"""
SELECT MIN(f.forecast_date) AS min_date, MAX(f.forecast_date) AS max_date FROM {STAR_SQL}
"""


def filtered_view_sql(cities: list, dates: list, levels: list) -> str:
    """SQL of the detail rows of one selection (same rules as ``filter_view``)."""
    conds = ["TRUE"]
    if cities:
        conds.append("c.city_name IN (" + ", ".join("'" + c.replace("'", "''") + "'" for c in cities) + ")")
    if len(dates) == 2:
        conds.append(f"f.forecast_date BETWEEN DATE '{dates[0].isoformat()}' AND DATE '{dates[1].isoformat()}'")
    if levels:
        conds.append("f.risk_level IN (" + ", ".join("'" + x.replace("'", "''") + "'" for x in levels) + ")")
    return f"""
SELECT c.city_name, f.forecast_date, f.temp_max, f.temp_min, f.precipitation_sum, f.risk_score, f.risk_level
FROM {STAR_SQL}
WHERE {" AND ".join(conds)}
ORDER BY f.forecast_date, c.city_name
"""

_KPI_SELECT = """
  COUNT(DISTINCT city_name) AS city_count,
  MAX(temp_max) AS max_temp,
  MAX(precipitation_sum) AS max_precip,
  COUNT(*) FILTER (WHERE risk_level IS DISTINCT FROM 'faible') AS risky_periods,
  arg_min(city_name, (-risk_score, forecast_date, city_name)) FILTER (WHERE risk_score IS NOT NULL) AS peak_city,
  arg_min(forecast_date, (-risk_score, forecast_date, city_name)) FILTER (WHERE risk_score IS NOT NULL) AS peak_date,
  MAX(risk_score) AS peak_score,
  arg_min(risk_level, (-risk_score, forecast_date, city_name, risk_level)) FILTER (WHERE risk_score IS NOT NULL) AS peak_level
"""

KPI_SUMMARY_SQL = f"""
SELECT {_KPI_SELECT}
FROM (SELECT c.city_name, f.* FROM {STAR_SQL}) v
HAVING COUNT(*) > 0
"""

KPI_BY_FILTER_SQL = f"""
WITH v AS (SELECT c.city_name, f.* FROM {STAR_SQL}),
flt AS (
  SELECT filter_id, coalesce(cities, []) AS cities, coalesce(dates, []) AS dates,
         coalesce(levels, []) AS levels FROM dashboard_filters
)
SELECT filter_id, {_KPI_SELECT}
FROM flt JOIN v ON
  (len(flt.cities) = 0 OR list_contains(flt.cities, v.city_name))
  AND (len(flt.dates) <> 2 OR (v.forecast_date >= flt.dates[1] AND v.forecast_date <= flt.dates[2]))
  AND (len(flt.levels) = 0 OR coalesce(list_contains(flt.levels, v.risk_level), false))
GROUP BY filter_id
"""

RISK_ALERT_TEXT_SQL = f"""
WITH k AS ({KPI_BY_FILTER_SQL})
SELECT filter_id,
  'Ville : ' || peak_city || ' | Date : ' || strftime(peak_date, '%Y-%m-%d') || ' | Score : '
    || CAST(CAST(peak_score AS DECIMAL(18,1)) AS VARCHAR) || ' | Niveau : ' || peak_level AS alert,
  CAST(CAST(max_temp AS DECIMAL(18,1)) AS VARCHAR) || ' °C' AS temp_text,
  CAST(CAST(max_precip AS DECIMAL(18,1)) AS VARCHAR) || ' mm' AS precip_text
FROM k
"""
