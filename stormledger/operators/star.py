"""The star join and the dashboard's detail view.

The fact table is joined to the (small) city dimension on ``city_id``.  No
broadcast hint is forced: Catalyst broadcasts the dimension when its
statistics put it under ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a sort-merge join otherwise, where adaptive execution splits the hot
city's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

VIEW_COLUMNS = [
    "city_name",
    "forecast_date",
    "temp_max",
    "temp_min",
    "precipitation_sum",
    "risk_score",
    "risk_level",
]

# The star as SQL, shared by the analyses' SQL statements.
STAR_SQL = "fact_weather_forecasts f JOIN dim_cities c ON f.city_id = c.city_id"


def star(fact: DataFrame, dim: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fact rows with their city's name; rows with a null or unknown city drop.

    Repeated (city_id, forecast_date) keys stay as separate rows.
    """
    joined = fact.join(dim.select("city_id", "city_name"), "city_id", "inner")
    return joined.select(*columns) if columns else joined


def forecast_view(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """The dashboard's detail rows, unordered (order only at the very end)."""
    return star(fact, dim, VIEW_COLUMNS)


def ordered_view(view: DataFrame) -> DataFrame:
    return view.orderBy("forecast_date", "city_name")


FORECAST_VIEW_SQL = f"""
SELECT c.city_name, f.forecast_date, f.temp_max, f.temp_min, f.precipitation_sum,
       f.risk_score, f.risk_level
FROM {STAR_SQL}
ORDER BY f.forecast_date, c.city_name
"""
