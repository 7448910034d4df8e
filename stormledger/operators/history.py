"""The revisions of every city-day's forecast, each with the time it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.operators.flatten import silver_from_bronze
from stormledger.operators.gold import gold_from_silver
from stormledger.schemas import SILVER_COLUMNS, SILVER_MEASURES

VALUES = [*SILVER_MEASURES, "weather_code"]


def forecast_history(bronze: DataFrame) -> DataFrame:
    """One row per version of a city-day's forecast, from its first fetch up to the next version.

    A new version starts where a measure or the weather code differs from the
    fetch before.  Of rows fetched at the same time the greatest one counts, so
    records stored twice change nothing.  ``valid_to`` is null for the version
    that is still current; ``fetches`` counts the fetches that confirmed it.
    """
    rest = [c for c in SILVER_COLUMNS if c not in ("city", "date", "extracted_at")]
    # Dealt by city and date once, rows are grouped and put in order without moving again.
    rows = silver_from_bronze(bronze).where("date is not null").repartition("city", "date")
    fetched = rows.groupBy("city", "date", "extracted_at").agg(F.max(F.struct(*rest)).alias("row"))
    fetched = fetched.select("city", "date", "extracted_at", F.struct(*[f"row.{c}" for c in VALUES]).alias("now"))

    day = Window.partitionBy("city", "date")
    in_time = day.orderBy("extracted_at")
    numbered = fetched.select("*", F.row_number().over(in_time).alias("nth"), F.lag("now").over(in_time).alias("before"), F.count("*").over(day).alias("all"))
    starts = numbered.where((F.col("nth") == 1) | ~F.col("now").eqNullSafe(F.col("before")))
    versions = starts.select(
        "city",
        "date",
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(in_time).alias("valid_to"),
        (F.coalesce(F.lead("nth").over(in_time), F.col("all") + 1) - F.col("nth")).cast("long").alias("fetches"),
        "now.*",
    )
    return gold_from_silver(versions).drop("temp_category", "precip_category", "wind_category")
