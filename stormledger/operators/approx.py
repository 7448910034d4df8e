"""Approximate figures with bounded error, from mergeable sketches.

HyperLogLog++ for distinct counts and the Greenwald-Khanna based
``percentile_approx`` for quantiles both merge partial sketches across tasks,
so a hot city never concentrates work on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviations of the distinct-count sketches, chosen per
# tolerance: about 6 standard deviations inside 5% for the many per-day
# groups, about 3 inside 2% for the single warehouse-wide figure.  Smaller
# values square the sketch size per group.
DAILY_RSD = 0.01
KPI_RSD = 0.007
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Share of rows above which a city counts as a heavy fetcher.
HEAVY_SHARE = 0.05


def daily_fetched_cities(bronze: DataFrame) -> DataFrame:
    day = F.to_date(F.col("extracted_at").try_cast("timestamp_ntz"))
    return bronze.groupBy(day.alias("fetch_date")).agg(
        F.approx_count_distinct("city", DAILY_RSD).alias("cities_estimate")
    )


def distinct_cities(star: DataFrame) -> DataFrame:
    return star.agg(F.approx_count_distinct("city_name", KPI_RSD).alias("city_count_estimate"))


def risk_quantiles_by_city(star: DataFrame) -> DataFrame:
    q = F.percentile_approx("risk_score", [0.5, 0.9], QUANTILE_ACCURACY)
    return star.groupBy("city_name").agg(q.alias("q")).select(
        "city_name",
        F.col("q")[0].cast("decimal(5,2)").alias("p50"),
        F.col("q")[1].cast("decimal(5,2)").alias("p90"),
    )


def heavy_fetch_cities(bronze: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Cities holding at least ``share`` of all Bronze rows.

    The per-city count is an ordinary map-side-combined aggregate (exact and
    cheaper than a sketch here); the total is a scalar subquery.
    """
    total = bronze.select(F.count(F.lit(1))).scalar()
    per_city = bronze.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return per_city.where(F.col("rows_estimate") >= F.lit(share * total))
