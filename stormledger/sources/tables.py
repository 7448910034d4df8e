"""Reading the pipeline's parquet tables from a folder.

A folder holds one ``<name>.parquet`` per table (locations, fetch_responses,
bronze_forecasts, silver_forecasts, dim_cities, fact_weather_forecasts,
dashboard_filters).  Scans are lazy, so column pruning and filter pushdown
reach the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A glob that matches exactly one table file, usable as a stream source."""
    path = table_path(tables_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
