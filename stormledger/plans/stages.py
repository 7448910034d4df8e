"""Stage jobs: responses to Bronze, Bronze to Silver, Silver to Gold, and the
one-shot refresh from stored Bronze to the warehouse.

Each job writes into folders it creates under the given output root and
returns their paths with the frames read back from them, so later steps read
materialized files instead of recomputing the lineage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.operators import flatten, gold as gold_ops, responses
from stormledger.plans.loads import (
    DEFAULT_LOADED_AT,
    LoadRejected,
    loaded_facts,
    star_load,
    warehouse_from_tables,
)
from stormledger.plans.runs import Warehouse
from stormledger.schemas import FETCH_RESPONSES, SILVER
from stormledger.sources.fetch import FetchJob, fetch_forecasts
from stormledger.sources.locations import read_locations
from stormledger.session import work_dir
from stormledger.sources import files
from stormledger.sources.tables import read_table


@dataclass
class BronzeOutput:
    bronze_path: str
    rejected_path: str


def run_bronze(responses_df: DataFrame, out_dir: str) -> BronzeOutput:
    """Usable responses to Bronze JSON Lines; the rest to a rejects table."""
    kept, rejected = responses.bronze_from_responses(responses_df)
    out = BronzeOutput(f"{out_dir}/bronze", f"{out_dir}/rejected_responses")
    files.write_bronze(kept, out.bronze_path)
    files.write_parquet(rejected, out.rejected_path)
    return out


def fetched_responses(spark: SparkSession, locations_path: str, out_dir: str, job: FetchJob | None = None, partitions: int = 8) -> DataFrame:
    """The answers for all cities of a list, written once and read back, so that no later step fetches again."""
    path = f"{out_dir}/responses"
    files.write_parquet(fetch_forecasts(read_locations(spark, locations_path), job, partitions), path)
    return spark.read.schema(FETCH_RESPONSES).parquet(path)


def run_extraction(
    spark: SparkSession,
    locations_path: str,
    out_dir: str,
    job: FetchJob | None = None,
    partitions: int = 8,
) -> BronzeOutput:
    """City list CSV to fetched responses to Bronze."""
    return run_bronze(fetched_responses(spark, locations_path, out_dir, job, partitions), out_dir)


def read_bronze_records(spark: SparkSession, path: str) -> DataFrame:
    """Bronze JSON Lines as records (fetch time typed back to a timestamp)."""
    lines = spark.read.schema(files.BRONZE_LINE).json(path)
    return lines.withColumn("extracted_at", F.col("extracted_at").try_cast("timestamp_ntz"))


@dataclass
class SilverOutput:
    csv_path: str
    parquet_path: str


def run_silver(bronze: DataFrame, out_dir: str) -> SilverOutput:
    """Bronze to Silver, written as Parquet, then as CSV from the Parquet."""
    spark = bronze.sparkSession
    out = SilverOutput(f"{out_dir}/silver_csv", f"{out_dir}/silver_parquet")
    files.write_parquet(flatten.silver_from_bronze(bronze), out.parquet_path)
    files.write_silver_csv(spark.read.parquet(out.parquet_path), out.csv_path)
    return out


def run_gold(silver: DataFrame, out_dir: str) -> str:
    """Silver to Gold, written as CSV before any load."""
    path = f"{out_dir}/gold_csv"
    files.write_csv(gold_ops.gold_from_silver(silver), path)
    return path


def run_gold_and_load(
    spark: SparkSession, silver_csv_path: str, out_dir: str, warehouse, loaded_at: dt.datetime
):
    """Silver CSV to the Gold CSV, then the star load of the same rows.

    The Gold CSV is written before the load starts, so it exists even when
    the warehouse rules reject the batch.
    """
    silver = files.read_silver_csv(spark, silver_csv_path)
    gold_path = run_gold(silver, out_dir)
    return gold_path, star_load(warehouse, silver, loaded_at)


# ----------------------------------------------------------- named queries


def bronze_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded responses to Bronze; returns the stored Bronze records."""
    out = run_bronze(read_table(spark, tables_dir, "fetch_responses"), work_dir(spark, "bronze"))
    return read_bronze_records(spark, out.bronze_path)


def silver_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Bronze to Silver CSV and Parquet; returns the Parquet rows."""
    out = run_silver(read_table(spark, tables_dir, "bronze_forecasts"), work_dir(spark, "silver"))
    return spark.read.schema(SILVER).parquet(out.parquet_path)


def gold_from_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores Silver and writes the Gold CSV; returns the scored rows."""
    silver = read_table(spark, tables_dir, "silver_forecasts")
    run_gold(silver, work_dir(spark, "gold"))
    return gold_ops.gold_from_silver(silver)


def silver_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written as CSV and read back by header name."""
    path = f"{work_dir(spark, 'silver-csv')}/silver_csv"
    files.write_silver_csv(read_table(spark, tables_dir, "silver_forecasts"), path)
    return files.read_silver_csv(spark, path)


def bronze_to_warehouse_refresh(
    spark: SparkSession, tables_dir: str, loaded_at: dt.datetime = DEFAULT_LOADED_AT
) -> DataFrame:
    """Stored Bronze through Silver, Gold and the star load, all or nothing.

    When any batch row breaks a warehouse rule, the failing rows are written
    with the broken rules to ``rejected_rows`` and the warehouse stays as it
    was; the returned rows are then the unchanged fact table.
    """
    out_dir = work_dir(spark, "refresh")
    silver_out = run_silver(read_table(spark, tables_dir, "bronze_forecasts"), out_dir)
    silver = spark.read.schema(SILVER).parquet(silver_out.parquet_path)
    run_gold(silver, out_dir)
    w = warehouse_from_tables(spark, tables_dir)
    try:
        star_load(w, silver, loaded_at, "refresh")
    except LoadRejected as rejected:
        files.write_parquet(rejected.violations, f"{out_dir}/rejected_rows")
    return loaded_facts(w)


@dataclass
class FullRun:
    bronze: BronzeOutput
    silver: SilverOutput
    gold_path: str
    run: object | None
    rejected_rows_path: str | None


def run_all(responses_df: DataFrame, out_dir: str, warehouse: Warehouse, loaded_at: dt.datetime) -> FullRun:
    """Fetched responses to Bronze, Silver, Gold and the warehouse; every step reads what the previous one wrote.

    Works in an empty place and again in the same folders: layers are
    replaced, warehouse tables are created where absent, and known cities and
    facts keep their ids.  A batch with a row that breaks a warehouse rule
    changes neither table; its broken rows are written with the rules under
    ``rejected_rows``.
    """
    spark = responses_df.sparkSession
    warehouse.create()
    bronze = run_bronze(responses_df, out_dir)
    silver_out = run_silver(files.read_bronze(spark, bronze.bronze_path), out_dir)
    silver = spark.read.schema(SILVER).parquet(silver_out.parquet_path)
    gold_path = run_gold(silver, out_dir)
    try:
        return FullRun(bronze, silver_out, gold_path, star_load(warehouse, silver, loaded_at), None)
    except LoadRejected as rejected:
        path = f"{out_dir}/rejected_rows"
        files.write_parquet(rejected.violations, path)
        return FullRun(bronze, silver_out, gold_path, None, path)


def run_daily(
    spark: SparkSession,
    locations_path: str,
    out_dir: str,
    warehouse: Warehouse,
    loaded_at: dt.datetime,
    job: FetchJob | None = None,
    partitions: int = 8,
) -> FullRun:
    """One scheduled run: the cities' forecasts are fetched, and ``run_all`` takes them on."""
    return run_all(fetched_responses(spark, locations_path, out_dir, job, partitions), out_dir, warehouse, loaded_at)


def first_full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages from recorded responses into an empty place; returns the facts of the new warehouse."""
    root = work_dir(spark, "first-run")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    run_all(read_table(spark, tables_dir, "fetch_responses"), root, warehouse, DEFAULT_LOADED_AT)
    return loaded_facts(warehouse)
