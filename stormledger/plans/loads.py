"""Star loads: score a Silver batch and upsert it into the published warehouse.

``star_load`` validates the whole batch before anything is written; a batch
with any row the schema would reject raises ``LoadRejected`` and no table
changes.  Otherwise the new dimension and the months of facts that the batch
touches are written to a new run folder and published together (see
``plans.runs``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.operators import warehouse as wh
from stormledger.operators.gold import gold_from_silver
from stormledger.operators.repair import judged_cities, judged_facts
from stormledger.plans.runs import Run, Warehouse, WarehouseMoved, month_of
from stormledger.session import checkpoint_root, work_dir
from stormledger.sources.tables import read_table, table_path

# Load time stamped on rows touched by the one-off loads.
DEFAULT_LOADED_AT = dt.datetime(2026, 1, 1, 0, 0, 0)
# Forecasts for days before this one count as a backfill.
BACKFILL_BEFORE = dt.date(2025, 12, 1)
# Hour of the day at which each replayed daily run is stamped.
RUN_STAMP_HOUR = 23


class LoadRejected(Exception):
    """A batch broke a warehouse rule; ``violations`` lists the rows."""

    def __init__(self, violations: DataFrame, sample: list):
        self.violations = violations
        super().__init__(f"batch rejected; first broken rows: {sample}")


def validate(gold: DataFrame) -> DataFrame:
    """Raises ``LoadRejected`` when any batch row breaks a rule."""
    violations = wh.batch_violations(gold)
    sample = violations.select("city", "date", "broken_rules").limit(5).collect()
    if sample:
        raise LoadRejected(violations, [tuple(r) for r in sample])
    return gold


def prepare_load(warehouse: Warehouse, silver: DataFrame, loaded_at: dt.datetime, label: str | None = None) -> Run:
    """Writes what the warehouse holds after one Silver batch, without publishing it.

    The batch must have passed ``validate``.  Only the months of its forecast
    dates are read and written.
    """
    previous = warehouse.create()
    run = warehouse.begin(label or f"load {loaded_at.isoformat()}", previous)
    dim = warehouse.read(previous)[0]
    new_dim = warehouse.write_dim(run, wh.upsert_city_dimension(dim, silver).drop("is_new"))
    batch = materialize_batch(wh.reduce_gold_batch(gold_from_silver(silver), new_dim))
    months = [r.m for r in batch.select(month_of().alias("m")).distinct().collect()]
    facts = wh.upsert_facts(warehouse.facts(previous, months), batch, loaded_at, warehouse.last_fact_id(previous))
    return warehouse.write_months(run, facts, months)


def star_load(
    warehouse: Warehouse,
    silver: DataFrame,
    loaded_at: dt.datetime,
    label: str | None = None,
    validated: bool = False,
    prepared: Run | None = None,
) -> Run:
    """Upserts one Silver batch into the current run and publishes a new run.

    The tables are created if there are none.  ``validated`` skips the rule
    check for a batch already checked.  If another load was published in the
    meantime, the batch is loaded again on top of it.  ``prepared`` is the
    result of ``prepare_load`` for the same batch, if that was called before.
    """
    if not validated:
        validate(gold_from_silver(silver))
    while True:
        try:
            return warehouse.commit(prepared or prepare_load(warehouse, silver, loaded_at, label), loaded_at)
        except WarehouseMoved:
            prepared = None


def materialize_batch(batch: DataFrame) -> DataFrame:
    """The reduced batch, computed once and kept under the checkpoint folder."""
    checkpoint_root(batch.sparkSession)
    return batch.checkpoint(eager=True)


def loaded_facts(warehouse: Warehouse) -> DataFrame:
    dim, fact = warehouse.read()
    return wh.with_city_names(fact, dim)


def sequential_loads(warehouse: Warehouse, silver: DataFrame, stamp_hour: int = RUN_STAMP_HOUR) -> list[Run]:
    """Loads each day's extraction run in date order, one publish per run.

    A run is the Silver rows fetched on one calendar date, stamped with that
    date at ``stamp_hour``.  Runs already published (by label) are skipped, so
    a restart resumes at the first run not yet published.  A run the
    warehouse rules reject is reported under ``rejected/`` and stops the
    replay; the previous run stays current.
    """
    day = F.to_date("extracted_at")
    days = [r[0] for r in silver.select(day.alias("d")).distinct().orderBy("d").collect()]
    # One pass finds every run that breaks a rule; runs before the first
    # such run load without checking again.
    violations = wh.batch_violations(gold_from_silver(silver)).withColumn("_day", day)
    bad_days = {r[0] for r in violations.select("_day").distinct().collect()}
    done = warehouse.labels()
    runs = []
    for d in days:
        label = f"run {d.isoformat()}"
        if label in done:
            continue
        if d in bad_days:
            report = f"{warehouse.root}/rejected/{d.isoformat()}-{len(warehouse.runs())}"
            violations.where(F.col("_day") == F.lit(d)).drop("_day").write.mode("errorifexists").parquet(report)
            break
        loaded_at = dt.datetime.combine(d, dt.time(stamp_hour))
        # A range of times reaches the scan, a computed date would not.
        own = (F.col("extracted_at") >= F.lit(d)) & (F.col("extracted_at") < F.lit(d + dt.timedelta(days=1)))
        runs.append(star_load(warehouse, silver.where(own), loaded_at, label, validated=True))
    return runs


def warehouse_from_tables(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A new warehouse folder whose first run is the given tables (no copy)."""
    w = Warehouse(spark, work_dir(spark, "warehouse"))
    w.adopt(table_path(tables_dir, "dim_cities"), table_path(tables_dir, "fact_weather_forecasts"))
    return w


# ----------------------------------------------------------- named queries


def star_load_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all of Silver into the given warehouse tables in one upsert."""
    w = warehouse_from_tables(spark, tables_dir)
    star_load(w, read_table(spark, tables_dir, "silver_forecasts"), DEFAULT_LOADED_AT)
    return loaded_facts(w)


def star_load_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the same batch twice; the second load only moves updated_at."""
    w = warehouse_from_tables(spark, tables_dir)
    silver = read_table(spark, tables_dir, "silver_forecasts")
    star_load(w, silver, DEFAULT_LOADED_AT, "first")
    star_load(w, silver, DEFAULT_LOADED_AT + dt.timedelta(days=1), "replay")
    return loaded_facts(w)


def sequential_batch_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays Silver's daily extraction runs as successive loads."""
    w = warehouse_from_tables(spark, tables_dir)
    sequential_loads(w, read_table(spark, tables_dir, "silver_forecasts"))
    return loaded_facts(w)


def backfill_during_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A backfill of past forecast dates and the daily load, both begun on the same run; returns the facts after both.

    The load that finishes second is refused and repeated on top of the first.
    A load with a row that breaks a rule is reported under ``rejected`` and
    changes nothing.
    """
    w = warehouse_from_tables(spark, tables_dir)
    silver = read_table(spark, tables_dir, "silver_forecasts")
    past = F.coalesce(F.col("date") < F.lit(BACKFILL_BEFORE), F.lit(False))
    begun = []
    for label, rows, loaded_at in (("backfill", silver.where(past), DEFAULT_LOADED_AT), ("daily", silver.where(~past), DEFAULT_LOADED_AT + dt.timedelta(days=1))):
        try:
            validate(gold_from_silver(rows))
        except LoadRejected as rejected:
            rejected.violations.write.parquet(f"{w.root}/rejected/{label}")
        else:
            begun.append((label, rows, loaded_at, prepare_load(w, rows, loaded_at, label)))
    for label, rows, loaded_at, prepared in begun:
        star_load(w, rows, loaded_at, label, validated=True, prepared=prepared)
    return loaded_facts(w)


def repair(warehouse: Warehouse) -> tuple[Run, str]:
    """Publishes repaired tables in place of the current ones; returns the run and a folder with every judgement.

    The folder holds all facts and cities with the reason why they were set
    aside, null for those that stay.  The tables of earlier runs are left as
    they are.
    """
    dim, fact = warehouse.read()
    spark = warehouse.spark
    folder = work_dir(spark, "repair")
    judged_cities(dim).write.parquet(f"{folder}/cities")
    cities = spark.read.parquet(f"{folder}/cities")
    judged_facts(fact, cities).write.parquet(f"{folder}/facts")
    facts = spark.read.parquet(f"{folder}/facts")
    run = warehouse.publish(cities.where("reason is null"), facts.where("reason is null"), "repair")
    for name, rows in (("cities", cities), ("facts", facts)):
        rows.where("reason is not null").drop("stays_as").write.parquet(f"{warehouse.root}/set_aside/{run.seq:06d}/{name}")
    return run, folder


def warehouse_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs the given warehouse tables; returns every fact with the reason why it was set aside, if it was."""
    _, folder = repair(warehouse_from_tables(spark, tables_dir))
    return spark.read.parquet(f"{folder}/facts")


def upsert_city_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.upsert_city_dimension(
        read_table(spark, tables_dir, "dim_cities"), read_table(spark, tables_dir, "silver_forecasts")
    )


def distinct_batch_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.distinct_batch_cities(read_table(spark, tables_dir, "silver_forecasts"))


def batch_key_reduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.batch_key_reduction(read_table(spark, tables_dir, "silver_forecasts"))


def gold_to_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    gold = gold_from_silver(read_table(spark, tables_dir, "silver_forecasts"))
    return wh.gold_to_fact_rows(gold, read_table(spark, tables_dir, "dim_cities"))


def load_impact_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.load_impact_summary(
        read_table(spark, tables_dir, "silver_forecasts"),
        read_table(spark, tables_dir, "dim_cities"),
        read_table(spark, tables_dir, "fact_weather_forecasts"),
    )
