"""Run one named job over a folder of tables, or one stage of the pipeline.

    python -m stormledger peak_risk_by_city /data/tables --show 20
    python -m stormledger kpi_by_filter /data/tables --out /data/reports/kpis
    python -m stormledger --list
    python -m stormledger stage daily /data/cities.csv --lake /lake --warehouse /lake/warehouse

Stages read what the one before wrote under ``--lake`` and replace their own
output there: ``bronze`` (a city list is fetched), ``silver``, ``gold`` (scored
and loaded into the warehouse), ``daily`` (all three) and ``recorded`` (all
three from a Parquet table of fetched responses).

Without a cluster master (``--master``), a local session is used.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from stormledger.plans import stages
from stormledger.plans.catalog import named_jobs
from stormledger.plans.runs import Warehouse
from stormledger.session import local_session
from stormledger.sources.files import read_bronze


def run_stage(argv: list[str]) -> int:
    """One pipeline stage; returns 1 if the warehouse rules rejected the batch."""
    parser = argparse.ArgumentParser(prog="stormledger stage")
    parser.add_argument("stage", choices=["bronze", "silver", "gold", "daily", "recorded"])
    parser.add_argument("input", nargs="?", help="city list (bronze, daily) or table of responses (recorded)")
    parser.add_argument("--lake", required=True, help="folder of the layers")
    parser.add_argument("--warehouse", help="folder of the warehouse; below the lake when omitted")
    parser.add_argument("--loaded-at", type=dt.datetime.fromisoformat, help="time stamped on loaded rows; now when omitted")
    parser.add_argument("--master", help="Spark master; a local session when omitted")
    args = parser.parse_args(argv)
    if args.stage in ("bronze", "daily", "recorded") and not args.input:
        parser.error(f"{args.stage} needs an input")
    spark = SparkSession.builder.master(args.master).getOrCreate() if args.master else local_session()
    warehouse = Warehouse(spark, args.warehouse or f"{args.lake}/warehouse")
    loaded_at = args.loaded_at or dt.datetime.now()
    if args.stage == "bronze":
        print(stages.run_extraction(spark, args.input, args.lake))
    elif args.stage == "silver":
        print(stages.run_silver(read_bronze(spark, f"{args.lake}/bronze"), args.lake))
    elif args.stage == "gold":
        print(stages.run_gold_and_load(spark, f"{args.lake}/silver_csv", args.lake, warehouse, loaded_at))
    else:
        if args.stage == "daily":
            run = stages.run_daily(spark, args.input, args.lake, warehouse, loaded_at)
        else:
            run = stages.run_all(spark.read.parquet(args.input), args.lake, warehouse, loaded_at)
        print(run)
        return int(run.run is None)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["stage"]:
        return run_stage(argv[1:])
    parser = argparse.ArgumentParser(prog="stormledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="name of the job to run")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master; a local session when omitted")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)

    jobs = named_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables:
        parser.error(f"unknown job or missing tables folder; known jobs: {', '.join(sorted(jobs))}")
    spark = SparkSession.builder.master(args.master).getOrCreate() if args.master else local_session()
    result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
