"""All named jobs by name: every public function of the report, stage, load
and stream modules that takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stormledger.plans import loads, reports, stages, streams

# Names under which a module function is offered when it differs.
RENAMED = {"star_load_query": "star_load"}


def named_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    jobs = {}
    for module in (reports, stages, loads, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            required = [p.name for p in sig.parameters.values() if p.default is inspect.Parameter.empty]
            returns = sig.return_annotation
            if required in (["spark", "tables_dir"], ["spark", "d"]) and returns in ("DataFrame", DataFrame, sig.empty):
                jobs[RENAMED.get(name, name)] = fn
    return jobs
