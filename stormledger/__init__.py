"""stormledger: daily weather-forecast risk analytics on Apache Spark.

The package turns fetched forecast payloads into a scored two-table star
schema (a city dimension and a daily forecast fact table) and answers the
ranking, filtering and KPI questions of a risk dashboard.  Everything is a
DataFrame transformation; I/O happens only in ``sources`` and ``plans``.

Sub-packages
------------
functions  Column-level building blocks (number parsing, scoring, text).
sources    Readers and writers (parquet tables, CSV city lists, Bronze JSON,
           Silver CSV/Parquet, HTTP forecast fetch).
operators  DataFrame -> DataFrame operators (flattening, scoring, star
           analyses, dashboard KPIs, warehouse upserts, audits).
plans      Jobs that read tables from a folder, run operators and publish
           results (stage jobs, star loads, the named queries).
streaming  Structured Streaming versions of ingest, flatten, upsert and
           alerting.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs in tasks (the NFC helper, the fetch job) is shipped
# with its definitions, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
