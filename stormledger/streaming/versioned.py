"""A keyed table kept as whole versions, one per merged micro-batch.

Each merge writes the previous version with the batch's keys replaced into a
new folder and then appends one record to the version log; readers open the
newest logged version.  A batch whose label is already logged is skipped, so
replaying a micro-batch after a failure is harmless.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormledger.plans.loads import materialize_batch

LOG_SCHEMA = "version BIGINT, label STRING, path STRING"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.log_path = f"{self.root}/_versions"

    def _log(self) -> list:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.log_path).orderBy("version").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def labels(self) -> set[str]:
        return {r["label"] for r in self._log()}

    def current(self) -> DataFrame:
        log = self._log()
        if not log:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(log[-1]["path"])

    def merge(self, updates: DataFrame, label: str) -> bool:
        """Replaces the rows of the updated keys; False if already merged.

        ``updates`` is computed once, and also if the batch is skipped: a
        stream's state is only committed when its batch has been read.
        """
        updates = materialize_batch(updates)
        log = self._log()
        if any(r["label"] == label for r in log):
            return False
        names = [f.name for f in self.schema.fields]
        new = updates.select(*[F.col(k).alias(f"_{k}") for k in self.keys])
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys])
        merged = self.current().join(new, same, "left_anti").unionByName(updates.select(*names))
        version = (log[-1]["version"] if log else 0) + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        merged.write.mode("errorifexists").parquet(path)
        record = self.spark.createDataFrame([(version, label, path)], LOG_SCHEMA)
        record.coalesce(1).write.mode("append").json(self.log_path)
        return True
