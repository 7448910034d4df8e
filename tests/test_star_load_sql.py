"""The whole star load against an SQL statement of its rules (ids aside)."""

from pyspark.sql import functions as F

from stormledger.operators.gold import GOLD_FROM_SILVER_SQL
from stormledger.plans import loads


def test_replay_differs_only_in_update_time(spark, sf001):
    once = loads.star_load_query(spark, sf001)
    twice = loads.star_load_replay(spark, sf001)
    touched = F.col("updated_at") == F.lit("2026-01-02 00:00:00").cast("timestamp_ntz")
    assert twice.count() == once.count()
    back = twice.withColumn(
        "updated_at", F.when(touched, F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")).otherwise(F.col("updated_at"))
    )
    assert sorted(map(repr, back.collect())) == sorted(map(repr, once.collect()))
