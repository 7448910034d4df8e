"""Copies among Bronze rows are found without shuffling their payloads."""

import re

from pyspark.sql import functions as F

from stormledger.operators.quality import duplicate_bronze_fetches
from stormledger.schemas import BRONZE


def record(city, at="2025-01-01T00:00:00", lat=1.0, elevation=0.0, days=("2025-01-01",), rain=("0",)):
    payload = {"latitude": lat, "elevation": elevation, "daily": {"time": days and list(days), "precipitation_sum": rain and list(rain)}}
    return {"city": city, "lat": lat, "raw_response": payload, "extracted_at": at}


def test_rows_are_copies_only_if_equal_in_every_field(spark):
    rows = [record("same"), record("same"), record("same")]
    rows += [record("zero", elevation=0.0, lat=0.0), record("zero", elevation=-0.0, lat=-0.0)]
    rows += [record("nan", lat=float("nan")), record("nan", lat=float("nan"))]
    rows += [record(None, rain=None), record(None, rain=None)]
    rows += [record("empty", rain=()), record("empty", rain=None), record("empty", rain=(None,)), record("empty", rain=("null",)), record("empty", rain=("",))]
    rows += [record("order", rain=("1", "2")), record("order", rain=("2", "1")), record("order", rain=('1","2',))]
    rows += [record("time", at="2025-01-01T00:00:01"), record("time")]
    rows += [{"city": "none", "extracted_at": ""}, {"city": "none", "extracted_at": "", "raw_response": {}}]
    found = duplicate_bronze_fetches(spark.createDataFrame(rows, BRONZE).repartition(5)).collect()
    assert sorted((r.city or "", r.copies) for r in found) == [("", 2), ("nan", 2), ("same", 3), ("zero", 2)]


def test_bytes_that_are_not_text_stay_apart(spark):
    # Corrupted names, made up for the test: the bytes FE and FF are not valid UTF-8.
    rows = [{**record(city), "admin_name": name} for city, name in (("a", "FF"), ("a", "FF"), ("b", "FE"), ("b", "FF"))]
    bronze = spark.createDataFrame(rows, BRONZE).withColumn("admin_name", F.unhex("admin_name").cast("string"))
    assert [(r.city, r.copies) for r in duplicate_bronze_fetches(bronze).collect()] == [("a", 2)]


def test_no_payload_is_shuffled(spark):
    found = duplicate_bronze_fetches(spark.createDataFrame([record("a"), record("a")], BRONZE))
    plan = found._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert keys and not any("raw_response" in k for k in keys)
