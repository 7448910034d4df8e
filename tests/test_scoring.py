"""Category and score boundaries, and strict measure parsing."""

import math

import pytest
from pyspark.sql import functions as F

from stormledger.functions import scoring
from stormledger.functions.numbers import is_number_text, parse_integer, parse_measure

NAN = float("nan")
# temp, rain, wind, gusts -> categories, score, level
BOUNDARIES = [
    (2, 4.9, 29.9, 44.9, "temperature bien", "faibles pluies", "Calme", 0, "faible"),
    (1.9, 5, 0, 0, "temperature bien", "pluie moderee", "Calme", 15, "faible"),
    (30, 9.9, 30, 45, "temperature moderee", "pluie moderee", "Vent modéré", 22.5, "faible"),
    (34.9, 10, 0, 45, "temperature moderee", "pluie moderee", "Calme", 35, "modere"),
    (29.9, 25, 49.9, 0, "temperature bien", "fortes pluies", "Vent modéré", 47.5, "modere"),
    (35, 24.9, 30, 69.9, "temperature moderee", "pluie moderee", "Vent modéré", 50, "eleve"),
    (40, 0, 50, 0, "temperature eleve", "faibles pluies", "Vent violent", 15, "faible"),
    (39.9, 25, 0, 70, "temperature moderee", "fortes pluies", "Calme", 77.5, "eleve"),
    (40.1, 10, 50.1, 70, "temperature eleve", "pluie moderee", "Vent violent", 80, "critique"),
    (41, 25, 51, 70, "temperature eleve", "fortes pluies", "Vent violent", 100, "critique"),
    (NAN, NAN, NAN, NAN, "temperature bien", "faibles pluies", "Calme", 0, "faible"),
    (None, None, None, None, "temperature bien", "faibles pluies", "Calme", 0, "faible"),
]


def test_boundaries(spark):
    rows = [tuple(None if v is None else float(v) for v in r[:4]) for r in BOUNDARIES]
    df = spark.createDataFrame(rows, "t double, p double, w double, g double")
    out = df.select(
        scoring.temp_category("t"),
        scoring.precip_category("p"),
        scoring.wind_category("w"),
        scoring.risk_score("p", "g", "w", "t").alias("s"),
    ).withColumn("l", scoring.risk_level("s"))
    got = [tuple(r) for r in out.collect()]
    assert got == [(r[4], r[5], r[6], float(r[7]), r[8]) for r in BOUNDARIES]


def test_all_score_values_possible(spark):
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(x) for x in [0.0, 10.0, 25.0]])).alias("p")
    ).crossJoin(spark.range(1).select(F.explode(F.array(*[F.lit(x) for x in [0.0, 45.0, 70.0]])).alias("g"))) \
     .crossJoin(spark.range(1).select(F.explode(F.array(*[F.lit(x) for x in [0.0, 30.0, 51.0]])).alias("w"))) \
     .crossJoin(spark.range(1).select(F.explode(F.array(*[F.lit(x) for x in [10.0, 35.0, 41.0]])).alias("t")))
    scores = {r[0] for r in grid.select(scoring.risk_score("p", "g", "w", "t")).distinct().collect()}
    assert len(scores) == 27 and max(scores) == 100.0


TEXTS = [
    ("12.5", 12.5, True),
    (" 12.5 ", 12.5, True),
    ("-3", -3.0, True),
    ("+.5", 0.5, True),
    ("1e3", 1000.0, True),
    ("2.5E-1", 0.25, True),
    ("Infinity", math.inf, True),
    ("-inf", -math.inf, True),
    ("NaN", 0.0, False),
    ("1d", 0.0, False),
    ("2f", 0.0, False),
    ("0x1p3", 0.0, False),
    ("12,5", 0.0, False),
    ("true", 0.0, False),
    ("", 0.0, False),
    ("n/a", 0.0, False),
    (None, 0.0, None),
]


@pytest.mark.parametrize("text,value,numeric", TEXTS)
def test_parse_measure(spark, text, value, numeric):
    df = spark.createDataFrame([(text,)], "s string")
    r = df.select(parse_measure("s").alias("v"), is_number_text("s").alias("n")).first()
    assert r.v == value
    assert r.n == numeric


def test_parse_integer(spark):
    df = spark.createDataFrame([("61",), (" 3 ",), ("61.0",), ("x",), (None,), ("99999999999",)], "s string")
    assert [r[0] for r in df.select(parse_integer("s")).collect()] == [61, 3, None, None, None, None]
