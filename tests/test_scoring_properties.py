"""Scoring expressions against a plain Python statement of the rules, on
generated measures that include NaN, nulls and values at the bounds."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stormledger.functions import scoring

BOUNDS = [0.0, 1.99, 2.0, 5.0, 9.99, 10.0, 24.96, 25.0, 29.9, 30.0, 34.9, 35.0, 39.96, 40.0, 40.01,
          44.9, 45.0, 49.9, 50.0, 50.01, 69.9, 70.0, -5.0, 120.0]
measure = st.one_of(st.none(), st.just(math.nan), st.sampled_from(BOUNDS),
                    st.floats(min_value=-60, max_value=200, allow_nan=False))


def ok(x):
    return x is not None and not math.isnan(x)


def py_score(p, g, w, t):
    s = 0.0
    s += 40 if ok(p) and p >= 25 else 20 if ok(p) and p >= 10 else 0
    s += 30 if ok(g) and g >= 70 else 15 if ok(g) and g >= 45 else 0
    s += 15 if ok(w) and w > 50 else 7.5 if ok(w) and w >= 30 else 0
    s += 15 if ok(t) and (t > 40 or t < 2) else 7.5 if ok(t) and t >= 35 else 0
    return min(s, 100.0)


def py_level(s):
    return "critique" if s >= 80 else "eleve" if s >= 50 else "modere" if s >= 35 else "faible"


def py_temp(t):
    return "temperature eleve" if ok(t) and t >= 40 else "temperature moderee" if ok(t) and t >= 30 else "temperature bien"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(measure, measure, measure, measure), min_size=50, max_size=200))
def test_score_level_and_category_follow_the_rules(spark, rows):
    df = spark.createDataFrame(rows, "p double, g double, w double, t double")
    out = df.select(
        "p", "g", "w", "t",
        scoring.risk_score("p", "g", "w", "t").alias("s"),
        scoring.temp_category("t").alias("c"),
    ).withColumn("l", scoring.risk_level("s"))
    for r in out.collect():
        want = py_score(r.p, r.g, r.w, r.t)
        assert r.s == want and r.l == py_level(want) and r.c == py_temp(r.t)
