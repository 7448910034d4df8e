"""Weather categories, risk score and risk level as native expressions.

Every function takes measure columns and returns a Column, so scoring stays
inside whole-stage code generation.  NaN is turned into null first, so that a
NaN measure fails every comparison and lands in the last branch.

Note that the category bounds and the score bounds differ on purpose: a
temperature of exactly 40 is 'temperature eleve' but earns only 7.5 points,
a wind of exactly 50 is 'Vent violent' but earns 7.5, and rain starts being
'pluie moderee' at 5 but earns points only from 10.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.numbers import finite

# Category labels, exactly as stored (accents included).
TEMP_HIGH, TEMP_MODERATE, TEMP_OK = "temperature eleve", "temperature moderee", "temperature bien"
RAIN_HEAVY, RAIN_MODERATE, RAIN_LIGHT = "fortes pluies", "pluie moderee", "faibles pluies"
WIND_VIOLENT, WIND_MODERATE, WIND_CALM = "Vent violent", "Vent modéré", "Calme"
# Risk levels by score: >= 80, >= 50, >= 35, else.
LEVEL_CRITICAL, LEVEL_HIGH, LEVEL_MODERATE, LEVEL_LOW = "critique", "eleve", "modere", "faible"


def temp_category(temperature_max) -> Column:
    t = finite(temperature_max)
    return F.when(t >= 40, TEMP_HIGH).when(t >= 30, TEMP_MODERATE).otherwise(TEMP_OK)


def precip_category(precipitation_sum) -> Column:
    p = finite(precipitation_sum)
    return F.when(p >= 25, RAIN_HEAVY).when(p >= 5, RAIN_MODERATE).otherwise(RAIN_LIGHT)


def wind_category(wind_speed_max) -> Column:
    w = finite(wind_speed_max)
    return F.when(w >= 50, WIND_VIOLENT).when(w >= 30, WIND_MODERATE).otherwise(WIND_CALM)


def risk_score(precipitation_sum, wind_gusts_max, wind_speed_max, temperature_max) -> Column:
    """Sum of four banded components, capped at 100 (a double)."""
    p, g = finite(precipitation_sum), finite(wind_gusts_max)
    w, t = finite(wind_speed_max), finite(temperature_max)
    rain = F.when(p >= 25, 40.0).when(p >= 10, 20.0).otherwise(0.0)
    gusts = F.when(g >= 70, 30.0).when(g >= 45, 15.0).otherwise(0.0)
    wind = F.when(w > 50, 15.0).when(w >= 30, 7.5).otherwise(0.0)
    temp = F.when((t > 40) | (t < 2), 15.0).when(t >= 35, 7.5).otherwise(0.0)
    return F.least(rain + gusts + wind + temp, F.lit(100.0))


def risk_level(score) -> Column:
    s = finite(score)
    return (
        F.when(s >= 80, LEVEL_CRITICAL)
        .when(s >= 50, LEVEL_HIGH)
        .when(s >= 35, LEVEL_MODERATE)
        .otherwise(LEVEL_LOW)
    )
