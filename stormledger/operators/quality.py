"""Data-quality checks over the raw and warehouse tables.

Duplicates, stale or clashing city names, moved coordinates, unmatched batch
names, orphan facts, schema-rule violations and inconsistent stored scores.
Names are normalized (NFC) only after reducing to distinct names, so the
Arrow-batched Python step sees each name once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormledger.functions import scoring
from stormledger.functions.geo import haversine_km
from stormledger.functions.text import name_key, nfc, trim_space_tab
from stormledger.operators.gold import level_sql, score_sql


def _plain_zeros(value: Column, kind: T.DataType) -> Column:
    """``value`` with 0.0 in place of -0.0, in the fields of structs too, since both are equal but not written alike."""
    if isinstance(kind, T.DoubleType):
        return value + F.lit(0.0)
    if isinstance(kind, T.StructType):
        for field in kind.fields:
            if isinstance(field.dataType, (T.DoubleType, T.StructType)):
                value = value.withField(field.name, _plain_zeros(value[field.name], field.dataType))
    return value


def duplicate_bronze_fetches(bronze: DataFrame) -> DataFrame:
    """Bronze rows stored more than once, equal in every field.

    City and fetch time are compared as they are, all other fields by the
    SHA-256 digest of their JSON text.  So no payload is shuffled, however many
    rows have copies.  A 64-bit hash of the same fields goes with it, because
    JSON text does not tell apart bytes that are not valid UTF-8.
    """
    shown = ["city", "extracted_at"]
    rest = [_plain_zeros(F.col(f.name), f.dataType).alias(f.name) for f in bronze.schema.fields if f.name not in shown]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*rest)), 256))
    return (
        bronze.select(*shown, digest.alias("_digest"), F.xxhash64(*rest).alias("_hash"))
        .groupBy(*shown, "_digest", "_hash")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*shown, "copies")
    )


def stale_locations(locations: DataFrame, bronze: DataFrame, days: int = 30) -> DataFrame:
    """Listed cities never fetched, or last fetched more than ``days`` before
    the newest fetch in Bronze (computed once as a scalar subquery)."""
    fetched = bronze.select("city", F.col("extracted_at").try_cast("timestamp_ntz").alias("ts"))
    t_end = fetched.select(F.max("ts")).scalar()
    last = fetched.where(F.col("city").isNotNull()).groupBy("city").agg(F.max("ts").alias("last_fetched"))
    listed = locations.where(F.col("city").isNotNull()).select("city").distinct()
    out = listed.join(last, "city", "left")
    cutoff = t_end - F.make_dt_interval(F.lit(days))
    return out.select(
        "city",
        "last_fetched",
        (F.col("last_fetched").isNull() | (F.col("last_fetched") < cutoff)).alias("stale"),
    )


def namesake_conflicts(locations: DataFrame) -> DataFrame:
    """Names that clash once case, surrounding space and Unicode form are
    ignored, or that name several places."""
    per_text = locations.where(F.col("city").isNotNull()).groupBy("city", "lat", "lng").agg(
        F.count(F.lit(1)).alias("n")
    )
    texts = per_text.select("city").distinct().withColumn("name_key", name_key("city"))
    keyed = per_text.join(texts, "city")
    pair = F.when(F.col("lat").isNotNull() & F.col("lng").isNotNull(), F.struct("lat", "lng"))
    out = keyed.groupBy("name_key").agg(
        F.count_distinct("city").alias("variants"),
        F.count_distinct(pair).alias("places"),
        F.sum("n").alias("rows"),
    )
    return out.where((F.col("variants") > 1) | (F.col("places") > 1))


def coordinate_drift(dim: DataFrame, silver: DataFrame) -> DataFrame:
    """Distance between each dimension city's coordinates and its latest
    Silver pair (greatest extracted_at, then latitude, then longtitude)."""
    latest = silver.groupBy("city").agg(F.max(F.struct("extracted_at", "latitude", "longtitude")).alias("l"))
    j = dim.join(latest, dim["city_name"] == latest["city"])
    out = j.select(
        "city_id",
        "city_name",
        F.col("lat").cast("double").alias("dim_lat"),
        F.col("lng").cast("double").alias("dim_lng"),
        F.col("l.latitude").alias("latest_lat"),
        F.col("l.longtitude").alias("latest_lng"),
    ).withColumn("distance_km", haversine_km("dim_lat", "dim_lng", "latest_lat", "latest_lng"))
    return out.where(F.col("distance_km") > 0)


def unmatched_batch_cities(silver: DataFrame, dim: DataFrame) -> DataFrame:
    """Batch names with no exact dimension match, and the dimension city the
    name matches once trimmed of spaces/tabs and NFC-normalized."""
    names = silver.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    unmatched = names.join(dim.select(F.col("city_name").alias("city")), "city", "left_anti")
    cleaned = unmatched.withColumn("clean", nfc(trim_space_tab("city")))
    dim_norm = dim.select("city_id", nfc("city_name").alias("clean")).groupBy("clean").agg(
        F.min("city_id").alias("candidate_city_id")
    )
    return cleaned.join(dim_norm, "clean", "left").select("city", "rows", "candidate_city_id")


def orphan_facts(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows whose city is null or absent from the dimension."""
    orphans = fact.join(dim.select("city_id"), "city_id", "left_anti")
    return orphans.select(
        "id",
        "city_id",
        "forecast_date",
        F.when(F.col("city_id").isNull(), "null_city").otherwise("unknown_city").alias("reason"),
    )


def warehouse_constraint_report(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Violations per schema rule, one row per rule even when zero."""

    def repeated_rows(df: DataFrame, keys: list[str]) -> DataFrame:
        nonnull = F.lit(True)
        for k in keys:
            nonnull = nonnull & F.col(k).isNotNull()
        counts = df.where(nonnull).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("v"))

    def rule(name: str, frame: DataFrame) -> DataFrame:
        return frame.select(F.lit(name).alias("rule"), F.col("v").cast("bigint").alias("violations"))

    dim_simple = dim.agg(
        F.count_if(F.col("city_name").isNull()).alias("null_name"),
        F.count_if(F.char_length("city_name") > 100).alias("long_name"),
    )
    fact_simple = fact.agg(
        F.count_if(F.col("forecast_date").isNull()).alias("null_date"),
        F.count_if(F.char_length("risk_level") > 20).alias("long_level"),
    )
    orphan = (
        fact.where(F.col("city_id").isNotNull())
        .join(dim.select("city_id"), "city_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("v"))
    )
    parts = [
        rule("dim_duplicate_id", repeated_rows(dim, ["city_id"])),
        rule("dim_null_name", dim_simple.select(F.col("null_name").alias("v"))),
        rule("dim_duplicate_name", repeated_rows(dim, ["city_name"])),
        rule("dim_name_too_long", dim_simple.select(F.col("long_name").alias("v"))),
        rule("fact_duplicate_id", repeated_rows(fact, ["id"])),
        rule("fact_null_date", fact_simple.select(F.col("null_date").alias("v"))),
        rule("fact_duplicate_city_date", repeated_rows(fact, ["city_id", "forecast_date"])),
        rule("fact_orphan_city", orphan),
        rule("fact_level_too_long", fact_simple.select(F.col("long_level").alias("v"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_consistency_audit(fact: DataFrame) -> DataFrame:
    """Stored facts whose score or level disagrees with the scoring rules."""
    recomputed = scoring.risk_score("precipitation_sum", "wind_gusts_max", "wind_speed_max", "temp_max").cast(
        "decimal(5,2)"
    )
    f = fact.select(
        "id",
        "risk_score",
        recomputed.alias("recomputed_score"),
        "risk_level",
        scoring.risk_level(recomputed).alias("recomputed_level"),
        scoring.risk_level("risk_score").alias("_stored_score_level"),
    )
    bad = (
        F.col("risk_score").isNull()
        | (F.col("risk_score") != F.col("recomputed_score"))
        | ~F.col("risk_level").eqNullSafe(F.col("_stored_score_level"))
    )
    return f.where(bad).drop("_stored_score_level")


DUPLICATE_BRONZE_FETCHES_SQL = """
SELECT city, extracted_at, COUNT(*) AS copies
FROM bronze_forecasts
GROUP BY city, lat, lng, admin_name, raw_response, extracted_at
HAVING COUNT(*) > 1
"""

STALE_LOCATIONS_SQL = """
WITH b AS (SELECT city, CAST(extracted_at AS TIMESTAMP) AS ts FROM bronze_forecasts),
last AS (SELECT city, MAX(ts) AS last_fetched FROM b WHERE city IS NOT NULL GROUP BY city),
listed AS (SELECT DISTINCT city FROM locations WHERE city IS NOT NULL)
SELECT l.city, last.last_fetched,
       (last.last_fetched IS NULL OR last.last_fetched < (SELECT MAX(ts) FROM b) - INTERVAL 30 DAY) AS stale
FROM listed l LEFT JOIN last ON l.city = last.city
"""

NAMESAKE_CONFLICTS_SQL = """
WITH k AS (
  SELECT *, lower(nfc_normalize(regexp_replace(city, '^\\s+|\\s+$', '', 'g'))) AS name_key
  FROM locations WHERE city IS NOT NULL
)
SELECT name_key, COUNT(DISTINCT city) AS variants,
       COUNT(DISTINCT CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN (lat, lng) END) AS places,
       COUNT(*) AS rows
FROM k GROUP BY name_key
HAVING COUNT(DISTINCT city) > 1
    OR COUNT(DISTINCT CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN (lat, lng) END) > 1
"""

COORDINATE_DRIFT_SQL = """
WITH latest AS (
  SELECT city, arg_max(latitude, (extracted_at, latitude, longtitude)) AS la,
         arg_max(longtitude, (extracted_at, latitude, longtitude)) AS lo
  FROM silver_forecasts GROUP BY city
), j AS (
  SELECT d.city_id, d.city_name, CAST(d.lat AS DOUBLE) AS dim_lat, CAST(d.lng AS DOUBLE) AS dim_lng,
         l.la AS latest_lat, l.lo AS latest_lng
  FROM dim_cities d JOIN latest l ON d.city_name = l.city
), dist AS (
  SELECT *, 2 * 6371.0 * asin(sqrt(pow(sin((radians(latest_lat) - radians(dim_lat)) / 2), 2)
        + cos(radians(dim_lat)) * cos(radians(latest_lat))
        * pow(sin((radians(latest_lng) - radians(dim_lng)) / 2), 2))) AS distance_km
  FROM j
)
SELECT * FROM dist WHERE distance_km > 0
"""

UNMATCHED_BATCH_CITIES_SQL = """
WITH names AS (
  SELECT city, COUNT(*) AS rows FROM silver_forecasts WHERE city IS NOT NULL GROUP BY city
), un AS (
  SELECT * FROM names WHERE city NOT IN (SELECT city_name FROM dim_cities)
), dn AS (
  SELECT nfc_normalize(city_name) AS clean, MIN(city_id) AS candidate_city_id FROM dim_cities GROUP BY 1
)
SELECT un.city, un.rows, dn.candidate_city_id
FROM un LEFT JOIN dn ON nfc_normalize(regexp_replace(un.city, '^[ \\t]+|[ \\t]+$', '', 'g')) = dn.clean
"""

ORPHAN_FACTS_SQL = """
SELECT f.id, f.city_id, f.forecast_date,
       CASE WHEN f.city_id IS NULL THEN 'null_city' ELSE 'unknown_city' END AS reason
FROM fact_weather_forecasts f
WHERE f.city_id IS NULL OR f.city_id NOT IN (SELECT city_id FROM dim_cities)
"""

WAREHOUSE_CONSTRAINT_REPORT_SQL = """
SELECT 'dim_duplicate_id' AS rule, coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) n FROM dim_cities
  WHERE city_id IS NOT NULL GROUP BY city_id HAVING COUNT(*) > 1)), 0) AS violations
UNION ALL SELECT 'dim_null_name', (SELECT COUNT(*) FROM dim_cities WHERE city_name IS NULL)
UNION ALL SELECT 'dim_duplicate_name', coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) n FROM dim_cities
  WHERE city_name IS NOT NULL GROUP BY city_name HAVING COUNT(*) > 1)), 0)
UNION ALL SELECT 'dim_name_too_long', (SELECT COUNT(*) FROM dim_cities WHERE length(city_name) > 100)
UNION ALL SELECT 'fact_duplicate_id', coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) n FROM fact_weather_forecasts
  WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)), 0)
UNION ALL SELECT 'fact_null_date', (SELECT COUNT(*) FROM fact_weather_forecasts WHERE forecast_date IS NULL)
UNION ALL SELECT 'fact_duplicate_city_date', coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) n
  FROM fact_weather_forecasts WHERE city_id IS NOT NULL AND forecast_date IS NOT NULL
  GROUP BY city_id, forecast_date HAVING COUNT(*) > 1)), 0)
UNION ALL SELECT 'fact_orphan_city', (SELECT COUNT(*) FROM fact_weather_forecasts
  WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM dim_cities))
UNION ALL SELECT 'fact_level_too_long', (SELECT COUNT(*) FROM fact_weather_forecasts WHERE length(risk_level) > 20)
"""

SCORE_CONSISTENCY_AUDIT_SQL = f"""
WITH r AS (
  SELECT id, risk_score, risk_level,
    CAST({score_sql("precipitation_sum", "wind_gusts_max", "wind_speed_max", "temp_max")} AS DECIMAL(5,2))
      AS recomputed_score
  FROM fact_weather_forecasts
)
SELECT id, risk_score, recomputed_score, risk_level, {level_sql("recomputed_score")} AS recomputed_level
FROM r
WHERE risk_score IS NULL OR risk_score <> recomputed_score
   OR risk_level IS DISTINCT FROM {level_sql("risk_score")}
"""
