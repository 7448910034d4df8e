"""Fetch responses: outcome classes, retry summaries and Bronze records.

A response body is parsed once with ``try_parse_json`` (a variant), which
returns null for text that is not complete JSON, so cut-off bodies are
rejected without failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Outcome classes of one fetch attempt.
OK, NO_RESPONSE, HTTP_ERROR, INVALID_BODY, MISSING_DAILY = (
    "ok",
    "no_response",
    "http_error",
    "invalid_body",
    "missing_daily",
)


def outcome(status_code: str = "status_code", payload: str = "_payload") -> Column:
    """Outcome class of an attempt from its status and parsed body (a variant
    column, null when the body is not complete JSON); the error text is not
    consulted."""
    v = F.col(payload)
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    has_daily = F.try_variant_get(v, "$.daily", "variant").isNotNull()
    return (
        F.when(F.col(status_code).isNull(), NO_RESPONSE)
        .when(F.col(status_code) != 200, HTTP_ERROR)
        .when(v.isNull() | ~is_object, INVALID_BODY)
        .when(~has_daily, MISSING_DAILY)
        .otherwise(OK)
    )


def _with_payload(responses: DataFrame) -> DataFrame:
    """Adds the body parsed once as a variant (``_payload``) and the outcome.

    The parser stops after the first value of a text.  The body is therefore
    parsed as the first element of a list whose second one is the body's own
    hash: anything after the body's value would keep that from its place.
    """
    mark = F.sha2("body", 256)
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), mark, F.lit('"]')))
    alone = (F.array_size(F.try_variant_get(listed, "$", "array<variant>")) == 2) & (F.try_variant_get(listed, "$[1]", "string") == mark)
    payload = F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))
    return responses.withColumn("_payload", payload).withColumn("outcome", outcome())


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every attempt with its outcome column added."""
    return _with_payload(responses).drop("_payload")


def split_fetch_responses(responses: DataFrame) -> DataFrame:
    return classify_responses(responses).select("response_id", "request_id", "outcome")


def fetch_retry_outcomes(responses: DataFrame) -> DataFrame:
    """One row per request over its attempts.

    The final attempt is the greatest (attempt, requested_at); its fields are
    taken with ``max_by`` so the aggregation stays map-side combinable.
    """
    r = classify_responses(responses)
    order = F.struct("attempt", "requested_at")
    last = F.max_by(F.struct("city", "status_code", "outcome"), order)
    return r.groupBy("request_id").agg(
        last.alias("last"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("attempt").alias("last_attempt"),
        F.max(F.col("outcome") == OK).alias("succeeded"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    ).select(
        "request_id",
        F.col("last.city").alias("city"),
        "attempts",
        "last_attempt",
        F.col("last.status_code").alias("final_status"),
        F.col("last.outcome").alias("final_outcome"),
        "succeeded",
        "first_requested_at",
        "last_requested_at",
    )


def fetch_failure_summary(responses: DataFrame) -> DataFrame:
    return (
        classify_responses(responses)
        .groupBy("outcome", "status_code")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct("request_id").alias("requests"),
            F.count_distinct("city").alias("cities"),
        )
    )


def clean_admin_name(col: str = "admin_name") -> Column:
    """A blank region arrives as the text 'NaN' or empty text; null both."""
    c = F.col(col)
    return F.when(c.isin("NaN", ""), F.lit(None).cast("string")).otherwise(c)


def bronze_from_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable payloads as Bronze records, and rejected attempts with a reason.

    Bronze keeps the body text unchanged as ``raw_response`` with the city,
    coordinates, region and fetch time; ``n_days`` counts ``daily.time``.
    """
    r = _with_payload(responses)
    n_days = F.coalesce(
        F.array_size(F.try_variant_get(F.col("_payload"), "$.daily.time", "array<variant>")), F.lit(0)
    ).cast("int")
    kept = r.where(F.col("outcome") == OK).select(
        "response_id",
        "city",
        "lat",
        "lng",
        clean_admin_name().alias("admin_name"),
        F.col("requested_at").alias("extracted_at"),
        n_days.alias("n_days"),
        F.col("body").alias("raw_response"),
    )
    rejected = r.where(F.col("outcome") != OK).select(
        "response_id", "request_id", "city", "requested_at", "attempt", "status_code", "error",
        F.col("outcome").alias("reason"),
    )
    return kept, rejected


# DuckDB's JSON functions check the whole body for validity, like try_parse_json.
_OUTCOME_SQL = """
CASE WHEN status_code IS NULL THEN 'no_response'
     WHEN status_code <> 200 THEN 'http_error'
     WHEN body IS NULL OR NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'invalid_body'
     WHEN NOT json_exists(body, '$.daily') THEN 'missing_daily'
     ELSE 'ok' END
"""

SPLIT_FETCH_RESPONSES_SQL = f"""
SELECT response_id, request_id, {_OUTCOME_SQL} AS outcome FROM fetch_responses
"""

FETCH_FAILURE_SUMMARY_SQL = f"""
SELECT outcome, status_code, COUNT(*) AS attempts, COUNT(DISTINCT request_id) AS requests,
       COUNT(DISTINCT city) AS cities
FROM (SELECT *, {_OUTCOME_SQL} AS outcome FROM fetch_responses)
GROUP BY 1, 2
"""

FETCH_RETRY_OUTCOMES_SQL = f"""
WITH r AS (SELECT *, {_OUTCOME_SQL} AS outcome FROM fetch_responses)
SELECT request_id,
       arg_max(city, (attempt, requested_at)) AS city,
       COUNT(*) AS attempts, MAX(attempt) AS last_attempt,
       arg_max(status_code, (attempt, requested_at)) AS final_status,
       arg_max(outcome, (attempt, requested_at)) AS final_outcome,
       bool_or(outcome = 'ok') AS succeeded,
       MIN(requested_at) AS first_requested_at, MAX(requested_at) AS last_requested_at
FROM r GROUP BY request_id
"""

HOURLY_FETCH_COUNTS_SQL = f"""
SELECT date_trunc('hour', requested_at) AS window_start, {_OUTCOME_SQL} AS outcome, COUNT(*) AS attempts
FROM fetch_responses GROUP BY 1, 2
"""
