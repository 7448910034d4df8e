"""The fetch job against a fake forecast service (answers made up for the test)."""

import json

from pyspark.sql import functions as F

from stormledger.operators.responses import bronze_from_responses, split_fetch_responses
from stormledger.sources.fetch import Answer, FetchJob, RetryPolicy, fetch_forecasts, fetch_with_retries

PAYLOAD = json.dumps({"daily": {"time": ["2025-01-01"], "temperature_2m_max": [12.0]}})

# Scripted answers per city: one per attempt, the last one repeating.
SCRIPTS = {
    "Alder": [(503, "<html>busy</html>"), (503, "<html>busy</html>"), (200, PAYLOAD)],
    "Bréval": [(503, "<html>busy</html>")],
    "Cove": [(404, '{"error": true}')],
    "Dune": [(200, json.dumps({"latitude": 1.0}))],
    "Eyre": [(None, None)],
}


def scripted_transport():
    calls = {}

    def get(url, params, timeout, context):
        city = context["city"]
        n = calls.get(city, 0)
        calls[city] = n + 1
        script = SCRIPTS[city]
        status, body = script[min(n, len(script) - 1)]
        return Answer(status, body, None if status else "ConnectionError: refused")

    return get


def test_retry_schedule():
    waits = []
    attempts = fetch_with_retries(lambda *a: Answer(503), "u", {}, RetryPolicy(), {}, waits.append)
    assert len(attempts) == 4 and waits == [0.0, 2.0, 4.0]


def test_fetch_outcomes(spark):
    locations = spark.createDataFrame(
        [(c, float(i), float(-i)) for i, c in enumerate(SCRIPTS)], "city string, lat double, lng double"
    ).withColumn("city_key", F.col("city"))
    job = FetchJob(
        transport_factory=scripted_transport,
        policy=RetryPolicy(pause_s=0.0),
        context_cols=("city",),
        sleep=lambda s: None,
    )
    responses = fetch_forecasts(locations, job, partitions=1).cache()
    attempts = {r.city: r[1] for r in responses.groupBy("city").count().collect()}
    assert attempts == {"Alder": 3, "Bréval": 4, "Cove": 1, "Dune": 1, "Eyre": 4}
    assert responses.select("response_id").distinct().count() == responses.count()
    kept, rejected = bronze_from_responses(responses)
    assert [r.city for r in kept.collect()] == ["Alder"]
    reasons = {(r.city, r.reason) for r in rejected.collect()}
    assert ("Cove", "http_error") in reasons and ("Dune", "missing_daily") in reasons
    assert ("Eyre", "no_response") in reasons
    outcomes = split_fetch_responses(responses).groupBy("outcome").count().collect()
    assert sum(r[1] for r in outcomes) == 13


def test_extraction_job_writes_bronze(spark, tmp_path):
    csv = tmp_path / "cities.csv"
    csv.write_text("city,lat,lng,admin_name\n" + "".join(f"{c},{i}.0,{-i}.0,North\n" for i, c in enumerate(SCRIPTS)),
                   encoding="utf-8")
    from stormledger.plans.stages import read_bronze_records, run_extraction

    job = FetchJob(transport_factory=scripted_transport, policy=RetryPolicy(pause_s=0.0),
                   context_cols=("city",), sleep=lambda s: None)
    out = run_extraction(spark, str(csv), str(tmp_path / "out"), job, partitions=2)
    bronze = read_bronze_records(spark, out.bronze_path).collect()
    assert [(r.city, r.n_days, r.admin_name) for r in bronze] == [("Alder", 1, "North")]
    assert spark.read.parquet(out.rejected_path).count() == 12


def test_one_connection_serves_all_requests_and_retry_after_is_kept(monkeypatch):
    from email.message import Message
    from stormledger.sources import fetch

    opened, asked, waits = [], [], []
    # Answers made up for the test: throttled, moved, found, then a broken connection.
    answers = [(429, {"Retry-After": "7"}), (503, {}), (302, {"Location": "/new?x=1"}), (200, {}), None, (200, {})]

    class Connection:
        def __init__(self, host, timeout):
            opened.append(host)

        def request(self, method, path):
            asked.append(path)
            self.answer = answers.pop(0)
            if self.answer is None:
                raise ConnectionResetError("closed")

        def getresponse(self):
            self.status, self.headers = self.answer[0], Message()
            for name, value in self.answer[1].items():
                self.headers[name] = value
            return self

        def read(self):
            return "é".encode()

        def close(self):
            pass

    monkeypatch.setattr(fetch.http.client, "HTTPSConnection", Connection)
    transport = fetch.http_transport()
    found = fetch.fetch_with_retries(transport, "https://example.org/v1", {"a": 1}, fetch.RetryPolicy(), {}, waits.append)
    assert [a.status for _, a in found] == [429, 503, 200] and found[-1][1].body == "é"
    assert waits == [7.0, 2.0] and asked == ["/v1?a=1"] * 3 + ["/new?x=1"] and len(opened) == 1
    again = fetch.fetch_with_retries(transport, "https://example.org/v1", {}, fetch.RetryPolicy(), {}, waits.append)
    assert [a.status for _, a in again] == [None, 200] and len(opened) == 2
    assert fetch._seconds("Wed, 21 Oct 2015 07:28:00 GMT") == 0 and fetch._seconds("soon") is None
