"""Publication of warehouse runs and versioned tables: stopped writes stay
invisible, replays are skipped, nothing is overwritten."""

import datetime as dt

import pytest

from stormledger.plans.loads import LoadRejected, backfill_during_load, loaded_facts, star_load, warehouse_from_tables
from stormledger.schemas import FACT, LOADED_FACT_COLUMNS, SILVER
from stormledger.sources.tables import read_table
from stormledger.streaming.versioned import VersionedTable


def test_adopted_tables_are_not_copied(spark, sf001):
    w = warehouse_from_tables(spark, sf001)
    assert w.current().whole_path.endswith("fact_weather_forecasts.parquet")


def test_versioned_table_skips_a_replayed_batch(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"), ["k"], spark.createDataFrame([], "k int, v int").schema)
    assert t.merge(spark.createDataFrame([(1, 10), (2, 20)], "k int, v int"), "batch 0")
    assert t.merge(spark.createDataFrame([(2, 21), (3, 30)], "k int, v int"), "batch 1")
    assert not t.merge(spark.createDataFrame([(2, 99)], "k int, v int"), "batch 1")
    assert sorted(tuple(r) for r in t.current().collect()) == [(1, 10), (2, 21), (3, 30)]


def test_null_keys_are_replaced(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "nulls"), ["k"], spark.createDataFrame([], "k int, v int").schema)
    t.merge(spark.createDataFrame([(None, 1)], "k int, v int"), "first")
    t.merge(spark.createDataFrame([(None, 2)], "k int, v int"), "second")
    assert [tuple(r) for r in t.current().collect()] == [(None, 2)]


def test_text_after_the_json_object_is_no_valid_body(spark):
    from stormledger.operators.responses import classify_responses

    bodies = ['{"daily": {}}', '{"daily": {}} trailing', '{"daily": {}}, {}', "[]", None, '{"daily": {}}] trailing', '{"daily": {}}, "x"] y', '{"daily": {}},']
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "i int, status_code int, body string")
    assert [r.outcome for r in classify_responses(rows).orderBy("i").collect()] == ["ok"] + ["invalid_body"] * 7


def silver_of(spark, rows):
    """Silver rows made up for the test: (city, date, highest temperature)."""
    day = dt.datetime(2025, 1, 1, 6)
    return spark.createDataFrame([(c, 1.0, 2.0, dt.date.fromisoformat(d), t, 1.0, 0.0, 5.0, 0.0, 0.0, 3, day) for c, d, t in rows], SILVER)


def test_a_load_writes_only_the_months_it_touches(spark, sf001):
    w = warehouse_from_tables(spark, sf001)
    whole = w.current().whole_path
    first = star_load(w, silver_of(spark, [("Alder", "2025-03-31", 20.0), ("Alder", "2025-04-01", 21.0)]), dt.datetime(2025, 4, 1))
    second = star_load(w, silver_of(spark, [("Alder", "2025-04-02", 22.0)]), dt.datetime(2025, 4, 2))
    assert first.whole_path == second.whole_path == whole
    assert set(first.months) == set(second.months) == {"2025-03", "2025-04"}
    assert first.months["2025-03"] == second.months["2025-03"] and first.months["2025-04"] != second.months["2025-04"]
    before = read_table(spark, sf001, "fact_weather_forecasts")
    after = loaded_facts(w)
    assert after.count() == before.count() + 3 == after.select("id").distinct().count()
    assert w.facts(months=["2025-04"]).count() == before.where("forecast_date between '2025-04-01' and '2025-04-30'").count() + 2
    kept = [c for c in FACT.fieldNames()]
    assert after.where("city_name is null or city_name <> 'Alder'").select(kept).exceptAll(before.select(kept)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_and_daily_load_equal_loads_one_after_the_other(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    w = warehouse_from_tables(spark, tables)
    silver = read_table(spark, tables, "silver_forecasts")
    past = "coalesce(date < '2025-12-01', false)"
    for rows, loaded_at in ((silver.where(f"not {past}"), dt.datetime(2026, 1, 2)), (silver.where(past), dt.datetime(2026, 1, 1))):
        try:
            star_load(w, rows, loaded_at)
        except LoadRejected:
            continue
    same = [c for c in LOADED_FACT_COLUMNS if c not in ("id", "city_id")]
    found, wanted = backfill_during_load(spark, tables), loaded_facts(w)
    assert found.select("id").distinct().count() == found.count()
    assert sorted(map(repr, found.select(same).collect())) == sorted(map(repr, wanted.select(same).collect()))
