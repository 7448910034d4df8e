"""Repaired tables against SQL and the constraint report; forecast versions against plain Python."""

from itertools import groupby

import pytest

from stormledger.operators.flatten import silver_from_bronze
from stormledger.operators.history import VALUES, forecast_history
from stormledger.operators.quality import warehouse_constraint_report
from stormledger.operators.repair import WAREHOUSE_REPAIR_SQL
from stormledger.plans.loads import  warehouse_repair
from stormledger.sources.tables import read_table
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_equals_sql(spark, data_root, folder):
    assert_same(warehouse_repair(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), WAREHOUSE_REPAIR_SQL)


def broken(warehouse):
    return {r.rule: r.violations for r in warehouse_constraint_report(*warehouse.read()).collect() if r.violations}


def versions(rows):
    """(city, date, valid_from, valid_to, fetches, values) of Silver rows, fetch by fetch."""
    none_first = lambda values: [(v is not None, v or 0) for v in values]
    key = lambda r: (r.city or "", r.city is not None, r.date)
    for _, group in groupby(sorted((r for r in rows if r.date), key=key), key):
        fetched = {}
        for r in group:
            row = (r.latitude, r.longtitude, *(r[c] for c in VALUES))
            if r.extracted_at not in fetched or none_first(row) > none_first(fetched[r.extracted_at]):
                fetched[r.extracted_at] = row
            city, date = r.city, r.date
        found = []
        for at, row in sorted(fetched.items()):
            if not found or found[-1][2] != row[2:]:
                found.append([at, 0, row[2:]])
            found[-1][1] += 1
        for version, after in zip(found, [*found[1:], [None]]):
            yield (city, date, version[0], after[0], version[1], *version[2])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_a_walk_through_all_fetches(spark, data_root, folder):
    bronze = read_table(spark, f"{data_root}/{folder}", "bronze_forecasts")
    found = [tuple(r)[:12] for r in forecast_history(bronze.union(bronze.limit(50))).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, versions(silver_from_bronze(bronze).collect())))
