"""Ranges of days as blocks: every day once, and few blocks."""

import random

from pyspark.sql import functions as F

from stormledger.operators.dashboard import _blocks_of_range


def test_blocks_cover_each_day_once(spark):
    rng = random.Random(1)
    ranges = [(0, 1 << 22), (5, 5), (9, 4), (7, 8), *((a := rng.randrange(4000), a + rng.randrange(900)) for _ in range(200))]
    rows = spark.createDataFrame(ranges, "a int, b int").select("a", "b", _blocks_of_range(F.col("a"), F.col("b")).alias("blocks")).collect()
    for r in rows:
        if r.b - r.a < 1000:
            days = [d for x in r.blocks for d in range(x["block"] << x["size"], (x["block"] + 1) << x["size"])]
            assert sorted(days) == list(range(r.a, r.b))
        assert len(r.blocks) <= 2 * max(r.b - r.a, 1).bit_length()
    assert [tuple(x) for x in rows[0].blocks] == [(22, 0)]
