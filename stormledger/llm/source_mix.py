"""Mixing the documents of several sources so that each takes its share of the words.

Each source's target is turned into copies of its documents: some for all,
and one more for a balanced sample.  The sample is drawn by the cube method.
Every document starts with its chance of one more copy.  Chances are moved so
that the totals of words and of documents stay as they are, until they are 0
or 1.  The few that are left are settled together, closest to the totals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.llm.text_rows import rows_of
from stormledger.session import stored

#: No source gives more than so many times its words.
MOST_COPIES = 3
#: Documents whose chances one task moves at a time, and those it leaves for the end.
BLOCK, LEFT = 20_000, 14
N_WORDS = r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, n, target) from (source, source_size, n).

    Sources in code point order, null last, get the weights in turn.  Together
    their targets are as large as all sources, and none is above
    ``MOST_COPIES`` times its own size; what that cuts off goes to the others by weight.
    """
    ranged = stored(sizes.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id()))
    before = ranged.groupBy("part").count().withColumn("before", F.sum("count").over(Window.orderBy("part")) - F.col("count"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())) - 1 + F.col("before")
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ranked = stored(ranged.join(before, "part").select("source", "source_size", "n", place.alias("source_place"), weight.alias("weight")))
    share, capped = 0.0, -1
    while True:
        most = F.col("source_size") * MOST_COPIES
        full = most < F.lit(share) * F.col("weight")
        row = ranked.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, most)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("weights"), F.count_if(full).alias("n")).first()
        if row.n == capped or not row.weights:
            break
        share, capped = (row["all"] - (row.full or 0)) / row.weights, row.n
    return ranked.withColumn("target", F.least(most.cast("double"), F.lit(float(share)) * F.col("weight")))


def _move(sizes: np.ndarray, chances: np.ndarray, order: np.ndarray, rng: np.random.Generator) -> None:
    """Settle the chances of ``order`` but for two at most, keeping their sum and the sum of chance times size."""
    size, chance = sizes.tolist(), chances.tolist()
    draws = iter(rng.random(2 * len(order) + 2).tolist())
    active: list[int] = []
    for i in order.tolist():
        active.append(i)
        while len(active) == 3:
            a, b, c = active
            # The one direction, up to its length, that changes neither total.
            way = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
            if way == (0, 0, 0):
                way = (1, -1, 0)
            steps = [((1 - chance[x]) / w, chance[x] / w) if w > 0 else (chance[x] / -w, (1 - chance[x]) / -w) for x, w in zip(active, way, strict=True) if w]
            ahead, back = min(s[0] for s in steps), min(s[1] for s in steps)
            step = ahead if next(draws) * (ahead + back) < back else -back
            for x, w in zip(active, way, strict=True):
                moved = chance[x] + step * w
                chance[x] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
            active = [x for x in active if 0 < chance[x] < 1]
    chances[:] = chance


def _land(sizes: np.ndarray, chances: np.ndarray, left: np.ndarray) -> None:
    """Settle the last few chances by the choice that comes closest to the totals of words, then of documents."""
    words, documents = np.zeros(1), np.zeros(1)
    for size in sizes[left]:
        words, documents = np.concatenate((words, words + size)), np.concatenate((documents, documents + 1))
    off = np.abs(words - (sizes[left] * chances[left]).sum()) + 0.01 * np.abs(documents - chances[left].sum())
    best = int(off.argmin())
    chances[left] = [best >> k & 1 for k in range(len(left))]


def balanced_sample(sizes: np.ndarray, chances: np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Chances after moving; all are 0 or 1 if ``land``, else up to ``LEFT`` + 2 stay open.  Rows come largest first."""
    chances = chances.copy()
    open_ = np.flatnonzero((chances > 0) & (chances < 1))
    kept = open_[np.unique(np.linspace(0, len(open_) - 1, min(LEFT, len(open_))).astype(int))] if len(open_) else open_
    _move(sizes, chances, np.setdiff1d(open_, kept), np.random.default_rng(seed))
    if land:
        _land(sizes, chances, np.flatnonzero((chances > 0) & (chances < 1)))
    return chances


def _sampled(rows: DataFrame, level: int, land: bool) -> DataFrame:
    def sample(key: tuple, table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("size", "descending"), ("doc_id", "ascending"), ("text_hash", "ascending")]))
        seed = [key[0].as_py(), key[1].as_py(), level]
        chances = balanced_sample(table["size"].to_numpy(), table["chance"].to_numpy(), seed, land)
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chances))

    blocks = F.greatest(F.lit(1), F.ceil(F.col("n") / BLOCK)) if not land else F.lit(1)
    parted = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(level)), blocks.cast("long")))
    return parted.groupBy("source_place", "block").applyInArrow(sample, parted.schema).drop("block")


def mix_sources(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How many copies of each row of ``documents`` a balanced mix of its sources takes.

    Returns (doc_id, size, source_size, target, taken, copies, text_hash):
    ``size`` is the number of words, ``taken`` that of all copies.  A null text
    has no words.  The same rows give the same mix, however they are stored.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(source).alias("source"))
    rows = stored(rows.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", F.coalesce(F.expr(N_WORDS), F.lit(0)).cast("long").alias("size")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source", "weight")
    rows = rows.withColumn("copies", F.floor(copies)).withColumn("chance", copies - F.floor(copies))
    largest, level, settled = targets.agg(F.max("n")).first()[0] or 0, 0, []
    while largest > BLOCK:
        rows = stored(_sampled(rows, level, land=False))
        settled.append(rows.where("chance in (0, 1)"))
        rows = rows.where("chance not in (0, 1)")
        left = rows.groupBy("source_place").agg(F.count("*").alias("n"))
        rows = rows.drop("n").join(left, "source_place").select(settled[0].columns)
        largest, level = left.agg(F.max("n")).first()[0] or 0, level + 1
    rows = _sampled(rows, level, land=True)
    for part in settled:
        rows = rows.unionByName(part)
    copies = (F.col("copies") + F.col("chance")).cast("long")
    return rows.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"), "text_hash")


def mixed(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: each row of ``documents`` as often as ``mix_sources`` takes it."""
    counts = mix_sources(documents, doc_id, text, source).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    counts = stored(counts.agg(F.sum("copies").alias("_copies"), (F.count("*") > 1).alias("_once")).where("_copies > 0"))
    found = rows_of(documents, counts, doc_id, text)
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copy", "_copies")
