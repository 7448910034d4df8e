"""Groups of near duplicates against a comparison of all pairs."""

import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from stormledger.llm import near_duplicates
from stormledger.llm.bucket_counts import hash_filter, passes, summed_buckets
from stormledger.llm.near_duplicates import near_duplicate_groups, without_near_duplicates


def shingles(text, words=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1)))


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(doc_id)
    return sorted((doc_id, len(sets[i]), min(groups[root(i)])) for i, (doc_id, _) in enumerate(rows))


def made_up_texts():
    """Texts invented for the test: copies, chains of small edits, shared passages and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(3))
    passage = " ".join(word() for _ in range(40))
    rows = []
    for _ in range(12):
        text = [word() for _ in range(rng.choice([6, 30, 120, 300]))]
        for _ in range(rng.randint(1, 9)):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = word()
            if rng.random() < 0.2:
                text += passage.split()
    base = [word() for _ in range(200)]
    for _ in range(80):  # one large group around a common text
        text = list(base)
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(200)] = word()
        rows.append(" ".join(text))
    rows += [None, "", " \n\t", "one two", "ONE\ttwo", "one  two three", passage, passage.upper(), "É a b c d", "é a b c d", "a " * 3000]
    rng.shuffle(rows)
    return list(enumerate(rows, 100))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_texts()
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == expected(rows)


def test_one_text_of_each_group_stays(spark):
    rows = made_up_texts()
    rows += rows[:20]  # repeated rows
    frame = spark.createDataFrame([(t, i, i) for i, t in rows], "text string, doc_id long, class long")
    left = without_near_duplicates(frame)
    assert left.columns == frame.columns
    groups = {i: c for i, _, c in expected(rows)}
    words = {i for i, t in rows if shingles(t)}
    kept = [r.doc_id for r in left.collect()]
    assert sorted(i for i in kept if i in words) == sorted({groups[i] for i in words})
    assert sorted(i for i in kept if i not in words) == sorted(i for i, _ in rows if i not in words)


@pytest.mark.parametrize("rows", [[], [(None, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f"), (None, None)]])
def test_no_rows_and_null_ids(spark, rows):
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.representative) for r in found) == ([(0, 0, True), (0, 3, False), (0, 3, False), (3, 3, True)] if rows else [])


def test_repeated_id_with_other_texts(spark):
    a, b = "a b c d e f g h i j k l m n o p q r s t u v w x y z", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20 21 22 23 24 25"
    rows = [(1, a), (1, b), (2, a + " !"), (3, b + " !")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (1, 1), (2, 1), (3, 1)]
    assert without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).count() == 2


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3000])
def test_link_counts_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = made_up_texts()
    rows += [(i + 1000, text) for i, text in rows[:30]]  # copies
    sets = [shingles(text) for _, text in rows]

    def linked(i, j):
        return rows[i][1] != rows[j][1] and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])

    wanted = {rows[i][0]: sum(bool(linked(i, j)) for j in range(len(rows))) for i in range(len(rows))}
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), count="n").collect()
    assert {r.doc_id: r.n for r in found} == wanted and len(found) == len(rows)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected(rows)


def test_a_hash_filter_is_small_and_loses_nothing(spark):
    rows = spark.range(3000).selectExpr("xxhash64(id % 1000) as hash").coalesce(2)
    rows = rows.union(spark.range(512).selectExpr("xxhash64(-1L) as hash").coalesce(1))  # one bucket named very often
    found = hash_filter(rows)
    inside = np.array([r.hash for r in rows.collect()])
    outside = np.array([r[0] for r in spark.range(5000, 9000).selectExpr("xxhash64(id)").collect()])
    assert found.nbytes == 1 << 21
    assert passes(found, inside).all() and passes(found, outside).mean() < 0.01


def test_near_copies_are_compared_with_a_typical_one(spark, monkeypatch):
    """Comparing all pairs of a group takes work that grows with its square."""
    compared = []

    def links(pairs, *more, verify=near_duplicates._links):
        compared.append(pairs.count())
        return verify(pairs, *more)

    monkeypatch.setattr(near_duplicates, "_links", links)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base[: 9 * i + 5], "changed", *base[9 * i + 6 :]])) for i in range(20)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 20
    assert sum(compared) < 100  # there are 190 pairs


class LocalRows:
    """Arrow batches that functions for tasks are applied to in this process."""

    def __init__(self, batches):
        self.batches = batches

    def mapInArrow(self, function, schema):
        return LocalRows(function(iter(self.batches)))

    def repartition(self, column):
        return self

    def toLocalIterator(self):
        for batch in self.batches:
            yield from (SimpleNamespace(**row) for row in batch.to_pylist())


def test_counting_takes_memory_for_what_is_found_not_for_all_buckets():
    batches = [pa.RecordBatch.from_pydict({"at": np.arange(n) * 7}) for n in (3, 1000)]
    tracemalloc.start()
    try:
        found = summed_buckets(LocalRows(batches), 1 << 24, lambda batch: iter([batch.column(0).to_numpy()]), lambda n: n.astype(np.uint8))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found[:22].tolist() == [2, *[0] * 6, 2, *[0] * 6, 2, *[0] * 6, 1] and found.sum() == 1003
    assert peak < 2 * found.nbytes
