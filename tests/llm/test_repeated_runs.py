"""Runs of repeated phrases against a search of all stretches."""

import random

import numpy as np

from stormledger.llm.phrase_levels import common_extension, phrase_levels
from stormledger.llm.repeated_runs import without_runs


def expected(text):
    """Every run found by trying each period at each place, and the words that stay."""
    words = (text or "").encode().split()
    n, best = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                best.setdefault((i, j + q), q)
            i = max(j, i + 1)
    runs = sorted((s, e - s, q) for (s, e), q in best.items())
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def made_up_texts():
    rng = random.Random(11)
    texts = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "é " * 40, "a\x0ba\x0ca a\ta\na a", "x " * 5000]
    for _ in range(500):
        words = []
        for _ in range(rng.randint(1, 6)):
            phrase = rng.choices("abcd", k=rng.randint(1, 9))
            words += phrase * rng.choice([1, 1, 2, 4, 5, 9]) + phrase[: rng.randint(0, len(phrase))]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    return texts


def test_runs_equal_a_search_of_all_stretches(spark):
    rows = list(enumerate(made_up_texts()))
    frame = spark.createDataFrame(rows, "id int, text string").repartition(5)
    found = frame.select("id", without_runs("text").alias("f")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert ([tuple(x) for x in r.f.runs], r.f.text) == expected(rows[r.id][1]), rows[r.id][1]
    assert frame.limit(0).select(without_runs("text")).count() == 0


def test_extensions_equal_a_comparison_word_by_word():
    rng = np.random.default_rng(2)
    for letters in (1, 2, 3, 50):
        words = rng.integers(1 << 40, (1 << 40) + letters, 400).astype(np.uint64)
        walls = np.zeros(400, dtype=bool)
        walls[[0, 150, 399]] = True
        words[walls] = [1, 2, 3]
        a, b = (rng.integers(151, 399, 3000) for _ in range(2))
        a, b = a[a != b], b[a != b]
        wanted = []
        for x, y in zip(a, b, strict=True):
            n = 0
            while words[x + n] == words[y + n]:
                n += 1
            wanted.append(n)
        levels = phrase_levels(words, walls)
        assert common_extension(levels, a, b).tolist() == wanted
        mirrored = [level.mirrored() for level in phrase_levels(words[::-1].copy(), walls[::-1].copy())]
        assert common_extension(mirrored, a, b).tolist() == wanted
