"""Quality rules for texts: plain counts, and likeness to trusted texts.

The second rule weighs every one- and two-word run by how much likelier it is
in trusted texts than in the whole corpus.  Runs are hashed into a fixed
number of buckets.  A text whose mean weight is low reads like the part of the
corpus that the trusted texts lack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.bucket_counts import summed_buckets
from stormledger.llm.text_arrays import hash_words, text_blocks, window_hashes

BUCKET_BITS = 20
#: Trusted texts to learn from, at most; the corpus side of the ratio covers every text.
MAX_TRUSTED = 20_000
#: Occurrences that a bucket is thought to have on both sides before any are seen.
PRIOR = 3.0
#: Least mean weight (nats a run) of a text that is kept.
LEAST_RATIO = -0.22
MIN_WORDS = 50
#: Share of a text's words that may lie in repeated three-word runs, in percent.
MAX_REPEATED = 50

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_BLANK = " \t\n\v\f\r"


def _buckets(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all one- and two-word runs of a block, and the text of each."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs = np.flatnonzero(owner[1:] == owner[:-1])
    found = np.concatenate((window_hashes(words, 1), window_hashes(words, 2)[pairs]))
    return (found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate((owner, owner[pairs]))


def fit_run_weights(documents: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", max_trusted: int = MAX_TRUSTED) -> np.ndarray:
    """The weight of each bucket: log of its share in trusted texts against all texts.

    ``trusted`` lists ids of trusted documents.  At most ``max_trusted`` of
    them, chosen by a hash of the id, are learnt from.  Without any, all
    weights are 0.
    """
    ids = trusted.select(F.col(doc_id).cast("long").alias("id")).where("id is not null").distinct()
    chosen = np.array([r.id for r in ids.orderBy(F.xxhash64("id"), "id").limit(max_trusted).collect()], dtype=np.int64)
    size = 1 << BUCKET_BITS

    def indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        of_trusted = np.isin(batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False), chosen) & ~np.asarray(batch.column(0).is_null())
        for first, block in text_blocks(batch.column(1).to_pylist()):
            words, bounds, _, _ = hash_words(block)
            found, owner = _buckets(words, bounds)
            yield np.concatenate((found, found[of_trusted[first + owner]] + size))

    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    counts = summed_buckets(rows, 2 * size, indices, lambda n: n.astype(np.float64))
    everywhere, among_trusted = counts[:size], counts[size:]
    expected = everywhere * (among_trusted.sum() / max(everywhere.sum(), 1))
    return np.log((among_trusted + PRIOR) / (expected + PRIOR)).astype(np.float32)


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """By text, the words that lie in a three-word run found twice or more in it."""
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    runs = window_hashes(words, 3)
    inside = np.flatnonzero(owner[2:] == owner[: len(runs)]) if len(runs) else np.zeros(0, dtype=np.int64)
    keys = runs[inside]
    order = np.lexsort((keys, owner[inside]))
    same = (keys[order][1:] == keys[order][:-1]) & (owner[inside[order]][1:] == owner[inside[order]][:-1])
    twice = np.zeros(len(order), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    for k in range(3):
        covered[inside[order[twice]] + k] = 1
    return np.diff(np.concatenate(([0], np.cumsum(covered)))[bounds])


_RESULT = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_quality(text: str | Column, weights: np.ndarray, spark) -> Column:
    """struct with the counts of each text, ``ratio``, ``base_failed`` and ``kept``.

    Words are runs without ASCII white space.  A line repeats if it has a word
    and equals an earlier line.  A null text has no words and fails.
    """
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf(f"struct<{', '.join(f'{x}: long' for x in _RESULT)}, ratio: double>")
    def judge(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[] for _ in range(6)]
        for _, block in text_blocks(texts.to_pylist()):
            words, bounds, starts, ends = hash_words(block)
            data = np.frombuffer(b"\n".join(block) + b"\n", dtype=np.uint8)
            points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            symbols = np.concatenate(([0], np.cumsum(_SYMBOL[data])))
            text_starts = np.cumsum([0] + [len(x) + 1 for x in block])
            chars = np.concatenate(([0], np.cumsum(points[ends] - points[starts])))
            found, owner = _buckets(words, bounds)
            sums = np.bincount(owner, shared.value[found], minlength=len(block))
            runs = np.bincount(owner, minlength=len(block))
            lines = [[x for x in t.split(b"\n") if x.strip(_BLANK.encode())] for t in block]
            repeats = np.array([len(x) - len(set(x)) for x in lines])
            for column, values in zip(columns, (np.diff(bounds), np.diff(chars[bounds]), np.diff(symbols[text_starts]), repeats, _repeated_words(words, bounds), sums / np.maximum(runs, 1)), strict=True):
                column.append(values)
        arrays = [np.concatenate(c) if c else np.zeros(0) for c in columns]
        return pa.StructArray.from_arrays([pa.array(a.astype(np.int64)) for a in arrays[:5]] + [pa.array(arrays[5].astype(float))], [*_RESULT, "ratio"])

    return judge(F.col(text) if isinstance(text, str) else text)


def judged(documents: DataFrame, weights: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, counts, base_failed, kept, ratio) for every row of ``documents``."""
    found = documents.select(F.col(doc_id).alias("doc_id"), text_quality(text, weights, documents.sparkSession).alias("q"))
    failed = (F.col("q.n_words") < MIN_WORDS) | (100 * F.col("q.n_repeat_words") > MAX_REPEATED * F.col("q.n_words"))
    return found.select("doc_id", *(f"q.{x}" for x in _RESULT), failed.alias("base_failed"), (~failed & (F.col("q.ratio") >= LEAST_RATIO)).alias("kept"), "q.ratio")
