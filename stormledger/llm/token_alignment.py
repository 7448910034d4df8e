"""Which ids of two tokenizers stand for the same bytes of a text.

Both tokenizers cut the same bytes into tokens.  Where tokens of both end, the
text is cut into groups.  These shared cuts are found by divide and conquer:
from the token in the middle of a stretch on, the ends of both sides are looked
up in each other by bisection until one is common; then the parts on both sides
are searched in the same way.  A stretch without a common end is one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.llm.byte_encoding import default_tokenizer, encoder
from stormledger.llm.piece_encoding import SPACE, codec, default_model
from stormledger.session import work_dir

#: Characters of text aligned at once; one longer text makes a block of its own.
BLOCK = 1_000_000
#: Id pairs whose counts a task holds at once.
PAIRS = 4_000_000


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of ``ends_a`` are also among ``ends_b``; both ascend.

    ``first`` and ``last`` bound the stretches of ``ends_a`` to start with, one for each text.
    """
    cut = np.zeros(len(ends_a), dtype=bool)
    low, high = first, last
    while len(low):
        middle = (low + high) // 2
        at, open_ = middle.copy(), np.arange(len(low))
        found = np.zeros(len(low), dtype=bool)
        while len(open_):
            end = ends_a[at[open_]]
            other = ends_b[np.minimum(np.searchsorted(ends_b, end), len(ends_b) - 1)]
            found[open_[other == end]] = True
            # Otherwise the next end of one side is looked up in the other one.
            open_ = open_[other > end]
            at[open_] = np.searchsorted(ends_a, other[other > end])
            open_ = open_[at[open_] < high[open_]]
        cut[at[found]] = True
        # Between the middle and the end found nothing is left to search.
        low, high = np.concatenate((low, at[found] + 1)), np.concatenate((middle, high[found]))
        some = low < high
        low, high = low[some], high[some]
    return cut


class Aligner:
    """Aligns the ids of a byte-level tokenizer (a) with those of a piece model (b)."""

    def __init__(self, tokenizer: str, model: str):
        self.a, self.b = encoder(tokenizer, True), codec(model)
        self.sizes_a = np.array([len(t) for t in self.a.texts])
        bytes_ = set(self.b.byte_ids)
        self.sizes_b = np.array([1 if i in bytes_ else len(t.replace(SPACE, " ").encode()) for i, t in enumerate(self.b.text)])
        self.names = pa.array([str(i) for i in range(max(len(self.sizes_a), len(self.sizes_b)))])

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """The columns of ``aligned_tokens`` for some texts."""
        # A space mark in the text itself would be read back as a space.
        usable = [bool(t) and SPACE not in t for t in texts]
        a, n_a = self.a.encode([" " + t if ok else None for t, ok in zip(texts, usable, strict=True)])
        found = [np.frombuffer(self.b.encode(t), dtype=np.int32) if ok else np.empty(0, dtype=np.int32) for t, ok in zip(texts, usable, strict=True)]
        b, n_b = np.concatenate(found), np.array([len(x) for x in found])
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        last_a, last_b = np.cumsum(n_a), np.cumsum(n_b)
        cut = shared_cuts(ends_a, ends_b, last_a - n_a, last_a)
        group_a = np.cumsum(cut) - cut
        group_b = np.searchsorted(ends_a[cut], ends_b)
        n_groups = np.diff(np.cumsum(np.append(0, cut))[np.append(0, last_a)])

        # Each stretch between two neighbouring ends of any side is one link.
        ends = np.sort(np.concatenate((ends_a, ends_b)))
        ends = ends[np.diff(ends, prepend=0) > 0]
        link_a, link_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        n_links = n_a + n_b - n_groups
        pairs = a[link_a].astype(np.int64) << 32 | b[link_b]
        distinct = [np.unique(x, return_counts=True) for x in np.split(pairs, np.cumsum(n_links)[:-1])]
        return {
            "n_a": pa.array(n_a, pa.int64()),
            "n_b": pa.array(n_b, pa.int64()),
            "n_groups": pa.array(n_groups, pa.int64()),
            "n_links": pa.array(n_links, pa.int64()),
            "groups": self._written(a, b, group_a, group_b, last_a, last_b),
            "pairs": pa.array([x.astype("<i8").tobytes() for x, _ in distinct], pa.binary()),
            "times": pa.array([n.astype("<i4").tobytes() for _, n in distinct], pa.binary()),
        }

    def _written(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> pa.Array:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        # A token comes after all tokens of earlier groups, and those of b after those of a in its group.
        at_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
        at_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
        ids = np.empty(len(a) + len(b), dtype=np.int64)
        ids[at_a], ids[at_b] = a, b
        marks = np.zeros(len(ids), dtype=np.int8)
        marks[at_a[np.diff(group_a, append=-1) != 0]] = 1
        marks[at_b[np.diff(group_b, append=-1) != 0]] = 2
        marks[(last_a + last_b)[last_a > 0] - 1] = 3
        written = pc.binary_join_element_wise(self.names.take(pa.array(ids)), pa.array([",", "|", ";", ""]).take(pa.array(marks)), "")
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, last_a + last_b), pa.int32()), written), "")


@lru_cache(maxsize=1)
def aligner(tokenizer: str, model: str) -> Aligner:
    return Aligner(tokenizer, model)


def aligned_tokens(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """The aligned ids of every text, with one space before it, as both tokenizers cut it.

    Returns (doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times): the
    number of ids of both sides, of groups and of links (pairs of tokens that
    share bytes); the groups as text, ``a1,a2|b1;a3|b2,b3``; the distinct id
    pairs linked (a * 2**32 + b) and how often each is, as little-endian
    integers of 8 and 4 bytes.

    Null and empty texts have no tokens, nor have those holding the mark that
    the piece model writes for a space, since their bytes cannot be restored.
    Other columns of ``documents`` are left out.
    """
    tokenizer, model = tokenizer or default_tokenizer(), model or default_model()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str | None] = []
            low = size = 0
            for i, value in enumerate(batch.column(1), 1):
                texts.append(value.as_py())
                size += len(texts[-1] or "")
                if size >= BLOCK or i == len(batch):
                    yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(low, i - low), **aligner(tokenizer, model).align(texts)})
                    texts, low, size = [], i, 0

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(F.col(doc_id), F.col(text)).mapInArrow(align, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, documents, best) for every id pair linked anywhere: in how many documents, and whether no pair of ``a`` is in more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        waiting: list[np.ndarray] = []
        size = 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            new, times = np.unique(np.concatenate([np.empty(0, dtype=np.int64), *waiting]), return_counts=True)
            every, place = np.unique(np.concatenate((pairs, new)), return_inverse=True)
            return every, np.bincount(place, np.concatenate((counts, times)), len(every)).astype(np.int64)

        def handed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"a": pa.array(pairs >> 32, pa.int32()), "b": pa.array(pairs & 0xFFFFFFFF, pa.int32()), "n": counts})

        for batch in batches:
            for value in batch.column(0):
                waiting.append(np.frombuffer(value.as_buffer(), dtype="<i8"))
                size += len(waiting[-1])
                if size > PAIRS:
                    pairs, counts = merged()
                    waiting, size = [], 0
                    if len(pairs) > PAIRS:
                        yield handed_on()
                        pairs, counts = pairs[:0], counts[:0]
        pairs, counts = merged()
        yield handed_on()

    found = aligned.select("pairs").mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("documents"))
    return found.join(found.groupBy("a").agg(F.max("documents").alias("most")), "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``count_sum``, the documents that hold each link's id pair added up over its links, and ``n_best``.

    ``n_best`` counts the links whose pair is in no fewer documents than any
    other pair with the same id of the first tokenizer.  ``aligned`` needs the
    columns ``pairs`` and ``times`` of ``aligned_tokens``.

    The id pairs are handed to the tasks in blocks of bounded size, and each
    block adds its share to every row, so nothing depends on how many there are.
    """
    spark = aligned.sparkSession
    folder = work_dir(spark, "alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/links")
    rows = spark.read.parquet(f"{folder}/links")
    pair_counts(rows).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    blocks = -(-pairs.count() // PAIRS) or 1
    sums = [_sums(rows, pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(blocks)) == k)) for k in range(blocks)]
    total = sums[0]
    for more in sums[1:]:
        total = total.union(more)
    total = total.groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("pairs", "times").join(total, "_row").drop("_row")


def _sums(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """(_row, n_best, count_sum) by some of the id pairs."""
    table = pairs.select((F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("pair"), "documents", "best").toArrow()
    order = np.argsort(table["pair"].to_numpy())
    known = rows.sparkSession.sparkContext.broadcast([table[c].to_numpy()[order] for c in ("pair", "documents", "best")])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, documents, best = known.value
        for batch in batches:
            sums = np.zeros((2, len(batch)), dtype=np.int64)
            for i, (pairs, times) in enumerate(zip(batch.column(1), batch.column(2), strict=True)):
                pairs, times = np.frombuffer(pairs.as_buffer(), dtype="<i8"), np.frombuffer(times.as_buffer(), dtype="<i4")
                at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
                if len(keys) and len(pairs):
                    times = times * (keys[at] == pairs).astype(np.int64)
                    sums[:, i] = times @ best[at], times @ documents[at]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], ["_row", "n_best", "count_sum"])

    return rows.select("_row", "pairs", "times").mapInArrow(add, "_row long, n_best long, count_sum long")
