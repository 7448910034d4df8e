"""Counts in a fixed number of buckets, over texts of any number.

Every task hands on the buckets it found, with their counts, in chunks; the
chunks are added up by number.  So a task needs memory for one slice of what
it reads, not for all buckets, and what reaches the driver has a fixed size.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK = 1 << 16
#: Indices counted at once.
SLICE = 1_000_000


def summed_buckets(rows: DataFrame, buckets: int, indices: Callable[[pa.RecordBatch], Iterator[np.ndarray]], finish: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """How often each bucket is named by ``indices`` of the batches of ``rows``.

    ``finish`` turns a chunk of counts into what the caller keeps of them, for
    example into coarser numbers.  Its result, as long as the chunk, is what
    is collected.
    """
    size = min(buckets, CHUNK)
    empty = finish(np.zeros(1, dtype=np.int64))

    def chunks(found: list[np.ndarray]) -> pa.RecordBatch:
        at, n = np.unique(np.concatenate(found), return_counts=True)
        bounds = np.searchsorted(at, np.arange(0, buckets + 1, size))
        some = np.flatnonzero(np.diff(bounds))
        counts = []
        for chunk in some:
            of = slice(bounds[chunk], bounds[chunk + 1])
            steps = np.diff(at[of], prepend=chunk * size)
            counts.append(zlib.compress(np.concatenate((steps, n[of])).astype(np.uint32).tobytes(), 1))
        return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(counts, pa.binary())], ["chunk", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            for found in indices(batch):
                for low in range(0, len(found), SLICE):
                    waiting.append(found[low : low + SLICE])
                    n += len(waiting[-1])
                    if n >= SLICE:
                        yield chunks(waiting)
                        waiting, n = [], 0
        if n:
            yield chunks(waiting)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                steps, n = np.frombuffer(zlib.decompress(counts.as_py()), dtype=np.uint32).reshape(2, -1)
                totals.setdefault(chunk, np.zeros(size, dtype=np.int64))[np.cumsum(steps, dtype=np.int64)] += n
        for chunk in sorted(totals):
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()), "counts": [finish(totals[chunk]).tobytes()]})

    schema = "chunk int, counts binary"
    out = np.full(buckets, empty[0])
    for row in rows.mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).toLocalIterator():
        out[row.chunk * size : (row.chunk + 1) * size] = np.frombuffer(row.counts, dtype=empty.dtype)
    return out


#: Bits that name a bucket of a filter.
FILTER_BITS = 24


def _filter_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` the filter ``bits`` lets pass."""
    bucket = _filter_bucket(hashes)
    return (bits[bucket >> 3] >> (7 - (bucket & 7)) & 1).astype(bool)


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """Which buckets the one column of 64-bit hashes falls into, a bit for each (see ``passes``).

    Rows outside these buckets need not be shuffled to a join with ``hashes``.
    The filter has a fixed size; more hashes let more rows pass, none gets lost.
    """

    def indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield _filter_bucket(batch.column(0).to_numpy())

    return np.packbits(summed_buckets(hashes, 1 << FILTER_BITS, indices, lambda n: n > 0))
