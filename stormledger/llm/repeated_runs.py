"""Stretches of a text that repeat one phrase over and over.

A run is a stretch of words with period q (words q apart are equal) that no
neighbouring word extends.  If it holds at least four periods, one of every
3 * q places lies in it together with the place q words on.  These places of
all periods are compared, and where the two words agree, the grammar of
``phrase_levels`` tells how far the run reaches on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.llm.phrase_levels import common_extension, phrase_levels
from stormledger.llm.text_arrays import hash_words, text_blocks

#: A run has at least so many words, and so many periods.
WORDS = 6
PERIODS = 4
#: Places compared at once.
AT_ONCE = 1_000_000

RUN = "struct<start: int, length: int, period: int>"


def _candidates(first: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, periods) to compare in texts of ``sizes`` words that begin at ``first``."""
    periods = sizes // PERIODS
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (PERIODS - 1) * period
    counts = -(-(sizes[text] - period) // step)
    ends = np.cumsum(counts)
    low = 0
    while low < len(text):
        done = ends[low - 1] if low else 0
        high = max(low + 1, np.searchsorted(ends, done + AT_ONCE, "right"))
        own, n = slice(low, high), counts[low:high]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(first[text[own]], n) + nth * np.repeat(step[own], n), np.repeat(period[own], n)
        low = high


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, stop, period) of all runs in texts of 64-bit word names, in order; text i has the words bounds[i]:bounds[i + 1]."""
    sizes = np.diff(bounds)
    # A wall stands before each text and after the last one.
    place = np.arange(len(words)) + np.repeat(np.arange(1, len(sizes) + 1), sizes)
    walled = np.arange(1, len(words) + len(sizes) + 2, dtype=np.uint64)
    walled[place] = words
    walls = np.ones(len(walled), dtype=bool)
    walls[place] = False
    first = bounds[:-1] + np.arange(1, len(sizes) + 1)
    levels = mirrored = None
    found = [np.empty((3, 0), dtype=np.int64)]
    for x, period in _candidates(first, sizes):
        equal = walled[x] == walled[x + period]
        x, period = x[equal], period[equal]
        if not len(x):
            continue
        if levels is None:
            levels = phrase_levels(walled, walls)
            mirrored = [level.mirrored() for level in levels]
        stop = x + period + common_extension(levels, x, x + period)
        start = x - common_extension(mirrored, len(walled) - x, len(walled) - x - period)
        long = stop - start >= np.maximum(WORDS, PERIODS * period)
        found.append(np.stack((start[long], stop[long], period[long])))
    start, stop, period = np.concatenate(found, axis=1)
    # A stretch is also found by multiples of its period; the smallest one counts.
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    start, stop, period = start[new], stop[new], period[new]
    order = np.lexsort((period, start))
    shift = np.searchsorted(first, start[order], "right")
    return start[order] - shift, stop[order] - shift, period[order]


def without_runs(text: str | Column) -> Column:
    """The runs of each text, and the text with only the first period of every run.

    A struct of ``runs`` (start, length and period in words, by start, then by
    period) and ``text`` (the words that stay, with one space between them).
    Words are what ASCII white space separates.  Null, empty and blank texts
    have no runs and an empty text.  Texts are worked on whole; memory follows
    the longest one.
    """

    @F.arrow_udf(f"struct<runs: array<{RUN}>, text: string>")
    def collapse(texts: pa.Array) -> pa.Array:
        counts, runs, kept = [], [], []
        for _, block in text_blocks(texts.to_pylist()):
            hashes, bounds, _, _ = hash_words(block)
            start, stop, period = find_runs(hashes, bounds)
            change = np.zeros(len(hashes) + 1, dtype=np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, stop, -1)
            dropped = np.cumsum(change) > 0
            text_of = np.searchsorted(bounds, start, "right") - 1
            counts.append(np.bincount(text_of, minlength=len(block)))
            runs.append(np.stack((start - bounds[text_of], stop - start, period)))
            for data, low, high, n in zip(block, bounds[:-1], bounds[1:], counts[-1], strict=True):
                words = data.split()
                if n:
                    words = [words[i] for i in np.flatnonzero(~dropped[low:high])]
                kept.append(b" ".join(words))
        ends = np.concatenate(([0], *counts)).cumsum().astype(np.int32)
        parts = np.concatenate([np.empty((3, 0), dtype=np.int64), *runs], axis=1).astype(np.int32)
        found = pa.StructArray.from_arrays([pa.array(x) for x in parts], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), found), pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "text"])

    return collapse(F.col(text) if isinstance(text, str) else text)
