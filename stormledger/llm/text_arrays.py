"""Hashing the words of many texts at once with array arithmetic.

Tasks that count or compare word sequences get their texts in Arrow batches.
Working on the bytes of a whole block of texts costs a few nanoseconds a
byte, where a loop over words costs a hundred times as much.  Blocks are
bounded in bytes, so memory does not follow the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text worked on at once; one longer text makes a block of its own.
BLOCK_BYTES = 2_000_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_BYTE_VALUES_LOWER = _BYTE_VALUES.copy()
_BYTE_VALUES_LOWER[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, dtype=np.uint64))


_SPAN = BLOCK_BYTES // 4
#: Powers of an odd number and of its inverse modulo 2**64, by byte position in a span.
_UP = _powers(int(_FOLD), _SPAN)
_DOWN = _powers(pow(int(_FOLD), -1, 2**64), _SPAN)


def text_blocks(texts: list[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, encoded texts), in blocks of about ``limit`` bytes; null is empty."""
    block: list[bytes] = []
    first, size = 0, 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if block and size + len(data) > limit:
            yield first, block
            block, first, size = [], i, 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield first, block


def hash_words(block: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without ASCII white space) of a block of texts.

    Returns a 64-bit hash for each word, the bounds of each text's words in
    that array (one more than there are texts), and each word's first and
    past-the-end byte in the texts joined by one byte.  ``lower`` makes A-Z
    equal to a-z.
    """
    data = np.frombuffer(b"\n".join(block) + b"\n", dtype=np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    values = _BYTE_VALUES_LOWER if lower else _BYTE_VALUES
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for low in range(0, len(data), _SPAN):
        # Running sums give each word's polynomial as a difference; a word cut by a span's end gets the sum of its parts.
        sums = values[data[low : low + _SPAN]]
        sums *= _UP[: len(sums)]
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(sums)))
        at, to = np.searchsorted(ends, low, "right"), np.searchsorted(starts, low + _SPAN)
        first = np.maximum(starts[at:to] - low, 0)
        part = (sums[np.minimum(ends[at:to] - low, _SPAN)] - sums[first]) * _DOWN[first]
        if to > at and starts[at] < low:
            part[:1] *= np.uint64(pow(int(_FOLD), int(low - starts[at]), 2**64))
        hashes[at:to] += part
    hashes = mix(hashes + (ends - starts).astype(np.uint64))
    text_starts = np.cumsum([0] + [len(x) + 1 for x in block])
    return hashes, np.searchsorted(starts, text_starts), starts, ends


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; run i starts at word i."""
    if len(words) < width:
        return np.empty(0, dtype=np.uint64)
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        total = total * _FOLD + words[k : k + n]
    return mix(total)
