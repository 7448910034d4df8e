"""Common extensions of two places in a word sequence, answered by a run-length grammar.

The sequence is compressed again and again: first every run of one symbol
becomes a new symbol, then pairs of a left and a right symbol do.  Where such
phrases begin and end depends only on the two symbols next to the place.  Equal
stretches are therefore cut alike, and two places can be compared phrase by
phrase: upwards while the phrases agree, then down into the first that differ.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stormledger.llm.text_arrays import mix


@dataclass
class Level:
    """Symbols of one level, whose phrases are ``runs`` of one symbol or pairs.

    ``phrase`` is the place of each one's phrase in the next level, ``first`` where a phrase begins.
    """

    symbols: np.ndarray
    phrase: np.ndarray
    first: np.ndarray
    runs: bool

    def mirrored(self) -> Level:
        """The same phrases read from the end."""
        n = len(self.symbols)
        return Level(self.symbols[::-1], len(self.first) - 2 - self.phrase[::-1], n - self.first[::-1], self.runs)


def phrase_levels(words: np.ndarray, walls: np.ndarray) -> list[Level]:
    """The levels above ``words``, 64-bit names of words; ``walls`` marks places that belong to no phrase.

    Every wall must have a name of its own.  The last level has one symbol between two walls.
    """
    levels: list[Level] = []
    symbols, round_ = words, 0
    while True:
        inner = ~walls
        start = np.ones(len(symbols), dtype=bool)
        runs = round_ % 2 == 0
        if runs:
            start[1:] = symbols[1:] != symbols[:-1]
        else:
            right = (mix(symbols + np.uint64(round_)) & np.uint64(1)).astype(bool)
            start[1:] = ~(right[1:] & inner[1:] & ~right[:-1] & inner[:-1])
        done = not (inner[1:] & inner[:-1]).any()
        round_ += 1
        if start.all() and not done:
            continue
        level = Level(symbols, np.cumsum(start) - 1, np.append(np.flatnonzero(start), len(symbols)), runs)
        levels.append(level)
        if done:
            return levels
        first, sizes = level.first[:-1], np.diff(level.first)
        longer = sizes > 1
        symbols, walls = symbols[first], walls[first]
        last = level.symbols[first[longer] + sizes[longer] - 1]
        symbols[longer] = mix(mix(symbols[longer] + np.uint64(round_)) + last * np.uint64(0x9E3779B97F4A7C15) + sizes[longer].astype(np.uint64))


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from each place of ``a`` on equal those from the place of ``b`` on; a wall ends every stretch.

    The two places must differ and lie between the same two walls.
    """
    at, to = a.copy(), b.copy()
    top = np.full(len(a), len(levels) - 1)
    moving = np.arange(len(a))
    for depth, level in enumerate(levels):
        x, y = at[moving], to[moving]
        same = level.symbols[x] == level.symbols[y]
        p, q = level.phrase[x], level.phrase[y]
        left_x, left_y = level.first[p + 1] - x, level.first[q + 1] - y
        inside = (level.first[p] != x) | (level.first[q] != y)
        # Places within a phrase first move to its end; two runs of unequal rest differ right after the shorter one.
        step = np.where(same & inside, np.minimum(left_x, left_y), 0)
        x, y = x + step, y + step
        stops = ~same | (inside & (left_x != left_y))
        at[moving], to[moving] = x, y
        top[moving[stops]] = depth
        moving, x, y = moving[~stops], x[~stops], y[~stops]
        if not len(moving):
            break
        at[moving], to[moving] = level.phrase[x], level.phrase[y]
    for depth in range(top.max(initial=0), 0, -1):
        level = levels[depth - 1]
        lower = np.flatnonzero(top >= depth)
        x, y = level.first[at[lower]], level.first[to[lower]]
        # Phrases that differ but begin alike are runs of unequal length, or pairs with another second symbol.
        left = np.minimum(level.first[at[lower] + 1] - x, level.first[to[lower] + 1] - y) if level.runs else 1
        step = np.where(level.symbols[x] == level.symbols[y], left, 0)
        at[lower], to[lower] = x + step, y + step
    return at - a
