"""Grammar compression of id sequences by replacing frequent pairs.

Each round counts all neighbouring pairs and replaces the most frequent ones
by new symbols, until no pair is frequent any more.  A rule stores the two
symbols behind a new one and how many ids it stands for, so any stretch of the
ids can be restored without reading what lies before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A pair is replaced if it occurs so often: a rule takes the place of about three symbols.
LEAST = 8
#: A round takes all pairs that occur at least 1/SPREAD times as often as the most frequent one.
SPREAD = 100
#: Rounds end when one replaces less than 1/GAIN of the symbols.
GAIN = 30
_TABLE_BITS = 20
_LAST = 1 << 31


def _slot(pairs: np.ndarray) -> np.ndarray:
    return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)).view(np.int64)


@dataclass
class Grammar:
    """Rules for the symbols from ``first`` on; smaller symbols are ids and stand for themselves."""

    first: int
    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray

    def expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids behind all new symbols, one after another, and where each starts (one place more than rules)."""
        symbols = np.arange(self.first, self.first + len(self.left))
        while len(compound := np.flatnonzero(symbols >= self.first)):
            rules = symbols[compound] - self.first
            symbols = np.insert(symbols, compound + 1, self.right[rules])
            symbols[compound + np.arange(len(compound))] = self.left[rules]
        return symbols, np.concatenate(([0], np.cumsum(self.sizes)))

    def lengths(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        found = np.ones(len(symbols), dtype=np.int64)
        compound = symbols >= self.first
        found[compound] = self.sizes[symbols[compound] - self.first]
        return found

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        ids, starts = self.expansions()
        lengths = self.lengths(symbols)
        ends = np.cumsum(lengths)
        table = np.concatenate((np.arange(self.first, dtype=np.int64), ids))
        places = np.where(symbols < self.first, symbols, self.first + starts[np.maximum(symbols.astype(np.int64) - self.first, 0)])
        return table[np.repeat(places - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]

    def slice(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only the symbols that hold them are expanded."""
        ends = np.cumsum(self.lengths(symbols))
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skipped = ends[low - 1] if low else 0
        return self.expand(symbols[low:high])[start - skipped : stop - skipped]


def _frequent(pairs: np.ndarray) -> np.ndarray:
    """The pairs that the next round replaces, sorted; negative ones are no pairs."""
    ordered = np.sort(pairs)
    ordered = ordered[np.searchsorted(ordered, 0) :]
    if not len(ordered):
        return ordered
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(first, append=len(ordered))
    return ordered[first[counts >= max(LEAST, counts.max() // SPREAD)]]


def compress(ids: np.ndarray, ends: np.ndarray, vocabulary: int) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """A grammar for ``ids``, the symbols that give them, and the end of each sequence among the symbols.

    ``ends`` are the ends of sequences; none may be empty, and no symbol spans two of them.
    """
    # The last symbol of a sequence has _LAST added, which makes its pair with the next one negative.
    symbols = ids.astype(np.int64)
    symbols[ends - 1] |= _LAST
    grammar = Grammar(vocabulary, *np.empty((3, 0), dtype=np.int64))
    replaced = len(symbols)
    while replaced * GAIN > len(symbols):
        pairs = symbols[:-1] << 32
        pairs |= symbols[1:] & ~_LAST
        chosen = _frequent(pairs)
        if not len(chosen):
            break
        # Of chosen pairs that share a slot only the last one is replaced; the others wait for the next round.
        table = np.zeros(1 << _TABLE_BITS, dtype=np.int32)
        table[_slot(chosen)] = np.arange(len(chosen))
        rule = table[_slot(pairs)]
        at = np.flatnonzero(chosen[rule] == pairs)
        rule = rule[at]
        # Of pairs that overlap one after another, every second one is replaced.
        order = np.arange(len(at), dtype=np.int32)
        chain = order.copy()
        chain[1:][at[1:] - at[:-1] == 1] = 0
        taken = (order - np.maximum.accumulate(chain)) & 1 == 0
        at, rule = at[taken], rule[taken]
        used = np.bincount(rule, minlength=len(chosen)) >= LEAST
        if not used.any():
            break
        enough = used[rule]
        at, rule = at[enough], rule[enough]
        chosen = chosen[used]
        first = vocabulary + len(grammar.left)
        replaced = len(at)
        symbols[at] = (first + np.cumsum(used) - 1)[rule] | symbols[at + 1] & _LAST
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        left, right = chosen >> 32, chosen & 0xFFFFFFFF
        sizes = grammar.lengths(left) + grammar.lengths(right)
        grammar = Grammar(vocabulary, *(np.concatenate(x) for x in ((grammar.left, left), (grammar.right, right), (grammar.sizes, sizes))))
    return grammar, symbols & ~_LAST, np.flatnonzero(symbols & _LAST) + 1

