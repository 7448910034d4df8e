"""Encoding many texts at once with a byte-level tokenizer file.

The tokenizers library encodes every word on its own, so its answer for a word
holds wherever the word occurs.  A block of texts is therefore cut into words
with array operations, the library is asked for words not met before, and the
rest comes from a table of bounded size.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
from tokenizers import Tokenizer

from stormledger.llm.text_arrays import mix

#: Characters worked on at once.
BLOCK = 400_000
#: Bits that name a slot of the table of known words, and ids it may hold before it starts anew.
SLOT_BITS = 22
KNOWN_IDS = 8_000_000

WHITE, SPACE, LETTER, NUMBER, OTHER, END = range(6)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)
#: A place where a word surely ends, so that a long text may be cut there.
_SAFE_CUT = re.compile("[a-z](?= [a-z])")


def default_tokenizer() -> str:
    """The 50,257-entry tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in
    ascending order for the characters from U+0100.
    """
    others = iter(range(256, 512))
    return [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255 else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point, as the split into words tells them apart."""
    points = [*map(chr, range(0x110000))]
    letters, numeric = (np.fromiter(map(test, points), dtype=bool, count=len(points)) for test in (str.isalpha, str.isnumeric))
    kinds = np.where(letters, LETTER, np.where(numeric, NUMBER, OTHER)).astype(np.uint8)
    kinds[[c for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]] = WHITE
    kinds[ord(" ")] = SPACE
    return kinds


def word_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where words start in texts given as code points; the place after each text, in ``ends``, is a word too.

    A word is a run of letters, of numbers or of other characters with at most
    one space before it, a short English ending after an apostrophe, or white
    space that no word takes.
    """
    kind = _kinds()[points]
    kind[ends] = END
    before = np.concatenate(([END], kind[:-1])).astype(np.uint8)
    after = np.concatenate((kind[1:], [END])).astype(np.uint8)
    # The last white space before a word stands apart from the run before it.
    start = np.where(kind <= SPACE, (before > SPACE) | ((after > SPACE) & (after < END)), (kind != before) & (before != SPACE))
    start[ends] = True
    quotes = np.flatnonzero((points == ord("'")) & start & (after == LETTER))
    if len(quotes):
        first, second = points[quotes + 1], points[np.minimum(quotes + 2, len(points) - 1)]
        short = np.isin(first, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            long |= (first == ord(a)) & (second == ord(b))
        start[quotes[short | long] + 1] = False
        start[quotes[short] + 2] = True
        start[quotes[long] + 3] = True
    return np.flatnonzero(start)


class ByteEncoder:
    """Ids of texts by the tokenizer file at ``path``.

    Entries that the file adds to its vocabulary, such as an end-of-text mark,
    are found in texts unless they are ``plain`` text.
    """

    def __init__(self, path: str, plain: bool = False):
        library = Tokenizer.from_file(path)
        self.tokenize = library.model.tokenize
        self.letters = np.array([ord(letter) for letter in byte_letters()], dtype="<u2")
        self.size = library.get_vocab_size()
        self.added = {} if plain else {t.content: i for i, t in library.get_added_tokens_decoder().items()}
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")").split if self.added else lambda text: [text]
        self.texts = [library.id_to_token(i) or "" for i in range(self.size)]
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.places = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.sizes = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.known = np.zeros(KNOWN_IDS, dtype=np.int32)
        self.used = 0
        self._keep(sorted(self.added.values()))

    def _keep(self, ids: list[int]) -> int:
        """Adds ``ids`` to the known ones; returns their place."""
        place, self.used = self.used, self.used + len(ids)
        if self.used > len(self.known):
            self.known = np.concatenate((self.known, np.zeros(self.used, dtype=np.int32)))
        self.known[place : self.used] = ids
        return place

    def _parts(self, texts: list[str | None]) -> Iterator[tuple[int, str, int]]:
        """(number of the text, part of it, place of the added entry that follows or -1)."""
        added = sorted(self.added.values())
        for number, text in enumerate(texts):
            pieces = self.split_added(text or "")
            for k in range(0, len(pieces), 2):
                piece, low = pieces[k], 0
                while len(piece) - low > BLOCK and (cut := _SAFE_CUT.search(piece, low + BLOCK // 2)):
                    yield number, piece[low : cut.end()], -1
                    low = cut.end()
                yield number, piece[low:], added.index(self.added[pieces[k + 1]]) if k + 1 < len(pieces) else -1

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has; null is empty."""
        ids, counts = [np.empty(0, dtype=np.int32)], np.zeros(len(texts), dtype=np.int64)
        block: list[tuple[int, str, int]] = []
        size = 0
        for part in self._parts(texts):
            if block and size + len(part[1]) > BLOCK:
                ids.append(self._encode_block(block, counts))
                block, size = [], 0
            block.append(part)
            size += len(part[1]) + 1
        if block:
            ids.append(self._encode_block(block, counts))
        return np.concatenate(ids), counts

    def _encode_block(self, block: list[tuple[int, str, int]], counts: np.ndarray) -> np.ndarray:
        if self.used > KNOWN_IDS * 3 // 4:
            self._forget()
        joined = "\n".join([part for _, part, _ in block]) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        ends = np.cumsum([len(part) + 1 for _, part, _ in block]) - 1
        at = word_starts(points, ends)
        lengths = np.diff(at, append=len(points))
        if len(points) > len(self.powers):
            self.powers, self.inverses = (np.cumprod(np.full(len(points) + BLOCK, step, dtype=np.uint64)) for step in (_STEP, _STEP_BACK))
        # Characters are weighed by their place in the block; the inverse of a word's own place makes its sum the same anywhere.
        sums = np.add.reduceat((points + np.uint64(1)) * self.powers[: len(points)], at) * self.inverses[at]
        hashes = mix(sums + lengths.astype(np.uint64)) | np.uint64(1)

        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        places, sizes = self.places[slots], self.sizes[slots]
        closing = np.searchsorted(at, ends)
        added = np.array([place for _, _, place in block])
        places[closing], sizes[closing] = np.maximum(added, 0), added >= 0
        missing = self.keys[slots] != hashes
        missing[closing] = False
        new = np.flatnonzero(missing)
        if len(new):
            _, first, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            first = new[first]
            found = self._words([joined[a : a + n] for a, n in zip(at[first].tolist(), lengths[first].tolist(), strict=True)])
            found_sizes = np.array([len(x) for x in found])
            found_places = self._keep([i for x in found for i in x]) + np.cumsum(found_sizes) - found_sizes
            places[new], sizes[new] = found_places[same], found_sizes[same]
            self.keys[slots[first]], self.places[slots[first]], self.sizes[slots[first]] = hashes[first], found_places, found_sizes
        np.add.at(counts, [number for number, _, _ in block], np.add.reduceat(sizes, np.concatenate(([0], closing[:-1] + 1))))
        before = np.cumsum(sizes) - sizes
        return self.known[np.repeat(places - before, sizes) + np.arange(sizes.sum())]

    def _words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word, as the library finds them."""
        encoded = [word.encode("utf-8", "surrogatepass") for word in words]
        letters = self.letters[np.frombuffer(b"".join(encoded), dtype=np.uint8)].tobytes().decode("utf-16-le")
        ends = list(accumulate(map(len, encoded), initial=0))
        return [[t.id for t in self.tokenize(letters[low:high])] for low, high in pairwise(ends)]


@lru_cache(maxsize=2)
def encoder(path: str, plain: bool = False) -> ByteEncoder:
    return ByteEncoder(path, plain)
