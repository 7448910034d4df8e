"""Encoding texts into the pieces of a merge-based SentencePiece model, and back.

A prefix table replaces the usual queue of merges.  For every prefix of a
word it holds the last piece of that prefix's encoding.  An automaton gives
all pieces that end at a position; exactly one of them is compatible with the
last piece of the prefix before it.  Following the table from the word's end
gives the pieces backwards.  The work for a word grows with its length only.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Encoded words and tested pairs that a worker process keeps.
CACHED_WORDS = 800_000
CACHED_PAIRS = 2_000_000
_NEVER = 1 << 60


def default_model() -> str:
    """The 32,000-piece model of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class _Known(dict):
    """Results of ``make`` by text, made when first asked for."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, text: str) -> bytes:
        found = self.make(text)
        if len(text) < 40:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[text] = found
        return found


class PieceCodec:
    """Encodes and decodes with one model; ids are handed on as int32 bytes."""

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        surfaces = [b"" if i in special else pieces[i].encode() for i in ids]
        for b, i in enumerate(self.byte_ids):
            surfaces[i] = bytes([b])
        self.surfaces = pa.array(surfaces, pa.binary())
        self.space_runs = {len(pieces[i]): i for i in ids if i not in special and not pieces[i].strip(SPACE)}
        words = {pieces[i]: i for i in ids if i not in special and (pieces[i] == SPACE or pieces[i].strip(SPACE))}
        if any(SPACE in piece[1:] for piece in words):
            raise ValueError("a piece of this model spans several words")
        # Merges happen in the order of the scores; a piece's rank is its place in that order.
        order = sorted((i for p, i in words.items() if len(p) > 1), key=lambda i: -model.get_score(i))
        self.rank = {i: r for r, i in enumerate(order)}
        self.ids = words
        self.text = pieces
        self.parts: dict[int, tuple[int, int]] = {}
        self.pairs: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for i in order:
            # In rank order, the parts of a piece are known before the piece itself.
            if parts := self._last_merge(pieces[i]):
                self.parts[i] = parts
                self.automaton.add_word(pieces[i], (len(pieces[i]), i))
        for piece, i in words.items():
            if len(piece) == 1:
                self.automaton.add_word(piece, (1, i))
        self.automaton.make_automaton()
        self.lines_apart = not any("\n" in piece for piece in words)
        self.runs = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall
        self.spaced = _Known(lambda word: self._lines(SPACE + word))
        self.plain = _Known(self._run)

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        """The two pieces whose merge completes ``piece``, or None if its text is never encoded as that piece."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self.rank.get(self.ids.get(a + b), _NEVER) for a, b in zip(parts, parts[1:], strict=False)]
            k = ranks.index(min(ranks))
            if ranks[k] == _NEVER:
                return None
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return tuple(self.ids.get(p, -1) for p in parts)

    def compatible(self, left: int, right: int) -> bool:
        """Whether the text of the two pieces, encoded together, gives just these two.

        Takes back the merges next to the boundary, the last one first.  The
        pieces are incompatible if the parts that then touch would have been
        merged before the merge taken back.
        """
        a, b, before = left, right, 2 * _NEVER
        while True:
            joined = self.rank.get(self.ids.get(self.text[a] + self.text[b]), _NEVER)
            if 2 * joined < before:
                return joined == _NEVER
            rank_a, rank_b = (self.rank[x] if x in self.parts else -1 for x in (a, b))
            if rank_a == rank_b == -1:
                return True
            if rank_a > rank_b:
                a, before = self.parts[a][1], 2 * rank_a
            else:  # of equal merges the left one comes first
                b, before = self.parts[b][0], 2 * rank_b + 1

    def _word(self, word: str) -> list[int]:
        """Ids of a word with at most one space mark, which leads it."""
        n = len(word)
        last = [-1] * (n + 1)  # by end of the prefix; -1 also where a character outside the vocabulary ends
        sizes = [1] * (n + 1)
        pairs = self.pairs
        for end, (length, piece) in self.automaton.iter(word):
            end += 1
            if last[end] >= 0:
                continue
            before = last[end - length]
            if before >= 0:
                key = before << 32 | piece
                if key not in pairs:
                    if len(pairs) >= CACHED_PAIRS:
                        pairs.clear()
                    pairs[key] = self.compatible(before, piece)
                if not pairs[key]:
                    continue
            last[end] = piece
            sizes[end] = length
        ids: list[int] = []
        while n:
            if last[n] < 0:
                ids.extend(self.byte_ids[b] for b in reversed(word[n - 1].encode("utf-8", "surrogatepass")))
            else:
                ids.append(last[n])
            n -= sizes[n]
        ids.reverse()
        return ids

    def _spaces(self, n: int) -> list[int]:
        """Ids of a run of space marks; such merges are all of one rank, so the leftmost comes first."""
        runs: list[int] = []
        for _ in range(n):
            runs.append(1)
            while len(runs) > 1 and runs[-2] + runs[-1] in self.space_runs:
                runs[-2:] = [runs[-2] + runs[-1]]
        return [self.space_runs[k] for k in runs]

    def _run(self, run: str) -> bytes:
        """The ids of any space marks and what follows up to the next one."""
        spaces = len(run) - len(run.lstrip(SPACE))
        ids = self._word(run[max(0, spaces - 1) :])
        if spaces > 1:
            alone = ids[0] == self.space_runs[1]
            ids = self._spaces(spaces - 1 + alone) + ids[alone:]
        return array("i", ids).tobytes()

    def _lines(self, run: str) -> bytes:
        """As ``_run``, by way of the parts between line ends, if no piece spans those."""
        if "\n" not in run or not self.lines_apart:
            return self._run(run)
        line_end = self._run("\n")
        first, *others = run.split("\n")
        return line_end.join([self.spaced[first[1:]] if first == SPACE + first.lstrip(SPACE) else self._run(first), *map(self.plain.__getitem__, others)])

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as int32 bytes, without begin or end ids."""
        if not text:
            return b""
        if "  " not in text and text[0] != " " and text[-1] != " " and SPACE not in text:
            return b"".join(map(self.spaced.__getitem__, text.split(" ")))
        return b"".join(map(self._lines, self.runs(SPACE + text.replace(" ", SPACE))))

    def decode_all(self, arrays: pa.ListArray) -> Iterator[str]:
        """The text of each array of ids; bytes that are no UTF-8 become replacement characters."""
        offsets = np.concatenate(([0], np.cumsum(pc.list_value_length(arrays).fill_null(0)))).astype(np.int32)
        surfaces = pa.ListArray.from_arrays(pa.array(offsets), self.surfaces.take(arrays.flatten()))
        for joined in pc.binary_join(surfaces, b""):
            text = joined.as_py().decode("utf-8", "replace").replace(SPACE, " ")
            yield text[1:] if text[:1] == " " else text

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``."""
        return next(self.decode_all(pa.array([ids], pa.list_(pa.int32()))))


@lru_cache(maxsize=2)
def codec(model_path: str) -> PieceCodec:
    return PieceCodec(model_path)


def piece_ids(text: str | Column, model_path: str | None = None) -> Column:
    """The ids of each text, array<int>; empty for a null or empty text.

    The model file must lie at the same path on every executor.
    """
    path = model_path or default_model()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encode_one = codec(path).encode
        found = [encode_one(text.as_py() or "") for text in texts]
        offsets = np.cumsum([0] + [len(x) // 4 for x in found], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))

    return encode(F.col(text) if isinstance(text, str) else text)


def piece_text(ids: str | Column, model_path: str | None = None) -> Column:
    """The text of each array of ids; empty for null."""
    path = model_path or default_model()

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        return pa.array(codec(path).decode_all(arrays), pa.string())

    return decode(F.col(ids) if isinstance(ids, str) else ids)
