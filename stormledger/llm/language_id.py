"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over the characters of
its words, learnt from labelled texts.  The models share one sorted array of
hashed character runs for each length, with a column of log probabilities for
every language.  A text gets the language whose model needs the fewest nats a
character.  A text that even its best model finds far more surprising than
the texts it learnt from is marked as rejected.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.text_arrays import BLOCK_BYTES
from stormledger.session import stored

#: Characters in a run: four of context and the one predicted.
ORDER = 5
#: Bits for a character in a packed run.
BITS = 12
#: Answer for a text without letters.
UNDETERMINED = "und"
_LETTER = 1 << BITS


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """For each code point its symbol (0: not part of a word), plus a bit for letters."""
    table = np.zeros(0x110000, dtype=np.int16)
    # The planes in between hold neither letters nor marks.
    for point in chain(range(0x40000), range(0xE0000, 0xE1000)):
        char = chr(point)
        kind = unicodedata.category(char)[0]
        if kind in "LM":
            low = ord(char.lower()[0])
            # Scripts beyond the first 4,096 code points share symbols.
            table[point] = (low if low < _LETTER else 1 + low % (_LETTER - 1)) + _LETTER * (kind == "L")
    return table


def _runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed runs of a block of texts, the text each belongs to, and whether each text has a letter.

    A run holds a character of a word, or the word's end, after up to four
    characters of the same word.
    """
    points = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    found = _symbols()[points]
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    letters = np.concatenate(([0], np.cumsum(found >= _LETTER)))
    has_letter = np.diff(letters[np.minimum(bounds, len(points))]) > 0
    symbols = np.concatenate((np.zeros(ORDER - 1, dtype=np.int64), found & (_LETTER - 1), [0]))
    last = symbols[ORDER - 1 :]
    at = np.flatnonzero((last != 0) | (symbols[ORDER - 2 : -1] != 0))
    runs = last[at]
    context = symbols[at + ORDER - 2]
    for k in range(1, ORDER):
        runs |= context << (BITS * k)
        if k < ORDER - 1:
            context = np.where(context != 0, symbols[at + ORDER - 2 - k], 0)
    # The end of a text's last word stands on the line end after the text.
    return runs, np.searchsorted(bounds, at, "right") - 1, has_letter


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK_BYTES // 2:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if texts:
        yield first, len(texts)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


def count_runs(labelled: DataFrame, text: str, lang: str) -> DataFrame:
    """(lang, run, n): how often each character run occurs in the texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def batch(name: str) -> pa.RecordBatch:
            keys, n = _merged(parts.pop(name))
            return pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(keys)), "run": keys, "n": n})

        for rows in batches:
            names = np.array(rows.column(1).to_pylist(), dtype=object)
            for name in sorted(set(names.tolist())):
                own = rows.column(0).take(pa.array(np.flatnonzero(names == name))).to_pylist()
                for first, end in _blocks(own):
                    found = parts.setdefault(name, [])
                    found.append(np.unique(_runs(own[first:end])[0], return_counts=True))
                    if len(found) > 8:
                        found[:] = [_merged(found)]
                        if len(found[0][0]) > 1_000_000:
                            yield batch(name)
        for name in sorted(parts):
            yield batch(name)

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    return rows.mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and which are really there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


@dataclass
class LanguageModel:
    """Sorted runs and contexts by length, with a column of logarithms for each language."""

    languages: list[str]
    runs: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_rest: list[np.ndarray]
    log_unseen: float
    #: By language: mean and spread of the surprise at its own texts, in nats a character.
    usual: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
        """From (runs, counts) by language."""
        languages = sorted(counts)
        width = len(languages)
        every = [np.unique(np.concatenate([counts[x][0] for x in languages] or [np.zeros(0, np.int64)]))]
        for k in range(ORDER - 1, 0, -1):
            every.insert(0, np.unique(every[0] & ((1 << BITS * k) - 1)))
        model = cls(languages, every, [], [], [], -np.log(len(every[0]) + 1), np.zeros(width), np.zeros(width))
        # Below the full length, a run counts once for each longer run that ends with it.
        tables = [np.zeros((len(keys), width)) for keys in every]
        for column, x in enumerate(languages):
            keys, n = counts[x]
            for k in range(ORDER, 0, -1):
                tables[k - 1][np.searchsorted(every[k - 1], keys), column] = n
                keys, n = np.unique(keys & ((1 << BITS * (k - 1)) - 1), return_counts=True)
        shorter = np.full((1, width), 1 / (len(every[0]) + 1))
        for k, (keys, table) in enumerate(zip(every, tables, strict=True), 1):
            contexts, place = np.unique(keys >> BITS, return_inverse=True)
            once, twice = (table == 1).sum(0), (table == 2).sum(0)
            discount = np.where(once > 0, np.maximum(once, 1) / np.maximum(once + 2 * twice, 1), 0.5).clip(0.1, 0.9)
            total, kinds = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
            np.add.at(total, place, table)
            np.add.at(kinds, place, table > 0)
            rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            below = shorter[np.searchsorted(every[k - 2], keys & ((1 << BITS * (k - 1)) - 1))] if k > 1 else shorter
            shorter = np.maximum(table - discount, 0) / np.maximum(total, 1)[place] + rest[place] * below
            model.log_p.append(np.log(shorter).astype(np.float32))
            model.contexts.append(contexts)
            model.log_rest.append(np.log(rest).astype(np.float32))
        if width:
            weight = tables[-1] / np.maximum(tables[-1].sum(0), 1)
            surprise = -model.log_p[-1].astype(float)
            model.usual = (weight * surprise).sum(0)
            model.spread = np.sqrt((weight * (surprise - model.usual) ** 2).sum(0))
        return model

    def _log_p(self, runs: np.ndarray) -> np.ndarray:
        place, known = _find(self.runs[-1], runs)
        out = self.log_p[-1][place]
        left = np.flatnonzero(~known)
        out[left] = 0
        for k in range(ORDER, 0, -1):
            if not len(left):
                return out
            part = runs[left] & ((1 << BITS * k) - 1)
            if k < ORDER:
                place, known = _find(self.runs[k - 1], part)
                out[left[known]] += self.log_p[k - 1][place[known]]
                left, part = left[~known], part[~known]
            place, known = _find(self.contexts[k - 1], part >> BITS)
            out[left[known]] += self.log_rest[k - 1][place[known]]
        out[left] += self.log_unseen
        return out

    def surprise(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nats a character by text and language, characters by text, and whether each text has a letter."""
        sums, sizes, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
        for first, end in _blocks(texts):
            runs, owner, letters[first:end] = _runs(texts[first:end])
            sizes[first:end] = np.bincount(owner, minlength=end - first)
            for at in range(0, len(runs), BLOCK_BYTES):
                log_p = self._log_p(runs[at : at + BLOCK_BYTES])
                for column in range(len(self.languages)):
                    sums[first:end, column] -= np.bincount(owner[at : at + BLOCK_BYTES], log_p[:, column], minlength=end - first)
        return sums / np.maximum(sizes, 1)[:, None], sizes, letters


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn a model for each language from all labelled texts; rows with a null text or language teach nothing.

    The model keeps every run of the texts.  Their number follows the
    languages' spelling, not the number of texts: a few million for each.
    """
    counts = stored(count_runs(labelled, text, lang))
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    if not languages:
        return LanguageModel.fit({})
    place = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("short")
    found = counts.select(place.alias("lang"), "run", "n").toArrow()
    place, runs, n = (found[c].to_numpy() for c in ("lang", "run", "n"))
    return LanguageModel.fit({x: (runs[place == k], n[place == k]) for k, x in enumerate(languages, 1)})


def language(texts: str | Column, model: LanguageModel, spark) -> Column:
    """struct(lang, score, rejected) for each text.

    ``lang`` is a learnt language, or ``und`` for a text that is null or has
    no letter; equal models give the first language in order.  ``score`` (0 to
    1) is the chance of that language among the learnt ones, from the
    surprise a character.  ``rejected`` marks ``und`` and texts that are in no
    learnt language by the look of their words: their surprise lies beyond
    half way from the usual one to that of random characters.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def identify(column: pa.Array) -> pa.Array:
        model = shared.value
        texts = [x or "" for x in column.to_pylist()]
        if not model.languages:
            best, chance, rejected = np.zeros(len(texts), dtype=int), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
            letters = ~rejected
        else:
            surprise, sizes, letters = model.surprise(texts)
            best = surprise.argmin(1)
            least = surprise[np.arange(len(texts)), best]
            chance = 1 / np.exp(-8 * (surprise - least[:, None])).sum(1)
            limit = (model.usual[best] - model.log_unseen) / 2 + 4 * model.spread[best] / np.sqrt(np.maximum(sizes, 1))
            rejected = ~letters | (least > limit)
        names = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters, strict=True)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(letters, chance, 0.0)), pa.array(rejected)], ["lang", "score", "rejected"])

    return identify(F.col(texts) if isinstance(texts, str) else texts)
