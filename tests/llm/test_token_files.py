"""Token files against the tokenizers library, and pair grammars against their input."""

import os
import random
import zlib
from itertools import islice, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from stormledger.llm.byte_encoding import ByteEncoder, default_tokenizer
from stormledger.llm.pair_grammar import compress
from stormledger.llm.token_files import read_token_files, read_token_span, write_token_files

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer file")
# Pieces that meet at every rule of the split into words; texts are made up from them.
PIECES = ["the", "ing", "  ", "\n", " ", "a", "é", "日", "😀", "<|endoftext|>", "12", "'s", "'re", "'", "'ll", "'st", "\t", "\xa0", "\x85", "\x1c", "　", "²", "Ⅷ", "_", "-", "\x00", "привет", "\r\n", "́"]


def made_up_texts(n):
    rng = random.Random(7)
    return [None, "", " ", *("".join(rng.choices(PIECES, k=rng.randint(1, 15))) for _ in range(n))]


@needs_tokenizer
@pytest.mark.parametrize("plain", [False, True])
def test_ids_equal_the_library(plain):
    library = Tokenizer.from_file(default_tokenizer())
    library.encode_special_tokens = plain
    texts = made_up_texts(8000)
    texts.append(" ".join(t for t in texts if t) + " plain words" * 60_000)
    ids, counts = ByteEncoder(default_tokenizer(), plain).encode(texts)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    wanted = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert all(a.tolist() == b.ids for a, b in zip(parts, wanted, strict=True))


def test_grammars_give_back_their_ids():
    rng = np.random.default_rng(3)
    for ids in (np.zeros(1, int), np.full(1000, 5), np.tile([1, 2, 3, 1, 2], 900), rng.integers(0, 9, 20_000), np.arange(500)):
        ends = np.unique(np.append(rng.integers(1, len(ids) + 1, 6), len(ids)))
        grammar, symbols, symbol_ends = compress(ids, ends, 600)
        assert grammar.expand(symbols).tolist() == ids.tolist()
        assert np.cumsum(grammar.lengths(symbols))[symbol_ends - 1].tolist() == ends.tolist()
        for _ in range(20):
            low, high = sorted(rng.integers(0, len(ids) + 1, 2))
            if low < high:
                assert grammar.slice(symbols, low, high).tolist() == ids[low:high].tolist()
    assert len(compress(np.tile([1, 2, 3, 4], 5000), np.array([20_000]), 600)[1]) < 3000


@needs_tokenizer
def test_files_give_back_every_document(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("stormledger.llm.token_files.SHARD", 3000)
    texts = made_up_texts(900)
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "y"), (7, "again", None), (7, "again", None)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(7), str(tmp_path / "t"))
    library = Tokenizer.from_file(default_tokenizer())
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    ids = [library.encode(t or "", add_special_tokens=False).ids + [2] for _, t, _ in ordered]
    found = read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    assert [(r.doc_id, r.n_tokens, zlib.crc32(r.ids)) for r in found] == [(d, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for (d, _, _), x in zip(ordered, ids, strict=True)]
    assert [r.start for r in found] == np.cumsum([0] + [len(x) for x in ids])[:-1].tolist()
    flat = [i for x in ids for i in x]
    for low, high in ((0, 5), (1000, 6000), (len(flat) - 3, len(flat) + 9)):
        span = read_token_span(spark, str(tmp_path / "t"), low, high).orderBy("start").collect()
        assert [i for r in span for i in r.ids] == flat[low:high]


@needs_tokenizer
def test_no_documents(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "t"))
    assert read_token_files(spark, str(tmp_path / "t")).count() == 0


@needs_tokenizer
def test_known_words_are_rarely_encoded_again():
    encode = ByteEncoder(default_tokenizer())
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(w) for w in islice(product(letters, repeat=4), 200_000)]  # made up for the test
    encode.encode([" ".join(words)])
    asked, tokenize = [], encode.tokenize
    encode.tokenize = lambda word: asked.append(word) or tokenize(word)
    encode.encode([" ".join(words[::-1])])
    assert len(asked) < 0.035 * len(words)
