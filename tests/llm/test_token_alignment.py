"""Aligned tokens against the libraries' ids and a comparison of all token pairs."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stormledger.llm import token_alignment
from stormledger.llm.byte_encoding import byte_letters, default_tokenizer
from stormledger.llm.piece_encoding import default_model

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")


def ends(parts):
    found, at = [], 0
    for part in parts:
        found.append((at, at := at + len(part)))
    return found


def plain_alignment(text, a, b, letters):
    """(ids of a, ids of b, written groups, linked id pairs) by comparing all tokens of both sides."""
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in ids_b)]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return [], [], "", []
    spans_a, spans_b = ends(bytes_a), ends(bytes_b)
    links = [(i, j) for i, (s, e) in zip(ids_a, spans_a) for j, (t, f) in zip(ids_b, spans_b) if s < f and t < e]
    groups, low = [], 0
    for cut in sorted({e for _, e in spans_a} & {e for _, e in spans_b}):
        inside = [",".join(str(i) for i, (s, e) in zip(ids, spans) if low <= s and e <= cut) for ids, spans in ((ids_a, spans_a), (ids_b, spans_b))]
        groups.append("|".join(inside))
        low = cut
    return ids_a, ids_b, ";".join(groups), links


@pytest.mark.parametrize("at_once", [4_000_000, 700])
def test_alignment_equals_a_comparison_of_all_tokens(spark, monkeypatch, at_once):
    monkeypatch.setattr(token_alignment, "PAIRS", at_once)
    monkeypatch.setattr(token_alignment, "BLOCK", 2000)
    rng = random.Random(9)
    parts = ["the ", "ing", "  ", "\n", " ", "a", "é", "日本", "😀", "<s>", "</s>", "<|endoftext|>", "12", "\t", "======", "\x00", "th", "er", "привет", "'s", "Mississippi"]
    texts = [None, "", " ", "a▁b", *("".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(400))]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(5, texts[5], 1), (None, "the", 2)]
    a, b = Tokenizer.from_file(default_tokenizer()), SentencePieceProcessor(model_file=default_model())
    a.encode_special_tokens = True
    letters = {c: i for i, c in enumerate(byte_letters())}
    wanted = [(i, *plain_alignment(t or "", a, b, letters)) if t else (i, [], [], "", []) for i, t, _ in rows]
    documents = Counter(pair for *_, links in wanted for pair in set(links))
    most = Counter()
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    expected = [(i, len(x), len(y), g and g.count(";") + 1 or 0, len(links), g, sum(documents[p] == most[p[0]] for p in links), sum(documents[p] for p in links)) for i, x, y, g, links in wanted]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_best int").repartition(5)
    found = token_alignment.with_pair_counts(token_alignment.aligned_tokens(frame))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.with_pair_counts(token_alignment.aligned_tokens(nothing)).count() == 0
