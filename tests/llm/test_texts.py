"""Encoding, language, quality, licence, pseudonym and page operators on small made-up rows."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from stormledger.llm.language_id import fit_language_model, language
from stormledger.llm.license_scan import scan_licenses
from stormledger.llm.main_text import main_text
from stormledger.llm.piece_encoding import PieceCodec, default_model, piece_ids, piece_text
from stormledger.llm.pseudonyms import with_pseudonyms
from stormledger.llm.quality_rules import fit_run_weights, judged


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the piece model")
def test_pieces_equal_the_library(spark):
    library, own = SentencePieceProcessor(model_file=default_model()), PieceCodec(default_model())
    rng = random.Random(3)
    parts = ["the ", "ing", "  ", "\n", " ", "a", "é", "日", "😀", "<s>", "12", "▁", "\t", "ß", "      ", "\x00", "th", "er", "привет"]
    texts = ["", " ", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)), *("x" + " " * n + "y" for n in range(40))]
    for text in texts:
        ids = np.frombuffer(own.encode(text), dtype=np.int32).tolist()
        assert ids == library.encode(text)
        assert own.decode(ids) == library.decode(ids)
    rows = spark.createDataFrame([(None,), ("",), ("a b",)], "text string").select(piece_ids("text").alias("ids"))
    assert [r.t for r in rows.select(piece_text("ids").alias("t")).collect()] == ["", "", "a b"]


def test_languages_on_held_out_texts(spark):
    rng = random.Random(4)
    words = {"aa": "kala mina suro tavi lemo".split(), "bb": "strenk gruft polz wirk schtam".split()}
    rows = [(" ".join(rng.choices(words[x], k=rng.randint(3, 40))), x) for x in words for _ in range(40)]
    model = fit_language_model(spark.createDataFrame([*rows[::2], (None, "aa"), ("kala", None)], "text string, lang string"))
    asked = [*rows[1::2], (None, "und"), ("12 %", "und"), ("", "und")]
    found = spark.createDataFrame(asked, "text string, lang string").select("lang", language("text", model, spark).alias("f")).collect()
    assert all(r.f.lang == r.lang and 0 <= r.f.score <= 1 and r.f.rejected == (r.lang == "und") for r in found)
    nothing = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert spark.createDataFrame([("kala",)], "text string").select(language("text", nothing, spark).alias("f")).first().f.lang == "und"


def test_quality_counts(spark):
    repeated = "a b c d\na b c d\n\n\n x# é"
    rows = spark.createDataFrame([(1, repeated), (2, None), (3, ""), (4, " ".join(f"w{i}" for i in range(60)))], "doc_id long, text string")
    found = {r.doc_id: r for r in judged(rows, fit_run_weights(rows, rows.where("doc_id = 4").select("doc_id"))).collect()}
    assert tuple(found[1])[1:6] == (10, 11, 1, 1, 8)
    assert tuple(found[2])[1:8] == tuple(found[3])[1:8] == (0, 0, 0, 0, 0, True, False)
    assert found[4].kept and not found[4].base_failed


def test_licences(spark):
    rows = [(1, "x\nReleased under the MIT License. MIT-license"), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, "license mit"), (5, "general public license, é")]
    found = {r.doc_id: tuple(r)[1:7] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {
        1: (8, 2, 4, 6, "mit", "mit"), 2: (7, 0, None, None, "", "cc-by-nc"), 3: (0, 0, None, None, "", ""),
        4: (2, 0, None, None, "", ""), 5: (4, 1, 0, 0, "gpl", "gpl"),
    }


def test_pseudonyms_keep_format_and_links(spark):
    # All values are made up for the test.
    rows = [(1, "to a.b9@mail1.example.com, 4111 1111 1111 1111"), (2, "a.b9@mail1.example.com on 2024-02-29 from 10.20.30.40"), (3, "4111111111111112 v1.2.3 2024-02-30"), (4, None)]
    found = {r.doc_id: r for r in with_pseudonyms(spark.createDataFrame(rows, "doc_id long, text string"), "key", count="n").collect()}
    assert [found[i].n for i in (1, 2, 3, 4)] == [2, 2 + 1, 0, 0]
    assert found[1].text[3:25] == found[2].text[:22] != rows[1][1][:22]
    assert found[3].text == rows[2][1] and found[4].text is None
    card = found[1].text[-19:].replace(" ", "")
    assert spark.sql(f"select luhn_check('{card}') as ok").first().ok


def test_pseudonyms_of_numbers_side_by_side(spark):
    # All numbers are made up for the test or well-known sample card numbers.
    card, phone = "4111 1111 1111 1111", "555-123-4567"
    rows = [
        f"{card} 12/27", "4111111111111111 10 euro", f"2024 {phone}", "+971 555 123 4567", f"12 {card} 123", f"{phone} {card} 5500-0000-0000-0004",
        f"{card} 2024-02-29 10.20.30.40 (555) 123-4567", "3782 822463 10005 7", "41 11 11 11 11 11 11 11", f"{phone}", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16", card,
    ]
    data = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    found = [(r.text, r.n) for r in with_pseudonyms(data, "key", count="n").orderBy("doc_id").collect()]
    assert [n for _, n in found] == [1, 1, 1, 1, 1, 3, 4, 1, 1, 1, 0, 1]
    new_card, new_phone = found[-1][0], found[9][0]
    assert new_card != card and new_phone != phone
    texts = [t for t, _ in found]
    assert texts[0] == f"{new_card} 12/27" and texts[1][16:] == " 10 euro" and texts[2] == f"2024 {new_phone}"
    assert texts[4] == f"12 {new_card} 123" and texts[5].startswith(f"{new_phone} {new_card} ") and texts[6].startswith(f"{new_card} ")
    assert texts[7][-2:] == " 7" and texts[7][:4] != "3782" and all(len(a) == len(b) for a, b in zip(texts, rows, strict=True) if "." not in b)


def test_main_text_of_pages():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy now.</div>
    <article><h1>Title &amp; more</h1><p>First <b>bold</b>\n text.<br><p>Second one, a little longer.</article><div id="comments"><p>Nice!</p></div><footer>&copy; x</footer></body></html>"""
    assert main_text(page) == "Title & more\n\nFirst bold text.\n\nSecond one, a little longer."
    assert [main_text(x) for x in (None, "", "<p>", "plain", "<div" * 3)][:4] == ["", "", "", "plain"]


def test_main_text_spread_over_several_containers():
    def text(name, size):
        return (f"{name} words " * size)[:size].strip()

    def block(tag, texts):
        return "".join(f"<{tag}>{x}</{tag}>" for x in texts)

    links = '<div><h2>More</h2><ul>' + '<li><a href="/x">Another page of this site</a></li>' * 8 + "</ul></div><div>Page 3</div>"
    sections = [[text(f"s{i}p{k}", size) for k in range(5)] for i, size in enumerate((400, 400, 390))]
    short, items = [text(f"p{k}", 200) for k in range(3)], [text(f"i{k}", 150) for k in range(10)]
    for outer in ("article", "div"):
        body = "".join(f"<section><h2>Part {i}</h2>{block('p', x)}</section>" for i, x in enumerate(sections))
        expected = ["Title", *(x for i, part in enumerate(sections) for x in (f"Part {i}", *part))]
        assert main_text(f"<body>{links}<{outer}><h1>Title</h1>{body}</{outer}>{links}</body>").split("\n\n") == expected
        body = f"<h1>Title</h1>{block('p', short)}<ul>{block('li', items)}</ul>{text('loose', 180)} <b>bold</b> end"
        found = main_text(f"<body>{links}<{outer}>{body}</{outer}>{links}</body>").split("\n\n")
        assert found == ["Title", *short, *items, text("loose", 180) + " bold end"]
    # A thin section belongs to its article all the same.
    thin = f"<article><section>{block('p', sections[0])}</section><section>{block('p', ['Short.', 'Also short.'])}</section></article>"
    assert main_text(thin).split("\n\n") == [*sections[0], "Short.", "Also short."]
