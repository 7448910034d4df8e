"""Main text of pages made up for the test."""

import time

from stormledger.llm.main_text import main_text

TEXT = "The town kept its old market hall through both wars and rebuilt it in the year after. " * 3
OTHER = "A guild of weavers paid for the first roof, and their names still stand above the door. " * 3


def article(inside):
    return main_text(f"<html><body><nav><a href='/'>Home</a></nav><article><h1>Hall</h1><p>{TEXT}</p>{inside}</article></body></html>")


def test_a_class_name_alone_drops_no_paragraph_of_an_article():
    for name in ("social-history", "related work", "share-cropping"):
        assert article(f"<div class='{name}'><p>{OTHER}</p></div>") == f"Hall\n\n{TEXT.strip()}\n\n{OTHER.strip()}"


def test_links_and_reader_comments_in_an_article_go():
    for part in (
        "<div class='share-links'>Share <a href='x'>by mail</a> <a href='y'>by post</a></div>",
        "<div class='related'><ul><li><a href='x'>Another hall in the next town</a></li><li><a href='y'>A third one</a></li></ul></div>",
        f"<section class='replies'><p>{OTHER}</p></section>",
        f"<div id='comments'><p>{OTHER}</p></div>",
    ):
        assert article(part) == f"Hall\n\n{TEXT.strip()}"


def test_time_grows_with_the_page_however_deep_it_is():
    for tail in ("text", "</p>" * 5000, "<p>x" * 2000):
        start = time.monotonic()
        assert main_text("<div>" * 20000 + tail) is not None
        assert time.monotonic() - start < 10
