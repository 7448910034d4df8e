"""Vector search, source mixing and address rules on small made-up rows."""

import numpy as np

from stormledger.llm.one_bit_search import nearest
from stormledger.llm.source_mix import mix_sources, mixed
from stormledger.llm.url_filter import judge_urls, labelled_urls, train_url_classifier


def test_search_equals_brute_force(spark):
    vectors = np.random.default_rng(1).standard_normal((300, 16))
    vectors[200:260] = vectors[5]  # ties
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [1.0]), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0").collect()
    for q in range(0, 300, 20):
        scores = {i: (vectors[q] * vectors[i]).sum() for i in range(300) if i != q}
        best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:20]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), "vec_id = 0").count() == 0


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(2)
    sizes = {"a": 300, "b": 60, "c": 5, None: 80}
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 90))), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    frame = spark.createDataFrame([*rows, (None, None, "a")], "doc_id long, text string, source string")
    found = mix_sources(frame).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix_sources(frame.repartition(7)).collect()), key=str)
    source = {i: s for i, _, s in rows} | {None: "a"}
    totals = {s: sum(r["size"] for r in found if source[r.doc_id] == s) for s in sizes}
    for s in sizes:
        own = [r for r in found if source[r.doc_id] == s]
        assert {r.source_size for r in own} == {totals[s]} and own[0].target <= 3 * totals[s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 30
        assert all(r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in own)
    assert abs(sum({source[r.doc_id]: r.target for r in found}.values()) - sum(totals.values())) < 1e-6
    assert mixed(frame).count() == sum(r.copies for r in found)
    assert mix_sources(frame.limit(0)).count() == 0


def test_address_rules(spark):
    urls = ["http://A.example.net/en/1?x", "https://x.net/a", "http://b.org/fr/", "http://example.com/de/2", "http://x.net", "no address", None, "http://www.casino-bonus.example.org/x", "http://library.example.org/x"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(rows, train_url_classifier(labelled_urls(spark))).collect()}
    assert [found[i].rule for i in range(9)] == ["example.net/en/", "net/", "org/fr/", "example.com/de/", None, None, None, None, None]
    assert [found[i].verdict for i in (0, 1, 2, 3, 5, 6, 7, 8)] == ["allow", "block", "allow", "block", "allow", "allow", "block", "allow"]
    assert (found[0].host, found[0].path, found[5].host, found[6].path) == ("a.example.net", "/en/1", "", "")
