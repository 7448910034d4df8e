"""Licence notices in texts, found by rare words at matching distances.

An index lists where each notice template has its words, with their rarity
among the templates.  The rare licence words of a text point to places where a
template could start.  A place counts if the template's mandatory phrase
stands there word for word; its score is the share of the template's words, by
rarity, that stand at their distance from it.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words: runs of letters, digits and characters beyond ASCII.
_WORD = r"[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


@dataclass(frozen=True)
class Template:
    """A notice in lower case, and the phrase of it that must be there."""

    label: str
    text: str
    phrase: str


#: Usual short notices of common licences.
TEMPLATES = (
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge to any person obtaining a copy"),
    Template("apache", "licensed under the apache license version 2 0", "apache license"),
    Template("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "terms of the gnu general public license"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify and or distribute this software"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
)
#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: So many words of a template, the rarest of its mandatory phrase, lead to it.
LEADS = 2


def _index(templates: tuple[Template, ...]) -> tuple[list[dict], dict[str, list[dict]]]:
    """Each template's words with rarity, and the places of the words that lead to templates."""
    spread = Counter(w for t in templates for w in set(t.text.split()))
    idf = {w: math.log((1 + len(templates)) / n) for w, n in spread.items()}
    details, places = [], {}
    for i, t in enumerate(templates):
        words, phrase = t.text.split(), t.phrase.split()
        at = next(k for k in range(len(words)) if words[k : k + len(phrase)] == phrase)
        total = sum(idf[w] for w in words)
        details.append({"label": t.label, "words": [{"w": w, "share": idf[w] / total} for w in words], "at": at, "phrase": phrase})
        for k in sorted(range(at, at + len(phrase)), key=lambda k: (-idf[words[k]], k))[:LEADS]:
            places.setdefault(words[k], []).append({"t": i, "at": k})
    return details, places


def _literal(value: object, kind: str) -> str:
    return f"from_json('{json.dumps(value)}', '{kind}')"


def scan_licenses(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", templates: tuple[Template, ...] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licence phrases and notices of every row of ``documents``.

    Returns (doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score).  A-Z count as a-z.  ``n_base`` counts the places of
    ``phrases``; first_word and last_word are the smallest and largest of
    their starts, from 0, or null.  ``labels`` adds those of notices found by
    template; ``score`` is the best notice's, or 0.  A null text has no words.
    """
    details, places = _index(templates)
    ends = {p.split()[-1] for p in phrases}
    leads = sorted(set(places) | ends)
    listed = ", ".join(f"'{w}'" for w in leads)
    # Words are looked up in lower case; one that is longer or shorter then is not ASCII and no licence word.
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.expr(f"regexp_extract_all(coalesce(`{text}`, ''), '{_WORD}', 0)").alias("words"))
    rows = rows.select("doc_id", "words", F.expr(f"filter(transform(words, (w, i) -> if(length(w) < 20 and lower(w) in ({listed}) and octet_length(w) = length(w), i, null)), i -> i is not null)").alias("hits"))
    at = "lower(get(words, {}))"

    def ends_here(phrase: str) -> str:
        words = phrase.split()
        return " and ".join(f"{at.format(f'i - {k}')} = '{w}'" for k, w in enumerate(reversed(words)))

    base = " ".join(f"when {ends_here(p)} then named_struct('start', i - {len(p.split()) - 1}, 'label', '{label}')" for p, label in phrases.items())
    rows = rows.withColumn("base", F.expr(f"filter(transform(hits, i -> case {base} end), b -> b is not null)"))
    kind = "array<struct<label: string, words: array<struct<w: string, share: double>>, at: int, phrase: array<string>>>"
    lookup = " ".join(f"when '{w}' then {_literal(found, 'array<struct<t: int, at: int>>')}" for w, found in places.items())
    starts = f"array_distinct(flatten(transform(hits, i -> transform(case {at.format('i')} {lookup} else array() end, p -> named_struct('t', p.t, 'start', i - p.at)))))"
    rows = rows.withColumn("starts", F.expr(f"if(size(hits) > 0, {starts}, cast(array() as array<struct<t: int, start: int>>))"))
    template = f"{_literal(details, kind)}[s.t]"
    # A place before the text gives null words, which match nothing.
    word = "if({0} >= 0, lower(get(words, {0})), null)"
    whole = f"forall(transform({template}.phrase, (w, k) -> coalesce({word.format(f's.start + {template}.at + k')} = w, false)), x -> x)"
    score = f"aggregate(transform({template}.words, (x, k) -> if({word.format('s.start + k')} = x.w, x.share, 0D)), 0D, (a, b) -> a + b)"
    rows = rows.withColumn("found", F.expr(f"transform(filter(starts, s -> {whole}), s -> named_struct('label', {template}.label, 'score', {score}))"))
    return rows.select(
        "doc_id",
        F.expr("cast(size(words) as bigint) as n_words"),
        F.expr("cast(size(base) as bigint) as n_base"),
        F.expr("cast(array_min(base.start) as bigint) as first_word"),
        F.expr("cast(array_max(base.start) as bigint) as last_word"),
        F.expr("array_join(array_sort(array_distinct(base.label)), ',') as base_labels"),
        F.expr("array_join(array_sort(array_union(base.label, found.label)), ',') as labels"),
        F.expr("least(1D, coalesce(array_max(found.score), 0D)) as score"),
    )
