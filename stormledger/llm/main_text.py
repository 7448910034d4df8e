"""The main text of web pages, found by the density of text among tags.

A page's elements form a tree.  An element's density is its characters for
each tag in it, lowered by the share of them that lies in links.  The element
whose children have the largest sum of densities is the core of the main text.
The text goes on in all parts of the page that are as dense as the thinnest
element around the core, and in the rest of the article that the core is in.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements that never hold main text, and the words in class, id and role that say the same.
_ASIDE = frozenset("nav footer aside form button head menu dialog".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs"
    " sidebar footer comment comments replies respond disqus cookie cookies consent notice newsletter subscribe share sharing social related popup modal widget".split()
)
#: Those that name a topic as often as a box of links: inside an article, such an element goes only if its text is thin.
_HINTS = frozenset("share sharing social related menu widget".split())
_CONTENT = frozenset("html body article main".split())
#: An opening tag ends an open element of these kinds first.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LISTS = frozenset("ul ol dl table".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass
class _Element:
    tag: str
    parent: int
    #: Its pieces of text are those from ``first`` up to ``end``.
    first: int
    end: int = 0
    #: The elements in it are those up to this number.
    last: int = 0
    hinted: bool = False
    chars: int = 0
    tags: int = 1
    link_chars: int = 0
    link_tags: int = 0
    children: list[int] = field(default_factory=list)


def _chars(text: str) -> int:
    return len("".join(text.split()))


def _aside_words(tag: str, attributes: str) -> set[str]:
    """The words in the names of an element that say it is no main text."""
    if tag in _CONTENT or "=" not in attributes:
        return set()
    names = " ".join(map("".join, _NAMES.findall(attributes))).lower().split()
    words = [re.split(r"[^a-z]+", name) for name in names]
    return {x for w in words if w[0] not in ("has", "with", "no") for x in w if x in _ASIDE_WORDS}


def _parse(page: str) -> tuple[list[_Element], list[str | None]]:
    """Elements in page order, and the pieces of text; None parts two blocks."""
    elements, pieces = [_Element("body", -1, 0)], []
    open_, skipped = [0], 0  # skipped: how many open elements there were when an aside began
    tags = Counter(["body"])  # of the open elements
    at = 0

    def close(depth: int) -> None:
        nonlocal skipped
        while len(open_) > depth:
            element = elements[open_.pop()]
            element.end, element.last = len(pieces), len(elements)
            tags[element.tag] -= 1
            if element.tag not in _INLINE:
                pieces.append(None)
        if skipped and len(open_) < skipped:
            skipped = 0

    def text(part: str) -> None:
        if part and not skipped:
            pieces.append(part := html.unescape(part))
            elements[open_[-1]].chars += _chars(part)

    for m in _TOKEN.finditer(page):
        text(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if m[2]:
            if tags[tag]:
                close(next(d for d in range(len(open_) - 1, 0, -1) if elements[open_[d]].tag == tag))
            continue
        if tag in _VOID:
            if not skipped:
                pieces.append(" " if tag in _INLINE else None)
                elements[open_[-1]].tags += 1
            continue
        if tag not in _INLINE:
            # A new block ends an open paragraph, and a new item the item before it.
            ends = {"p"} | _ENDS.get(tag, set())
            for d in range(len(open_) - 1, 0, -1) if any(tags[t] for t in ends) else ():
                if elements[open_[d]].tag in ends:
                    close(d)
                    if not any(tags[t] for t in ends):
                        break
                elif elements[open_[d]].tag in _LISTS:
                    break
            if not skipped:
                pieces.append(None)
        in_content = tags["article"] + tags["main"] > 0
        elements.append(_Element(tag, open_[-1], len(pieces)))
        open_.append(len(elements) - 1)
        tags[tag] += 1
        if not skipped:
            words = _aside_words(tag, m[4] or "")
            if tag in _ASIDE or tag == "header" and not in_content or words and not (in_content and words <= _HINTS):
                skipped = len(open_)
            elements[-1].hinted = bool(words)
    text(page[at:])
    close(0)
    return elements, pieces


def _cut_thin(elements: list[_Element], pieces: list[str | None]) -> None:
    """Empties the hinted elements that are thinner than the page or mostly links."""
    linked: list[bool] = []
    for e in elements:
        linked.append(e.tag == "a" or e.parent >= 0 and linked[e.parent])
    chars = [0, *accumulate(e.chars for e in elements)]
    plain = [0, *accumulate(0 if a else e.chars for e, a in zip(elements, linked, strict=True))]
    least = plain[-1] / len(elements)
    at = 0
    while at < len(elements):
        e = elements[at]
        if e.hinted:
            own = plain[e.last] - plain[at]
            if own < least * (e.last - at) or 2 * own < chars[e.last] - chars[at]:
                pieces[e.first : e.end] = [None] * (e.end - e.first)
                for inner in elements[at : e.last]:
                    inner.chars = 0
                at = e.last
                continue
        at += 1


def _inner_parts(elements: list[_Element], pieces: list[str | None], i: int, around: set[int]) -> list[tuple[int, _Element]]:
    """The blocks in an element and, numbered -1, the runs of text between them, in page order."""
    found, e = [], elements[i]
    run = _Element("", i, e.first)
    for c in [*reversed(e.children), -1]:
        child = elements[c] if c >= 0 else None
        if child and child.tag in _INLINE and c not in around:
            run.tags += child.tags
            run.link_chars += child.link_chars
            continue
        run.end = child.first if child else e.end
        run.chars = sum(_chars(x) for x in pieces[run.first : run.end] if x)
        found.append((-1, run))
        if child:
            found.append((c, child))
            run = _Element("", i, child.end)
    return found


def _text_parts(elements: list[_Element], pieces: list[str | None], core: int) -> list[_Element]:
    """The parts of the page that make up its main text, in page order."""
    path = [core]
    while path[-1]:
        path.append(elements[path[-1]].parent)
    # An article is one text, and so is what a page marks as its main part.
    article = next((i for tag in ("article", "main") for i in path if elements[i].tag == tag), -1)
    # Characters outside links for each tag: the weighted density grows with the size of a part, so small ones would never reach it.
    least = min((elements[i].chars - elements[i].link_chars) / elements[i].tags for i in path)
    around, kept = set(path), []
    headings: list[_Element] = []  # thin ones, kept with the first kept part under them
    waiting = [(0, elements[0], False)]
    while waiting:
        i, e, inside = waiting.pop()
        inside = inside or i == article
        plain = e.chars - e.link_chars
        if e.tag in _HEADINGS:
            headings = [h for h in headings if h.tag < e.tag]
        if i == core or i not in around and plain > 0 and (2 * plain >= e.chars if inside else plain / e.tags >= least):
            # A heading of the first level is that of the page, others end with the element they are in.
            kept += [*(h for h in headings if h.tag == "h1" or elements[h.parent].end >= e.end), e]
            headings = []
        elif e.tag in _HEADINGS and i not in around:
            headings.append(e)
        elif i in around or e.children and plain > 0:
            waiting += [(c, part, inside) for c, part in reversed(_inner_parts(elements, pieces, i, around))]
    return kept


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks parted by an empty line; empty if there is none."""
    if not page:
        return ""
    elements, pieces = _parse(page)
    _cut_thin(elements, pieces)
    for i in range(len(elements) - 1, -1, -1):
        e = elements[i]
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.tags
        if i:
            up = elements[e.parent]
            up.children.append(i)
            for name in ("chars", "tags", "link_chars", "link_tags"):
                setattr(up, name, getattr(up, name) + getattr(e, name))
    body = elements[0]
    share = body.link_chars / max(body.chars, 1)

    def density(e: _Element) -> float:
        if not e.chars:
            return 0.0
        plain = max(e.chars - e.link_chars, 1)
        base = math.log(e.chars * e.link_chars / plain + share * e.chars + math.e)
        weight = math.log(e.chars * e.tags / (max(e.link_chars, 1) * max(e.link_tags, 1))) / base
        return e.chars / e.tags * max(weight, 0.0)

    densities = [density(e) for e in elements]
    # Text right in an element counts like a child of its own.
    sums = [sum(densities[c] for c in e.children) + e.chars - sum(elements[c].chars for c in e.children) for e in elements]
    holders = [i for i, e in enumerate(elements) if i == 0 or e.tag not in _INLINE and e.tag != "p"]
    best = max(holders, key=lambda i: (sums[i], -i))
    blocks, block = [], []
    for piece in (x for part in _text_parts(elements, pieces, best) for x in [*pieces[part.first : part.end], None]):
        if piece is not None:
            block.append(piece)
        elif block:
            blocks.append(" ".join("".join(block).split()))
            block = []
    return "\n\n".join(filter(None, blocks))


def page_text(page: str | Column) -> Column:
    """The main text of each page; empty for a null or empty page."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in pages], pa.string())

    return extract(F.col(page) if isinstance(page, str) else page)
