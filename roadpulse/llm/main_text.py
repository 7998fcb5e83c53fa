"""Extracting the main text of web pages by the text that their tag paths hold."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from statistics import fmean, pstdev
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import map_rows

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|button|svg|iframe|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)/?>"
    r"|</?[a-z!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…、。，]")

#: Elements inside a line of text; all others start and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no part of an article. A header inside an article is its own.
OUTSIDE = set("head nav header footer aside menu dialog".split())
#: Elements that an article is made of; short ones beside its paragraphs belong to it.
TEXTUAL = set("p h1 h2 h3 h4 h5 h6 hgroup header section ul ol li dl dt dd blockquote pre address figure figcaption details summary "
              "table caption thead tbody tfoot tr td th".split())
#: Last words of a class, id or role that hint at other parts.
HINTS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
            "masthead menu modal nav navbar navigation newsletter notice popup promo promoted related replies share sharing sidebar "
            "social sponsor sponsored subscribe toolbar widget contentinfo complementary search".split())
#: First words of names that tell what a page has or shows, not what an element is.
STATES = set("has have no not with without is hide show".split())
#: Elements that name the article.
ARTICLE = {"article", "main"}
#: What text under a hint counts, and text outside the element that names the article.
DOUBTED = 0.05
#: The least weight of a single block under a hint, if it is to be an article; it takes some sentences.
LEAST = 20
#: Elements that an opening tag of the same kind closes.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Element(NamedTuple):
    at: int  # where it starts in the page
    tag: str
    name: str  # tells apart paths of equal tags
    hinted: bool
    outside: bool


class Block(NamedTuple):
    inside: tuple[Element, ...]
    text: str
    linked: int  # characters inside links
    hinted: bool

    @property
    def path(self) -> tuple[tuple[str, str], ...]:
        return tuple((e.tag, e.name) for e in self.inside)

    @property
    def in_article(self) -> bool:
        return not self.hinted and any(e.tag in ARTICLE for e in self.inside)


def _element(at: int, tag: str, attributes: str, inside_article: bool) -> Element:
    names = [(kind.lower(), name) for kind, *values in _NAMES.findall(attributes) for name in "".join(values).lower().split()]
    words = [re.findall(r"[^\W_]+", name) for _, name in names]
    hinted = tag == "form" or any(w and w[-1] in HINTS and w[0] not in STATES for w in words)
    classes = " ".join(re.sub(r"\d+", "", name) for kind, name in names if kind == "class")
    return Element(at, tag, classes, hinted and tag not in ("html", "body"), tag in OUTSIDE and not (tag == "header" and inside_article))


def read_blocks(page: str) -> list[Block]:
    """The blocks of text outside menus, footers and the like, each with its tag path."""
    stack: list[Element] = []
    blocks: list[Block] = []
    pieces: list[tuple[str, bool, bool]] = []

    def end_block() -> None:
        own = [p for p in pieces if not p[2]]
        hinted = not any(p.strip() for p, *_ in own)  # an advert inside a line goes, a line that is all advert is a hinted block
        kept = pieces if hinted else own
        text = " ".join("".join(p for p, *_ in kept).split())
        if text and not any(e.outside for e in stack):
            inside = tuple(e for e in stack if e.tag not in INLINE)
            linked = sum(len(" ".join(p.split())) for p, link, _ in kept if link)
            blocks.append(Block(inside, text, linked, hinted or any(e.hinted for e in inside)))
        pieces.clear()

    def add(text: str) -> None:
        inline = [e for e in stack if e.tag in INLINE]
        pieces.append((html.unescape(text), any(e.tag == "a" for e in inline), any(e.hinted for e in inline)))

    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag in ("br", "img"):
                pieces.append((" ", False, False))
        else:
            end_block()
        if found[2]:
            places = [i for i, e in enumerate(stack) if e.tag == tag]
            if places and (tag not in INLINE or all(e.tag in INLINE for e in stack[places[-1] :])):
                del stack[places[-1] :]
            continue
        if tag not in INLINE:
            ends = CLOSED_BY_NEXT.get(tag, set()) | {"p"}
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag in ends:
                    del stack[i:]
                    break
                if stack[i].tag not in INLINE:
                    break
        if tag not in EMPTY:
            stack.append(_element(at, tag, found[4] or "", any(e.tag in ARTICLE for e in stack)))
    add(page[at:])
    end_block()
    return blocks


def path_weights(blocks: list[Block]) -> dict[tuple[tuple[str, str], ...], float]:
    """How much each tag path looks like an article's.

    A path's ratio is its text outside links times its punctuation per block.
    Names that hint at adverts, comments and the like lower it, so they decide
    between parts of a page but can't empty it. Ratios are smoothed over
    neighbouring blocks, and a path's weight is the geometric mean of its own
    ratio and the best smoothed one on it.
    """
    named = any(b.in_article for b in blocks)
    text: dict[tuple, float] = defaultdict(float)
    marks: dict[tuple, list[int]] = defaultdict(list)
    for b in blocks:
        text[b.path] += (len(b.text) - b.linked) * (DOUBTED if b.hinted or named and not b.in_article else 1)
        marks[b.path].append(len(_PUNCTUATION.findall(b.text)))
    ratio = {path: text[path] * (1 + fmean(marks[path])) for path in text}
    series = [ratio[b.path] for b in blocks]
    smooth: dict[tuple, float] = defaultdict(float)
    for i, b in enumerate(blocks):
        smooth[b.path] = max(smooth[b.path], fmean(series[max(0, i - 2) : i + 3]))
    return {path: (ratio[path] * smooth[path]) ** 0.5 for path in ratio}


def choose_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks on paths that weigh more than the paths' weights spread, and what belongs to them.

    Short headings, lists, quotes and tables beside the chosen paragraphs are
    part of the article, and so is all else inside an ``article`` or ``main``
    element, but for parts with a hint of their own and lists of links.
    """
    weight = path_weights(blocks)
    most = max(weight.values(), default=0)
    unlinked = [b for b in blocks if 2 * b.linked < len(b.text)]
    if most == 0 or most < LEAST and len(unlinked) == 1 and unlinked[0].hinted:  # an advert and no more
        return []
    limit = min(pstdev(weight.values()) or most, most)
    chosen = [b for b in blocks if weight[b.path] >= limit]
    parents = {b.inside[:-1] for b in chosen}
    plain = any(not b.hinted for b in chosen)
    links: dict[tuple, list[int]] = defaultdict(list)
    for b in blocks:
        links[b.path].append(2 * b.linked - len(b.text))

    def belongs(b: Block) -> bool:
        if weight[b.path] >= limit:
            return not (plain and b.hinted)
        if len(links[b.path]) > 1 and sum(links[b.path]) > 0:
            return False
        for n in range(len(b.inside) - 1, -1, -1):
            if b.inside[n].hinted:
                return False
            if b.inside[:n] in parents and (all(e.tag in TEXTUAL for e in b.inside[n:]) or any(e.tag in ARTICLE for e in b.inside[:n])):
                return True
        return b.inside in parents  # text of the article's element itself

    return [b for b in blocks if belongs(b)]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, an empty line between them."""
    return "\n\n".join(b.text for b in choose_blocks(read_blocks(page or "")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url, text and n_chars.

    White space inside a block is one space. NULL and empty pages, and pages
    without an article, give an empty text. Repeated rows each give a row.
    """
    def start():
        return lambda rows: {"page_id": rows["page_id"], "url": rows["url"], "text": [main_text(h) for h in rows["html"]]}

    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return map_rows(pages, start, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
