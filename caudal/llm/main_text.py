"""Finds the main text of web pages by scoring their element tree.

Each paragraph earns points for its length and commas, less the part of it that
lies in links, and passes them to its ancestors: all to the parent, half as many to
each next one above. The element that gathers most, after its own share of links is taken
off, holds the article; siblings belong to it unless they are mostly links. Elements
that say what they are (menus, adverts, forms, comments and the like, by tag,
role or class name) neither earn nor keep anything. A class name that says so only in
part, like ``notice-period``, halves what its text earns, but the text may stay.

Rows: null or empty html, and pages without any text outside such elements, give
an empty text. Unclosed and stray tags are mended the way browsers mend the
common cases. Repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.common import read_table

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on within a line; all others part words.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text.
DROPPED = frozenset("script style noscript template head title nav footer aside form button select option textarea input iframe object svg canvas audio video dialog menu".split())
# Roles that never do.
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
# Words in class names and ids that mark adverts, notices, menus, comments and other surroundings.
DROPPED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments comentarios disqus consent cookie cookies gdpr notice "
    "footer login masthead menu modal nav navbar navigation newsletter pager pagination paywall popup promo promoted related recommended replies respond "
    "share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar topbar widget".split()
)
# Words that go with them without saying anything about the content.
LAYOUT_NAMES = frozenset(
    "area bar block body bottom box button buttons col column container content fixed form global group header icon icons inner item items left links list main "
    "middle outer page panel posts primary right row secondary section site slot thread top unit wrap wrapper".split()
)
#: These end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
#: An open element of the key ends where one of these begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


class Element:
    __slots__ = ("tag", "parent", "block", "dropped", "linked", "in_article", "weight")

    def __init__(self, tag: str, parent: Element | None, named: float = 1.0) -> None:
        """``named`` is what its names leave of its text's points; without any left, the element is dropped."""
        self.tag, self.parent = tag, parent
        self.block: Element = parent.block if parent is not None and tag in INLINE else self
        self.dropped = not named or parent is not None and parent.dropped
        self.linked = tag == "a" or parent is not None and parent.linked
        self.in_article = tag in ("article", "main") or parent is not None and parent.in_article
        self.weight = min(named, parent.weight) if parent is not None else named

    def above(self):
        node = self.parent
        while node is not None:
            yield node
            node = node.parent


def _named(attributes: dict[str, str | None]) -> float:
    """1 for names of content, 0 for names of surroundings, 0.5 for those that hold words of both."""
    worth = 1.0
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = set(re.findall("[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
        if words & DROPPED_NAMES:
            worth = min(worth, 0.5 if words - DROPPED_NAMES - LAYOUT_NAMES else 0.0)
    return worth


def _worth(tag: str, attributes: dict[str, str | None], parent: Element) -> float:
    """What an element's tag, role and names leave of the points of its text."""
    if tag in DROPPED or (attributes.get("role") or "").lower() in DROPPED_ROLES or tag == "header" and not parent.in_article:
        return 0.0
    if "hidden" in attributes or (attributes.get("aria-hidden") or "").lower() == "true" or re.search(r"display\s*:\s*none", attributes.get("style") or "", re.I):
        return 0.0
    if tag in ("html", "body", "article", "main"):
        return float(tag != "article" or "comment" not in (attributes.get("class") or "").lower())
    return _named(attributes)


class Page(HTMLParser):
    """The tree of a page, as text runs in page order with the element that holds each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("#page", None)]
        self.tags = Counter[str]()  # of the open elements
        self.elements: list[Element] = []  # parents before children
        self.runs: list[tuple[Element, str]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self._end("p", {"table", "button", "td", "th"})
        for open_tag, followers in ENDED_BY.items():
            if tag in followers:
                self._end(open_tag, {"ul", "ol", "dl", "table", "select"})
        if tag not in VOID:
            self.open.append(Element(tag, self.open[-1], _worth(tag, dict(attrs), self.open[-1])))
            self.elements.append(self.open[-1])
            self.tags[tag] += 1
        elif tag != "wbr":
            self.runs.append((self.open[-1], " "))

    def handle_endtag(self, tag: str) -> None:
        self._end(tag, {"table"} if tag in ENDED_BY or tag == "p" else set())

    def _end(self, tag: str, within: set[str]) -> None:
        if not self.tags[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.tags.subtract(x.tag for x in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].dropped:
            self.runs.append((self.open[-1], data))


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by single spaces."""
    page = Page()
    page.feed(html or "")
    page.close()
    runs = [(node, text) for node, text in page.runs if not node.dropped]
    length: dict[Element, int] = defaultdict(int)
    links: dict[Element, int] = defaultdict(int)
    commas: dict[Element, int] = defaultdict(int)
    for node, text in runs:
        n = len(text) - text.count(" ")
        length[node.block] += n
        links[node.block] += n * node.linked
        commas[node.block] += text.count(",")
    # one walk from the leaves up passes on points and lengths
    points: dict[Element, float] = defaultdict(float)
    inside: dict[Element, list[int]] = defaultdict(lambda: [0, 0])
    for node in reversed(page.elements):
        n = length.get(node, 0)
        earned = node.weight * (1 + n / 100 + commas[node]) * (1 - links[node] / n) if n else 0.0
        held = inside.get(node, (0, 0))
        if n + held[0]:
            points[node.parent] += earned + points.get(node, 0.0) / 2
            inside[node.parent][0] += n + held[0]
            inside[node.parent][1] += links[node] + held[1]
    scores = {node: p * (1 - inside[node][1] / inside[node][0]) for node, p in points.items() if node.tag != "#page"}
    if not scores:
        return " ".join("".join(text for _, text in runs).split())
    best = max(scores, key=scores.__getitem__)
    best = next((x for x in (best, *best.above()) if x.tag in ("article", "main")), best)
    # the container itself, and what stands beside it unless most of it is links
    kept = {best}
    if best.tag not in ("article", "main", "body", "html"):
        beside = {x for x in (*length, *inside) if x.parent is best.parent}
        kept |= {x for x in beside if 2 * (links[x] + inside[x][1]) < length[x] + inside[x][0]}
    for node in page.elements:
        if node.parent in kept:
            kept.add(node)

    parts, last = [], None
    for node, text in runs:
        if node.block in kept:
            parts.append(text if node.block is last else f" {text}")
            last = node.block
    return " ".join("".join(parts).split())


def extracted_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
