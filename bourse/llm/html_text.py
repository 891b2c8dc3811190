"""Main text of web pages by tag-path ratios.

Every text node has a path of tags from the root. Article paragraphs share a
path, which gathers much text and punctuation on few nodes, while menus and
notices have short nodes. Both ratios are taken per path, smoothed over
neighbouring nodes, multiplied and compared with a threshold. The nodes above
it point out the element that holds the article. Its text is returned whole,
except for parts that the markup itself declares to be something else. Where it
only suggests so, by a form or a word such as "share" in "share-price", the ratios
decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCK = frozenset("""address article aside blockquote body caption dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that never hold article text.
ASIDE_TAGS = frozenset("""aside button datalist dialog embed footer head iframe label menu nav noscript object script
    select style svg template textarea title""".split())
ASIDE_ROLES = frozenset("""alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
    toolbar""".split())
#: First or last word of a class or id that marks something beside the article.
ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo promoted promotion recommended related replies respond share sharing sidebar signup
    social sponsor sponsored subscribe subscription toolbar widget widgets""".split())
#: Words that say nothing of a part's subject, so that an aside word beside them is meant as such.
PART_WORDS = frozenset("""area article bar block blog body bottom box button buttons card container content count floating footer
    form global group header holder icons inline inner item items label left link links list main message outer overlay
    page panel post posts reader readers right row section site slot sticky text title tools top unit user users wrap wrapper
    zone""".split())
#: Elements that may stand in a page's head; any other ends it.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
#: An opening tag of the second kind ends an open element of the first.
CLOSED_BY = {"p": BLOCK, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
             "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
             "option": frozenset(["option"])}
#: Elements that an unclosed paragraph, item or cell inside them does not end.
SCOPES = frozenset("article aside blockquote body div footer form header main nav noscript ol section table template ul".split())

NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?、。，！？]")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Element:
    """An element: its place in the tree, its tag path and whether it lies beside the article.

    ``aside`` is True, False or None, if the markup leaves it in doubt. ``doubt`` is the
    nearest element in doubt, from this one outwards.
    """

    __slots__ = ("aside", "depth", "doubt", "end", "heading", "parent", "path", "start", "tag")

    def __init__(self, tag: str, parent: Element | None, path: int, aside: bool | None, start: int):
        self.tag, self.parent, self.path, self.aside = tag, parent, path, aside
        self.doubt = self if aside is None else parent.doubt if parent else None
        self.depth = parent.depth + 1 if parent else 0
        self.heading = tag in HEADINGS or bool(parent and parent.heading)
        self.start, self.end = start, float("inf")  # numbers of the elements opened before it and before its end

    def within(self, outer: Element) -> bool:
        return outer.start <= self.start < outer.end


def is_aside(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool | None:
    """Whether the markup declares an element to be something beside the article; None if it only suggests so."""
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main"):
        return False
    found = None if tag == "form" else False
    for name, value in attrs:
        if name == "hidden" or name == "style" and HIDDEN.search(value or ""):
            return True
        if name == "role" and (value or "").lower() in ASIDE_ROLES:
            return True
        if name in ("class", "id"):
            for one in (value or "").split():
                words = [w.lower() for w in NAME_WORDS.findall(one)]
                if words and (words[0] in ASIDE_WORDS or words[-1] in ASIDE_WORDS and words[0] not in ("has", "no", "with")):
                    if all(w in ASIDE_WORDS or w in PART_WORDS for w in words):
                        return True
                    found = None
    return found


class TextNodes(HTMLParser):
    """Collects the text nodes of a page, each with its element and block number."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.paths: dict[tuple[int, str], int] = {}
        self.at = Element("", None, 0, False, 0)
        self.opened = 1
        self.articles = 0
        self.block = 0
        self.nodes: list[tuple[Element, int, str]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br":
                self.nodes.append((self.at, self.block, "\n"))
            self.block += tag in BLOCK
            return
        if self.at.tag == "head" and tag not in HEAD_TAGS:
            self.leave(self.at)
        open_one = self.at
        while open_one.parent and open_one.tag not in SCOPES:
            if tag in CLOSED_BY.get(open_one.tag, ()):
                self.leave(open_one)
                break
            open_one = open_one.parent
        path = self.paths.setdefault((self.at.path, tag), len(self.paths) + 1)
        self.at = Element(tag, self.at, path, self.at.aside is True or is_aside(tag, attrs, self.articles > 0), self.opened)
        self.opened += 1
        self.articles += tag in ("article", "main")
        self.block += tag in BLOCK

    def leave(self, element: Element) -> None:
        """Close ``element`` and everything open inside it."""
        while self.at is not element.parent:
            self.articles -= self.at.tag in ("article", "main")
            self.block += self.at.tag in BLOCK
            self.at.end = self.opened
            self.at = self.at.parent

    def handle_endtag(self, tag: str) -> None:
        element = self.at
        while element.parent:
            if element.tag == tag:
                self.leave(element)
                return
            if element.tag in SCOPES and tag not in SCOPES:
                return
            element = element.parent

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self.leave(self.at)
        if self.at.aside is not True:
            self.nodes.append((self.at, self.block, data))


def smoothed(values: np.ndarray, radius: int) -> np.ndarray:
    """Gaussian mean over neighbouring nodes."""
    weights = np.exp(-0.5 * np.arange(-radius, radius + 1.0) ** 2)
    total = np.convolve(values, weights)[radius:radius + len(values)]
    return total / np.convolve(np.ones(len(values)), weights)[radius:radius + len(values)]


def path_scores(paths: np.ndarray, lengths: np.ndarray, marks: np.ndarray, radius: int) -> np.ndarray:
    """Each node's fused ratio: text length times punctuation per node of its path, both smoothed."""
    _, which = np.unique(paths, return_inverse=True)
    nodes = np.bincount(which)
    return smoothed((np.bincount(which, lengths) / nodes)[which], radius) * (
        1 + smoothed((np.bincount(which, marks) / nodes)[which], radius))


def high_ratios(nodes: list[tuple[Element, int, str]], radius: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """The nodes' text lengths, and whether their tag-path ratios are above the threshold."""
    lengths = np.array([len(text) for _, _, text in nodes], float)
    marks = np.array([len(PUNCTUATION.findall(text)) for _, _, text in nodes], float)
    scores = path_scores(np.array([e.path for e, _, _ in nodes]), lengths, marks, radius)
    return lengths, scores >= min(scores.std(), scores.max())


def without_asides(nodes: list[tuple[Element, int, str]]) -> list[tuple[Element, int, str]]:
    """The nodes outside those elements in doubt that the ratios speak against.

    An element in doubt stays if most of its text has high ratios, and a form only if it
    also holds most of all such text on the page.
    """
    if not any(e.doubt for e, _, _ in nodes):
        return nodes
    filled = [n for n in nodes if n[2].strip()]
    lengths, high = high_ratios(filled, radius=0)  # a short link doesn't gain from the paragraph beside it
    inside: dict[Element, np.ndarray] = {}
    for (element, _, _), length, good in zip(filled, lengths, high, strict=True):
        doubt = element.doubt
        while doubt:
            inside[doubt] = inside.get(doubt, np.zeros(2)) + (length, length * good)
            doubt = doubt.parent.doubt
    enough = lengths[high].sum() / 2
    gone = {e for e, (every, good) in inside.items() if good <= every / 2 or e.tag == "form" and good <= enough}

    def stays(element: Element) -> bool:
        doubt = element.doubt
        while doubt and doubt not in gone:
            doubt = doubt.parent.doubt
        return doubt is None

    return [n for n in nodes if stays(n[0])]


def article_element(nodes: list[tuple[Element, int, str]], share: float = 0.7) -> Element:
    """The element that holds the article, found from the nodes with high tag-path ratios.

    It is the deepest one with ``share`` of their text, or the article element
    around that. Without one it grows to its parent as long as that adds only
    headings and further nodes with high ratios.
    """
    lengths, chosen = high_ratios(nodes)
    weights: dict[Element, float] = {}
    for k in np.flatnonzero(chosen):
        element = nodes[k][0]
        new = element not in weights
        weights[element] = weights.get(element, 0.0) + lengths[k]
        while new and element.parent:
            element = element.parent
            new = element not in weights
            weights.setdefault(element, 0.0)
    deepest_first = sorted(weights, key=lambda e: -e.depth)
    for element in deepest_first:
        if element.parent:
            weights[element.parent] += weights[element]
    best = next(e for e in deepest_first if weights[e] >= share * lengths[chosen].sum())
    around = best
    while around:
        if around.tag in ("article", "main"):
            return around
        around = around.parent
    first = next(k for k, (e, _, _) in enumerate(nodes) if e.within(best))
    end = first
    while best.parent and best.tag not in ("body", "html"):
        outer, low = best.parent, first
        while low and nodes[low - 1][0].within(outer):
            low -= 1
        high = end
        while high < len(nodes) and nodes[high][0].within(outer):
            high += 1
        added = [k for k in (*range(low, first), *range(end, high)) if not nodes[k][0].within(best)]
        if not all(chosen[k] or nodes[k][0].heading for k in added):
            break
        best, first, end = outer, low, high
    return best


def main_text(html: str | None) -> str:
    """The article text of a page: one line per block, blocks two line ends apart.

    Character references are decoded and white space inside a block is one
    space. Null, empty and text-free pages give an empty string. A comment that
    is never closed doesn't hide what follows: only its mark is dropped.
    """
    if not html:
        return ""
    page = TextNodes()
    closed, end, rest = html.rpartition("-->")
    page.feed(closed + end + rest.replace("<!--", ""))
    page.close()
    nodes = without_asides(page.nodes)
    if not any(text.strip() for _, _, text in nodes):
        return ""
    article = article_element([n for n in nodes if n[2].strip()])
    blocks: dict[int, list[str]] = {}
    for element, block, text in nodes:
        if element.within(article):
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text``, the main text, of every page; further columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string")
