"""Main text of web pages from their text-to-tag ratios.

The page goes once through the standard library's HTML parser, whose events
build lines: the text of one block element, the number of tags in it and the
containers it lies in.  Lines of an article have much text for few tags, menus
and link lists little.  The ratios are smoothed with a Gaussian along the page,
so a short paragraph between long ones counts with them, and split by a
threshold into two clusters, unless they are all alike.  The region is the
article that holds most text of the upper cluster, or else the innermost
container with all of it and nearly all other text.  Lines of links at its edges
are left out; its other lines make up the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyfold.llm.words import text_blocks

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr img".split())
# Elements that never hold main text, and those that hold none outside an article.
SKIPPED = frozenset("aside audio button canvas dialog footer head iframe menu nav noscript object script select "
                    "style svg template textarea title video".split())
SKIPPED_OUTSIDE = frozenset(["header"])
CONTAINERS = frozenset("article body div form html main section table td".split())
ARTICLE = frozenset(["article", "main"])
# Elements that may stand in a head; any other one ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 "
                           "h6 header hr main menu nav ol p pre section table ul".split())
# Words in an element's class, id or role that mark page furniture, and words that mark a wrapper of the whole text.
FURNITURE = frozenset("ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary "
                      "consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation "
                      "newsletter notice notices popup promo promoted related search share sharing sidebar social "
                      "sponsor sponsored subscribe toolbar widget".split())
WRAPPER = frozenset("article body content entry main page post story text wrapper".split())
# Before a furniture word these say what the page around it is like, as in has-sidebar.
ABOUT_PAGE = frozenset("has no with without".split())
# How a line of rights at the foot of a page begins.
RIGHTS = ("©", "(c)", "copyright")
SMOOTHING = 1.0
# Clusters whose means differ by less than this factor are one.
ALIKE = 3.0
# An article with this share of the upper cluster's text is the region; the only article needs less.
REGION_SHARE, ONLY_ARTICLE_SHARE = 0.75, 0.25
# Share of all text outside of links that a region without an article holds.
NEARLY_ALL = 0.95


@dataclass
class Line:
    """Text of one block, the tags in it and its containers from the page down."""

    text: str
    tags: int
    within: tuple[int, ...]
    linked: int     # characters of it in links
    headline: bool


def named_furniture(names: str) -> bool:
    """Whether an element's class names, id and role say that it is page furniture.

    A name is furniture by any of its words, as ``post-comments`` is.  Another
    name that only has words for a wrapper of the text outweighs it.
    """
    furniture = False
    for name in names.lower().split():
        words = "".join(c if c.isalnum() else " " for c in name).split()
        if words and WRAPPER.issuperset(words):
            return False
        furniture |= not FURNITURE.isdisjoint(words) and ABOUT_PAGE.isdisjoint(words)
    return furniture


class LineParser(HTMLParser):
    """Collects the lines of a page that lie outside page furniture."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool, int]] = []  # tag, whether its text is skipped, its number as a container
        self.pieces: list[str] = []
        self.tags = 0
        self.linked = 0
        self.in_link = False
        self.numbers = 0
        self.articles: set[int] = set()
        self.forms: dict[int, bool] = {}  # number of each form, and whether it holds an article

    def _end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append(Line(text, self.tags, tuple(number for _, _, number in self.open if number),
                                   self.linked, any(name == "h1" for name, _, _ in self.open)))
        self.pieces, self.tags, self.linked = [], 0, 0

    def _is_furniture(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        inside = any(name in ARTICLE for name, _, _ in self.open)
        if tag in SKIPPED or tag in SKIPPED_OUTSIDE and not inside:
            return True
        if tag in ARTICLE or tag in ("html", "body"):
            return False
        given = dict(attributes)
        return "hidden" in given or named_furniture(" ".join(given.get(k) or "" for k in ("class", "id", "role")))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            if tag == "br":
                self.pieces.append(" ")
            else:
                self._end_line()
                if tag in ENDS_PARAGRAPH and any(name == "p" for name, _, _ in self.open):
                    self._close("p")
        if tag == "body" or self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._close("head")
        self.tags += 1
        self.in_link |= tag == "a"
        if tag not in VOID:
            skipped = bool(self.open) and self.open[-1][1] or self._is_furniture(tag, attrs)
            self.numbers += 1
            self.open.append((tag, skipped, self.numbers if tag in CONTAINERS else 0))
            if tag in ARTICLE:
                self.articles.add(self.numbers)
            if tag == "form":
                self.forms[self.numbers] = False
            elif tag in ARTICLE and not skipped:
                self.forms.update((number, True) for name, _, number in self.open if name == "form")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        self.in_link &= tag != "a"
        self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` with all it holds.

        Inline tags don't close blocks, and only containers and skipped elements close containers left open in them.
        """
        through = False
        for k in range(len(self.open) - 1, -1, -1):
            name, skipped, _ = self.open[k]
            if name == tag:
                if not through or skipped and tag in SKIPPED | SKIPPED_OUTSIDE:
                    del self.open[k:]
                return
            through |= tag in INLINE and name not in INLINE or name in CONTAINERS and tag not in CONTAINERS

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._close("head")
        if not (self.open and self.open[-1][1]):
            self.pieces.append(data)
            self.linked += len(data.strip()) if self.in_link else 0

    def finish(self) -> list[Line]:
        """All lines but those of forms; a form with an article or most of the text is part of the page's frame."""
        self.close()
        self._end_line()
        held = dict.fromkeys(self.forms, 0)
        for line in self.lines:
            for form in held.keys() & set(line.within):
                held[form] += len(line.text)
        half = sum(len(line.text) for line in self.lines) / 2
        dropped = {form for form, size in held.items() if not self.forms[form] and size <= half}
        return [line for line in self.lines if dropped.isdisjoint(line.within)]


def smoothed(values: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    """Gaussian average along the lines; at the ends over the lines there are."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    middle = slice(reach, reach + len(values))
    return np.convolve(values, kernel)[middle] / np.convolve(np.ones(len(values)), kernel)[middle]


def split_threshold(values: np.ndarray) -> float:
    """The value midway between the means of the two clusters it separates; the least one if all are alike."""
    threshold = float(values.mean())
    for _ in range(50):
        low, high = values[values < threshold], values[values >= threshold]
        if not len(low) or not len(high):
            break
        moved = float(low.mean() + high.mean()) / 2
        if abs(moved - threshold) < 1e-9:
            break
        threshold = moved
    low, high = values[values < threshold], values[values >= threshold]
    if not len(low) or not len(high) or high.mean() < ALIKE * low.mean():
        return float(values.min())
    return threshold


def _region(lines: list[Line], content: np.ndarray, long: np.ndarray, articles: set[int]) -> int:
    """The number of the container with the main text, 0 for the whole page.

    ``content`` lines are in the upper cluster, ``long`` ones without their neighbours' help.
    """
    held: dict[int, int] = {}       # text of the upper cluster in each container
    unlinked: dict[int, int] = {}   # text outside of links
    needed: dict[int, int] = {}     # lines that a region has to hold
    total = rest = lasting = 0
    for line, chosen, alone in zip(lines, content, long):
        size, linked = len(line.text), _is_linked(line)
        must = (bool(alone) or line.headline) and not linked
        total += size * bool(chosen)
        rest += size * (not linked)
        lasting += must
        for container in line.within:
            held[container] = held.get(container, 0) + size * bool(chosen)
            unlinked[container] = unlinked.get(container, 0) + size * (not linked)
            needed[container] = needed.get(container, 0) + must
    # Containers are numbered in page order: the first of nested articles is the outermost, the last container the innermost.
    outermost = {next(c for c in line.within if c in articles) for line in lines if not articles.isdisjoint(line.within)}
    share = ONLY_ARTICLE_SHARE if len(outermost) == 1 else REGION_SHARE
    region = min((c for c in outermost if held[c] >= share * total), default=0)
    return region or max((c for c in held if needed[c] == lasting and unlinked[c] >= NEARLY_ALL * rest), default=0)


def _is_linked(line: Line) -> bool:
    return 2 * line.linked > len(line.text)


def _without_link_edges(lines: list[Line], long: np.ndarray) -> list[Line]:
    """``lines`` without the menus, link lists and lines of rights before and after the text."""
    def edge(n: int) -> bool:
        return _is_linked(lines[n]) or not long[n] and lines[n].text.lower().startswith(RIGHTS)
    first, last = 0, len(lines)
    while first < last and edge(first):
        first += 1
    while last > first and edge(last - 1):
        last -= 1
    return lines[first:last]


def main_text(html: str | None) -> str:
    """Main text of a page, its blocks joined by single spaces; empty for null and for pages without any."""
    parser = LineParser()
    parser.feed(html or "")
    lines = parser.finish()
    if not lines:
        return ""
    sizes = np.array([len(line.text) for line in lines])
    own = sizes / np.array([line.tags + 1 for line in lines])
    ratios = smoothed(own)
    threshold = split_threshold(ratios)
    # A long paragraph counts by itself, too, also beside short lines.
    content = np.maximum(own, ratios) >= threshold
    region = _region(lines, content, own >= threshold, parser.articles)
    chosen = np.array([not region or region in line.within for line in lines])
    kept = [line for line, inside in zip(lines, chosen) if inside]
    if region not in parser.articles:
        kept = _without_link_edges(kept, (own >= threshold)[chosen])
    return " ".join(line.text for line in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row; only those columns and ``html`` are read."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_blocks(batch["html"]):
                part = batch.slice(start, stop - start)
                texts = pa.array([main_text(html) for html in part["html"].to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return texts.selectExpr("page_id", "url", "text", "cast(length(text) as long) as n_chars")
