"""Main text of web pages from text-to-tag ratios.

A streaming parser turns a page into lines, one per block element, each with
its length and number of tags.  Smoothed over neighbouring lines, the ratio of
the two is high in running text and low in menus and lists of links.  Lines
above a threshold locate the article: an <article> or <main> that holds most of
them, or else the smallest container of them all.  All its lines are kept, apart
from menus, scripts and the like.  Classes and ids that name another part of a
page (adverts, notices) are hints: such a part goes if its ratio is low.  Forms and
reader comments go unless the article is inside them.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr br".split()
)
MAIN = {"article", "main"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Parts of a text, which never hold a whole article.
PARTS = HEADINGS | set("p li dt dd ul ol dl blockquote pre figure figcaption address table caption thead tbody tfoot tr td th".split())
OTHER = set(
    "head script style noscript template nav footer aside menu button select option textarea iframe object svg "
    "canvas audio video dialog".split()
)
CLOSES_P = set(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr main menu nav ol p pre section table ul".split()
)
SAME_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Words in a class, id or role that may name a part of a page other than its article.
OTHER_NAMES = set(
    "ad ads adv advert adverts advertisement adsense sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination pager sidebar aside footer masthead toolbar cookie cookies consent gdpr notice notices "
    "alert popup modal overlay dialog comment comments disqus respond replies reply discussion share sharing social related "
    "recommended newsletter subscribe subscription signup login search widget contentinfo complementary".split()
)
COMMENT_NAMES = set("comment comments disqus respond replies".split())
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Line:
    text: str
    tags: int
    linked: int
    within: tuple[int, ...]
    containers: int  # so many of these, from the outermost, can hold an article
    heading: bool
    paragraph: bool


@dataclass
class Open:
    tag: str
    number: int
    other: bool
    main: bool


def names_other(tag: str, attrs: list[tuple[str, str | None]], in_main: bool) -> bool:
    """Whether an element is, by its tag, role or being hidden, not part of an article."""
    if tag in OTHER or tag == "header" and not in_main:
        return True
    if tag in MAIN or tag in ("html", "body"):
        return False
    for key, value in attrs:
        if key == "hidden" or key == "aria-hidden" and value == "true":
            return True
        if key == "style" and value and re.search(r"display\s*:\s*none", value, re.IGNORECASE):
            return True
        if key == "role" and has_other_name(value):
            return True
    return False


def has_other_name(value: str | None, names: set[str] = OTHER_NAMES) -> bool:
    return bool(value) and not names.isdisjoint(x.lower() for x in NAME.findall(value))


class LineParser(HTMLParser):
    """Collects the lines of a page while it is fed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[Open] = []
        self.mains: set[int] = set()
        self.hinted: set[int] = set()  # blocks whose class or id names another part of a page
        self.asides: set[int] = set()  # forms and reader comments: not part of an article unless they hold all of it
        self.pieces: list[str] = []
        self.tags = self.linked = self.count = 0

    def end_line(self):
        text = " ".join("".join(self.pieces).split())
        if text:
            blocks = [x for x in self.open if x.tag not in INLINE]
            containers = next((k for k, x in enumerate(blocks) if x.tag in PARTS), len(blocks))
            self.lines.append(Line(text, self.tags, self.linked, tuple(x.number for x in blocks), containers, any(x.tag in HEADINGS for x in blocks), any(x.tag == "p" for x in blocks)))
        self.pieces, self.tags, self.linked = [], 0, 0

    def close_to(self, depth: int):
        if any(x.tag not in INLINE for x in self.open[depth:]):
            self.end_line()
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P or tag in SAME_CLOSES:
            closed = SAME_CLOSES.get(tag, {"p"})
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth].tag in closed:
                    self.close_to(depth)
                    break
                if self.open[depth].tag not in INLINE:
                    break
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        outer = self.open[-1] if self.open else Open("", 0, False, False)
        self.count += 1
        self.open.append(Open(tag, self.count, outer.other or names_other(tag, attrs, outer.main), outer.main or tag in MAIN))
        if tag in MAIN:
            self.mains.add(self.count)
        elif tag not in INLINE and tag not in HEADINGS and tag not in ("html", "body") and any(k in ("class", "id") and has_other_name(v) for k, v in attrs):
            self.hinted.add(self.count)
            if any(k in ("class", "id") and has_other_name(v, COMMENT_NAMES) for k, v in attrs):
                self.asides.add(self.count)
        if tag == "form":
            self.asides.add(self.count)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag == tag:
                self.close_to(depth)
                return
            if tag in INLINE and self.open[depth].tag not in INLINE:
                return

    def handle_data(self, data):
        if not (self.open and self.open[-1].other):
            self.pieces.append(data)
            if any(x.tag == "a" for x in self.open[-4:]):
                self.linked += len(data.strip())


def smoothed(ratios: np.ndarray, radius: int = 2) -> np.ndarray:
    """Ratios averaged with Gaussian weights over ``radius`` lines on either side."""
    weights = np.exp(-0.5 * (np.arange(-radius, radius + 1) / (radius / 2 or 1)) ** 2)
    return np.convolve(np.pad(ratios, radius, mode="edge"), weights / weights.sum(), "valid")


def text_ratios(lines: list[Line]) -> tuple[np.ndarray, float]:
    """Smoothed text-to-tag ratios of lines, links not counted as text, and the threshold of running text."""
    ratios = smoothed(np.array([(len(x.text) - x.linked) / max(x.tags, 1) for x in lines]))
    return ratios, min(ratios.std(), ratios.max())


def other_parts(lines: list[Line], hinted: set[int], mains: set[int]) -> tuple[set[int], set[int]]:
    """Hinted elements that aren't running text either, and those that are.

    Elements around an <article> or <main> are neither.  Those with a heading
    go only if they are mostly links.
    """
    _, threshold = text_ratios(lines)
    inside: dict[int, list[Line]] = {}
    around = set()
    for line in lines:
        for k, number in enumerate(line.within):
            if number in hinted:
                inside.setdefault(number, []).append(line)
                if not mains.isdisjoint(line.within[k + 1 :]):
                    around.add(number)
    low = set()
    for number, own in inside.items():
        size, linked = sum(len(x.text) for x in own), sum(x.linked for x in own)
        if 2 * linked > size or not any(x.heading for x in own) and (size - linked) / max(sum(x.tags for x in own), 1) < threshold:
            low.add(number)
    return low - around, inside.keys() - low - around


def without_asides(lines: list[Line], asides: set[int], mains: set[int]) -> list[Line]:
    """Lines outside forms and reader comments; those that hold an <article> or <main>, or half of the text, stay."""
    sizes: dict[int, int] = {}
    around = set()
    for line in lines:
        for k, number in enumerate(line.within):
            if number in asides:
                sizes[number] = sizes.get(number, 0) + len(line.text)
                if not mains.isdisjoint(line.within[k + 1 :]):
                    around.add(number)
    half = sum(len(x.text) for x in lines) / 2
    gone = {number for number, size in sizes.items() if size < half} - around
    return [x for x in lines if gone.isdisjoint(x.within)]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    mains, doubtful = parser.mains, set()
    lines = without_asides(parser.lines, parser.asides, mains) if parser.asides else parser.lines
    if lines and parser.hinted:
        low, doubtful = other_parts(lines, parser.hinted, mains)
        lines = [x for x in lines if low.isdisjoint(x.within)] or lines
    if not lines:
        return ""
    ratios, threshold = text_ratios(lines)
    content = [(x, len(x.text) * ratio) for x, ratio in zip(lines, ratios) if ratio >= threshold]
    # Running text under a doubtful name locates the article only if it outweighs all other text,
    # and not without a heading beside an <article> or <main> that has one.
    sure = [(x, w) for x, w in content if doubtful.isdisjoint(x.within) or not mains.isdisjoint(x.within)]
    titled = any(x.heading and not mains.isdisjoint(x.within) for x, _ in sure)
    untitled = not any(x.heading and not doubtful.isdisjoint(x.within) and mains.isdisjoint(x.within) for x in lines)
    if titled and untitled or 2 * sum(w for _, w in sure) >= sum(w for _, w in content):
        content = sure or content
    weight: dict[int, int] = {}
    for line, _ in content:
        for number in mains.intersection(line.within):
            weight[number] = weight.get(number, 0) + len(line.text)
    region = max(weight, key=lambda n: (weight[n], n), default=0)
    if region and 2 * weight[region] >= sum(len(x.text) for x, _ in content):
        return "\n".join(x.text for x in lines if region in x.within)
    shared = set.intersection(*(set(x.within[: x.containers]) for x, _ in content))
    region = max(shared, default=0)
    return "\n".join(x.text for x in lines if (not region or region in x.within) and (x.paragraph or 2 * x.linked <= len(x.text)))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; NULL, empty and text-free pages have empty text."""

    def run(batches):
        for b in batches:
            texts = [main_text(x.as_py()) for x in b.column(2)]
            columns = [b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    wanted = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return wanted.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def html_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every row of the pages table."""
    return extract_pages(spark.read.parquet(os.path.join(base_dir, "pages.parquet")))
