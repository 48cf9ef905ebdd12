"""Main text of web pages.

The standard library's parser streams the events of a page into lines, one
per block element.  Parts that are never article text (menus, comments, scripts
and so on) are left out as they pass, known by element or by the words of
their class, id or role.  Forms and parts named like a sidebar or an advert
may also wrap the whole page: an article inside them counts in full, and they
are left out only where enough text lies outside them.  Each line then has a text-to-tag ratio;
the ratios are smoothed with a Gaussian, and a threshold splits lines into
content and the rest.  The content regions are the runs between content
lines, and reach over the headings, paragraphs and lists that share a
container with one, so short ones stay before, amid and after long ones.

Where a page marks its article, the ratios of those lines count as full and
nothing inside is lost.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
tfoot th thead tr ul""".split())
SKIPPED = frozenset("""nav footer aside script style title noscript template iframe object svg canvas button select
textarea dialog menu audio video math""".split())
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
#: Words in a class or id that mark a part beside the article.
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|adsense|banner|sponsor(?:ed)?|promo(?:tion)?s?|nav|navbar|navigation|"
    r"menu|breadcrumbs?|sidebar|side|aside|widget|footer|masthead|site-?header|page-?header|topbar|cookies?|consent|gdpr|"
    r"notices?|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|"
    r"comments?|comment-?list|disqus|replies|respond|search|pagination|pager|toolbar)(?:$|[\s_-])", re.I)
#: Those of them that never wrap the article: navigation, asides and comments.
CLOSED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|toolbar|related|recommended|aside|comments?|"
    r"comment-?list|disqus|replies|respond)(?:$|[\s_-])|(?:^|\s)sidebar(?:$|\s)", re.I)
#: Words that may stand beside those in the name of a part within an article; with any other word, as in
#: ``share-price`` or ``related-work``, the name is about the article's own subject.
PART_WORDS = frozenset("""area articles bar block bottom box button buttons container content form icons inner item items left link
links list main module outer panel post posts right section slot text title top unit wrap wrapper""".split())
#: Names that tell what an element holds, not what it is.
_HOLDS = re.compile(r"(?:^|(?<=\s))(?:has|with|no)-\S+", re.I)
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks of running text; the other blocks contain them.
PROSE = HEADINGS | frozenset("p ul ol li dl dt dd blockquote pre figure figcaption address hr".split())
#: Start tags that end an open element of these kinds, as their end tags may be left out.
_CLOSED_BY = {"p": BLOCK, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
              "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "head": {"body"}}


def _names_part(value: str) -> bool:
    """Whether a class or id inside an article names a part beside it."""
    names = [re.split("[-_]+", name.lower().strip("-_")) for name in value.split()]
    return any(any(map(SKIPPED_NAMES.search, words)) and all(w in PART_WORDS or w.isdigit() or SKIPPED_NAMES.search(w) for w in words)
               for words in names)


class _Inside(NamedTuple):
    """What a place in the page stands in."""

    block: str  # the nearest block element
    container: int  # number of the nearest block that is no running text
    around: int  # and of the next one


class _Line(NamedTuple):
    text: str
    tags: int
    in_article: bool
    beside: int  # forms and parts beside the article around it, up to the nearest article
    prose: bool  # a heading, a paragraph, or other running text that is not mostly links
    container: int
    around: int  # the container of a text that stands in no paragraph counts as one itself; this is the next


class _Part:
    """An article, or a part that may be left out, with the line that is being read in it."""

    def __init__(self, depth: int, in_article: bool = False, beside: int = 0, closed: bool = False) -> None:
        self.depth, self.in_article, self.beside, self.closed = depth, in_article, beside, closed
        self.text: list[str] = []
        self.tags = 0
        self.linked = 0  # characters in links


class _Lines(HTMLParser):
    """Collects a line for each block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.open: list[str] = []
        self.inside = [_Inside("", -1, -1)]  # the page, then each open element
        self.times: Counter[str] = Counter()  # how often each tag is open
        self.elements = 0
        self.parts = [_Part(-1)]

    def end_line(self) -> None:
        part = self.parts[-1]
        text = " ".join("".join(part.text).split())
        if text:
            own, container, around = self.inside[-1]
            prose = own in HEADINGS or own == "p" or own in PROSE and 2 * part.linked < len(text)
            self.lines.append(_Line(text, part.tags, part.in_article, part.beside, prose, container,
                                    container if own in PROSE else around))
            part.tags = 0
        part.text, part.linked = [], 0

    def _pop_to(self, depth: int) -> None:
        while self.parts[-1].depth >= depth:
            self.end_line()
            self.parts.pop()
        self.times.subtract(self.open[depth:])
        del self.open[depth:], self.inside[depth + 1:]

    def _part(self, tag: str, attrs: list[tuple[str, str | None]]) -> _Part | None:
        """The part that this element begins, if any."""
        around, depth = self.parts[-1], len(self.open)
        closed = _Part(depth, closed=True)
        if tag in SKIPPED or tag == "header" and not around.in_article:
            return closed
        if tag in ARTICLE:
            return _Part(depth, in_article=True) if around.beside or not around.in_article else None
        if tag in ("html", "body"):
            return None
        beside = tag == "form"
        for name, value in attrs:
            role = (value or "").lower() if name == "role" else ""
            if name == "hidden" or role in SKIPPED_ROLES:
                return closed
            if role == "form":
                beside = True
            if name in ("class", "id") and value and SKIPPED_NAMES.search(value) and not (
                    around.in_article and (tag in HEADINGS or not _names_part(value))):
                if CLOSED_NAMES.search(_HOLDS.sub("", value)):
                    return closed
                beside = True
        return _Part(depth, around.in_article, around.beside + 1) if beside else None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and tag in _CLOSED_BY.get(self.open[-1], ()):
            self.end_line()
            self._pop_to(len(self.open) - 1)
        elif tag in BLOCK and "p" in self.open[-4:]:  # inline elements left open inside a paragraph
            depth = len(self.open) - 1 - self.open[::-1].index("p")
            if not any(x in BLOCK or x in SKIPPED for x in self.open[depth + 1:]):
                self.end_line()
                self._pop_to(depth)
        part = self.parts[-1]
        if not part.closed:
            part.tags += 1
            if tag in BLOCK:
                self.end_line()
            elif tag == "br":
                part.text.append(" ")
        if tag in VOID:
            return
        if not part.closed and (inner := self._part(tag, attrs)):
            self.parts.append(inner)
        self.open.append(tag)
        self.times[tag] += 1
        around = self.inside[-1]
        if tag in BLOCK:
            around = _Inside(tag, *(around[1:] if tag in PROSE else (self.elements, around.container)))
        self.inside.append(around)
        self.elements += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash has no meaning in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.end_line()
        if self.times[tag]:
            depth = len(self.open) - 1
            while self.open[depth] != tag:
                depth -= 1
            self._pop_to(depth)

    def handle_data(self, data: str) -> None:
        part = self.parts[-1]
        if not part.closed:
            part.text.append(data)
            if "a" in self.open[-3:]:
                part.linked += len(data)

    def close(self) -> None:
        super().close()
        self._pop_to(0)
        self.end_line()


def open_lines(lines: list[_Line], least: float = 0.1) -> list[_Line]:
    """The lines of the articles, or of the page if it marks none, without the parts beside them.

    Where less than ``least`` of the text lies outside such parts, they wrap
    the page, and the next ones inside them are left out instead.
    """
    lines = [x for x in lines if x.in_article] or lines
    whole = sum(len(x.text) for x in lines)
    for beside in sorted({x.beside for x in lines}):
        outer = [x for x in lines if x.beside <= beside]
        if sum(len(x.text) for x in outer) >= least * whole:
            return outer
    return lines


def smooth(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing over the neighbours on both sides."""
    reach = np.arange(-int(3 * sigma), int(3 * sigma) + 1)
    kernel = np.exp(-(reach ** 2) / (2 * sigma ** 2))
    padded = np.pad(values, len(reach) // 2, mode="edge")
    return np.convolve(padded, kernel / kernel.sum(), mode="valid")


def content_lines(lines: list[_Line], share: float = 0.5, gap: int = 2) -> np.ndarray:
    """Which lines belong to content regions.

    Lines of a marked article are content, and then no others.  Otherwise a
    line is content from ``share`` standard deviations of the smoothed ratios
    on.  So is the running text in the container of a paragraph that reaches
    this by its own ratio, and up to ``gap`` lines between two such lines.
    """
    marked = np.array([x.in_article for x in lines], bool)
    if marked.any() or not lines:
        return marked
    ratios = np.array([len(x.text) / max(x.tags, 1) for x in lines])
    level = smooth(ratios)
    limit = min(share * level.std(), level.max())
    keep = level >= limit
    sure = [x for x, near, own in zip(lines, keep, ratios) if near and own >= limit]
    holders = {x.container for x in sure} | {x.around for x in sure}
    keep |= np.array([x.prose and x.container in holders for x in lines])
    at = np.flatnonzero(keep)
    for a, b in zip(at, at[1:]):
        if b - a <= gap + 1:
            keep[a:b] = True
    return keep


def main_text(html: str | None) -> str:
    """The article text of one page, a line per block; empty for null or where there is none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    lines = open_lines(parser.lines)
    return "\n".join(x.text for x, kept in zip(lines, content_lines(lines)) if kept)


def extract_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in ``name``, which takes the place of ``html``.

    Each page is read whole, where it lies.  A column already called ``name``
    is replaced; all others stay.
    """
    source = pages.drop(*({name} - {html})).withColumn(html, F.col(html).cast("string"))
    place = source.columns.index(html)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(x.as_py()) for x in batch.column(place)), pa.string())
            columns = [texts if i == place else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [name if c == html else c for c in source.columns]
    return source.mapInArrow(run, source.withColumnRenamed(html, name).schema)
