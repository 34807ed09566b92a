"""Main text of web pages, found by how much text and how few tags their lines hold.

A page is read once as parser events. Each block element starts a line; a line's score is
its text length per tag. Scores are smoothed along the page with a Gaussian kernel, so
that a short paragraph between long ones stays high and a lone sentence among links stays
low, and a threshold parts the lines into content and surroundings. The article is every
``article`` or ``main`` element that holds more than short links, but for link lists that
score low. On pages without one it is the lines from the first content line to the last, and
those next to them up to a line of links, since an article can begin and end with short lines.

Names such as ``share`` in an element's class or id mark what is no article. Inside an article
a name counts at once only if it stands alone: ``related-work`` may be a chapter, so the score
of its text decides. A marked element that never ends marks nothing, and a form that holds most
of the text is the page itself.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.tables import with_python

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tr ul".split()
)
# Elements that never hold article text, and words in class, id or role that mark others.
SKIPPED = frozenset(
    "head nav footer aside menu dialog script style noscript template iframe object svg button select textarea".split()
)
MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header masthead menu nav navbar navigation newsletter notice notices popup promo related "
    "replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
REMARKS = frozenset("comment comments disqus replies".split())  # readers', whatever else the name says
REGIONS = frozenset(("article", "main"))
UNMARKED = REGIONS | {"html", "body"}  # their classes tell of the whole page, such as that it has a sidebar
TEXTUAL = frozenset("h1 h2 h3 h4 h5 h6 p span a b i em strong".split())  # often named after what they say
UNENDED = frozenset("p li dt dd tr td th thead tbody option".split())  # may end without an end tag
SPLIT = re.compile("[^a-z0-9]+")
TAG = re.compile("<[A-Za-z/!?]")
COMMENT_END = re.compile("--!?>")


@dataclass
class Place:
    """What holds for the text at some point of the page."""

    region: int = 0  # number of the outermost article or main element around it; 0 outside
    skipped: bool = False
    linked: bool = False
    form: bool = False
    doubtful: int = 0  # number of the element around it whose name may mark it; 0 outside


@dataclass
class Line:
    place: Place
    words: list[str]
    tags: int = 1
    linked: int = 0  # characters of its text in links


class _Lines(HTMLParser):
    """Collects a page's lines; skipped elements leave only their tags.

    ``endless`` has the numbers of elements that an earlier reading found without an end.
    """

    def __init__(self, endless: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Place, int]] = []  # name, what holds inside, number if it is marked itself
        self.names: Counter[str] = Counter()  # of open elements
        self.lines, self.regions, self.elements = [Line(Place(), [])], 0, 0
        self.ignored, self.endless = endless, set()

    @property
    def _place(self) -> Place:
        return self.open[-1][1] if self.open else Place()

    def read(self, html: str) -> _Lines:
        end = html.rfind(">") + 1  # a tag that begins behind it never ends
        tag = TAG.search(html, end)
        self.feed(html[: tag.start()] if tag else html)
        self.close()
        self._end(0)
        return self

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def parse_comment(self, i, report=1):
        end = COMMENT_END.search(self.rawdata, i + 2)
        return end.end() if end else len(self.rawdata)

    def _tag(self, name: str) -> None:
        if name in BLOCKS:
            self.lines.append(Line(self._place, []))
        else:
            self.lines[-1].tags += 1
            if name in ("br", "td", "th"):
                self.lines[-1].words.append(" ")

    def _mark(self, name: str, attrs, inside: bool) -> tuple[bool, bool]:
        """Whether an element's names mark it, and whether they may."""
        names = [v.lower() for k, v in attrs if k in ("class", "id", "role") and v]
        parts = set(SPLIT.split(" ".join(names)))
        if name in UNMARKED or not parts & MARKS:
            return False, False
        if not inside:
            return True, False
        whole = set(" ".join(names).split()) & MARKS - {"header"}
        return bool(whole or parts & REMARKS and name not in TEXTUAL), name not in TEXTUAL and parts & MARKS != {"header"}

    def handle_starttag(self, name, attrs):
        if name in VOID:
            return self._tag(name)
        if name in ("p", "li") and self.open and name in (top := [n for n, *_ in self.open[-3:]]):
            if not BLOCKS & set(top[top.index(name) + 1 :]):  # an element left open ends where the next one starts
                self._close(name)
        self.elements += 1
        around = self._place
        marked, doubtful = self._mark(name, attrs, bool(around.region))
        marked &= self.elements not in self.ignored
        skipped = around.skipped or name in SKIPPED or marked or name == "header" and not around.region
        region = around.region
        opens = name in REGIONS and not region and not skipped
        if opens:
            self.regions += 1
            region = self.regions
        inside = Place(
            region, skipped, name == "a" or around.linked, (name == "form" or around.form) and not opens,
            around.doubtful or (self.elements if doubtful else 0),
        )
        self.open.append((name, inside, self.elements if marked and name not in UNENDED else 0))
        self.names[name] += 1
        self._tag(name)

    def handle_startendtag(self, name, attrs):
        self._tag(name)

    def _end(self, at: int) -> None:
        """Ends the open elements from ``at`` on; those that are marked have no end of their own."""
        self.names.subtract(name for name, *_ in self.open[at:])
        self.endless.update(number for *_, number in self.open[at:] if number)
        del self.open[at:]

    def _close(self, name: str) -> None:
        if self.names[name] > 0:
            at = next(at for at in range(len(self.open) - 1, -1, -1) if self.open[at][0] == name)
            self._end(at + 1)
            self.names[self.open.pop()[0]] -= 1

    def handle_endtag(self, name):
        self._close(name)
        self._tag(name)

    def handle_data(self, data):
        if not self._place.skipped:
            self.lines[-1].words.append(data)
            if self._place.linked:
                self.lines[-1].linked += len(" ".join(data.split()))


def smoothed(scores: np.ndarray, width: float) -> np.ndarray:
    """``scores`` averaged with their neighbours by a Gaussian of standard deviation ``width``."""
    reach = int(3 * width)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    return np.convolve(scores, kernel / kernel.sum())[reach : reach + len(scores)]


def main_text(html: str | None, width: float = 1.0) -> str:
    """The article in ``html``: its blocks in page order, a blank line between them.

    White space inside a block becomes one space. Empty if the page is null, empty or has
    no text outside menus, forms, notices and the like.
    """
    page = _Lines().read(html or "")
    if page.endless:
        page = _Lines(frozenset(page.endless)).read(html)
    lines = [(line.place, text, line.tags, line.linked) for line in page.lines if (text := " ".join("".join(line.words).split()))]
    in_form = sum(len(text) for place, text, *_ in lines if place.form)
    if 2 * in_form < sum(len(text) for _, text, *_ in lines):
        lines = [line for line in lines if not line[0].form]
    if not lines:
        return ""
    places, found, tags, linked = (np.array(x, object) for x in zip(*lines))
    regions, doubtful = (np.array([getattr(p, k) for p in places]) for k in ("region", "doubtful"))
    lengths, tags, linked = (np.array(x, float) for x in ([len(t) for t in found], tags, linked))
    scores = smoothed(lengths / tags, width)
    least = min(scores.std(), scores.max())
    content, plain = scores >= least, 2 * linked <= lengths
    inside = set(regions[content | plain]) - {0}
    if inside:
        chosen = np.isin(regions, list(inside)) & (content | plain)
        for element in set(doubtful[chosen]) - {0}:
            own = doubtful == element
            if lengths[own].sum() < least * tags[own].sum() or 2 * linked[own].sum() > lengths[own].sum():
                chosen &= ~own
    else:
        first, last = np.flatnonzero(content)[[0, -1]]
        while first > 0 and plain[first - 1]:
            first -= 1
        while last + 1 < len(lines) and plain[last + 1]:
            last += 1
        chosen = slice(first, last + 1)
    return "\n\n".join(found[chosen])


def main_text_of(html: Column) -> Column:
    """``main_text`` of a column of pages."""
    return F.pandas_udf(lambda batch: pd.Series([main_text(page) for page in batch], dtype=object), "string")(html)


def extracted_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages``."""
    text = with_python(pages).select("page_id", "url", main_text_of(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
