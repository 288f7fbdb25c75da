"""The main text of web pages, from parser events and text-to-tag ratios.

The standard library's streaming parser cuts a page into lines: the text
between two block-level tags.  A line's ratio is its characters over the tags
it took; menus and link lists have many tags for little text, articles the
opposite.  Ratios are smoothed along the page with a Gaussian, so that a
short paragraph shares in its neighbours' and a long advert does not stand
out, and lines above the page's spread of ratios mark content.

Content is selected by region, not by line: an article holds short lines too.
Every article or main element with marked text is returned whole, and on a page
without one the innermost region around all marked text, less the parts that are
no content by their element or by a word of their class or id.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderflow.llm.shared import read_table

SMOOTHING = 1.0

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
REGIONS = frozenset("article main section div td body html".split())
SKIPPED = frozenset(
    "script style head title template noscript nav header footer aside menu dialog form button select option textarea input fieldset legend iframe object svg canvas audio video".split()
)
# Words of a class or id that say an element is no part of the article.
SKIPPED_WORDS = frozenset(
    "ad ads adbox advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion related "
    "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Elements whose end tag may be left out: the tags that end them, and the elements in which the search for them stops.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
_PARAGRAPH = (frozenset(["p"]), frozenset("table td th caption button object body".split()))
_ITEM_LIMITS = frozenset("ul ol menu dl article main section td th body".split())
_ENDED = {
    "li": (frozenset(["li"]), _ITEM_LIMITS),
    "dt": (frozenset("dt dd".split()), _ITEM_LIMITS),
    "dd": (frozenset("dt dd".split()), _ITEM_LIMITS),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset("td th".split()), frozenset("tr table".split())),
    "th": (frozenset("td th".split()), frozenset("tr table".split())),
}
_WORD = re.compile(r"[a-z]+")
_TEXT = "page_id long, url string, text string, n_chars long"


class _Lines(HTMLParser):
    """Collects (text, tags, region) of each line that is not skipped; region 0 is the page itself."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.parents = [0]
        self.articles: set[int] = set()
        # Open elements, with region and skipping as they were before each.
        self.open: list[tuple[str, int, str]] = []
        # How many of each tag are open, in all and since each open region began.
        self.n_open: Counter[str] = Counter()
        self.n_inside: list[Counter[str]] = [Counter()]
        # Why text is skipped: "" (it is not), "maybe" (part of a class name) or "surely".
        self.region, self.skipping = 0, ""
        self.parts: list[str] = []
        self.tags = 0

    def finish_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.region))
            self.tags = 0
        self.parts = []

    def parse_marked_section(self, i, report=1):
        """Sections such as ``<![if IE]>`` are comments in HTML, whatever they name."""
        return self.parse_bogus_comment(i, report)

    def _skips(self, tag: str, attrs: list) -> str:
        if tag in SKIPPED and not (tag == "header" and self.n_open["article"]):
            return "surely"
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower() if attrs else ""
        if not names or tag in ("html", "body", "main"):
            return ""
        if not SKIPPED_WORDS.isdisjoint(names.split()):
            return "surely"
        return "maybe" if tag != "article" and not SKIPPED_WORDS.isdisjoint(_WORD.findall(names)) else ""

    def _close_from(self, i: int) -> None:
        """Closes the open elements from position i on."""
        _, self.region, self.skipping = self.open[i]
        for tag, _, _ in reversed(self.open[i:]):
            self.n_open[tag] -= 1
            if tag in REGIONS:
                self.n_inside.pop()
            self.n_inside[-1][tag] -= 1
        del self.open[i:]

    def _end_implied(self, ended: frozenset, limits: frozenset) -> None:
        if not any(self.n_open[tag] for tag in ended):
            return
        for i in range(len(self.open) - 1, -1, -1):
            tag = self.open[i][0]
            if tag in ended:
                return self._close_from(i)
            if tag in limits:
                return

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag not in INLINE:
            self.finish_line()
        if tag in _ENDS_PARAGRAPH:
            self._end_implied(*_PARAGRAPH)
        if tag in _ENDED:
            self._end_implied(*_ENDED[tag])
        if tag in VOID:
            return
        self.open.append((tag, self.region, self.skipping))
        self.n_open[tag] += 1
        self.n_inside[-1][tag] += 1
        if tag in ("article", "main") and self.skipping == "maybe":
            self.skipping = ""
        if self.skipping != "surely":
            self.skipping = self._skips(tag, attrs) or self.skipping
        if tag in REGIONS:
            self.n_inside.append(Counter())
            self.parents.append(self.region)
            self.region = len(self.parents) - 1
            if tag in ("article", "main"):
                self.articles.add(self.region)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self.finish_line()
        # A stray end tag ends nothing, and that of a small element ends none outside its region.
        reachable = self.n_open if tag in REGIONS or tag in SKIPPED else self.n_inside[-1]
        if reachable[tag] > 0:
            self._close_from(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))

    def handle_data(self, data):
        if not self.skipping:
            self.parts.append(data)


def _smooth(ratios: np.ndarray) -> np.ndarray:
    reach = int(3 * SMOOTHING)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    padded = np.pad(ratios, reach, mode="edge")
    return np.convolve(padded, weights / weights.sum(), mode="valid")


def main_text(html: str) -> str:
    """The article of a page as one line of text; empty if it has none."""
    page = _Lines()
    page.feed(html)
    page.close()
    page.finish_line()
    if not page.lines:
        return ""
    sizes = np.array([len(text) for text, _, _ in page.lines], float)
    ratios = _smooth(sizes / np.maximum([tags for _, tags, _ in page.lines], 1))
    marked = np.where(ratios >= min(ratios.std(), ratios.max()), sizes, 0)
    # Marked text counts for every region around it.
    weight = np.zeros(len(page.parents))
    for (_, _, region), own in zip(page.lines, marked):
        weight[region] += own
    for region in range(len(weight) - 1, 0, -1):
        weight[page.parents[region]] += weight[region]
    inside = {r for r in page.articles if weight[r] > 0}
    if not inside:
        chosen = 0
        # Inwards as long as no marked text lies outside.
        for region in range(1, len(weight)):
            if page.parents[region] == chosen and weight[region] == weight[chosen] > 0:
                chosen = region
        inside = {chosen}
    for region in range(1, len(weight)):
        if page.parents[region] in inside:
            inside.add(region)
    return " ".join(text for text, _, region in page.lines if region in inside)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Columns page_id, url, text and n_chars, one row per page.

    ``pages`` needs page_id, url and html; other columns are ignored.  A null
    or empty page, and one without text outside skipped parts, has an empty
    text.  White space, inside a block or between blocks, is one space.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, _TEXT)


def extract_folder(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_main_text(read_table(spark, root, "pages"))
