"""Extract the main text of web pages.

The standard library's parser streams a page's events into lines, one per
block of text.  Lines inside menus, headers, footers, sidebars, notices,
adverts, forms and comment sections are left out by their element or its
class.  For the rest, the ratio of text to tags is smoothed along the page
with a Gaussian, and a two-group split of the smoothed ratios tells content
from clutter.  The decision is taken per region (the nearest enclosing
section), so short paragraphs of an article stay with it, and a table, a list of
links or a short section between two content regions belongs to them.  All that a page
marks as article or main is one region, whose ratios count more; it also stays
if it holds most of the text.  Teaser cards marked as articles thus do not
displace a body that is not marked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Elements whose text is never content.
SKIPPED = {"script", "style", "noscript", "template", "head", "title", "nav", "header", "footer", "aside", "form",
           "menu", "dialog", "button", "select", "textarea", "iframe", "object", "svg", "canvas", "audio", "video"}
# Words in a class, id or role that mark clutter.
CLUTTER = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "banner",
           "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "header", "masthead", "footer",
           "sidebar", "aside", "widget", "related", "share", "sharing", "social", "cookie", "cookies", "consent",
           "notice", "popup", "modal", "newsletter", "subscribe", "signup", "login", "search", "comment", "comments",
           "disqus", "replies", "reply", "contentinfo", "complementary", "alert"}
# Elements that do not interrupt a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr", "img"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that hold a part of a page of its own.
REGIONS = {"article", "main", "section", "div", "td", "body"}
CONTENT = {"article", "main"}
# The region of all lines in such elements, and how much more their ratios count.
MARKED = -1
MARKED_WEIGHT = 2.0
# Words that mark an <article> as something else than the page's own.
FOREIGN = {"comment", "comments", "reply", "replies", "ad", "advert", "advertisement", "sponsored", "promo"}
# Words that may stand beside one of those in a name, as in "site-header" or "top-menu".
PLACES = {"site", "page", "main", "global", "top", "bottom", "left", "right", "box", "block", "bar", "area", "wrapper",
          "container", "section", "list", "links", "inner", "outer", "primary", "secondary", "mobile", "desktop", "form",
          "post", "article", "user", "google", "slot", "unit", "text", "message", "overlay", "policy", "buttons", "id"}
# Elements that end where another of their kind begins, and which ones they end.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
        "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
_SPLIT = re.compile(r"[^a-z]+")
_SPACE = re.compile(r"\s+")


def _is_clutter(tag: str, attrs: list) -> bool:
    """Whether an element's class, id or role names clutter.

    All words of a name must say so: "cookie-notice" does, "notice-period" does not.
    """
    names = [name for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split()]
    marks = FOREIGN if tag in CONTENT else CLUTTER
    for name in names:
        words = {w for w in _SPLIT.split(name) if w}
        if words & marks and words <= CLUTTER | PLACES:
            return True
    return False


class _Lines(HTMLParser):
    """Collects (text, tags, region) per block of a page.

    How many elements of each name are open is counted, so each event takes the
    same time however many were never closed.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.lines, self.parts, self.tags = [], [], [], 0
        self.names, self.inside = Counter(), [0]
        self.skipped, self.regions, self.in_content = 0, 0, set()

    def _end_line(self):
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.lines.append((text, self.tags, self.inside[-1]))
        self.parts, self.tags = [], 0

    def _leave(self) -> str:
        name, skip, region = self.open.pop()
        self.names[name] -= 1
        self.skipped -= skip
        if region:
            self.inside.pop()
        return name

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_line()
        self.tags += 1
        if tag in VOID:
            return
        self._leave_unclosed(tag)
        skip = tag in SKIPPED or tag not in INLINE and tag != "body" and _is_clutter(tag, attrs)
        region = 0
        if tag in REGIONS:
            self.regions += 1
            region = self.regions
            if tag in CONTENT or self.inside[-1] in self.in_content:
                self.in_content.add(region)
            self.inside.append(region)
        self.open.append((tag, skip, region))
        self.names[tag] += 1
        self.skipped += skip

    def _leave_unclosed(self, tag):
        """A body ends all that is open, an article a head or menu that was never closed, a paragraph another."""
        if tag == "body":
            while self.open:
                self._leave()
        elif tag in CONTENT:
            while any(self.names[name] for name in ("head", "title", "nav", "menu")):
                self._leave()
        elif tag in ENDS and any(self.names[name] for name in ENDS[tag]):
            while self.open and (self.open[-1][0] in INLINE or self.open[-1][0] in ENDS[tag]):
                self._leave()

    def handle_startendtag(self, tag, attrs):
        if tag not in INLINE:
            self._end_line()
        self.tags += 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_line()
        self.tags += 1
        if self.names[tag]:
            while self._leave() != tag:
                pass

    def handle_data(self, data):
        if not self.skipped:
            self.parts.append(data)


def _smoothed(ratio: np.ndarray, sigma: float) -> np.ndarray:
    reach = np.arange(-int(3 * sigma), int(3 * sigma) + 1)
    kernel = np.exp(-0.5 * (reach / sigma) ** 2)
    smooth = np.convolve(ratio, kernel, "full")[len(reach) // 2:][:len(ratio)]
    return smooth / np.convolve(np.ones(len(ratio)), kernel, "full")[len(reach) // 2:][:len(ratio)]


def _content_regions(lines: list, sigma: float) -> set:
    """Regions whose smoothed ratio of text to tags belongs to the upper of two groups."""
    smooth = np.array([len(text) / max(1, tags) for text, tags, _ in lines])
    marked = np.array([region == MARKED for _, _, region in lines])
    # Marked lines lend nothing to their neighbours outside, nor the other way round.
    for part, weight in ((marked, MARKED_WEIGHT), (~marked, 1.0)):
        if part.any():
            smooth[part] = weight * _smoothed(smooth[part], sigma)
    low, high = float(smooth.min()), float(smooth.max())
    for _ in range(20):
        upper = smooth >= (low + high) / 2
        if upper.all():
            break
        low, high = float(smooth[~upper].mean()), float(smooth[upper].mean())
    best = {}
    for (_, _, region), value in zip(lines, smooth):
        best[region] = max(best.get(region, 0.0), value)
    kept = {region for region, value in best.items() if value >= (low + high) / 2}
    sizes = np.array([len(text) for text, _, _ in lines])
    return kept | {MARKED} if 2 * sizes[marked].sum() > sizes.sum() else kept


def main_text(html: str, sigma: float = 1.0) -> str:
    """The article of one page: its blocks in order, joined by one space."""
    page = _Lines()
    page.feed(html)
    page.close()
    page._end_line()
    lines = [(text, tags, MARKED if region in page.in_content else region) for text, tags, region in page.lines]
    kept = _content_regions(lines, sigma) if lines else set()
    good = [region in kept for _, _, region in lines]
    if MARKED not in kept and any(good):
        # What stands between two parts of an unmarked article is part of it; marked cards are not.
        first, last = good.index(True), len(good) - good[::-1].index(True)
        good[first:last] = [region != MARKED for _, _, region in lines[first:last]]
    return " ".join(text for (text, _, _), stays in zip(lines, good) if stays)


def extract_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """page_id, url and the main text of every whole page; null or textless pages give an empty text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(html.as_py() or "", sigma) for html in batch.column("html")]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                   "text": pa.array(text, pa.string())})
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(rows, kinds + ", text string")
