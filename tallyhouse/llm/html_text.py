"""The main text of web pages.

The standard library's parser streams over a page once and cuts it into lines:
the text of one block element, with the number of tags in it.  The ratio of text
to tags, smoothed over neighbouring lines with a Gaussian, is high where the
article is and low in lists of links.  Lines above a threshold mark the content
region, and the region is the whole part of the page they stand in, so short
paragraphs and headings of the article stay.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements that never hold the article's text.
LEFT_OUT = frozenset(
    "aside audio button canvas dialog footer form head iframe menu nav noscript object script"
    " select style svg template textarea video".split()
)
# Names in an element's class, id or role that mark it as something beside the article.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disqus footer form menu modal nav navbar navigation newsletter"
    " notice notices pagination popup promo related replies respond search share sharing sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand with these in one name.  With any other word, as in left-sidebar or
# user-comments, a name counts only on pages whose article has an element of its own, since
# the name may as well tell about the layout of the element that holds the article.
PLACES = frozenset("area bar block bottom box container inner list page section site slot top wrapper".split())
# With one of these, a name tells what an element has or lacks, not what it is.
LAYOUT = frozenset("has hide no non show with without".split())
# These stand beside the article only when they stand outside it.
PAGE_HEADERS = frozenset(["header", "masthead"])
ARTICLES = frozenset(["article", "main"])
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3"
    " h4 h5 h6 header hr html li main ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACES = frozenset(["br", "td", "th"])
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An open element of this kind ends where the next one begins.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

SMOOTHING = 1.5
# Lines belong to the content when their smoothed ratio reaches this share of the page's mean.
THRESHOLD = 0.5

_PARTS = re.compile(r"[a-z]+")
# Stands for all elements that are left out whatever they hold.
_NEVER = 0


def _is_marked(names: list[str], marks: frozenset[str]) -> bool:
    parts = [set(_PARTS.findall(name)) for name in names]
    return any(words & marks and words <= marks | PLACES for words in parts)


def _may_be_marked(names: list[str], in_article: bool) -> bool:
    """Whether a name has a mark among other words; in the article, only as its last word."""
    for words in map(_PARTS.findall, names):
        if in_article and LAYOUT.isdisjoint(words) and words and words[-1] in MARKS:
            return True
        if not in_article and not MARKS.isdisjoint(words):
            return True
    return False


class PageLines(HTMLParser):
    """Collects ``lines``: (text, tags, region) in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self._open: list[tuple[str, tuple[int, ...], int]] = []  # name, marks around it, region
        self._text: list[tuple[str, tuple[int, ...]]] = []
        self._ended: list[tuple[list[tuple[str, tuple[int, ...]]], int, int]] = []
        self._marks = _NEVER
        self._holders: set[int] = set()  # marks of elements that turned out to hold the article
        self._unsure: set[int] = set()  # marks that count only if the page has an article element
        self._has_article = False
        self._tags = 0
        self._regions = 0

    def _end_line(self) -> None:
        if self._text:
            self._ended.append((self._text, self._tags, self._open[-1][2] if self._open else 0))
            self._text, self._tags = [], 0

    def _beside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool | None:
        """Whether an element stands beside the article; None if that depends on the page."""
        if tag in LEFT_OUT:
            return True
        names = [tag] if tag == "header" else []
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names += value.lower().split()
            elif key == "hidden":
                return True
        if tag in ("html", "body") or not names:
            return False
        in_article = any(name in ARTICLES for name, _, _ in self._open)
        if _is_marked(names, MARKS) or (not in_article and _is_marked(names, PAGE_HEADERS)):
            return True
        return None if _may_be_marked(names, in_article) else False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
        elif tag in SPACES:
            self._text.append((" ", ()))
        self._tags += 1
        if tag in VOID:
            return
        for depth in range(len(self._open) - 1, -1, -1):
            name = self._open[depth][0]
            if tag in ENDED_BY.get(name, ()):
                del self._open[depth:]
                break
            if name in BLOCKS:
                break
        out, region = (self._open[-1][1], self._open[-1][2]) if self._open else ((), 0)
        depth = sum(name not in ("html", "body") for name, _, _ in self._open)
        if tag in ARTICLES or (depth == 0 and tag not in ("html", "body") and tag in BLOCKS - {"p"}):
            self._regions += 1
            region = self._regions
        beside = self._beside(tag, attrs)
        # Later article elements, and marked ones within marked ones, may be comments or teasers.
        first = tag == "article" and not self._has_article and not (out and beside)
        if _NEVER not in out and (tag == "main" or first):
            self._has_article = True
            self._holders.update(out)
        elif tag in LEFT_OUT and tag != "form":
            out += (_NEVER,)
        elif beside is not False:
            self._marks += 1
            out += (self._marks,)
            if beside is None:
                self._unsure.add(self._marks)
        self._open.append((tag, out, region))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] == tag:
                del self._open[depth:]
                return

    def handle_data(self, data: str) -> None:
        out = self._open[-1][1] if self._open else ()
        if _NEVER not in out:
            self._text.append((data, out))

    def close(self) -> None:
        super().close()
        self._end_line()
        before = 0
        ignored = self._holders if self._has_article else self._holders | self._unsure
        for pieces, tags, region in self._ended:
            kept = (piece for piece, out in pieces if ignored.issuperset(out))
            text = " ".join("".join(kept).split())
            before += tags
            if text:
                self.lines.append((text, before, region))
                before = 0


def _smoothed(values: np.ndarray) -> np.ndarray:
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    total = np.convolve(values, kernel)[reach : reach + len(values)]
    return total / np.convolve(np.ones(len(values)), kernel)[reach : reach + len(values)]


def main_text(html: str | None) -> str:
    """The text of the page's content regions, its blocks joined by an empty line."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    if not page.lines:
        return ""
    ratios = _smoothed(np.array([len(text) / (tags + 1) for text, tags, _ in page.lines]))
    dense = ratios >= THRESHOLD * ratios.mean()
    regions = {region for (_, _, region), inside in zip(page.lines, dense) if inside}
    return "\n\n".join(text for text, _, region in page.lines if region in regions)


def page_text(html: Column) -> Column:
    """``main_text`` of a string column."""

    def extracted(column: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py()) for html in column], pa.string())

    return F.arrow_udf(extracted, "string")(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (its code points).

    A page without content, or a NULL one, has an empty text.  Rows are handled one
    by one, so repeated ids give repeated rows; other columns are ignored.
    """
    return pages.select("page_id", "url", page_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
