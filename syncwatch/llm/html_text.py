"""Main text of web pages by the distribution of text over lines.

Markup is stripped into lines, one for each block element. What the page itself marks as menu, page
header, footer, sidebar, notice, advert, form or reader comments is left out. The text lengths of the other
lines, link text not counted, are summed over a sliding window: text surges where the sum rises from nothing
and dives where it falls back, and only text between a surge and the next dive is kept. So a list of links is
left out wherever it stands, and one or two links between paragraphs stay.

Where the page marks its article (``article`` or ``main``), the stretches of text inside it are the article.
Elsewhere it is the stretch with the most text and all that belong to it, however short: those in the same
outermost container, those straight in the body, and those with few links to other pages between. A line
that claims copyright at the end of such a page is its footer. Links within the page (a table of contents)
belong to the article.

Null, empty and text-free pages give an empty text. Markup that is cut off or never closed is read as far as
it goes; the time grows in proportion to the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
MAX_GAP = 6

#: Comments, code and the page's head. A head without an end tag is read element by element: it ends where text begins.
_UNSEEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<head(?=[\s/>])[^<>]*+>[^<]*+(?:<(?!/head\b|(?!(?:title|base|link|meta|style|script|noscript|template|object)\b)[a-z])[^<]*+)*+</head\s*>"
    r"|<(script|style)(?=[\s/>])[^<>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<title(?=[\s/>])[^<>]*+>(?:(?:(?!</?(?:head|body|title)\b).)*+</title\s*>|[^<]*)",
    re.S | re.I,
)
#: Elements whose content is no text of the page, as far as they are closed.
_EMBEDDED = re.compile(r"<(/?)(noscript|template|svg|iframe|object|select|textarea|button)(?=[\s/>])(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>", re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^<>]*+>")
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements that hold a part of the page.
_CONTAINERS = frozenset("center div section table".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BOILERPLATE = frozenset("nav footer aside form menu dialog".split())
_BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert".split())
#: Whole classes and ids; "no-sidebar" or "text-widget" say nothing about an element that "sidebar" or "widget" would.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement ad-banner ad-container ad-slot ad-wrapper banner sponsored promo cookie cookies cookie-banner "
    "cookie-bar cookie-consent cookie-notice consent notice popup modal newsletter newsletter-signup subscribe sidebar side-bar "
    "left-sidebar right-sidebar sidebar-left sidebar-right nav navbar navigation main-nav site-nav main-navigation site-navigation "
    "post-navigation menu main-menu breadcrumb breadcrumbs footer site-footer page-footer site-header page-header masthead comment "
    "comments comment-list comments-area disqus disqus-thread replies share share-buttons sharing social social-links social-share "
    "related related-articles related-posts recommended more-stories author-box author-bio widget widget-area login login-form signup signup-form".split()
)
#: Names of menus. An article can also give them to what is no menu of the page, such as a list of dishes: text without links.
_MENU_NAMES = frozenset("menu nav navigation breadcrumb breadcrumbs widget".split())
#: Places for reader comments and hints at other pages, which are often article elements themselves.
_OTHER_ARTICLES = frozenset(
    "<aside> comment comments comment-list comments-area disqus disqus-thread replies related related-articles related-posts recommended".split()
)
_COPYRIGHT = re.compile(r"(?:©|\(c\)|copyright\b)", re.I)
_CONTENTS_LINK = re.compile(r"\bhref\s*=\s*[\"']?#\w", re.I)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")


def _boilerplate(name: str, attributes: str, in_article: bool) -> set[str]:
    """What marks an element as boilerplate: its own name, its role, classes or id."""
    if name in _BOILERPLATE or (name == "header" and not in_article):
        return {f"<{name}>"}
    if name in ("html", "body", "article", "main") or not attributes:
        return set()
    marks: set[str] = set()
    for key, *values in _ATTRIBUTE.findall(attributes):
        listed = {"class": _BOILERPLATE_NAMES, "id": _BOILERPLATE_NAMES, "role": _BOILERPLATE_ROLES}.get(key.lower())
        if listed:
            marks |= listed.intersection("".join(values).lower().replace("_", "-").split())
    return marks


def _without_unseen(page: str) -> str:
    """The page without elements that show no text; of one that is never closed only the tag is ignored."""
    page = _UNSEEN.sub(" ", page)
    opened: list[tuple[str, int]] = []
    n_opened: Counter[str] = Counter()
    spans: list[tuple[int, int]] = []
    for tag in _EMBEDDED.finditer(page):
        name = tag[2].lower()
        if not tag[1]:
            if name != "svg" or not tag[0].endswith("/>"):
                opened.append((name, tag.start()))
                n_opened[name] += 1
        elif n_opened[name]:
            last = ""
            while last != name:
                last, start = opened.pop()
                n_opened[last] -= 1
            while spans and spans[-1][0] > start:
                spans.pop()
            spans.append((start, tag.end()))
    ends = [0, *(end for _, end in spans)]
    return " ".join(page[end:start] for end, start in zip(ends, [*(start for start, _ in spans), len(page)]))


class Line(NamedTuple):
    text: str
    own: int  #: length without link text; 0 if most of it is links
    in_article: bool
    container: int  #: outermost container, 0 for text straight in the body
    leads_away: bool  #: has links to other pages
    box: int  #: innermost boilerplate element around it, 0 for none


def lines(page: str) -> list[Line]:
    """The block lines with text, without those in boilerplate.

    An element that holds an article element is not boilerplate, except for comments and hints at other
    pages beside the article.
    """
    page = _without_unseen(page)
    found: list[Line] = []
    text: list[str] = []
    stack: list[tuple[str, bool, int]] = [("", False, 0)]  # name, whether it is boilerplate, outermost container
    boxes: list[tuple[int, set[str], bool]] = [(0, set(), False)]  # boilerplate elements: the one around it, its marks, whether in an article
    holders: set[int] = set()  # boilerplate elements around an article element
    around = articles = linked = containers = 0
    link = 0  # open elements where the current link began, 0 outside links
    leads_away = False

    def end_line() -> None:
        nonlocal linked, leads_away
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            own = len(line) if any(name == "h1" for name, *_ in stack[-2:]) else max(0, len(line) - linked)
            found.append(Line(line, own if 2 * own >= len(line) else 0, articles > 0, stack[-1][2], leads_away, around))
        text.clear()
        linked, leads_away = 0, False

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        if link:
            linked += len(piece.strip())

    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            add(page[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name == "br":
            add(" ")
        if name in _BLOCKS:
            end_line()
        if tag[1]:
            if any(name == open_name for open_name, *_ in stack):
                while stack:
                    open_name, hides, _ = stack.pop()
                    around = boxes[around][0] if hides else around
                    articles -= open_name in ("article", "main")
                    if open_name == name:
                        break
            if name == "a" or len(stack) < link:  # a link ends with the element that it stands in
                link = 0
        elif name in _BLOCKS and name not in _VOID:
            if name == "p":  # a paragraph ends where the next one begins
                while stack and stack[-1][0] == "p":
                    around = boxes[around][0] if stack.pop()[1] else around
                link = link if len(stack) >= link else 0
            why = _boilerplate(name, tag[3], articles > 0)
            if why:
                boxes.append((around, why, articles > 0))
                around = len(boxes) - 1
            container = stack[-1][2]
            if not container and name in _CONTAINERS:
                containers += 1
                container = containers
            stack.append((name, bool(why), container))
            if name in ("article", "main"):
                articles += 1
                holders.add(around)
        elif name == "a":
            link = len(stack) if re.search(r"\bhref\b", tag[3], re.I) else 0
            leads_away |= link > 0 and not _CONTENTS_LINK.search(tag[3])
    if at < len(page):
        add(re.sub(r"<[^>]*\Z", "", page[at:]))
    end_line()
    beside = any(line.in_article and not line.box for line in found)
    for box in range(len(boxes) - 1, 0, -1):
        if box in holders:
            holders.add(boxes[box][0])
    told, full = Counter(), Counter()  # characters of text and of all lines in each box
    for line in found:
        told[line.box] += line.own
        full[line.box] += len(line.text)
    shown = [True]
    for box, (outer, why, inside) in enumerate(boxes[1:], 1):
        holds = box in holders and not (beside and why & _OTHER_ARTICLES)
        dishes = inside and why <= _MENU_NAMES and 2 * told[box] > full[box]
        shown.append(shown[outer] and (holds or dishes))
    return [line for line in found if shown[line.box]]


def main_text(page: str | None, window: int = WINDOW, max_gap: int = MAX_GAP) -> str:
    """The article of a page, its blocks joined by an empty line."""
    found = lines(page or "")
    marked = [line for line in found if line.in_article]
    found = marked or found
    places = [k for k, line in enumerate(found) if line.own or line.leads_away]
    sizes = np.array([found[k].own for k in places], dtype=np.int64)
    sums = np.convolve(sizes, np.ones(window, dtype=np.int64)) if len(sizes) else sizes  # of a line and those before it
    calm = np.flatnonzero(sums[window - 1 : len(sizes)] == 0)  # where a whole window has links only
    links = {places[k + n] for k in calm.tolist() for n in range(window)}
    start, end = 0, len(found)
    if not marked:
        if not sizes.any():
            return ""
        start, end = _article(found, places, sizes, sums[: len(sizes)], max_gap)
    return "\n\n".join(line.text for k, line in enumerate(found[start:end], start) if k not in links)


def _article(found: list[Line], places: list[int], sizes: np.ndarray, sums: np.ndarray, max_gap: int) -> tuple[int, int]:
    """First and end line of the article of a page that marks none."""
    full = np.concatenate([[False], sums > 0, [False]])
    surges, dives = np.flatnonzero(~full[:-1] & full[1:]), np.flatnonzero(full[:-1] & ~full[1:])
    with_text = np.flatnonzero(sizes)
    ends = with_text[np.searchsorted(with_text, dives) - 1]

    def belong(k: int) -> bool:
        """Whether a stretch and the next one are parts of one text."""
        before, after = found[places[ends[k]]].container, found[places[surges[k + 1]]].container
        return before == after or not before or not after or surges[k + 1] - dives[k] <= max_gap

    first = last = int(np.argmax([sizes[a:b].sum() for a, b in zip(surges, dives)]))
    while first > 0 and belong(first - 1):
        first -= 1
    while last + 1 < len(surges) and belong(last):
        last += 1
    start, end = places[surges[first]], places[ends[last]] + 1
    while end - start > 1 and _COPYRIGHT.match(found[end - 1].text):
        end -= 1
    return start, end


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of pages with ``page_id, url, html``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
