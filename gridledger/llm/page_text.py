"""Extracts the main text of web pages by scoring the elements that hold it.

Paragraphs pass points for their length and commas to the elements around them,
less by the share of their text that is links. The element with most points, and
those of its siblings that score well too, are the article. Where the page marks no
article, so is all else around its paragraphs that is not mostly links. Menus, headers,
footers, sidebars, notices, adverts, forms, comments and hidden parts are left out,
unless they hold an article or main element, as wrappers around a page do.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from gridledger.llm.text_maps import add_from_text

# As in browsers, a quote opens a value only after an equals sign, and a tag that never ends takes the rest of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?>=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
MAX_DEPTH = 512  # elements nested deeper stand beside each other, as in browsers

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = set("nav footer aside form button select dialog menu fieldset object canvas audio video head".split())
WHOLE = set("html body main article".split())
LEFT_OUT_NAMES = set("""ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar navigation menu breadcrumb
    breadcrumbs header masthead footer sidebar aside comment comments disqus respond reply replies cookie cookies consent notice notices banner alert
    popup modal overlay share sharing social related recommended newsletter subscribe signup login search form widget pagination pager toolbar
    complementary contentinfo site-header page-header site-footer page-footer site-nav site-navigation main-nav main-navigation nav-menu main-menu
    ad-container ad-slot ad-banner cookie-banner cookie-notice cookie-consent comment-list comment-body comment-form comments-area share-buttons
    social-share social-links related-posts related-articles newsletter-signup search-form login-form""".split())
COMMENT_NAMES = {"comment", "comments", "comment-body", "reply"}
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LEAST_LENGTH = 25
MOSTLY_LINKS = 0.5


def unwanted(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than main text, by its tag, class, id, role or being hidden."""
    if tag in LEFT_OUT or tag == "header" and not in_article:
        return True
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
        names = set(value.replace("_", "-").split())  # whole names: `has-sidebar` is no sidebar
        if name in ("class", "id", "role") and tag not in WHOLE and LEFT_OUT_NAMES & names:
            return True
        if tag == "article" and name in ("class", "id") and COMMENT_NAMES & names:
            return True
    return False


def read_blocks(html: str) -> tuple[list[int], list[str], list[tuple[int, str, float]]]:
    """The page's elements as parents and tags, and its blocks of text as (element, text, share of links)."""
    parents, tags, out, blocks = [-1], ["html"], [False], []
    open_: list[tuple[str, int]] = [("html", 0)]
    within: Counter[str] = Counter()  # open elements by tag
    words: list[str] = []
    linked, in_link, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(words)).split())
        if text:
            blocks.append((open_[-1][1], text, min(1.0, linked / len(text))))
        words.clear()
        linked = 0

    for m in [*MARKUP.finditer(html), None]:
        if piece := html[at : m.start() if m else len(html)]:
            words.append(piece)
            linked += len(piece) if in_link else 0
        if not m:
            break
        at, tag = m.end(), (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            words.append(" ")
        elif tag in INLINE:
            if tag == "a":
                in_link = 0 if m[2] else 1
        elif m[2]:
            end_block()
            if within[tag]:
                while (last := open_.pop()[0]) != tag:
                    within[last] -= 1
                within[tag] -= 1
        else:
            end_block()
            if open_[-1][0] in CLOSES.get(tag, ()) or open_[-1][0] == "p":  # a block ends an open paragraph
                within[open_.pop()[0]] -= 1
            if tag not in VOID and tag != "html":
                parents.append(open_[-1][1])
                tags.append(tag)
                out.append(unwanted(tag, m[4], within["article"] > 0))
                if len(open_) < MAX_DEPTH:
                    open_.append((tag, len(tags) - 1))
                    within[tag] += 1
    end_block()

    holds = [False] * len(tags)  # an article or main element
    for element in range(len(tags) - 1, 0, -1):  # elements follow their parents
        if holds[element] or tags[element] in ("article", "main") and not out[element]:
            holds[parents[element]] = True
    if "form" in tags:  # one around the whole page is no form to fill in
        written, total = [0] * len(tags), sum(len(text) for at, text, _ in blocks if tags[at] == "p")
        for element, text, links in blocks:
            written[element] += len(text) if tags[element] == "p" and links < MOSTLY_LINKS else 0
        for element in range(len(tags) - 1, 0, -1):
            written[parents[element]] += written[element]
            holds[element] |= tags[element] == "form" and 2 * written[element] > total
    for element in range(1, len(tags)):
        out[element] = out[parents[element]] or out[element] and not holds[element]
    return parents, tags, [block for block in blocks if not out[block[0]]]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line; empty for null, empty or textless pages.

    White space within a block, no-break spaces included, becomes one space. A page
    whose paragraphs are all too short to score gives every block that is not left out.
    """
    parents, tags, blocks = read_blocks(html or "")
    points: dict[int, float] = {}
    around_all: list[int] = []  # the elements that hold all scored paragraphs, outermost first
    for element, text, links in blocks:
        if len(text) < LEAST_LENGTH or tags[element][0] == "h" and tags[element][1:].isdigit():
            continue
        score = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links)
        above = parents[element] if tags[element] in ("p", "pre", "td", "li", "blockquote") else element
        if links < MOSTLY_LINKS:
            path = [above]
            while path[-1] > 0:
                path.append(parents[path[-1]])
            path.reverse()
            around_all = [one for one, other in zip(around_all or path, path) if one == other]
        for share in (1, 0.5, 0.25):
            if above < 0:
                break
            points[above] = points.get(above, 0) + score * share
            above = parents[above]
    if not points:
        return "\n\n".join(text for _, text, _ in blocks)

    best = max(points, key=lambda e: (points[e], -e))
    around = best
    while around > 0 and tags[around] not in ("article", "main"):
        around = parents[around]
    best = around or best  # the whole article, where the page marks it
    main = best if tags[best] == "article" and tags.count("article") == 1 else 0
    while main > 0 and tags[main] != "main":
        main = parents[main]  # may hold a title and lead before its only article
    shared = around_all[-1] if around_all and not around else None
    kept = {best} | {e for e, p in points.items() if parents[e] == parents[best] and p >= max(10, points.get(best, 0) / 5)}

    def under(element: int, holder: int) -> bool:
        while element > holder:  # elements follow their parents
            element = parents[element]
        return element == holder

    def inside(element: int, text: str, links: float) -> bool:
        if parents[element] == parents[best] and tags[element] == "p" and links < 0.25 and len(text) > 80:
            return True
        while element >= 0 and element not in kept and (element != shared or links >= MOSTLY_LINKS):
            element = parents[element]
        return element >= 0

    kept_blocks, begun = [], False
    for element, text, links in blocks:
        chosen = inside(element, text, links)
        begun |= chosen
        if chosen or main > 0 and not begun and links < MOSTLY_LINKS and under(element, main):
            kept_blocks.append(text)
    return "\n\n".join(kept_blocks)


def extract_texts(pages: DataFrame, html: str = "html", column: str = "text") -> DataFrame:
    """All columns of `pages` but the markup, with the main text in `column` (replaced if it exists)."""
    return add_from_text(pages, html, lambda: lambda values: [[main_text(page) for page in values]], {column: pa.string()})
