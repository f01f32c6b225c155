"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element stands on a line of its own.
Each line gets the text length of the window of lines that begins there.  Where
the length surges the main text begins, where it dives to nothing it ends,
and what lies between is kept.  Elements that never hold main text (menus,
forms, adverts and the like) leave a run of empty lines behind, and text inside
links does not count, so the length dives there.  Where the page marks an
article and its text surges, dives do not end it: all its headings and
paragraphs are kept, and all other lines that have text outside links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3     # lines summed
SURGE = 86     # characters in a window that mark the start of main text

# Elements whose content is no main text.
SKIPPED = {"aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript",
           "object", "script", "select", "style", "svg", "template", "textarea", "title"}
# Those of them that show nothing, so the text around them runs on.
UNSEEN = {"noscript", "script", "style", "svg", "template"}
# Elements without content, which have no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that run on within a line.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
# Blocks of running text, which may be one link.
PROSE = {"blockquote", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "p", "pre"}
# Items of lists.  They may lack an end tag and then end at the next item or with their list.
ITEMS = {"dd", "dt", "li"}
LISTS = {"dl", "menu", "ol", "ul"}
# Names in class, id or role that mark notices, adverts, sidebars and comments: one
# of the first words, alone or with words that only tell a part of the page.  So
# "site-footer" and "share_buttons" are such names, "has-sidebar" and "share-price" are not.
BOILERPLATE_WORD = (
    "ads?|advert\\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|nav|navbar|navigation"
    "|newsletter|notice|pagination|popup|promo|promotions?|related|share|sharing|sidebar|social|sponsor|sponsored|subscribe"
    "|toolbar|widget")
PART_WORD = (
    "area|articles|bar|block|body|bottom|box|buttons?|container|content|form|global|icons?|inner|item|left|links?|list|main"
    "|media|mobile|outer|overlay|page|posts|primary|right|secondary|section|signup|site|slot|sticky|stories|sub|thread|top"
    "|unit|wrap|wrapper|\\d+")
BOILERPLATE = re.compile(
    rf"(?<!\S)(?:(?:{PART_WORD})[_-]+)*+(?:{BOILERPLATE_WORD})(?:[_-]+(?:{PART_WORD}|{BOILERPLATE_WORD}))*+(?!\S)", re.IGNORECASE)


# A comment, a declaration or a tag with its attributes.  What never ends runs to
# the end of the page.  Nothing is scanned twice, so odd pages take no longer.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z]))[^>]*+(?:>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++))""")
# Elements whose content is no markup; it ends at their end tag.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
       for tag in ("iframe", "noscript", "script", "style", "textarea", "title")}


class _Lines:
    """Collects ``(text, characters outside links, article, prose)`` per line of
    a page.  Articles are numbered from 1; 0 is text outside them.  ``prose``
    tells lines of headings and paragraphs.

    An end tag ends all elements opened since its own start tag, so one without
    an end tag ends with the element around it."""

    def __init__(self, html: str):
        self.lines: list[tuple[str, int, int, bool]] = []
        self.parts: list[str] = []
        self.plain = 0
        self.open: list[str] = []    # elements, the innermost last
        self.count: Counter[str] = Counter()    # of open elements by name
        self.items: list[list[int]] = []    # places in ``open`` of each list and its item, or -1
        self.skipped = -1    # place in ``open`` of the element being skipped, or -1
        self.named = False   # whether its name is why
        self.articles = [0]    # those open, the innermost last
        self.seen = 0
        at = 0
        while found := MARKUP.search(html, at):
            self.text(html[at:found.start()])
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            if found[1]:
                self.end_tag(tag)
                continue
            self.start_tag(tag, found[3])
            if tag in RAW:
                end = RAW[tag].search(html, at)
                at = end.start() if end else len(html)
        self.text(html[at:])
        self.end_line()

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            prose = any(self.count[tag] for tag in PROSE)
            self.lines.append((text, min(self.plain, len(text)), self.articles[-1], prose))
        self.parts, self.plain = [], 0

    def close(self, place: int) -> None:
        """End all open elements from ``place`` on."""
        while len(self.open) > place:
            tag = self.open.pop()
            self.count[tag] -= 1
            if tag == "article" and self.skipped < 0:
                self.articles.pop()
            if self.skipped == len(self.open):
                self.skipped, self.named = -1, False
        while self.items and self.items[-1][0] >= place:
            self.items.pop()
        if self.items and self.items[-1][1] >= place:
            self.items[-1][1] = -1

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID and tag not in ("br", "hr"):
            return
        self.end_implied(tag)
        by_name = bool(attributes) and (self.skipped < 0 or self.named) and any(
            BOILERPLATE.search(a[2] or a[3] or a[4] or "") for a in ATTRIBUTE.finditer(attributes)
            if a[1].lower() in ("class", "id", "role"))
        if self.named and not self.seen and not by_name and tag in ("article", "main"):
            self.skipped, self.named = -1, False    # what holds the page's first article is no boilerplate
        if self.skipped < 0 and tag not in UNSEEN:
            by_name = by_name and tag not in ("html", "body", "article", "main")
            # An article's own header holds its headline.
            unwanted = by_name or tag in SKIPPED and not (tag == "header" and self.articles[-1])
            if unwanted or tag not in INLINE:
                self.end_line()
            if unwanted:
                self.lines += [("", 0, 0, False)] * WINDOW
                self.skipped, self.named = len(self.open), by_name and tag not in SKIPPED
        elif self.skipped < 0:
            self.skipped, self.named = len(self.open), False
        if tag in VOID:
            if self.skipped == len(self.open):
                self.skipped, self.named = -1, False
            return
        if tag in LISTS:
            self.items.append([len(self.open), -1])
        elif tag in ITEMS and self.items:
            self.items[-1][1] = len(self.open)
        self.open.append(tag)
        self.count[tag] += 1
        if tag == "article" and self.skipped < 0:
            self.seen += 1
            self.articles.append(self.seen)

    def end_implied(self, tag: str) -> None:
        """End what needs no end tag before ``tag``: a paragraph before a block,
        an item before the next one, the head before the body."""
        place = -1
        if tag in ITEMS and self.items and self.items[-1][1] >= 0:
            place = self.items[-1][1]
        elif tag == "body" and self.count["head"]:
            place = self.open.index("head")
        elif self.count["p"] and tag not in INLINE and tag not in UNSEEN and tag != "br":
            place = len(self.open) - 1
            while self.open[place] in INLINE:
                place -= 1
            if self.open[place] != "p":
                return
        if place >= 0:
            self.end_at(place)

    def end_at(self, place: int) -> None:
        if self.skipped < 0 or place < self.skipped:
            self.end_line()
        self.close(place)

    def end_tag(self, tag: str) -> None:
        if not self.count[tag]:
            if self.skipped < 0 and tag not in INLINE:
                self.end_line()
            return
        place = len(self.open) - 1
        while self.open[place] != tag:
            place -= 1
        if tag in INLINE or tag in UNSEEN:
            self.close(place)
        else:
            self.end_at(place)

    def text(self, data: str) -> None:
        if data and self.skipped < 0:
            data = unescape(data)
            self.parts.append(data)
            if not self.count["a"]:
                self.plain += len(data)


def main_text(html: str | None) -> str:
    """Main text of a page, one line per block; empty if there is none.

    References are decoded and white space inside a block becomes one space.
    A page whose text never surges that far, such as a very short article,
    surges where its windows are fullest.
    """
    if not html:
        return ""
    lines = _Lines(html).lines
    lengths = [n for _, n, _, _ in lines] + [0] * WINDOW
    windows = [sum(lengths[i:i + WINDOW]) for i in range(len(lines))]
    surge = min(SURGE, max(windows, default=0))
    if not surge:
        return ""
    kept, surged, end, i = set(), set(), 0, 0
    while i < len(lines):
        if windows[i] < surge or not lengths[i]:
            i += 1
            continue
        # Lines just before a surge belong to it unless a gap parts them.
        start = i
        while start > end and lengths[start - 1]:
            start -= 1
        while i < len(lines) and windows[i]:
            if windows[i] >= surge and lengths[i]:
                surged.add(lines[i][2])
            i += 1
        end = i
        kept.update(range(start, end))
    surged.discard(0)
    return "\n".join(text for i, (text, plain, article, prose) in enumerate(lines)
                     if text and (i in kept or (plain or prose) and article in surged))


def extract_main_text(html: Column) -> Column:
    """:func:`main_text` as a column."""
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None).astype("object")

    return F.pandas_udf(extract, "string")(html)
