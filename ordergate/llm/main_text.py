"""Extract the main text of web pages by scoring the element tree.

Every run of text in a paragraph earns points for its length and its commas, less the share of
it that is link text.  The points go to the element around the paragraph, and half of them to
the next one up.  The best container is kept together with the text beside it, unless that is
mostly links.  If the page marks its <main> part, all text in it is kept in this way; beside an
<article> only other articles and what scores well too.  Elements that never belong to an
article (navigation, forms, scripts, and whatever calls itself an advert, a sidebar or a
comment) are left out from the start.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul caption".split()
)
#: Blocks of text whose points go to the element around them.
PARAGRAPHS = frozenset("p pre li dd dt td th h1 h2 h3 h4 h5 h6 blockquote figcaption caption summary".split())
NEVER_TEXT = frozenset(
    "head title nav footer aside form script style noscript template iframe object select button textarea input svg canvas annotation dialog menu datalist audio video".split()
)
#: Words in an element's class, id or role that mark it as not part of an article.
NOT_CONTENT = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner sponsor sponsored sponsors promo promotion promoted sidebar side aside rail "
    "nav navbar navigation menu menus breadcrumb breadcrumbs pagination pager toolbar cookie cookies consent gdpr notice notices notification alert popup "
    "modal overlay newsletter subscribe subscription signup login paywall share sharing social related recommended recommendations trending widget widgets "
    "comment comments commentlist discussion disqus respond replies reply header masthead footer complementary contentinfo search skip hidden".split()
)
#: Words that say nothing about an element's content, beside one that does.
NEUTRAL = frozenset(
    "area bar block body bottom box button buttons card cards center class col column container content footer form group inner inline item items left "
    "link links list main outer panel post posts right row section slot stories top unit wrap wrapper".split()
)
#: Names that sections of an article bear as well.
ALSO_CONTENT = frozenset(["header", "discussion"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: What an opening tag closes, if that is still open in the same container.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"thead", "tbody", "tr", "td", "th"},
}
#: Elements that such implied ends don't reach beyond.
SCOPES = frozenset("html body table ul ol dl div article section main td th".split())


@dataclass
class Run:
    """The text of one block between two block boundaries, and how much of it is in links."""

    element: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class PageTree(HTMLParser):
    """The elements of a page as parallel lists, parents before children, and its runs of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.dropped = [-1], ["#page"], [False]
        self.stack = [0]
        self.blocks = [0]  # by element: the innermost block around or at it
        self.open: Counter[str] = Counter()
        self.runs: list[Run] = []
        self.run: Run | None = None

    def _not_content(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in NEVER_TEXT:
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        inside = self.open["article"] + self.open["main"] > 0
        if tag == "header":
            return not inside
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "style" and value and re.search(r"display\s*:\s*none", value):
                return True
            # A heading's id only names its section, for links to it.
            if name in ("class", "id", "role") and value and not (name == "id" and tag in HEADINGS):
                if any(self._marks_other_content(part, inside) for part in value.split()):
                    return True
        return False

    @staticmethod
    def _marks_other_content(name: str, inside: bool) -> bool:
        """Whether a name marks text that isn't the article's.

        Within an article one telling word isn't enough, as in 'related-work' or 'side-effects':
        the other words must be telling too, or say nothing.
        """
        words = {w.lower() for w in NAME_PART.findall(name)}
        if not inside:
            return bool(words & NOT_CONTENT)
        telling = (words & NOT_CONTENT) - ALSO_CONTENT
        return bool(telling) and words <= NOT_CONTENT | NEUTRAL

    def _close_to(self, depth: int) -> None:
        for element in self.stack[depth:]:
            self.open[self.tags[element]] -= 1
            if self.tags[element] in BLOCKS:
                self.run = None
        del self.stack[depth:]

    def _close_open(self, tags: set[str] | frozenset[str], scopes: frozenset[str]) -> None:
        """End the outermost open element of these tags that lies within the innermost scope."""
        if not any(self.open[tag] for tag in tags):
            return
        found = None
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.tags[self.stack[depth]]
            if tag in tags:
                found = depth
            elif tag in scopes:
                break
        if found:
            self._close_to(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close_open({"p"}, SCOPES)
            if tag in CLOSES:
                self._close_open(CLOSES[tag], SCOPES - {"td", "th"} if tag in ("tr", "td", "th", "tbody", "tfoot") else SCOPES)
            self._close_open({"head", "title"}, SCOPES)
            self.run = None
        elif tag == "a":
            self._close_open({"a"}, BLOCKS)
        if tag in VOID:
            if tag == "br" and self.run:
                self.run.parts.append("\n")
            return
        parent = self.stack[-1]
        self.parents.append(parent)
        self.tags.append(tag)
        self.dropped.append(self.dropped[parent] or self._not_content(tag, attrs))
        self.stack.append(len(self.tags) - 1)
        self.blocks.append(self.stack[-1] if tag in BLOCKS else self.blocks[parent])
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            open_tag = self.tags[self.stack[depth]]
            if open_tag == tag:
                self._close_to(depth)
                return
            if tag not in BLOCKS and open_tag in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if self.dropped[self.stack[-1]]:
            return
        if self.run is None:
            if data.isspace():
                return
            self.run = Run(self.blocks[self.stack[-1]])
            self.runs.append(self.run)
        self.run.parts.append(data)
        if self.open["a"]:
            self.run.linked += len(data)


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by blank lines; '' for a page without text.

    White space within a block becomes one space.  Null html has no text.
    """
    page = PageTree()
    page.feed(html or "")
    page.close()
    blocks = [(run, text) for run in page.runs if (text := run.text())]
    if not blocks:
        return ""
    count = len(page.tags)
    points, length, linked = [0.0] * count, [0] * count, [0] * count
    for run, text in blocks:
        share = min(1.0, run.linked / len(text))
        earned = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - share)
        holder = run.element
        if page.tags[holder] in PARAGRAPHS:
            holder = page.parents[holder]
        points[holder] += earned
        if page.parents[holder] >= 0:
            points[page.parents[holder]] += earned / 2
        length[run.element] += len(text)
        linked[run.element] += min(run.linked, len(text))
    for element in range(count - 1, 0, -1):
        length[page.parents[element]] += length[element]
        linked[page.parents[element]] += linked[element]
    score = [p * (1 - k / n) if n else 0.0 for p, k, n in zip(points, linked, length, strict=True)]
    best = max(range(count), key=score.__getitem__)
    around = [best]
    while around[-1] > 0:
        around.append(page.parents[around[-1]])
    marked = next((i for tag in ("main", "article") for i in around if page.tags[i] == tag), None)
    whole = marked is not None
    best = marked if whole else best
    main = page.tags[best] == "main"
    kept = [False] * count
    kept[best] = True
    for element in range(1, count):
        parent = page.parents[element]
        few_links = length[element] and linked[element] < length[element] / 2
        if best > 0 and parent == page.parents[best] and few_links:
            kept[element] = kept[element] or not whole or page.tags[element] == "article" or score[element] >= score[best] / 5
        # Lists of links beside the article, but within <main>, aren't part of it.
        around_article = main and parent == best and element not in around
        kept[element] = kept[element] or (kept[parent] and (few_links or not length[element] or not around_article))

    def beside(run: Run, text: str) -> bool:
        """Whether text stands next to the best container without an element of its own."""
        return not whole and run.element == page.parents[best] and run.linked < len(text) / 2

    return "\n\n".join(text for run, text in blocks if kept[run.element] or beside(run, text))


def main_text_of(html: str) -> Column:
    """The main text of a column of pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(F.col(html))
