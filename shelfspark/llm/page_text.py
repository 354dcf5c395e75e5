"""The main text of web pages, found by scoring the tree of elements.

Every paragraph earns points for its length and its commas and passes them to its parent and,
halved, to its grandparent. An element's points are cut by the share of its text that is links.
The element with the most points is the article's container; siblings that score well
belong to it too. An ``article`` or ``main`` tag adds points and shows how far the text reaches.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.sources.tables import table_path

# Comments, raw text elements with all they hold, and tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</(?P=raw)\s*>|$)"
    r"|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>",
    re.I | re.S,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new one of these ends the open one.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
BOILERPLATE = frozenset("nav header footer aside form button dialog menu head".split())
# Names like "no-sidebar" tell what stands beside a text, not what it is.
BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav\w*|"
    r"newsletter|notice|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
BOILERPLATE_ROLE = re.compile(r"\brole\s*=\s*[\"']?(?:navigation|banner|contentinfo|complementary|search|alert|dialog)\b", re.I)
# An article of its own that answers the main one.
COMMENT_NAME = re.compile(r"(?:^|\s)(?:comment|reply)(?:\s|$)", re.I)
DISCUSSION = re.compile(r"comment|disqus|repl(?:y|ies)|respond", re.I)
_NAMES = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
ARTICLE = frozenset(("article", "main"))
# An element named like boilerplate is a wrapper of the page if this share of its text is all that stands outside.
OUTSIDE_SHARE = 0.1
# Siblings with this share of the container's points are part of the article.
SIBLING_SHARE = 0.2
# Points for a mark that only one element carries, as much as two paragraphs earn.
MARK_POINTS = 6
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


class Page:
    """The elements of a page and its blocks of text.

    Elements are numbered in page order. ``blocks`` holds (element, text, characters in links).
    """

    def __init__(self, source: str):
        self.parents, self.tags, self.skipped, self._names = [-1], ["html"], [False], [""]
        self.blocks: list[tuple[int, str, int]] = []
        self._open, self._pieces, self._linked, self._in_link = [0], [], 0, 0
        at = 0
        for found in _MARKUP.finditer(source):
            self._text(source[at : found.start()])
            at = found.end()
            if found["tag"]:
                self._tag(found["tag"].lower(), bool(found["end"]), found["attributes"])
        self._text(source[at:])
        self._end_block()
        if any(self._names):
            self._skip_named()

    def _text(self, text: str) -> None:
        if text and not self.skipped[self._open[-1]]:
            self._pieces.append(text)
            self._linked += len(text) * (self._in_link > 0)

    def _tag(self, tag: str, ends: bool, attributes: str) -> None:
        if tag in INLINE:
            if tag == "a":
                # A link may hold whole blocks. It lasts until the element around it ends at the latest.
                self._in_link = 0 if ends else len(self._open)
            elif tag == "br":
                self._text(" ")
            return
        self._end_block()
        if ends:
            if tag in (self.tags[i] for i in self._open[1:]):
                while self.tags[self._open.pop()] != tag:
                    pass
                self._end_link()
            return
        if tag in CLOSED_BY_NEXT and self.tags[self._open[-1]] == tag or self.tags[self._open[-1]] == "p":
            self._open.pop()
            self._end_link()
        if tag in VOID:
            return
        names = " ".join("".join(name) for name in _NAMES.findall(attributes)) if attributes.strip() else ""
        # Themes name a whole page after its sidebar or menu, so few names count on its main elements.
        unwanted = COMMENT_NAME if tag in ARTICLE or tag == "body" else BOILERPLATE_NAME
        boilerplate = tag in BOILERPLATE or bool(BOILERPLATE_ROLE.search(attributes))
        self.parents.append(self._open[-1])
        self.tags.append(tag)
        self.skipped.append(self.skipped[self._open[-1]] or boilerplate)
        self._names.append(names if unwanted.search(names) else "")
        self._open.append(len(self.tags) - 1)

    def _end_link(self) -> None:
        if len(self._open) < self._in_link:
            self._in_link = 0

    def _end_block(self) -> None:
        text = " ".join(html.unescape("".join(self._pieces)).split())
        if text:
            self.blocks.append((self._open[-1], text, self._linked))
        self._pieces, self._linked = [], 0

    def _skip_named(self) -> None:
        """Skip elements named like boilerplate, except those that wrap the page's text.

        A wrapper holds most of the unlinked paragraphs, and either hardly any stand outside
        or it has the page's marked article. Comments can outweigh an article, so only the mark
        counts for them, and without it their text is no part of the whole.
        """
        text = [0] * len(self.tags)
        for element, block, links in self.blocks:
            if self.tags[element] not in HEADINGS:
                text[element] += max(len(block) - links, 0)
        marks = [tag in ARTICLE and self.tags.count(tag) == 1 for tag in self.tags]
        comments = [bool(DISCUSSION.search(name)) for name in self._names]
        # What stands in an element and under no other named one in it.
        plain, plain_marks = text.copy(), marks.copy()
        for i in range(len(self.tags) - 1, 0, -1):
            parent = self.parents[i]
            marks[i], plain_marks[i] = marks[i] and text[i] > 0, plain_marks[i] and plain[i] > 0
            text[parent] += text[i] if marks[i] or not comments[i] else 0
            marks[parent] |= marks[i]
            if not self._names[i]:
                plain[parent] += plain[i]
                plain_marks[parent] |= plain_marks[i]
        outside, outside_marked = plain[0], plain_marks[0]
        for i in range(1, len(self.tags)):
            self.skipped[i] |= self.skipped[self.parents[i]]
            if self._names[i] and not self.skipped[i]:
                few = not comments[i] and outside < OUTSIDE_SHARE * text[i]
                if 2 * text[i] > text[0] and (few or marks[i] and not outside_marked):
                    outside += plain[i]
                    outside_marked |= plain_marks[i]
                else:
                    self.skipped[i] = True
        self.blocks = [block for block in self.blocks if not self.skipped[block[0]]]

    def scores(self) -> list[float]:
        """Points of every element, cut by its share of link text."""
        points, size, linked = ([0.0] * len(self.tags) for _ in range(3))
        for element, text, links in self.blocks:
            earned = 1 + text.count(",") + min(len(text) / 100, 3)
            # Text that stands in a container itself is a paragraph of it.
            parent = self.parents[element] if self.tags[element] in ("p", "pre", "blockquote", "li", "td", "h1", "h2", "h3") else element
            points[max(parent, 0)] += earned
            if parent > 0:
                points[self.parents[parent]] += earned / 2
            size[element] += len(text)
            linked[element] += links
        for element in range(len(self.tags) - 1, 0, -1):
            size[self.parents[element]] += size[element]
            linked[self.parents[element]] += linked[element]
        return [p * (1 - min(n / s, 1)) if s else 0.0 for p, s, n in zip(points, size, linked)]

    def article(self) -> set[int]:
        """The elements whose text is the article."""
        scores = self.scores()
        # The more elements carry a mark, the less it says.
        extra = {tag: MARK_POINTS / max(self.tags.count(tag), 1) for tag in ARTICLE}
        best = max(range(len(scores)), key=lambda i: (scores[i] + (extra.get(self.tags[i], 0) if scores[i] > 0 else 0), -i))
        enough = SIBLING_SHARE * scores[best]
        best = self._marked_around(best)
        parent, marked = self.parents[best], self.tags[best] in ARTICLE
        # In the page's body, a marked article ends where its element does.
        closed = marked and self.tags[parent] in ("html", "body")
        beside = [i for i, above in enumerate(self.parents) if above == parent >= 0 and i != best]
        linked = self._with_ancestors(element for element, _, links in self.blocks if links)
        articles = self._with_ancestors(i for i, tag in enumerate(self.tags) if tag == "article")
        kept = {best}
        for i in beside:
            if self.tags[i] == "article":
                # Beside a plain container it is a text of its own. Teasers link to theirs, parts of one text need not.
                part = marked and (scores[i] >= enough or i not in linked)
            else:
                part = not closed and scores[i] >= enough and (marked or i not in articles)
            if part and scores[i] > 0:
                kept.add(i)
        if not closed:
            end, near = max(kept), set(beside)
            kept |= {element for element, text, links in self.blocks if element in near and self._is_loose(element, text, links, end)}
        return kept

    def _with_ancestors(self, elements: Iterable[int]) -> set[int]:
        found = set(elements)
        for i in range(len(self.tags) - 1, 0, -1):
            if i in found:
                found.add(self.parents[i])
        return found

    def _marked_around(self, element: int) -> int:
        """The outermost article around an element, or else the main element, or else itself."""
        around = [element]
        while around[-1] > 0:
            around.append(self.parents[around[-1]])
        return next((i for tag in ("article", "main") for i in reversed(around) if self.tags[i] == tag), element)

    def _is_loose(self, element: int, text: str, links: int, end: int) -> bool:
        """Whether a block beside the container is a heading before ``end`` or a paragraph of sentences."""
        if 4 * links >= len(text):
            return False
        if self.tags[element] in HEADINGS:
            return element < end
        return self.tags[element] in ("p", "pre", "blockquote") and (len(text) > 80 or text[-1] in ".!?:")


def main_text(source: str | None) -> str:
    """The article of a page: one line per block, white space within a block made one space."""
    page = Page(source or "")
    if not page.blocks:
        return ""
    kept = page.article()
    inside = [i in kept for i in range(len(page.tags))]
    for i in range(1, len(inside)):
        inside[i] = inside[i] or inside[page.parents[i]]
    return "\n".join(text for element, text, _ in page.blocks if inside[element])


def page_text(source: Column) -> Column:
    """The main text of an HTML column. Null or empty HTML and pages without text give an empty text."""
    return F.pandas_udf(lambda pages: pd.Series([main_text(page) for page in pages], dtype=object), "string")(source)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``)."""
    texts = pages.select("page_id", "url", page_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(spark.read.parquet(table_path(folder, "pages")))
