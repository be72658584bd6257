"""Main text of web pages by wrapper induction.

The block elements of a page form a tree. The trees of a host's pages are aligned by simple
tree matching into one template, whose nodes remember the texts that every page has there. Those
texts belong to the template, wherever they stand; other text is content, unless
its element is marked as a menu, an advert, a form or the like. Within an article, where
words of ids and class names tell its subjects, only whole names mark an element.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from cirrus.llm.common import landed, with_computed

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav noscript object ol option p "
    "pre script search section select style summary svg table tbody td template textarea tfoot th thead title tr ul video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script search select style svg template textarea title video".split()
)
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
"""Words of class names and ids that mark page furniture outside articles."""

ARTICLE_MARKS = frozenset(
    "ad-banner ad-container ad-slot ad-wrapper addtoany_share_save_container adsbygoogle advertisement article-share breadcrumbs "
    "comment-form comment-list comments comments-area comments-section cookie-banner cookie-bar cookie-consent cookie-notice "
    "disqus_thread newsletter-form newsletter-signup post-share related-articles related-posts share-bar "
    "share-buttons share-links sharedaddy sidebar site-footer site-header social-buttons social-icons social-links social-share "
    "sponsored-content subscribe-form".split()
)
"""Whole class names and ids that mark page furniture within articles."""

ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head", "title"}}
"""Open elements that a start tag ends."""

DEPTH = 50
"""Elements nested deeper count as part of their ancestor at this depth."""

ENOUGH = 3
"""Different pages that must agree before a text counts as the host's template."""

ENOUGH_IN_ARTICLES = 5
"""The same for text within articles."""

TRIMMED_EVERY = 256
"""Pages after which a growing template loses its rare nodes."""

RARE = 20
"""A node is rare if under a RAREth of the host's pages have it."""

HOSTS_HELD = 2_000


class Node:
    __slots__ = ("article", "children", "depth", "heads_main", "label", "left_out", "main", "tag", "text")

    def __init__(self, tag: str, attrs: dict[str, str | None], above: Node | None):
        self.tag, self.children, self.text = tag, [], 0
        classes = (attrs.get("class") or "").lower().split()
        # Names with digits, such as post-17, differ from page to page.
        self.label = " ".join([tag, *(c for c in classes if not re.search(r"\d", c))])
        self.depth = above.depth + 1 if above else 0
        self.article = tag == "article" or bool(above and above.article)
        self.main = tag in ("article", "main") or bool(above and above.main)
        self.heads_main = not self.article and self.main and (tag == "header" or above.heads_main)
        if self.main:
            name = "" if tag in HEADINGS else (attrs.get("id") or "").lower()
            marked = not ARTICLE_MARKS.isdisjoint([*classes, name])
        else:
            # A class such as has-sidebar tells what is inside, which may be the whole page.
            words = {w for c in classes if not c.startswith(("has-", "no-", "with-")) for w in re.split(r"[^a-z]+", c)}
            # Ids of headings and sections are often made from their titles.
            name = (attrs.get("id") or "").lower()
            words |= set() if tag in HEADINGS else {name} if tag == "section" else set(re.split(r"[^a-z]+", name))
            marked = not MARKS.isdisjoint(words)
        self.left_out = bool(
            (above and above.left_out)
            or tag in LEFT_OUT
            or (tag == "header" and not self.main)
            or (tag not in ("html", "body", "article", "main") and (marked or attrs.get("role") in ROLES))
            or "hidden" in attrs
        )


class Page(HTMLParser):
    """The block tree of a page and its text blocks in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("page", {}, None)
        self.open = [self.root]
        self.waiting: list[str] = []
        self.blocks: list[tuple[Node, str]] = []
        self.feed(html)
        self.close()
        self._end_block()
        self.has_article = any(node.article for node, _ in self.blocks)
        self.root.text = crc32("\n".join(text for _, text in self.blocks).encode("utf-8", "replace")) or 1

    def _end_block(self) -> None:
        text = " ".join("".join(self.waiting).split())
        self.waiting.clear()
        if text:
            self.blocks.append((self.open[-1], text))
            self.open[-1].text = crc32(text.encode("utf-8", "replace"), self.open[-1].text) or 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in BLOCKS:
            if tag == "br":
                self.waiting.append(" ")
            elif tag not in VOID and (marks := dict(attrs)) and Node(tag, marks, self.open[-1]).left_out and not self.open[-1].left_out:
                self._push(tag, marks)
            return
        self._end_block()
        while self.open[-1].tag == "p" or self.open[-1].tag in CLOSES.get(tag, ()):
            self.open.pop()
        if tag not in VOID:
            self._push(tag, dict(attrs))

    def _push(self, tag: str, attrs: dict) -> None:
        self._end_block()
        node = Node(tag, attrs, self.open[-1])
        if node.depth <= DEPTH:
            self.open[-1].children.append(node)
        self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self._end_block()
                del self.open[at:]
                return
            if self.open[at].tag in ("article", "body", "main", "table") and tag in ("div", "li", "p", "span"):
                return

    def handle_data(self, data: str) -> None:
        self.waiting.append(data)


def tree_of(node: Node, page: int | None = None) -> list:
    """The node as [label, pages, texts, children, some]; neighbours of one label become one child.

    `texts` are checksums of the texts that all pages have at the node; the root's is that of the
    whole page. `some` are such checksums of up to ENOUGH_IN_ARTICLES different pages that have the node.
    """
    page = node.text if page is None else page
    children: list[list] = []
    for child in node.children:
        own = tree_of(child, page)
        if children and children[-1][0] == own[0]:
            children[-1] = merged(children[-1], own, repeat=True)
        else:
            children.append(own)
    return [node.label, 1, {node.text} if node.text else set(), children, [page]]


def _best(a: list[list], b: list[list]) -> list[list[int]]:
    """Most nodes matched between the first i of `a` and the first j of `b`, for all i and j."""
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + matched(x, y))
    return best


def matched(a: list, b: list) -> int:
    """Simple tree matching: most pairs of nodes that keep labels, order and parents."""
    return 1 + _best(a[3], b[3])[-1][-1] if a[0] == b[0] else 0


def aligned(a: list[list], b: list[list]) -> list[tuple[int, int]]:
    """The pairs of siblings that simple tree matching gives; equal rows of labels match in turn."""
    if [x[0] for x in a] == [x[0] for x in b]:
        return [(i, i) for i in range(len(a))]
    best = _best(a, b)
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def merged(a: list, b: list, repeat: bool = False) -> list:
    """One template of two, with the texts of both. `repeat`: they are on one page, which has the texts of either."""
    pairs = aligned(a[3], b[3])
    children, i, j = [], 0, 0
    for x, y in [*pairs, (len(a[3]), len(b[3]))]:
        children += a[3][i:x] + b[3][j:y]
        if x < len(a[3]) and y < len(b[3]):
            children.append(merged(a[3][x], b[3][y], repeat))
        i, j = x + 1, y + 1
    if repeat:
        a[2].update(b[2])
        return [a[0], a[1], a[2], children, a[4]]
    some = a[4] if len(a[4]) == ENOUGH_IN_ARTICLES else sorted({*a[4], *b[4]})[:ENOUGH_IN_ARTICLES]
    return [a[0], a[1] + b[1], set(a[2]).intersection(b[2]), children, some]


def _trimmed(node: list, least: float) -> list:
    return [*node[:3], [_trimmed(x, least) for x in node[3] if x[1] >= least], node[4]]


def with_pages(template: list | None, more: list) -> list:
    """The template of a host with the pages of another template or page; it stays about as large as a few pages."""
    if template is None:
        return more
    both = merged(template, more)
    grown = both[1] // TRIMMED_EVERY > template[1] // TRIMMED_EVERY
    return _trimmed(both, both[1] / RARE) if grown else both


def main_text(html: str, template: list | None) -> str:
    """The content blocks of a page, one a line."""
    page = Page(html)
    constant: set[int] = set()

    def compare(nodes: list[Node], known: list[list]) -> None:
        groups: list[list[Node]] = []
        for node in nodes:
            if groups and groups[-1][0].label == node.label:
                groups[-1].append(node)
            else:
                groups.append([node])
        for i, j in aligned([[g[0].label, 1, 0, []] for g in groups], [[k[0], 1, 0, []] for k in known]):
            enough = ENOUGH_IN_ARTICLES if groups[i][0].main else ENOUGH
            texts = set(known[j][2]) if len(known[j][4]) >= enough else set()
            if groups[i][0].tag == "p" and any(node.text and node.text not in texts for node in groups[i]):
                texts = set()  # a paragraph beside one that differs is prose, even if it recurs
            for node in groups[i]:
                if node.text in texts:
                    constant.add(id(node))
                compare(node.children, known[j][3])

    if template and not template[2]:  # pages that are all the same do not tell template from content
        compare(page.root.children, template[3])
    return "\n".join(
        text
        for node, text in page.blocks
        # A header in the main part is the site's if an article of its own follows.
        if not (node.left_out or id(node) in constant or (node.heads_main and page.has_article))
    )


def _templates(pages: DataFrame) -> DataFrame:
    """The template of every host. Tasks merge their own pages first, so a host of any size
    sends one small tree from each task."""

    def rows(known: dict[str, list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(known), pa.string()), pa.array([json.dumps(x, default=sorted) for x in known.values()], pa.string())], ["host", "template"]
        )

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}
        for batch in batches:
            for host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tree = tree_of(Page(html).root)
                known[host] = with_pages(known.get(host), tree)
            if len(known) >= HOSTS_HELD:
                yield rows(known)
                known = {}
        yield rows(known)

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}
        for batch in batches:
            for host, template in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if host not in known and known:
                    yield rows(known)
                    known = {}
                known[host] = with_pages(known.get(host), json.loads(template))
        yield rows(known)

    schema = "host string, template string"
    parts = pages.where("host is not null and html is not null").select("host", "html").mapInArrow(own, schema)
    return parts.repartition("host").sortWithinPartitions("host", "template").mapInArrow(together, schema)


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page of `pages` (`page_id`, `url`, `html`).

    Returns `page_id`, `url`, `text` (blocks joined by line ends, white space within a block
    made one space, character references decoded; empty if there is none) and `n_chars`. A null
    page is empty. Pages without a host, and hosts with fewer than ENOUGH different pages, have no
    template: all their unmarked text is content. Within articles it takes ENOUGH_IN_ARTICLES pages.
    A paragraph in a row with others that differ from page to page is content even if it recurs.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    hosted = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    templates = landed(_templates(hosted), "templates")

    def start():
        known: dict[str, list] = {}

        def text(html: str | None, template: str | None) -> str:
            if template and template not in known:
                if len(known) >= HOSTS_HELD:
                    known.clear()
                known[template] = json.loads(template)
            return main_text(html or "", known.get(template))

        def compute(column: pa.Array) -> list:
            texts = [text(*x) for x in zip(column.field(0).to_pylist(), column.field(1).to_pylist(), strict=True)]
            return [texts, [len(x) for x in texts]]

        return compute

    rows = hosted.join(templates, "host", "left").select("page_id", "url", F.struct("html", "template").alias("page"))
    return with_computed(rows, "page", [StructField("text", StringType()), StructField("n_chars", LongType())], start).drop("page")
