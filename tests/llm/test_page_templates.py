"""Templates of web pages: constant text, marked elements within articles, and the size of a template."""

from __future__ import annotations

import json

from cirrus.llm.html_text import Page, main_text, tree_of, with_pages


def texts(pages: list[str]) -> list[str]:
    template = None
    for html in pages:
        template = with_pages(template, tree_of(Page(html).root))
    return [main_text(html, template) for html in pages]


def test_constant_blocks_are_left_out_within_articles():
    def page(i):
        return f"<main><article><h1>T{i}</h1><p>one {i}</p><div>Read our other news</div><p>two {i}</p></article></main>"

    assert texts([page(i) for i in range(10)]) == [f"T{i}\none {i}\ntwo {i}" for i in range(10)]
    # Copies of one page beside another do not tell template from content.
    assert texts([page(1)] * 9 + [page(2)])[0] == "T1\none 1\nRead our other news\ntwo 1"


def test_marked_elements_within_articles():
    html = (
        "<main><header><p>My site</p></header><div class='cookie-notice'>We use cookies</div><div id=sidebar>Links</div>"
        "<article><header><h1>Title</h1></header><p>text</p><div class='ad-slot'>Buy</div><h2 id=comments>Comments on Homer</h2>"
        "<p>more</p><section id=comments><p>First!</p></section></article></main>"
    )
    assert main_text(html, None) == "Title\ntext\nComments on Homer\nmore"
    assert main_text("<main><header><h1>Title</h1></header><p>text</p></main>", None) == "Title\ntext"


def test_names_that_differ_by_page_do_not_break_the_template():
    def page(i):
        return f"<body class='page page-id-{i}'><div class='box post-{i}'><div>Our motto</div><h1>T{i}</h1><p>text {i}</p></div></body>"

    assert texts([page(i) for i in range(6)]) == [f"T{i}\ntext {i}" for i in range(6)]


def test_template_stops_growing():
    def page(i):
        name = "".join("abcdefghij"[int(d)] for d in str(i))
        return f"<body><div>Our motto</div><div class={name}><h1>T{i}</h1><p>text {i}</p></div></body>"

    sizes, template = [], None
    for i in range(2_048):
        template = with_pages(template, tree_of(Page(page(i)).root))
        if i % 256 == 255:
            sizes.append(len(json.dumps(template, default=sorted)))
    assert max(sizes) < 2_000
    assert main_text(page(5), template) == "T5\ntext 5"
