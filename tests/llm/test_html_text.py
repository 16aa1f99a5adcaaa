"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.llm import queries
from gaugeflow.llm.html_text import extract_main_text, main_text
from tests.llm.support import random_text

BLOCKS = [
    "The headline",
    random_text(80, 1),
    "Yes.",
    random_text(40, 2),
    random_text(120, 3),
]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINKS_HTML = "".join(
    f'<li><a href="/{number}">{random_text(2, number)}</a>' for number in range(8)
)
COMMENTS_HTML = "".join(
    f"<div><b>reader</b><p>{random_text(150, number)}</p></div>" for number in range(9)
)

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside>{COMMENTS_HTML}</aside><footer>{random_text(60, 4)}</footer>",
    "unlabelled": f"<div><ul>{LINKS_HTML}</ul></div><div>{random_text(25, 5)}</div>"
    f"<div><div>{ARTICLE_HTML}</div><div><ul>{LINKS_HTML}</ul></div></div><div>{random_text(12, 6)}</div>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>{random_text(9, 7)}</table>",
    "long comments": f'<div class="post">{ARTICLE_HTML}</div><div id="comments">{COMMENTS_HTML}</div>',
    "unlabelled comments": f"<div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div>",
    "in two parts": f"<ul>{LINKS_HTML}</ul><div class=part>"
    + ARTICLE_HTML.replace(
        "<p>Yes.", f"</div><div>{random_text(20, 10)}</div><div class=part><p>Yes."
    ),
    "furniture inside": f'<article><div class="ad-slot">{random_text(30, 8)}</div>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul>'
    "<form><label>Mail</label><input></form>"
    f'<div style="display: none">{random_text(9, 9)}</div></article>',
    "labelled wrappers": f'<form><div class="has-sidebar"><nav>{LINKS_HTML}</nav>'
    f"<div>{ARTICLE_HTML}</div></div>",
    "headline apart": "<article>"
    + ARTICLE_HTML.replace("</h1>", "</h1><div>")
    + "</div></article>",
    "headline in a header": "<header><h1>Site</h1></header><article><header>"
    + ARTICLE_HTML.replace("</h1>", "</h1><p>By a writer</p></header>"),
    "filed by topic": '<div class="tag-social category-legal-notices">'
    + ARTICLE_HTML.replace("h1", "h2"),
    "wrapper beside comments": f'<div class="sidebar-right">{ARTICLE_HTML}</div><aside>{COMMENTS_HTML}</aside>',
    "labels in camel case": f'<article>{ARTICLE_HTML}<div id="commentList">{COMMENTS_HTML}</div></article>',
    "comments as articles": f"<article>{ARTICLE_HTML}{COMMENTS_HTML.replace('div', 'article')}</article>",
    "article in an article": f"<article><article>{ARTICLE_HTML.replace('h1', 'h2')}</article></article>",
    "unclosed button": f"<nav><button><div>Menu</div></nav><div><span hidden>x</div>{ARTICLE_HTML}",
    "shown by a script": f'<body style="visibility: hidden">{ARTICLE_HTML}',
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = (
        '<head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>'
    )
    assert main_text(
        f"<html>{head}<body>{LAYOUTS[layout]}</body></html>"
    ) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp; b&#233;&nbsp;&lt;i&gt;\n\t c </p>", "a & bé <i> c"),
        (
            "<p>in<b>li</b>ne<br>break<p><b>unclosed<p>next<!-- no -->",
            "inline break\n\nunclosed\n\nnext",
        ),
        (
            '<p>see <a href="/">this</a></p><p><a href="/">and this</a></p>',
            "see this\n\nand this",
        ),
        (
            "<p>before</p><ul><li>one<li>two</ul><p>after it</p>",
            "before\n\none\n\ntwo\n\nafter it",
        ),
        ("plain text", "plain text"),
        ("<nav>only a menu</nav>", ""),
        ("", ""),
    ],
)
def test_splits_blocks_and_normalises_whitespace(markup, text):
    assert main_text(markup) == text


def test_deeply_nested_and_long_pages():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<p>again</p>" * 20_000) == "\n\n".join(["again"] * 20_000)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/!&#-[]= x", "<p>", "</div>", "<td>", "<a href>", "<svg>"])
    )
)
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    blocks = main_text("".join(fragments)).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


def test_handles_nulls_duplicates_and_empty_input(spark):
    schema = "page_id long, url string, html string, text int"
    rows = [(1, None, None, 0), (None, "u", "<p>x y", 0), (None, "u", "<p>x y", 0)]
    result = extract_main_text(spark.createDataFrame(rows, schema)).collect()
    assert result == [(1, None, ""), (None, "u", "x y"), (None, "u", "x y")]
    assert extract_main_text(spark.createDataFrame([], schema)).collect() == []


def test_query_extracts_article_blocks(spark, medium_data):
    expected = {}
    for page in pq.read_table(f"{medium_data}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row[0]: row[1:] for row in queries.page_texts(spark, medium_data).collect()
    } == expected
