"""Tests for main text extraction from synthetic and stored HTML pages."""

from __future__ import annotations

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payflow.llm import queries
from payflow.llm.main_text import LineBlocks, with_main_text
from tests.llm.corpus import generate_text
from tests.support import multiset, collect_multiset, collect_rows

extract = LineBlocks().extract
FIRST = generate_text(1)
SECOND = generate_text(2)
ASIDE = generate_text(3, 90)
NAV_MENU_HTML = (
    "<div><ul>" + "<li><a href='/'>A link to somewhere else</a>" * 40 + "</ul></div>"
)


@pytest.mark.parametrize(
    "furniture",
    [
        NAV_MENU_HTML,
        "<div><div>A short unlabelled notice.</div></div>",
        f"<aside><p>{ASIDE}</aside>",
        f"<form><p>{ASIDE}</p><input value='>'></form>",
        f"<section id=comments><article><p>{ASIDE}</p></article></section>",
        f'<div class="x cookie-banner"><div>{ASIDE}</div></div>',
        f'<div style="display: none">{ASIDE}</div>',
        f'<script>var t = "</p><p>{ASIDE}";</script><!-- <p>{ASIDE}</p> -->',
    ],
)
@pytest.mark.parametrize("wrapper", ["div", "article"])
def test_removes_leading_and_trailing_boilerplate(furniture, wrapper):
    body = f"<h1>Title</h1><p>{FIRST}<p>So.<p>{SECOND}</p><p>End.</p>"
    page = (
        f"<body class='has-sidebar'>{furniture}<{wrapper}>{body}</{wrapper}>{furniture}"
    )
    assert extract(page) == f"Title {FIRST} So. {SECOND} End."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        (NAV_MENU_HTML, ""),
        ("just text", "just text"),
        ("<p>a<b>b</b>\n\t c<br>d</p><p>e</p>", "ab c d e"),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; 1 < 2</p>", "<p> &amp; é😀 1 < 2"),
        ("<p>See <a href='a>b'>this</a>.<p title=it's>Yes", "See this. Yes"),
        (
            "<article><header><h1>Top</h1></header>a<div class=ad>buy</div>b</article>",
            "Top a b",
        ),
        ("<form><nav>menu</nav><main><p>Wrapped.</p></main></form>", "Wrapped."),
        ("<p>cut off <a href='", "cut off"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:30],
)
def test_handles_markup_edge_cases(page, text):
    assert extract(page) == text


def test_prefers_short_article_over_longer_unlabelled_block():
    assert extract(
        f"<div><p>{ASIDE}</p></div><article><p>{generate_text(1, 30)}</article>"
    ) == generate_text(1, 30)


def test_keeps_text_between_density_peaks():
    weights = [9, 0, 0, 0, 4, 500, 0, 0, 0, 0, 7, 0, 0, 0, 400, 3, 0, 0, 0, 9]
    assert LineBlocks().span(weights) == slice(4, 16)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("< > </ /> <!-- --> p a li nav form h1 script = ' & x".split())
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit", ["<div>", "<a b='", "<!--", "<", "</p>", "<p>word ", "<b c=\"'"]
)
def test_pathological_pages_take_linear_time(unit):
    start_time = time.process_time()
    extract(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_conflicting_columns(table):
    schema = "page_id long, url string, html string, text int"
    rows = [(1, None, None, 7), (None, "u", "<p>a", 7), (None, "u", "<p>a", 7)]
    expected = multiset(
        (1, None, None, ""), (None, "u", "<p>a", "a"), (None, "u", "<p>a", "a")
    )
    assert collect_multiset(with_main_text(table(schema, rows))) == expected
    assert not collect_rows(with_main_text(table(schema, [])))


def test_extracts_stored_articles_with_or_without_article_tag(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pages = dict(
        collect_rows(queries.read_table(spark, data_dir, "pages"), "page_id", "html")
    )
    actual = collect_rows(
        queries.page_texts(spark, data_dir), "page_id", "text", "n_chars"
    )
    assert len(actual) == len(pages)
    for page_id, text, n_chars in actual:
        article = re.search("<article>(.*)</article>", pages[page_id], re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (text, n_chars) == (expected, len(expected))
        assert extract(pages[page_id].replace("article>", "div>")) == expected
