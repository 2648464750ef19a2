"""Tests for HTML main-text extraction. All pages defined here are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewash.llm import queries
from tablewash.llm.html_extraction import (
    content_cluster_mask,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.corpora import create_documents_df, with_conflicting_columns

FIRST = ("The tide came in over the flats. " * 9).strip()
SECOND = ("By evening the boats were home. " * 7).strip()
ARTICLE_HTML = f"<h1>Harbour</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
EXPECTED_TEXT = f"Harbour\n{FIRST}\nYes.\n{SECOND}"
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(8))
    + "</ul>"
)
COMMENT_TEXT = "I could not agree less with all of this. " * 40

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{COMMENT_TEXT}</aside>",
    "labelled": f'<div id="cookieNotice">{COMMENT_TEXT}</div><div class="post">{ARTICLE_HTML}</div><ol class="comments"><li>{COMMENT_TEXT}',
    "unlabelled": f"<div>{MENU_HTML}</div><div>Buy our boots today</div><div>{ARTICLE_HTML}</div><div>All rights ours</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>All rights ours</table>",
    "flat": f"<p>Welcome</p>{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}<p>Imprint</p>",
    "wrapped": f'<body class="has-sidebar"><form><nav>{MENU_HTML}</nav><div class="with-sidebar">{ARTICLE_HTML}</div></form>',
    "sections": f"{MENU_HTML}<section><h1>Harbour</h1><p>{FIRST}<p>Yes.</section><section>{SECOND}</section>{MENU_HTML}",
    "title apart": f"{MENU_HTML}<h1>Harbour</h1><div><p>{FIRST}<p>Yes.<p>{SECOND}</div><div>All rights ours</div>",
    "nested": (
        f'<article><div class="entry-header"><h2 id="related-work">Harbour</h2>3 May</div><p>{FIRST}<p>Yes.<p>{SECOND}'
        f'<article class="comment"><header><h1>Wrong</h1></header>{COMMENT_TEXT}</article><footer>Tags</footer></article>'
    ),
    "interrupted": (
        f'<article><header><h1>Harbour</h1></header>{FIRST}<br>Yes.<div class="ad">{COMMENT_TEXT}</div><p hidden>Draft'
        f'<form>Sign up<input></form><p><b>{SECOND}<script>"</p>"</script><button>Share</button>{MENU_HTML}</article>'
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<!DOCTYPE html><head><title>Tab</title><style>p{{}}</style></head>{LAYOUTS[layout]}"
        )
        == EXPECTED_TEXT
    )


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> Fish &amp;\n\tch<i>ip</i>s<!-- no --> &lt;b&gt; &#x1F41F; for <a href=x>all</a> of us </p><p> </p>"
    assert extract_page_text(page) == "Fish & chips <b> \U0001f41f for all of us"


def test_smoothing_keeps_short_line_within_content_and_drops_isolated_line():
    ratios = np.array([0, 0, 6, 0, 0, 0, 0, 150, 1, 200], float)
    assert content_cluster_mask(gaussian_smooth(ratios))[[2, 7, 8, 9]].tolist() == [
        False,
        True,
        True,
        True,
    ]


HTML_FRAGMENTS = "< > </ <p> </p> <li> <td> <a> <![ <!-- <? <script> <nav> </div> <article> <h1> &# &#x x é \0".split()


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "9" * 5_000])))
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    expected_by_page = {None: "", "": "", MENU_HTML: "", "plain": "plain"}
    expected_by_page["<div>" * 20_000 + ARTICLE_HTML * 3_000] = "\n".join(
        [EXPECTED_TEXT] * 3_000
    )
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, page) for page in expected_by_page] * 2)
    )
    assert_rows(
        docs_df.select(extract_main_text(F.col("text"))),
        [(text,) for text in expected_by_page.values()] * 2,
    )
    assert docs_df.limit(0).select(extract_main_text(F.col("text"))).collect() == []


def test_query_extracts_sample_pages_without_shuffle(spark, sample_dir):
    result = queries.page_texts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    assert all(
        0 < row.n_chars == len(row.text) and "©" not in row.text
        for row in result.collect()
    )
