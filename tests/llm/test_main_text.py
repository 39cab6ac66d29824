"""Main text extraction tests. The pages are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from delayflow.llm import plans
from delayflow.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
)
from tests.comparing import collect_sorted
from tests.llm.corpus import generate_text, make_df, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
FIRST = generate_text(60, "first")
SECOND = generate_text(40, "second")
CHATTER = generate_text(150, "chatter")
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>See <a href='/x'>this</a>, <b>bo</b>ld.<p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"A title {FIRST} See this, bold. {SECOND} End."
LINKS_HTML = "<ul>" + "<li><a href='/a'>Some link</a>" * 6 + "</ul>"
HTML_FRAGMENTS = "<p> </p> <article> </article> <nav> </nav> <li> <b> </b> </html> <form> w < >".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{CHATTER}</p></aside></main><footer>Small print</footer>",
    "named containers": f"<div id='topMenu'>{LINKS_HTML}</div><div class='page has-sidebar'>"
    f"<div class='post-body'>{ARTICLE_HTML}</div><div class='sidebar'>{CHATTER}</div></div>"
    "<div class='cookie-notice'>We use cookies</div>",
    "bare containers": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>{LINKS_HTML}</div><div>Small print</div>",
    "meaningless names": f"<div class='a1'><p>{generate_text(25, 'notice')}</p></div><div class='b2'>{ARTICLE_HTML}</div><div>"
    + "".join(
        f"<div class='c3'><span>Reader</span><p>{generate_text(45, seed)}</p></div>"
        for seed in range(9)
    ),
    "sections": "<main><h1>A title</h1><div class='x'>"
    + ARTICLE_HTML.partition("</h1>")[2].replace(
        f"<p>{SECOND}", f"</div><div class='x'><p>{SECOND}"
    )
    + f"</div><div><div><p>{generate_text(50, 'reader')}</p></div></div></main>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}</tr><tr><td>Small print</table>",
    "comments": f"<article>{ARTICLE_HTML}<section id='comments'><article><p>{CHATTER}</p></article></section></article>",
    "unnamed comments": f"<article>{ARTICLE_HTML}</article><div><h3>Readers say</h3><p>{CHATTER}</p></div>",
    "advert inside": "<article>"
    + ARTICLE_HTML.replace("</h1>", f"</h1><div class='ad'>{LINKS_HTML} Buy now</div>")
    + "</article>",
    "form around": f"<form><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}<button>Like</button></article></form>",
    "menu left open": f"<nav>{LINKS_HTML}<article>{ARTICLE_HTML}</article><footer>Small print",
    "misleading wrapper": f"<div class='content-sidebar-wrap'><main>{ARTICLE_HTML}</main><aside>{CHATTER}</aside></div>",
    "form inside": f"<article>{ARTICLE_HTML}<form><label>Name</label><textarea><p>Hi</p></textarea> Sign up</form></article>",
    "scripts": f"<title>T</title><ARTICLE title='a > b'><!-- <p>no</p> -->{ARTICLE_HTML}<script>x='</article>'</script>",
}


@pytest.fixture(scope="module")
def learned(spark, sample_dir):
    return fit_token_weights(plans.table(spark, sample_dir, "pages"))


@settings(max_examples=200)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    ranges = [(lo, hi) for hi in range(len(scores) + 1) for lo in range(hi + 1)]
    assert sum(scores[start:end]) == max(sum(scores[lo:hi]) for lo, hi in ranges)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(learned, layout):
    page = f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>"
    assert learned.extract(page) == TokenWeights().extract(page) == ARTICLE_TEXT


def test_weights_are_positive_for_words_and_negative_for_tags(learned):
    assert learned.counts and all(
        (learned.weight(feature) > 0) == feature[0] for feature in learned.counts
    )


def test_supervised_training_corrects_prior_weights(spark):
    def make_labelled_page(seed):
        return (
            f"<div><dd>{generate_text(30, seed)}</dd></div><hr><div><p>{CHATTER}</p></div>",
            generate_text(30, seed),
        )

    weights = fit_token_weights(
        make_df(spark, "html string, known string", map(make_labelled_page, range(60))),
        "known",
    )
    unseen_page, expected_text = make_labelled_page("unseen")
    assert (
        weights.extract(unseen_page)
        == expected_text
        != TokenWeights().extract(unseen_page)
    )


@pytest.mark.parametrize(
    "page", [LINKS_HTML, f"<article></article><div>{CHATTER}</div>"]
)
def test_page_without_article_returns_empty_text(page):
    assert TokenWeights().extract(page) == ""


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<article><p> a&amp;amp;b &lt;p&gt;\n\t&#233;&#x1F6EB;&nbsp;1 < 2<br>x</p><pre>y   z</pre></article>"
    assert TokenWeights().extract(page) == "a&amp;b <p> é\U0001f6eb 1 < 2 x y z"


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<b>x",
        "</p>",
        "<a href='",
        "<!--",
        "<script>",
        "<",
        "<a =",
        "&#1",
        "1",
        "<form>",
        "<main>",
    ],
)
def test_pathological_markup_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    TokenWeights().extract("<form>&#" + piece * 50_000)
    assert time.process_time() - start_time < 10


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_whitespace_is_normalized_for_arbitrary_markup(fragments):
    text = TokenWeights().extract(" ".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_sorted(plans.table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted(plans.page_texts(spark, sample_dir)) == expected


def test_extract_main_text_handles_edge_cases(spark):
    long_text = generate_text(200_000, "long")
    rows = [(None, None, None), (1, "u", ""), (2, "u", "<nav>Home</nav>")]
    rows += [*[(3, "u", "\U0001f6eb")] * 2, (4, "u", long_text)]
    pages_df = with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows)).selectExpr(
        "*", "'stale' AS text", "-1 AS n_chars"
    )
    actual = collect_sorted(
        extract_main_text(pages_df, fit_token_weights(pages_df)),
        "page_id",
        "text",
        "n_chars",
    )
    assert actual == [
        (None, "", 0),
        (1, "", 0),
        (2, "", 0),
        *[(3, "\U0001f6eb", 1)] * 2,
        (4, long_text, len(long_text)),
    ]
    assert extract_main_text(
        pages_df.limit(0), fit_token_weights(pages_df.limit(0))
    ).isEmpty()
