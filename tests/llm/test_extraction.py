"""Tests for main-text extraction on hand-written and held-out layouts. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aidmatch.llm.corpus import read_table
from aidmatch.llm.extraction.dom import parse
from aidmatch.llm.extraction.layouts import MAIN, compose_page
from aidmatch.llm.extraction.main_text import (
    decode,
    extract_main_text,
    fit_model,
    layout_model,
    predict_main_texts,
)
from aidmatch.llm.jobs import page_texts
from tests.llm.samples import assert_columns_unchanged, make_df, same_rows

FIRST_PARAGRAPH = (
    "The river rose overnight and the ferry stayed moored, so the market opened late. "
    * 2
)
SECOND_PARAGRAPH = "By noon the water had fallen again, and carts were crossing at the old ford as before."
ARTICLE = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"High water {FIRST_PARAGRAPH}{SECOND_PARAGRAPH}"
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/c'>Contact</a></ul>"
READER_COMMENT = "<p>I was there that day, and it was a good deal worse than this report makes out.</p>"
HTML_FRAGMENTS = "< > / = ' x <p> </p> <li> <td> </div> <div> <svg> <!-- &#".split()

LAYOUTS = {
    "bare": ARTICLE,
    "tags": f"<header><h1>Gazette</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}</article>"
    f"</main><aside><h3>About</h3>{READER_COMMENT}</aside><footer>&copy; Gazette</footer>",
    "classes": f"<div id=topbar>{LINKS}</div><div class='cookieNotice'>We use cookies.</div>"
    f"<div class='post-body'>{ARTICLE}</div><div class='site_footer'>{READER_COMMENT}</div>",
    "unnamed": f"<div class=c1>{LINKS}</div><div class=c2>{ARTICLE}</div><div>Imprint</div>",
    "comments": f"<article>{ARTICLE}</article><section id=comments><h2>Replies</h2>"
    + f"<article class=comment><div class=content>{READER_COMMENT * 2}</div></article>"
    * 9,
    "inner furniture": f"<article><h1>High water</h1><div class=share>{LINKS}</div><p>{FIRST_PARAGRAPH}"
    f"<div class=ad>Buy boots now</div><p>{SECOND_PARAGRAPH}<form><label>Mail</label><button>Go</button>"
    f"</form><div class=comments>{READER_COMMENT}</div></article>",
    "misleading wrapper": f"<form><div class=has-sidebar><nav>{LINKS}</nav><div class=entry>"
    f"{ARTICLE}</div><div class=sidebar>{READER_COMMENT}</div></div></form>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}</table>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert predict_main_texts([LAYOUTS[layout]], layout_model()) == [TEXT]


def test_blocks_contain_only_visible_text():
    page = (
        "<title>t</title><style>p{}</style><P title='a>b'>un<b>bro</b>ken&nbsp;&amp;lt; 1 < 2\n"
        "<script>'</p>'</script>x<br>y<!-- <p>z --><span hidden>h<span>i</span>j</span><svg/>!"
        "<p>next<div style='display: none'><p>k</div><noscript><p>l</noscript>end<a href='"
    )
    assert list(filter(None, parse([page]).texts)) == [
        "unbroken &lt; 1 < 2 x y!",
        "next",
        "end",
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    forest = parse(["".join(fragments)] * 2)
    nodes = np.arange(len(forest.parent))
    assert (forest.parent <= nodes).all() and (nodes < forest.end).all()
    assert (forest.end <= forest.end[forest.parent]).all()


def test_decode_drops_descendants_of_dropped_nodes():
    forest = parse(["<div><p>a</p></div><div><p>b</p></div>"])
    scores = np.array([1.0, -9, 2, 2, -1, 2, 2])
    assert decode(forest, scores).tolist() == [
        True,
        False,
        False,
        False,
        True,
        True,
        True,
    ]


def test_accuracy_on_held_out_layouts():
    pages = [compose_page(seed) for seed in range(10**6, 10**6 + 300)]
    expected = [
        " ".join(t for t in parse([page]).texts if t.startswith(MAIN)) for page in pages
    ]
    assert (
        np.mean(np.array(predict_main_texts(pages, layout_model())) == expected) > 0.92
    )


def extract_article_text(page):
    inner_html = re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def test_extracts_articles_from_sample_pages(spark, small_dir):
    pages = read_table(spark, small_dir, "pages").collect()
    expected = [
        (
            p.page_id,
            p.url,
            extract_article_text(p.html),
            len(extract_article_text(p.html)),
        )
        for p in pages
    ]
    assert same_rows(page_texts(spark, small_dir).collect(), expected)


def test_model_learns_from_custom_labels(spark):
    training_rows = [(LAYOUTS["tags"], "© Gazette")] * 30 + [(None, None)]
    model = fit_model(
        make_df(spark, training_rows, schema="html string, main_text string")
    )
    assert predict_main_texts([LAYOUTS["tags"]], model) == ["© Gazette"]


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<script>never closed", ""),
        (ARTICLE, TEXT),
        (ARTICLE, TEXT),
        ("<div>" * 3000 + f"<article>{ARTICLE}", TEXT),
        (
            f"<article>{ARTICLE}" + f"<p>{SECOND_PARAGRAPH}" * 20_000,
            TEXT + f" {SECOND_PARAGRAPH}" * 20_000,
        ),
    ]
    schema = "page_id bigint, html string"
    pages = make_df(
        spark, [(None, page) for page, _ in cases], "text", "url", schema=schema
    )
    actual = extract_main_text(pages).collect()
    assert_columns_unchanged(actual, "url")
    assert same_rows([(row.html, row.text) for row in actual], cases)
    assert extract_main_text(make_df(spark, [], schema=schema)).isEmpty()
