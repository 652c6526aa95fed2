"""Tests for main text extraction. All pages are synthetic."""

import itertools

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sunledger.llm.main_text import (
    find_best_region,
    extract_main_text,
    fit_weights,
    extract_page_text,
    weights_from_counts,
)
from sunledger.llm.tables import read_corpus_table
from tests.builders import make_df
from tests.compare import rows
from tests.llm.corpus import make_text, with_clashing_columns

PRIORS = weights_from_counts({})
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_text(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
NOISE = make_text(1, 80)
FIRST = make_text(2, 30)
SECOND = make_text(3, 30)
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
STORY_TEXT = f"Title\n{FIRST}\n{SECOND}\nEnd."

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{STORY}</article><footer>{NOISE}</footer>",
    "main only": f"<div>{NOISE}</div><main>{STORY}<form><label>{NOISE}</label></form></main><aside>{NOISE}</aside>",
    "named divs": f'<div id="topNav">{NOISE}</div><div class="x">{STORY}</div><div class=cookie-bar>{NOISE}</div>',
    "no hints": f"<div>{LINKS}</div><div>{STORY}</div><div>{LINKS}</div><div>{make_text(4, 6)}</div>",
    "opaque names": f'<div class="k1"><p>{make_text(6, 25)}</p></div><div class="k2">{STORY}</div><div class="k3">'
    + f'<div class="k4"><b>reader</b><p>{make_text(7, 35)}</p></div>' * 6,
    "sections": f'<div>{LINKS}</div><div class="k"><h1>Title</h1><p>{FIRST}</div><div class="k"><p>{SECOND}<p>End.',
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>{LINKS}</table>",
    "comments": f'<article>{STORY}<section id="comments"><article><p>{NOISE}</article></section></article>',
    "teasers": f"<main><article>{STORY}</article><article><h2>More</h2><p>{make_text(5, 20)}</article></main>",
    "wrapped in a form": f'<body class="sidebar"><form><nav>{LINKS}</nav><article>{STORY}</article></form>',
    "unclosed advert": f'<div class="ad">{NOISE}<article class="post tag-social">{STORY}',
    "advert inside": "<article>"
    + STORY.replace("</p><p>", f'</p><div class="ad"><p>{NOISE}</div><p>')
    + "</article>",
    "hidden": f'<title>{NOISE}</title><p hidden>{NOISE}</p><p style="display: none">{NOISE}</p>{STORY}<!-- {NOISE}',
}


@pytest.fixture(scope="module")
def learned_elsewhere(spark, data_dir):
    return fit_weights(read_corpus_table(spark, data_dir, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, learned_elsewhere):
    assert (
        extract_page_text(LAYOUTS[layout], PRIORS)
        == extract_page_text(LAYOUTS[layout], learned_elsewhere)
        == STORY_TEXT
    )


def test_handles_block_elements_entities_and_whitespace():
    page = """<ARTICLE><header><H1>A &amp;amp; B</H1></header><script>var end = "</article>";</script>
        <p title="a > b"><a href=x>one</a>\n\t <b>two</b>fold&nbsp;&#233;&lt;p&gt; 1 < 2<style>p{}</style><br>next
        <p> <p><b>open<ul><li>item<li>other</ul></ARTICLE>"""
    assert (
        extract_page_text(page, PRIORS)
        == "A &amp; B\none twofold é<p> 1 < 2\nnext\nopen\nitem\nother"
    )


@given(st.lists(st.integers(-5, 5)))
def test_best_region_is_maximum_subarray(scores):
    region, total = find_best_region(scores)
    sums = [
        sum(scores[start:stop])
        for start, stop in itertools.combinations(range(len(scores) + 1), 2)
    ]
    assert total == max([0, *sums]) == sum(scores[region.start : region.stop])


@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <li> <td> <tr> <br> </br> <a <!-- <script> <article> =" & x'.split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "\n\n" not in extract_page_text("".join(fragments), PRIORS)


def test_supervised_weights_outperform_priors_on_ambiguous_markup(spark):
    def make_page(n):
        paragraphs = [make_text(10 * n + i, 12) for i in range(3)]
        article = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
        return (
            n,
            "",
            f"{article}<hr><hr><blockquote>{make_text(n, 15)}</blockquote>",
            "\n".join(paragraphs),
        )

    pages = make_df(
        spark,
        "page_id bigint, url string, html string, known string",
        map(make_page, range(80)),
    )
    weights = fit_weights(pages.filter("page_id < 60"), "known")
    held_out = pages.filter("page_id >= 60")
    assert all(
        (weight > 0) if kind.is_word else (weight < 0)
        for kind, weight in weights.items()
    )
    assert rows(extract_main_text(held_out, weights), "page_id", "text") == rows(
        held_out, "page_id", "known"
    )
    assert rows(extract_main_text(held_out, PRIORS), "page_id", "text") != rows(
        held_out, "page_id", "known"
    )


def test_handles_edge_case_pages(spark):
    long_text = "\n".join(make_text(n, 20) for n in range(20_000))
    cases = [
        (None, None, f"<p>é 😀 &#{'0' * 5000}65; &#{'9' * 5000};", "é 😀 A \ufffd"),
        (1, "a", None, ""),
        (2, "a", "", ""),
        (3, "a", f"<nav>{NOISE}</nav><main></main><div>{NOISE}</div>", ""),
        (4, "a", "<p>first" + "<hr>" * 9 + "<p>second", "first"),
        (4, "a", "<p>first" + "<hr>" * 9 + "<p>second", "first"),
        (
            5,
            "a",
            "<div>" * 50_000 + "<article><p>" + long_text.replace("\n", "<p>"),
            long_text,
        ),
    ]
    pages = with_clashing_columns(
        make_df(spark, "page_id bigint, url string, html string, text string", cases)
    )
    extracted_df = extract_main_text(pages, fit_weights(pages))
    assert rows(extracted_df) == [
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    ]
    assert (
        fit_weights(pages.limit(0)) == PRIORS
        and extract_main_text(pages.limit(0), PRIORS).isEmpty()
    )
