"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_ordered_by_id, generate_text
from tests.support import create_df
from tierload.llm.html_text import (
    Line,
    extract_main_text,
    extract_article_text,
    strip_markup,
    find_content_span,
)

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 50)
NOISE = generate_text(3, 200)
BODY = f"<h1>The title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE = f"The title\n{FIRST}\nShort.\n{SECOND}"
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Section number {n}</a>" for n in range(30))
    + "</ul>"
)


def extract_page_text(page):
    return extract_article_text(page, 3, 80)


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{MENU}</nav><article>{BODY}</article><aside>{NOISE}</aside><footer>Legal</footer>",
        f"<div>{MENU}</div><div>Buy this now</div><div>{BODY}</div><div>Legal words</div>",
        f"<div id='cookieNotice'>{NOISE}</div><div>{BODY}</div><div class='comments'><p>{NOISE}",
        f"<main><article>{BODY}<section id=comments><article>{NOISE}</article></section></article>",
        f"<body class='has-sidebar'><form><div class='with-sidebar'>{BODY}</div></form>",
        f"<table><tr><td>{MENU}<td>{BODY}<td><p>Weather: fine</table>",
        f"<header><h1>Site</h1></header><article>{BODY}<form>Your name</form></article>",
        f"<div><div><h1>The title</h1></div></div><div><p>{FIRST}<p>Short.<p>{SECOND}</div>",
        "<article><header><h1>The title</h1></header>"
        f"<p>{FIRST}<div class='ad'>{NOISE}</div><p>Short.<br>{SECOND}<p hidden>x</article>",
        f"<title>x</title><script>'<p>{NOISE}</p>'</script><!-- <p>{NOISE} -->{BODY}<style>p{{",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == ARTICLE


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<P title='a > b'> caf&eacute;\n &amp;lt; <B>bo</B>ld&#33;&#x20;1 < 2 <a href=x>link</a>"
    assert extract_page_text(page) == "café &lt; bold! 1 < 2 link"


def test_layout_wrapper_is_not_treated_as_boilerplate():
    page = f"<div class='page has-sidebar'><p>{FIRST}<div class='sidebar'>{NOISE}</div></div>"
    assert extract_page_text(page) == FIRST


def test_prefers_single_word_article_over_longer_boilerplate():
    assert (
        extract_page_text(f"<div>{NOISE}</div><article><h1>Hi</h1></article>") == "Hi"
    )


def test_keeps_short_first_and_last_sections():
    paragraphs = [
        generate_text(4, 35),
        generate_text(5, 300),
        "Thanks.",
        generate_text(6, 45),
    ]
    for tag in "section", "div":
        sections = "".join(
            f"<{tag}><p>{paragraph}</p></{tag}>" for paragraph in paragraphs
        )
        assert extract_page_text(
            f"<div>{sections}</div><div><p>Legal words</div>"
        ) == "\n".join(paragraphs)


def test_content_derived_ids_are_not_treated_as_boilerplate():
    body = f"<h2 id='share'>Share</h2><p>{FIRST}<section id='related-work'><p>{SECOND}</section>"
    for page in f"<article>{body}<div id='related-posts'>{NOISE}</div></article>", body:
        assert extract_page_text(page) == f"Share\n{FIRST}\n{SECOND}"


def test_site_name_is_not_prepended_to_article():
    site_header = "<div><h1>The site</h1></div>"
    assert (
        extract_page_text(f"{site_header}<div><h2>Title</h2><p>{FIRST}</div>")
        == f"Title\n{FIRST}"
    )
    for navigation in f"<nav>{MENU}</nav>", f"<div>{MENU}</div>":
        assert (
            extract_page_text(f"{site_header}{navigation}<div><p>{FIRST}</div>")
            == FIRST
        )
    assert extract_page_text(f"{site_header}<article><p>{FIRST}</article>") == FIRST


def test_text_density_trimming_applies_to_pages_with_semantic_markup():
    toolbar = "<div><p>Print this</p></div>"
    page = f"<div class='ad'>{NOISE}</div><main>{toolbar}{BODY}{toolbar}</main><footer>{NOISE}</footer>"
    lines = [line.text for line in strip_markup(page, 3, 80) if line.weight]
    assert lines == [NOISE, "Print this", *ARTICLE.split("\n"), "Print this", NOISE]
    assert extract_page_text(page) == ARTICLE


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from([0, 0, 0, 0, 5, 40, 100]), min_size=1), st.integers(1, 4)
)
def test_content_span_matches_reference_line_block_scan(weights, window):
    block_weights = [
        sum(weights[start : start + window]) for start in range(len(weights))
    ]
    expected_indices, pending_indices, in_content = [], [], False
    for index, block_weight in enumerate(block_weights):
        pending_indices = (
            [*pending_indices, index] if block_weight or expected_indices else []
        )
        in_content = block_weight > 0 and (
            in_content or block_weight >= min(80, max(block_weights))
        )
        if in_content:
            expected_indices, pending_indices = expected_indices + pending_indices, []
    content_span = range(
        *find_content_span([Line("", weight, True) for weight in weights], window, 80)
    )
    assert [i for i in content_span if weights[i]] == [
        i for i in expected_indices if weights[i]
    ]


def test_returns_empty_text_without_article_and_does_not_truncate_long_pages(spark):
    long_page = "<article>" + "<div><p>Some words.</p>" * 20_000
    pages = [None, "", f"<nav>{NOISE}</nav>", MENU, long_page]
    result_df = extract_main_text(
        create_df(spark, "doc_id long, html string", enumerate(pages))
    )
    assert collect_ordered_by_id(result_df, "text") == [
        "",
        "",
        "",
        "",
        "\n".join(["Some words."] * 20_000),
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"<>/='\" &x", "<p>", "</p>", "<div>", "</div>", "<a", "<!--"])
    )
)
def test_handles_malformed_markup(fragments):
    lines = extract_page_text("".join(fragments)).split("\n")
    assert all(line == " ".join(line.split()) for line in lines)
