"""Tests for HTML text extraction. All pages are synthetic; some are deliberately malformed."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationwx.llm.html_text import extract_main_text, extract_article_text
from tests.llm.made_up import collect_by_doc_id, documents

FIRST_PARAGRAPH = "The harbour froze over for the first time in forty years, and the ferry lay in all week."
SECOND_PARAGRAPH = "By Friday the wind had turned to the south, and the ice was gone as fast as it had come."
ARTICLE_HTML = (
    f"<h1>Ice</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Ice\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
MENU_HTML = (
    "<ul>" + "<li><a href='/x'>Another section of the site</a> | " * 12 + "</ul>"
)
ASIDE_TEXT = "This is no part of the story, though it runs on for long enough to look just like prose."
MALFORMED_HTML_FRAGMENTS = [
    *"<>/='\" x&#;",
    "<div",
    "<a>",
    "</a>",
    "<p>",
    "<!--",
    "9" * 5000,
]


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<div>{MENU_HTML}</div><div>Sign in</div><div id=a>{ARTICLE_HTML}</div><div id=b>Copyright 2020</div>",
        f"{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}<p>Imprint</p>",
        f"<div id=a>{ARTICLE_HTML}</div><div id=b><p>{FIRST_PARAGRAPH}</p></div>",
        f"<header>{FIRST_PARAGRAPH}</header><main>{ARTICLE_HTML}<form>{FIRST_PARAGRAPH}</form></main><p>{FIRST_PARAGRAPH * 9}",
        f"<body class=sidebar><div class='has-sidebar'>{ARTICLE_HTML}<aside>{FIRST_PARAGRAPH * 9}</aside></div>",
        f"<article>{ARTICLE_HTML}<section id=comments><article>{FIRST_PARAGRAPH * 9}</article></section></article>",
        f"<title>x</title><script>a='<p>{FIRST_PARAGRAPH}'</script><!-- <p>{FIRST_PARAGRAPH} -->{ARTICLE_HTML}<style>p{{",
        f"<p class=cookie-notice>{FIRST_PARAGRAPH}<div hidden>{FIRST_PARAGRAPH}</div>{ARTICLE_HTML}<img alt='a > b' src=",
        f"<article><header><h1>Ice</h1></header><div><p>{FIRST_PARAGRAPH}</div><div class=ad>Buy</div>"
        f"<section><div><a href=x>Yes.</a></div></section><P>{SECOND_PARAGRAPH}</ARTICLE>",
    ],
)
def test_extracts_article_from_varied_layouts(page):
    assert extract_article_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<form><div>{MENU_HTML}</div><div id=a>{ARTICLE_HTML}</div><div class=footer>{ASIDE_TEXT}</div></form>",
        f"<div class=content-sidebar-wrap><div>{ARTICLE_HTML}</div><div class=sidebar>{ASIDE_TEXT * 9}</div>",
        f"<div class=sidebar-right><form><article>{ARTICLE_HTML}</article></form></div>",
        f"<article class='post comments-open'>{ARTICLE_HTML}</article><div>{ASIDE_TEXT}</div>",
        f"<div class=post><div class=entry-header><h1>Ice</h1></div>"
        f"<div class=entry-content><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</div></div>",
        f"<header>{ASIDE_TEXT}</header><main><header><h1>Ice</h1></header><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}",
        f"<section id=cold><h1>Ice</h1><p>{FIRST_PARAGRAPH}</section><section id=thaw><p>Yes.<p>{SECOND_PARAGRAPH}",
        f"<h1 id=social-history>Ice</h1><p>{FIRST_PARAGRAPH}<h2 id=related-work>Yes.</h2><p>{SECOND_PARAGRAPH}",
        f"<div><i class='icon-share' />{ARTICLE_HTML}</div>",
        f"<div><a name=top>{ARTICLE_HTML}</div>",
        f"<div class=title><h1>Ice</h1></div><div class=text><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</div>",
        f"<main><h1>Ice</h1><article><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</article></main>",
        f"<div>{MENU_HTML}</div><div id=a><h1><a href=x>Ice</a></h1><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</div>",
        f"<h1>Ice</h1><p>{FIRST_PARAGRAPH}<pre><span class=comment>Yes.</span></pre><p>{SECOND_PARAGRAPH}",
    ],
)
def test_keeps_content_in_markup_resembling_boilerplate(page):
    assert extract_article_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<div id=a>{ARTICLE_HTML}</div><div id=b>{'<article><a href=x>More</a> news</article>' * 2}",
        f"<div id=a>{ARTICLE_HTML}</div><div id=b><article><h3>More</h3><p>In brief</article></div>",
        f"<div id=logo><h1><a href=x>The Daily</a></h1></div><div>{ARTICLE_HTML.replace('h1', 'h2')}",
        f"<article>{ARTICLE_HTML}<article><p>{ASIDE_TEXT * 9}</article></article>",
        f"<article>{ARTICLE_HTML}<section><h2>3 Comments</h2><div><p>{ASIDE_TEXT * 9}</div></section>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</td><td><p>Buy now</td><tr><td>Copyright</table>",
        f"<div>{ARTICLE_HTML}<div class=userComments>{ASIDE_TEXT}</div><div id=cookieBanner>{ASIDE_TEXT}</div>",
        f"<div>{ARTICLE_HTML}<ol class=commentlist><li>{ASIDE_TEXT}</ol><div id=respond>{ASIDE_TEXT}</div></div>",
        f"<article><h1>Ice</h1><p>{FIRST_PARAGRAPH}<p>Yes.</p>{MENU_HTML}<p>{SECOND_PARAGRAPH}</p>{MENU_HTML}</article>",
        f"<article>{ARTICLE_HTML}<div aria-hidden=true>{ASIDE_TEXT}</div><p style='visibility: hidden'>{ASIDE_TEXT}",
        f"<div><div role=search>Search</div>{ARTICLE_HTML}</div>",
        f"<div class=masthead><h1>The Daily</h1><p>{ASIDE_TEXT * 9}</div><div>{ARTICLE_HTML}</div>",
        f"<div class=modal><h1>Before you go on</h1><p>{ASIDE_TEXT * 9}</div><div>{ARTICLE_HTML}</div>",
    ],
)
def test_removes_boilerplate_resembling_content(page):
    assert extract_article_text(page) == ARTICLE_TEXT


def test_keeps_comments_heading_in_article_body():
    page = f"<article>{ARTICLE_HTML}<h2>Comments</h2><p>{FIRST_PARAGRAPH}</article>"
    assert extract_article_text(page) == f"{ARTICLE_TEXT}\nComments\n{FIRST_PARAGRAPH}"


def test_text_after_boilerplate_must_reach_surge_threshold():
    page = f"{ARTICLE_HTML}{MENU_HTML}<p>{FIRST_PARAGRAPH}</p>{MENU_HTML}<p>Back to top</p>"
    assert extract_article_text(page) == f"{ARTICLE_TEXT}\n{FIRST_PARAGRAPH}"
    assert extract_article_text(page, surge=200) == ARTICLE_TEXT


def test_keeps_link_between_content_paragraphs():
    assert (
        extract_article_text(
            f"<p>{FIRST_PARAGRAPH}<p><a href=x>Map</a><p>{SECOND_PARAGRAPH}"
        )
        == f"{FIRST_PARAGRAPH}\nMap\n{SECOND_PARAGRAPH}"
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p> a&amp;lt;b \n\t<b>bo</b>ld&nbsp;&#233;&#x1F642; 1 < 2<br>next</p>"
    assert extract_article_text(page) == "a&lt;b bold é🙂 1 < 2\nnext"


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_malformed_html_yields_normalized_lines(fragments):
    text = extract_article_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_pages_and_column_name_collisions(spark):
    deeply_nested = "<div>" * 20_000 + f"<p>{FIRST_PARAGRAPH}" * 20_000
    pages = documents(
        spark, [None, "", MENU_HTML, ARTICLE_HTML, ARTICLE_HTML, deeply_nested]
    ).selectExpr("*", "text AS html")
    expected = [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ]
    assert collect_by_doc_id(extract_main_text(pages), "text") == expected
