"""Tests for main text extraction from synthetic HTML pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runledger.llm import queries
from runledger.llm.main_text import (
    extract_main_text,
    main_text,
    smooth,
    two_means_threshold,
)
from tests.llm.plain import generate_text
from tests.llm.tables import read_sample_table, with_conflicting_columns
from tests.rows import collect_dicts, make_dataframe, collect_tuples

BLOCKS = [
    "The title",
    *(
        " ".join(generate_text(n, num_words).split())
        for n, num_words in enumerate([70, 2, 45, 1, 3, 90, 2])
    ),
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Another page {n}</a>' for n in range(7))
    + "</ul>"
)
COMMENT_TEXT = " ".join(generate_text(50, 30).split())
COMMENTS = f"<div><b>A reader</b><p>{COMMENT_TEXT}</p></div>" * 9

LAYOUTS = {
    "tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE}</article><aside>{COMMENT_TEXT}</aside>",
    "classes": f'<div class="cookieNotice">{COMMENT_TEXT}</div><div>{ARTICLE}</div><div id="comments">{COMMENTS}</div>',
    "no hints": f"<div>{LINKS}</div><div><div>{ARTICLE}</div><div>{LINKS}</div></div><div>All rights reserved</div>",
    "no hints, close by": f"<div>We use cookies.</div><div>{ARTICLE}</div><div>Copyright by somebody</div>",
    "unmarked comments": f"<div>{LINKS}</div><div><div>{ARTICLE}</div><div><h3>9 replies</h3>{COMMENTS}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>Imprint</table>",
    "flat": f"{LINKS}{ARTICLE}{LINKS}",
    "wrapped": f'<form><div class="sidebar-layout"><div>{ARTICLE}</div><div class="sidebar">{COMMENT_TEXT}</div></form>',
    "insertions": "<main><article>"
    + ARTICLE.replace(
        "</p>",
        '</p><div class="ad">Buy</div><script>x = "<p>"</script><p hidden>no</p>',
        2,
    )
    + f"<form>Sign up</form>{LINKS}<section class='comments'><article>{COMMENT_TEXT}</article></section></article></main>",
    "own header": "<article>"
    + ARTICLE.replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header>"),
    "title outside": f"{LINKS}<div>"
    + ARTICLE.replace("</h1>", "</h1><div>")
    + f"</div></div>{LINKS}",
    "teasers": f"<article><h2>Next</h2><p>{COMMENT_TEXT}</p></article>{LINKS}<div>{ARTICLE}</div>",
    "blocks as divs": f"{LINKS}<div>{ARTICLE.replace('p>', 'div>')}</div>{LINKS}",
    "sections": f"{LINKS}<div><section>{ARTICLE.replace('</p><p>', '</p></section><section><p>', 3)}</section></div>",
    "parts": f"{LINKS}<div>"
    + ARTICLE.replace("</h1>", "</h1><div>").replace(
        f"<p>{BLOCKS[5]}<", f"</div><div><p>{BLOCKS[5]}<"
    )
    + f"</div></div><div>{COMMENTS}</div>",
    "misleading names": '<div class="has-comments x3ad9f">'
    + ARTICLE.replace("<h1>", '<div class="post-header"><h1>').replace(
        "</h1>", "</h1></div>"
    )
    + f'</div><div class="responses">{COMMENTS * 3}</div>',
    "unclosed": f"<title>Site</title><nav>{LINKS}</nav></div><div><b>{ARTICLE.replace('</p>', '')}</div><footer>End",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


SPLIT_LAYOUTS = {
    "two classes": '<div class="post">{title}<div class="intro">{intro}</div><div class="body">{body}</div></div>',
    "nested": '<div><div>{title}</div><div class="a">{intro}</div><div><div class="b">{body}</div>{links}</div></div>',
    "interrupted": '<div>{title}<div class="a">{intro}</div>{aside}{links}<div class="b">{body}</div></div>',
    "declared body": '<div>{title}<div class="intro">{intro}</div><article>{body}</article></div>',
    "title in a part": '<div><div class="intro">{title}{intro}</div><div class="body"><div>{body}</div></div></div>',
    "bare body": '<div><div class="intro">{title}{intro}</div>{body}</div>',
}


def make_split_article(template, body_paragraphs):
    """Return an HTML page with a three-paragraph introduction and a body, along with its expected text blocks."""
    blocks = [
        " ".join(generate_text(n, 60).split()) for n in range(3 + body_paragraphs)
    ]
    intro, body = (
        "".join(f"<p>{block}</p>" for block in section)
        for section in (blocks[:3], blocks[3:])
    )
    fragments = {
        "title": "<h1>The title</h1>",
        "links": LINKS,
        "aside": f"<aside>{COMMENT_TEXT}</aside>",
    }
    return LINKS + template.format(intro=intro, body=body, **fragments), [
        "The title",
        *blocks,
    ]


@pytest.mark.parametrize("body_paragraphs", [2, 8, 12])
@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_extracts_article_split_across_different_containers(layout, body_paragraphs):
    page, expected_blocks = make_split_article(SPLIT_LAYOUTS[layout], body_paragraphs)
    assert main_text(f"{page}<div>{COMMENTS}</div>").split("\n\n") == expected_blocks


@pytest.mark.parametrize("title", ["{title}", "<h2>The title</h2>"])
def test_split_article_does_not_require_wrapper_or_h1(title):
    page, expected_blocks = make_split_article(
        title + '<div class="intro">{intro}</div><div class="body">{body}</div>{aside}',
        8,
    )
    assert main_text(page).split("\n\n") == expected_blocks


def test_decodes_html_entities_and_normalizes_whitespace():
    page = "<article><p> A&amp;B\n\t<i>caf</i>&eacute;&nbsp;&#x1F642; &lt;p&gt;<br>on <a href=x>it</a><br> <br>next"
    assert main_text(page) == "A&B café 🙂 <p> on it\n\nnext"


def test_smoothing_preserves_sum_and_threshold_separates_clusters():
    assert smooth(np.array([0, 0, 0, 0, 6.0, 0, 0, 0]), 1.0).sum() == pytest.approx(6)
    assert two_means_threshold(np.array([5.0, 0.1, 0.9, 4.0, 0.0, 6.0])) == 4


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *re.findall("<[^>]*>", "".join(LAYOUTS.values())),
                "<![x",
                "<!--",
                "&#",
                "<",
                "a b",
            ]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(main_text(" text ".join(fragments)), str)


def test_handles_edge_case_pages_and_empty_input(spark):
    long_page = "<article>" + "<p>word after word" * 30_000
    nested_page = "<div>" * 5000 + "deep"
    pages = [
        None,
        "",
        "<nav>only a menu</nav>",
        "bare text",
        "bare text",
        nested_page,
        long_page,
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, "page_id long, html string, text int", enumerate(pages))
    )
    _, texts = zip(*collect_tuples(extract_main_text(pages_df), "page_id", "text"))
    assert texts == (
        "",
        "",
        "",
        "bare text",
        "bare text",
        "deep",
        "\n\n".join(["word after word"] * 30_000),
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, corpus_dir):
    actual_by_id = {
        row["page_id"]: row
        for row in collect_dicts(queries.page_texts(spark, corpus_dir))
    }
    for page in read_sample_table(corpus_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        expected_text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        assert list(actual_by_id[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            expected_text,
            len(expected_text),
        ]
