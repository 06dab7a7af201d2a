"""Tests for main text extraction across page layouts. Pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest

from farelake.llm import main_text, queries
from tests.llm.support import (
    TABLE_SCHEMAS,
    create_dataframe,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

PARAGRAPHS = [
    generate_text(1, 80),
    "Short.",
    generate_text(2, 120),
    generate_text(3, 50),
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
HEADLINE = "<h1>The headline of this story</h1>"
H2_HEADLINE = HEADLINE.replace("h1", "h2")
EXPECTED_TEXT = "\n".join(["The headline of this story", *PARAGRAPHS])
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)
COMMENTS = "".join(
    f"<article><p>{generate_text(i, 200)}</p></article>" for i in range(10, 16)
)
REPLIES = "".join(
    f"<div><b>Reader {i}</b><p>{generate_text(i, 90)}</p></div>" for i in range(10, 13)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{HEADLINE}</header>{BODY}"
    f"<footer>Filed under news</footer></article></main><aside>{generate_text(4)}</aside><footer>{generate_text(5, 20)}</footer>",
    "nameless": f"<div>{LINKS}</div><div>{generate_text(4, 25)}</div><div><div>{HEADLINE}{BODY}</div><div>{LINKS}</div></div>"
    f"<div>{generate_text(5, 12)}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{HEADLINE}{BODY}<td>{LINKS}<tr><td colspan=3>{generate_text(5, 12)}</table>",
    "long comments": f"<div class='post'>{HEADLINE}{BODY}</div><section id=userComments>{COMMENTS}</section>",
    "nameless comments": f"<div>{LINKS}</div><div>{HEADLINE}{BODY}</div><div><h3>Replies</h3>{REPLIES}</div>",
    "headline in a box": f"<div>{LINKS}</div><div><div>{HEADLINE}</div><div>{BODY}</div></div>",
    "headline beside the body": f"<div>{LINKS}</div><div>{HEADLINE}<div>{BODY}</div></div>",
    "split by an advert": f"<div>{LINKS}</div><div class=part>{HEADLINE}<p>{PARAGRAPHS[0]}<p>Short.<p>{PARAGRAPHS[2]}"
    f"</div><div class='ad-slot'>{generate_text(4)}</div><div class=part><p>{PARAGRAPHS[3]}</div>",
    "furniture inside": f"<article>{HEADLINE}<div class='cookie-notice'>{generate_text(4)}</div>{BODY}<div>{LINKS}</div>"
    f"<form><label>Your name</label><textarea><p>x</textarea></form><p hidden>Unseen</p></article>",
    "wrapped in a form": f"<form><div class='has-sidebar'><div>{LINKS}</div><div>{HEADLINE}{BODY}</div></div></form>",
    "lesser headline in a form": f"<form><div>{LINKS}</div><div>{H2_HEADLINE}{BODY}</div></form>",
    "classes that describe": f"<header><h1>Site</h1></header><div class='content-with-sidebar'><article class='post "
    f"tag-social'>{H2_HEADLINE}{BODY}</article><div class='sidebar-with-text'>{generate_text(4)}</div></div>",
    "notice of two lines": f"<article>{HEADLINE}{BODY}<p class=notice>{generate_text(4)}<br>{generate_text(5)}</p></article>",
    "lines of bare text": f"<div>{LINKS}</div><div>{EXPECTED_TEXT.replace(chr(10), '<br><br>')}</div>",
}
MARKUP_CASES = {
    "": "",
    "<nav>Only a menu</nav>": "",
    "<form><p>Only a form</p></form>": "",
    "no  markup\n at all": "no markup at all",
    "<P>un<B>bro</B>ken <a href='x>y'>link</a></P>": "unbroken link",
    "<p>1 < 2 &amp;&amp; &lt;b&gt; &#233;&#x41;&nbsp;&amp;lt; &nosuch;</p>": "1 < 2 && <b> éA &lt; &nosuch;",
    "<title>T</title><script>x='</p><p>no'</script><style>p{}</style><p>a<!-- <p>no</p> -->b</p>": "ab",
    "<p><b>one<br><p>two</b></i></div><p>three<img src=": "one\ntwo\nthree",
    "<p>kept</p><!-- never closed <p>no": "kept",
    "<pre><code>x <span class='comment'># why</span></code></pre>": "x # why",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_layout(layout):
    assert (
        main_text.Page(
            f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>"
        ).text()
        == EXPECTED_TEXT
    )


def test_extracts_short_article_among_plain_divs_of_similar_length():
    boilerplate = "".join(f"<div><p>{generate_text(i, 30)}</p></div>" for i in range(2))
    page = f"<div>{LINKS}</div>{boilerplate}<div>{HEADLINE}<p>{generate_text('story', 40)}</p></div>{boilerplate}"
    assert (
        main_text.Page(page).text()
        == f"The headline of this story\n{generate_text('story', 40)}"
    )


@pytest.mark.parametrize("markup", MARKUP_CASES)
def test_handles_markup_edge_cases(markup):
    assert main_text.Page(markup).text() == MARKUP_CASES[markup]


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>", "</p>", "<a href='", "<!--", "<script>", "<li><ul>", "<article>"],
)
def test_parses_repeated_malformed_markup_in_linear_time(piece):
    assert main_text.Page("<p>Text</p>" + piece * 20_000).text() == "Text"


def test_oversized_character_reference_decodes_to_replacement_character():
    assert main_text.Page("a&#" + "1" * 5000 + ";b").text() == "a\ufffdb"


def test_links_reduce_composite_density():
    densities = [
        main_text.composite_density(300, 6, *link_stats, 0.2)
        for link_stats in [(0, 0), (60, 1), (300, 6)]
    ]
    assert densities[0] > densities[1] > densities[2] == 0


def test_query_matches_generated_articles(spark, medium):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in read_table_rows(medium, "pages")
    ]
    assert to_multiset(queries.page_texts(spark, medium)) == {
        (*page, len(page[2])): 1 for page in pages
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", BODY * 500),
        (2, "u", BODY * 500),
    ]
    pages_df = with_conflicting_columns(
        create_dataframe(spark, rows, TABLE_SCHEMAS["pages"])
    ).selectExpr("*", "0 AS text")
    extracted = to_multiset(main_text.extract_main_text(pages_df), "page_id", "text")
    assert extracted == {(None, ""): 1, (1, ""): 1, (2, "\n".join(PARAGRAPHS * 500)): 2}
