"""Tests for main-text extraction on synthetic and sample HTML pages."""

import html
import re

import pandas as pd
import pytest

from staycurve.llm.main_text import extract_main_text, main_text
from staycurve.llm.queries import page_texts
from staycurve.runtime import create_local_frame
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_rows_equal

FIRST_SENTENCE = "The kitchen of the old inn is open to guests, and it is the pride of the whole town."
SECOND_SENTENCE = (
    "In the evening the tables are moved to the yard, which is lit by a row of lamps."
)
LONG_PARAGRAPH = " ".join([FIRST_SENTENCE, SECOND_SENTENCE] * 2)
USER_COMMENT = "This is the best thing that I have read in a long time, and I will be back for more."
MENU = '<ul><li><a href="/">Home</a><li><a href="/about">About us</a></ul>'
KEYWORDS = "pizza pasta risotto gelato espresso tiramisu focaccia gnocchi polenta ravioli pesto"

PAGES = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><p>{USER_COMMENT}</p><article><header>"
        f"<h1>Inn</h1></header><p>{FIRST_SENTENCE}<div class='ad'>{USER_COMMENT}</div><p>{KEYWORDS}<p>Short."
        f"<aside>{USER_COMMENT}</aside><footer>Tags</footer></article><section id='comments'><article>"
        f"{USER_COMMENT}</article></section></main><form><p>{USER_COMMENT}</form><footer>{USER_COMMENT}</footer>",
        ["Inn", FIRST_SENTENCE, KEYWORDS, "Short."],
    ),
    "named_boxes": (
        f"<div id='cookieNotice'>{USER_COMMENT}</div><div class='page has-sidebar'><div class='post'>"
        f"<h2>Inn</h2><p>{FIRST_SENTENCE}</p><p>Bye.</p></div><div class='left-sidebar'>{USER_COMMENT}</div>",
        ["Inn", FIRST_SENTENCE, "Bye."],
    ),
    "no_hints": (
        f"<div><p>Menu</p>{MENU}</div><div><h2>Inn</h2><p>{FIRST_SENTENCE}<p>Yes.<p>{SECOND_SENTENCE}<p>Bye.</div>"
        f"<div><p>See also</p><p>{KEYWORDS}</p></div><div>Imprint</div>",
        ["Inn", FIRST_SENTENCE, "Yes.", SECOND_SENTENCE, "Bye."],
    ),
    "unnamed_notice_and_footer": (
        f"<body><div>{USER_COMMENT}</div><div><h1>Inn</h1></div><div><p>{FIRST_SENTENCE}<p>{LONG_PARAGRAPH}<p>Bye.</div>"
        f"<div>&copy; {USER_COMMENT}</div></body>",
        ["Inn", FIRST_SENTENCE, LONG_PARAGRAPH, "Bye."],
    ),
    "main_part_within_a_form": (
        f"<form>Search<main><p>{FIRST_SENTENCE}</main></form>",
        [FIRST_SENTENCE],
    ),
    "article_within_a_form": (
        f"<form>Search<nav>{MENU}</nav><article><h1>Inn</h1><p>{LONG_PARAGRAPH}</article></form>",
        ["Inn", LONG_PARAGRAPH],
    ),
    "wrapper_named_like_furniture": (
        f"<div class='layout sidebar-left'><article><h1>Inn</h1><p>{LONG_PARAGRAPH}<div class='ad'>Buy</div>"
        f"<p>Bye.</article><div id='comments'><article><h1>Re</h1>{USER_COMMENT}</article></div></div>",
        ["Inn", LONG_PARAGRAPH, "Bye."],
    ),
    "teaser_beside_unmarked_content": (
        f"<div><p>{LONG_PARAGRAPH}</div><div class='related'><article><h1>More</h1>{USER_COMMENT}</article></div>",
        [LONG_PARAGRAPH],
    ),
    "comment_longer_than_its_article": (
        f"<article><p>{FIRST_SENTENCE}</article><article class='comment'><h1>Re</h1><p>{LONG_PARAGRAPH}</article>",
        [FIRST_SENTENCE],
    ),
    "link_list_in_article": (
        f"<article><p>{FIRST_SENTENCE}</p>{MENU}<p>or</p>{MENU}<p>See <a href=x>this page</a> too</article>",
        [FIRST_SENTENCE, "See this page too"],
    ),
    "markup_and_references": (
        "<title>T</title><ARTICLE><script>var t='</p><p>x';</script><style>p{}</style><!--<p>no-->"
        "<p> caf&eacute;\n\t&amp;&#32;b<b>a</b>r<br>1 &lt; 2 &amp;lt;<br> <br>next<p hidden>no"
        "<table><tr><td>a<td>b</table></span></ARTICLE>",
        ["café & bar 1 < 2 &lt;", "next", "a", "b"],
    ),
    "deep_and_unclosed": (
        "<div>" * 20_000 + FIRST_SENTENCE + "</i>" * 20_000,
        [FIRST_SENTENCE],
    ),
    "cut_off": (f"<main>&#{'9' * 5000};<a href='x>y' " + "<a b=" * 50_000, ["\ufffd"]),
    "long": (f"<p>{FIRST_SENTENCE}" * 20_000, [FIRST_SENTENCE] * 20_000),
    "only_furniture": (
        f"<nav>{MENU}</nav><p>Sorry</p><![weird]><footer>{FIRST_SENTENCE}",
        [],
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_synthetic_pages(name):
    page, expected_lines = PAGES[name]
    assert main_text(page) == "\n".join(expected_lines)


def test_handles_null_empty_and_duplicate_pages(spark):
    rows = [(None, None), (1, ""), (2, FIRST_SENTENCE), (2, FIRST_SENTENCE)]
    pages = with_conflicting_columns(
        create_local_frame(spark, rows, "page_id bigint, html string")
    )
    actual = extract_main_text(pages.withColumn("text", pages.page_id))
    assert_rows_equal(
        actual.select("page_id", "text"),
        [(page_id, text or "") for page_id, text in rows],
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, small_data):
    pages = pd.read_parquet(f"{small_data}/pages.parquet")
    expected = []
    for page_id, url, page in pages.itertuples(index=False):
        parts = re.split(
            r"<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, small_data), expected)
