"""Tests for main-text extraction from handwritten, malformed and very large HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from fitloom.llm.html_extraction import BlockRules, extract_page_text, extract_main_text
from tests.llm.corpus import table
from tests.support import assert_rows_equal, collect_sorted_rows

FIRST_PARAGRAPH = (
    "The river rose in the night, and by the morning it was over the road to the mill. "
    * 3
    + "So it began."
)
SECOND_PARAGRAPH = (
    "It was not the first time that the town had to wait for the water to go down again. "
    * 3
    + "So it ended."
)
NAV_LINKS_HTML = (
    "<ul><li><a href='/a'>Home</a><li><a href='/b'>News of the day</a></ul>"
)
HTML_FRAGMENTS = [
    *"<>/=\"' a&;!-",
    *"<p> </p> <h1> <div> </div> <article> <!-- <li> &#999999999;".split(),
    "<a href",
    FIRST_PARAGRAPH,
]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"""<html><head><title>Site</title><style>p {{}}</style><script>var a = "<p>x</p>";</script></head>
            <body class="sidebar-left"><header><h1>Site name</h1></header><nav>{NAV_LINKS_HTML}</nav>
            <div id=cookieNotice>{SECOND_PARAGRAPH}</div><div class="page has-sidebar"><article><header><h1>The &amp; flood</h1>
            <p>By someone</p></header><p>{FIRST_PARAGRAPH}<div class="ad">Buy now</div><p>Short&nbsp;<b>o</b>ne &#x263A;<br>more
            <p hidden>unseen<form><p>{SECOND_PARAGRAPH}<button>Send</button></form><!-- <p>gone</p> --><p>1 &lt; 2 < 3</p>{NAV_LINKS_HTML}
            <section id="comments"><article><p>{SECOND_PARAGRAPH}</p></article></section></article>
            <aside><p>{SECOND_PARAGRAPH}</p></aside></div><div>{SECOND_PARAGRAPH}</div><footer>© Site</footer>""",
            ["The & flood", FIRST_PARAGRAPH, "Short one ☺ more", "1 < 2 < 3"],
        ),
        (
            f"""<div>Welcome</div>{NAV_LINKS_HTML}<h2>Title</h2><div>{FIRST_PARAGRAPH}</div><div>In between</div><div>{SECOND_PARAGRAPH}</div>
            <div>Print this</div>{NAV_LINKS_HTML}<p>Lonely</p>{NAV_LINKS_HTML}<div>{"alpha beta gamma delta " * 10}</div>""",
            ["Title", FIRST_PARAGRAPH, "In between", SECOND_PARAGRAPH],
        ),
        (
            f"<div><p>{SECOND_PARAGRAPH}</div><div><h1>Title</h1><p>{FIRST_PARAGRAPH}<p>a = b<p>{FIRST_PARAGRAPH}</div><div><p>{SECOND_PARAGRAPH}</div>",
            ["Title", FIRST_PARAGRAPH, "a = b", FIRST_PARAGRAPH],
        ),
        (
            "<div class=sidebar-right><article><h1>Title</h1><p class=ad>Buy<p>Text</article></div>",
            ["Title", "Text"],
        ),
        (
            f"<h1 class=post-title>Title</h1><div class=content><p>{FIRST_PARAGRAPH}</div>",
            ["Title", FIRST_PARAGRAPH],
        ),
        (
            f"<form><main><p title='a > b'>One<br> <br>Two</main><div>{NAV_LINKS_HTML}</div></form>",
            ["One", "Two"],
        ),
        (
            f"<article><table><tr><td>1<td>2</table><p>{FIRST_PARAGRAPH} <a href=x>See</a></article>",
            ["1", "2", f"{FIRST_PARAGRAPH} See"],
        ),
        (FIRST_PARAGRAPH, [FIRST_PARAGRAPH]),
        (f"{NAV_LINKS_HTML}<script>never closed <p>{FIRST_PARAGRAPH}", []),
        ("", []),
    ],
    ids=[
        "marked",
        "unmarked",
        "comments",
        "wrapper",
        "title",
        "form",
        "table",
        "plain",
        "no article",
        "empty",
    ],
)
def test_extracts_main_content_blocks(page, blocks):
    assert extract_page_text(page, BlockRules()) == "\n".join(blocks)


@settings(deadline=None, max_examples=500, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_page_text("".join(fragments), BlockRules())
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_null_large_and_deeply_nested_pages(spark):
    pages = [
        None,
        "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000,
        "<div><b>" * 50_000 + FIRST_PARAGRAPH,
        "<a x='" * 50_000,
    ]
    rows = [*enumerate(pages), (4, "<p>&#" + "9" * 9000), (0, None)]
    extracted_df = table(spark, rows, "page_id int, html string").select(
        "page_id", extract_main_text(col("html"))
    )
    assert_rows_equal(
        extracted_df,
        [
            (0, ""),
            (0, ""),
            (1, "\n".join([FIRST_PARAGRAPH] * 20_000)),
            (2, FIRST_PARAGRAPH),
            (3, ""),
            (4, ""),
        ],
    )
    assert (
        collect_sorted_rows(
            table(spark, [], "html string").select(extract_main_text(col("html")))
        )
        == []
    )
