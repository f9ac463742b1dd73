"""Test main-text extraction on synthetic HTML pages."""

import pytest

from tests.helpers import rows, table
from tests.llm.helpers import with_conflicting_columns
from wattpanel.llm.html_text import (
    block_lengths,
    extract_main_text,
    extract_page_text,
    find_dense_spans,
)

LONG_PARAGRAPH = " ".join(["A sentence of the story."] * 9)
BODY = f"<h1>Title</h1><p>{LONG_PARAGRAPH}</p><p>Short.</p><p>{LONG_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Title {LONG_PARAGRAPH} Short. {LONG_PARAGRAPH}"
MENU = "<ul>" + '<li><a href="/x">A menu entry</a></li>' * 30 + "</ul>"
PAGES = {
    "marked": (
        f"<head><title>T</title><script>s='</p><p>x'</script></head><header><h1>Site</h1></header>"
        f"<nav>{MENU}</nav><article>{BODY}</article><aside>{LONG_PARAGRAPH}</aside><footer>{LONG_PARAGRAPH}</footer>",
        ARTICLE_TEXT,
    ),
    "unmarked": (
        f"<div>{MENU}</div><div>We use biscuits.</div><div>{BODY}</div>"
        f"<div><p>About us</p>{MENU}</div><div>Made in 2020</div>",
        ARTICLE_TEXT,
    ),
    "named": (
        f'<body class="has-sidebar"><div class="content-sidebar-wrap"><div id="text">{BODY}</div>'
        f'<div class="userComments"><p>{LONG_PARAGRAPH * 5}</p></div></div>',
        ARTICLE_TEXT,
    ),
    "interrupted": (
        f'<article><header><h1>Title</h1></header><div><p>{LONG_PARAGRAPH}</p></div><div class="ad">Buy</div>'
        f'<p><a href="/">Short.</a></p><form><p>Join</p></form><p hidden>x</p><p>{LONG_PARAGRAPH}</article>',
        ARTICLE_TEXT,
    ),
    "table": (
        f"<table><tr><td>{MENU}<td>{BODY}<td><p>Weather<p>Sunny</table>",
        ARTICLE_TEXT,
    ),
    "inside a form": (f"<form><div>{MENU}</div><div>{BODY}</div></form>", ARTICLE_TEXT),
    "unmarked comments": (
        f"<div>{BODY}</div><div><h3>Replies</h3><p>{LONG_PARAGRAPH * 4}</p></div>",
        ARTICLE_TEXT,
    ),
    "largest part under a subheading": (
        f"<div><h1>T</h1><p>intro</p></div><div><h2>Part 2</h2><p>{LONG_PARAGRAPH}</p></div>",
        f"T intro Part 2 {LONG_PARAGRAPH}",
    ),
    "small parts": (
        f"<div>{BODY}</div><div><p>{LONG_PARAGRAPH}<p>A.</div><div><p>{LONG_PARAGRAPH * 9}<p>B.</div>"
        f"<div><h3>Last</h3><p>End.</div><div><p>About us.</p>{MENU}</div>",
        f"{ARTICLE_TEXT} {LONG_PARAGRAPH} A. {LONG_PARAGRAPH * 9} B. Last End.",
    ),
    "menu between parts": (
        f"<div>{BODY}</div><div>{MENU}</div><div><h2>Comments on the plan</h2><p>{LONG_PARAGRAPH}</div>",
        f"{ARTICLE_TEXT} Comments on the plan {LONG_PARAGRAPH}",
    ),
    "comments between parts": (
        f"<div>{BODY}</div><h3>2 comments</h3><div><p>{LONG_PARAGRAPH}<p>Al.</div>"
        f"<div><h2>Part 2</h2><p>{LONG_PARAGRAPH}</div>",
        f"{ARTICLE_TEXT} Part 2 {LONG_PARAGRAPH}",
    ),
    "largest part under a caption": (
        f"<div>{BODY}</div><div>Photo<p>{LONG_PARAGRAPH * 4}</div>",
        f"{ARTICLE_TEXT} Photo {LONG_PARAGRAPH * 4}",
    ),
    "copyright line": (
        f"<div>{BODY}</div><div><p>End.</div><div>© {LONG_PARAGRAPH}</div>",
        f"{ARTICLE_TEXT} End.",
    ),
    "teaser": (
        f'<article>{BODY}</article><article><h2><a href="/">B</a></h2><p>{LONG_PARAGRAPH}',
        ARTICLE_TEXT,
    ),
    "sections": (
        f"<main><section>{BODY}</section><section><p>End.</main>",
        f"{ARTICLE_TEXT} End.",
    ),
    "title block": (
        f"<div><h1>A</h1>Al</div><div><p>{LONG_PARAGRAPH}<p>End.</div>",
        f"A Al {LONG_PARAGRAPH} End.",
    ),
    "site title": (
        f"<div><h1>Site</h1>{MENU}</div><div><p>{LONG_PARAGRAPH}<p>End.</div>",
        f"{LONG_PARAGRAPH} End.",
    ),
    "advert between": (
        f'<div>{BODY}<div class="promo">Buy</div><p>End.</div>',
        f"{ARTICLE_TEXT} End.",
    ),
    "framed": (
        f'<div class="page-sidebar-left"><article><p>{LONG_PARAGRAPH}</article></div>',
        LONG_PARAGRAPH,
    ),
    "references": (
        '<p title="a>b">x&lt;p&gt; &amp;amp; caf&eacute;\n<b>b</b>old<br>1 < 2<!--<p>c',
        "x<p> &amp; café bold 1 < 2",
    ),
    "tiny article": (
        f"<div>{LONG_PARAGRAPH}</div><article><p>Hi.</p></article>",
        "Hi.",
    ),
    "links only": (MENU, ""),
    "no markup": ("just  text", "just text"),
    "cut short": ("<p>text</p><script>var x", "text"),
    "very long": (
        f"<article>{'<div><p><b>word ' * 30_000}",
        " ".join(["word"] * 30_000),
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_page_text(name):
    html, expected = PAGES[name]
    assert extract_page_text(html, window=3, surge=150) == expected


def test_keeps_only_spans_that_reach_density_threshold():
    window_sums = block_lengths([5, 0, 0, 2, 90, 0, 40, 0, 0, 30], window=2)
    assert window_sums == [5, 0, 2, 92, 90, 40, 40, 0, 30, 30]
    assert list(find_dense_spans(window_sums, 80)) == [slice(2, 7)]


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark):
    records = (None, "<p>a"), (1, "<p>b"), (1, "<p>b"), (2, None), (3, "")
    pages = with_conflicting_columns(
        table(spark, "page_id int, html string", *records), "text"
    )
    expected = [(*row, text) for row, text in zip(records, ["a", "b", "b", "", ""])]
    assert rows(extract_main_text(pages)) == expected
    assert rows(extract_main_text(pages.limit(0))) == []
