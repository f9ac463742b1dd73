"""Tests for URL filtering rules and path templates, using synthetic sites."""

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import get_query_plan, rows, table
from tests.llm.helpers import with_conflicting_columns
from wattpanel.llm.urls import UrlRule, filter_urls, is_symbol_heavy

RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
]
URL_CASES = {
    "HTTP://WWW.Example.com/en/É?/y": (
        "www.example.com",
        "/en/É",
        "www.example.com/en/",
        "allow",
    ),
    "https://a.example.com/en/1#top": (
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://É.com?to=http://x/y": ("É.com", "", None, "allow"),
    "https://deep.test" + "/a" * 2000: ("deep.test", "/a" * 2000, None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def judged(spark):
    def make_pages(section, is_bad, host="shop.test"):
        return [
            (f"http://{host}/{section}/{i}/{chr(97 + i) * 3}", is_bad)
            for i in range(25)
        ]

    pages = [
        *make_pages("news", False),
        *make_pages("blog", False),
        *make_pages("tag", True),
        *make_pages("tag", False, "other.test"),
        ("http://shop.test/tag/999/unseen", None),
        ("http://other.test/tag/999/unseen", None),
        ("http://new.test/only", True),
        *[(url, None) for url in [*URL_CASES, None]],
    ]
    df = with_conflicting_columns(
        table(spark, "url string, bad boolean", *pages), "host", "page", "shape"
    )
    result = filter_urls(df, col("bad"), RULES)
    assert "Python" not in get_query_plan(result)
    result_rows = result.collect()
    assert [(row.page, row.shape) for row in result_rows] == [("mine", "mine")] * len(
        pages
    )
    return {row.url: row for row in result_rows}


def test_longest_matching_rule_takes_precedence(judged):
    columns = ("host", "path", "rule", "verdict")
    assert {
        url: tuple(judged[url][name] for name in columns) for url in URL_CASES
    } == URL_CASES


def test_bad_template_is_blocked_per_host(judged):
    shop, other = (
        judged[f"http://{host}.test/tag/999/unseen"] for host in ("shop", "other")
    )
    global_rate = 26 / 102
    host_rate = (25 + 10 * global_rate) / 85
    assert (shop.template, shop.verdict, other.verdict) == (
        "/tag/*/*",
        "block",
        "allow",
    )
    assert shop.purity == pytest.approx((25 + 10 * host_rate) / 35)


def test_similar_branches_merge_and_single_bad_label_does_not_block(judged):
    assert judged["http://shop.test/news/0/aaa"].template == "/{blog..news}/*/*"
    assert judged["http://new.test/only"].verdict == "allow"


def test_is_symbol_heavy_counts_only_visible_symbols(spark):
    pages = (
        "<script>a=b|c&&d</script><p>Plain words &copy; here",
        "<p>buy$$$ now!!!",
        "<br>",
        None,
    )
    df = table(spark, "n int, html string", *enumerate(pages))
    labels = [label for _, label in rows(df.select("n", is_symbol_heavy(df.html)))]
    assert labels == [False, True, None, None]


def test_empty_input_returns_no_rows(spark):
    assert rows(filter_urls(table(spark, "url string"), lit(False))) == []
