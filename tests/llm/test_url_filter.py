"""Tests for URL filtering. All URLs and pages are synthetic."""

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from tallyworks.errors import InvalidInputError
from tallyworks.llm import queries, sql, urls
from tallyworks.llm.url_filter import filter_urls, create_rule_table
from tallyworks.session import create_small_dataframe
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.texts import generate_text, with_clashing_columns

RULES = [
    ("block", "Bad.test", "/"),
    ("allow", "ok.bad.test", "/docs"),
    ("allow", "good.test", None),
    ("block", "tie.test", "/"),
    ("allow", "tie.test", "/"),
]


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )


def make_canonical_link(target):
    return f'<LINK href="{target}" rel="canonical">'


def test_resolve_url_matches_urljoin(spark):
    base_url = "http://a.test/x/y/z?q=1"
    links = [
        "w",
        "./w/",
        "../w?k=../v#f",
        "../../../w",
        "..",
        "/",
        "/p/../q",
        "?r=2",
        "//b.test/c",
        "https://c.test",
    ]
    df = create_small_dataframe(
        spark, zip([*links, "#top", "mailto:someone"]), "link string"
    )
    expected = [
        *[(link, urljoin(base_url, link)) for link in links],
        ("#top", None),
        ("mailto:someone", None),
    ]
    assert_rows(
        df.select("link", urls.resolve_url(F.col("link"), F.lit(base_url))), expected
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, distributed):
    blocked_by_alias = (None, "block", "bad.test/landing")
    html_without_aliases = (
        f"<!-- {make_canonical_link('//bad.test/')} --><link rel=icon href=//bad.test/>"
    )
    cases = [
        ("HTTP://WWW.BAD.test/Path?x#y", None, "bad.test/", "block", None),
        ("http://ok.bad.test/docs/1", "", "ok.bad.test/docs", "allow", None),
        ("http://ok.bad.test/Docs", "", "bad.test/", "block", None),
        ("http://notbad.test/", "", None, "allow", None),
        ("http://bad.test", "", None, "allow", None),
        ("http://tie.test/", "", "tie.test/", "allow", None),
        (
            "bad.test/",
            make_canonical_link("http://bad.test/landing"),
            None,
            "allow",
            None,
        ),
        (None, None, None, "allow", None),
        (
            "http://one.test/a",
            generate_text(1, 30_000) + make_canonical_link("//bad.test/landing"),
            *blocked_by_alias,
        ),
        ("https://one.test/a?utm_source=feed#top", "", *blocked_by_alias),
        (
            "http://one.test/b/c",
            "<meta content='0; URL=../a' http-equiv=refresh>",
            *blocked_by_alias,
        ),
        ("http://short.test/1", "", *blocked_by_alias),
        ("http://one.test/a?page=2", "", None, "allow", None),
        (
            "http://good.test/",
            make_canonical_link("http://one.test/a"),
            "good.test",
            "allow",
            None,
        ),
        ("http://two.test/", html_without_aliases, None, "allow", None),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    redirect_rows = [("http://short.test/1", "http://one.test/b/c"), (None, None)]
    redirects_df = create_small_dataframe(
        spark, redirect_rows, "url string, target string"
    )
    verdicts_df = filter_urls(
        make_pages_df(
            spark, [(page_id, *case[:2]) for page_id, case in cases_with_ids]
        ),
        create_rule_table(spark, RULES),
        redirects_df,
    )
    assert_rows(
        verdicts_df.drop("host", "path"),
        [(page_id, *case[2:]) for page_id, case in cases_with_ids],
    )
    url_parts_df = (
        verdicts_df.filter("page_id IN (0, 6, 7)").select("host", "path").distinct()
    )
    assert_rows(url_parts_df, [("www.bad.test", "/Path"), ("", "")])


def test_filter_urls_accepts_empty_input_and_rejects_invalid_rules(spark):
    assert filter_urls(make_pages_df(spark, []), create_rule_table(spark, [])).isEmpty()
    with pytest.raises(InvalidInputError, match="2 URL rules"):
        filter_urls(
            make_pages_df(spark, []),
            create_rule_table(spark, [("deny", "a.test", "/"), ("block", None, "/")]),
        )


def test_url_verdicts_query_matches_sql(spark, corpus_tables):
    verdicts_df = queries.url_verdicts(spark, corpus_tables).drop("blocked_alias")
    assert_matches_sql(verdicts_df, corpus_tables, sql.VERDICTS_BY_OWN_RULE)
