"""Tests for URL filtering. All URLs and pages are synthetic."""

import re
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col

from orderlens.llm import queries, queries_sql, urls
from orderlens.llm.url_filter import classify_pages, create_rule_table
from orderlens.session import create_local_table
from tests.llm.support import run_sql, with_clashing_columns
from tests.support import assert_same_rows, physical_plan, collect_rows


def _pages(spark, rows: list[tuple]):
    return with_clashing_columns(
        create_local_table(spark, "page_id long, url string, html string", rows)
    )


def test_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.COM/en/a?x#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "ftp://net/es/x://y": ("net", "/es/x://y", "net/es/", "block"),
        "http://É.net:80/fr/\n": ("É.net:80", "/fr/\n", None, "allow"),
        f"http://{'a.' * 50_000}net/fr/": (
            "a." * 50_000 + "net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        "file:///es/": ("", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id or None, url, None) for page_id, url in enumerate(cases)]
    classified = classify_pages(
        _pages(spark, [*rows, rows[1]]), create_rule_table(spark, queries.URL_RULES)
    )
    assert_same_rows(
        collect_rows(classified),
        [(page_id, *cases[url], None) for page_id, url, _ in [*rows, rows[1]]],
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(classified))


def test_allow_rule_takes_precedence_on_tie(spark, without_broadcast):
    rules = create_rule_table(spark, {"a.test/": "block", "test/xy": "allow"})
    assert collect_rows(
        classify_pages(_pages(spark, [(1, "http://a.test/xyz", "")]), rules), "verdict"
    ) == [("allow",)]


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    rows = [
        (
            1,
            "http://one.test/a",
            '<link href="//bad.test/x?p=1&amp;q=2" rel="canonical">',
        ),
        (
            2,
            "http://one.test/dir/b",
            "<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='../a#top'\">",
        ),
        (3, "https://good.test/", "<link rel=canonical href=http://ONE.test/a>"),
        (4, "http://far.test/", None),
        (
            5,
            "http://two.test/",
            '<!-- <link rel="canonical" href="http://bad.test/"> --><a href="http://bad.test/">',
        ),
        (6, "http://two.test/c", '<link rel="canonical" href="/">'),
        (7, None, '<link rel="canonical" href="http://bad.test/">'),
    ]
    redirects = [
        ("http://far.test/", "http://hop.test/"),
        ("http://hop.test/", "http://good.test/"),
        (None, "x"),
    ]
    rules = create_rule_table(spark, {"bad.test/": "block", "good.test/": "allow"})
    classified = classify_pages(
        _pages(spark, rows),
        rules,
        create_local_table(spark, "url string, target string", redirects),
    )
    blocked = collect_rows(
        classified.filter("verdict = 'block'"), "page_id", "blocked_alias"
    )
    assert classified.count() == len(rows) and dict(blocked) == dict.fromkeys(
        [1, 2, 4], "bad.test/x?p=1&q=2"
    )


def test_resolve_url_matches_urljoin(spark):
    links = "g ./g/ /g //g.test/x ?y g?y/../z .. ../g ../../../g . a/../b#s https://g/".split()
    pairs = [
        (base, link)
        for base in ("http://a.test/b/c/d?q", "https://a.test")
        for link in links
    ]
    resolved = create_local_table(spark, "base string, link string", pairs).select(
        urls.resolve_url(col("base"), col("link"))
    )
    assert collect_rows(resolved) == [(urljoin(*pair),) for pair in pairs]


def test_handles_empty_input_and_rejects_invalid_verdict(spark):
    assert classify_pages(_pages(spark, []), create_rule_table(spark, {})).count() == 0
    with pytest.raises(ValueError, match="verdict"):
        create_rule_table(spark, {"a.test/": "deny"})


def test_report_matches_reference_sql_on_sample_tables(spark, sample_tables):
    report = queries.url_verdicts(spark, sample_tables)
    expected = run_sql(queries_sql.LONGEST_URL_RULES, sample_tables)
    assert_same_rows(collect_rows(report, "page_id", "host", "path", "rule"), expected)
    assert set(collect_rows(report.dropna(subset="rule"), "rule", "verdict")) <= set(
        queries.URL_RULES.items()
    )
