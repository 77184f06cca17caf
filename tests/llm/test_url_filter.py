"""Verdicts on web addresses, by rules and by words."""

from __future__ import annotations

import re

import pytest

from lexispark.llm.url_filter import SOFT_TERMS, STRICT_TERMS, SiteRules, host_and_path, judge_urls, terms_in

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


@pytest.mark.parametrize(
    "url, expected",
    [
        ("https://WWW.Example.com/EN/a?b#c", ("www.example.com", "/EN/a")), ("http://é.ÀB.org#/x?y", ("é.Àb.org", "")),
        ("http://a?b/c", ("a", "")), ("//a.com/b", ("", "")), ("", ("", "")), (None, ("", "")), ("x://y://z/w", ("y:", "//z/w")), ("http:///p", ("", "/p")),
    ],
)
def test_host_and_path(url, expected):
    assert host_and_path(url) == expected


@pytest.mark.parametrize(
    "host, path, expected",
    [
        ("a.example.com", "/en/x", ("example.com/en/", "block")), ("www.example.com", "/en/x", ("www.example.com/en/", "allow")),
        ("b.www.example.com", "/en/", ("www.example.com/en/", "allow")), ("example.com", "/en", ("com/", "allow")), ("example.com", "", (None, None)),
        ("myexample.com", "/en/", ("com/", "allow")), ("x.net", "/es/1", ("net/es/", "block")), ("x.net", "/ES/1", (None, None)), ("", "/es/", (None, None)),
    ],
)
def test_the_longest_rule_decides(host, path, expected):
    assert SiteRules(RULES).longest(host, path) == expected


def test_of_equally_long_rules_that_with_the_longer_host_decides():
    assert SiteRules([("allow", "b.org/x"), ("block", "org/x/yz")]).longest("b.org", "/x/yz") == ("org/x/yz", "block")
    assert SiteRules([("allow", "b.org/x"), ("block", "org/x/")]).longest("b.org", "/x/") == ("b.org/x", "allow")


def test_terms_match_a_search_for_each_term():
    addresses = ["casino.org/win", "sussex.ac.uk/sex", "freebets.org/free-bets", "a-x.org/x/x", "porno.org", "essex", "xxx", "win", "bets7win", "écasino", ""]
    for address in addresses:
        strict, soft = terms_in(address, STRICT_TERMS, SOFT_TERMS)
        for found, terms in ((strict, STRICT_TERMS), (soft, SOFT_TERMS)):
            assert sorted(found) == sorted(t for t in terms if re.search(f"(?<![a-z]){re.escape(t)}(?![a-z])", address)), address


def test_every_row_gets_a_verdict(spark):
    # Made-up addresses.
    urls = ["http://casino.org/", "http://cheap-pills.org/", "http://cheap.org/travel?free=1", "http://cheap-cheap.org/", "http://Cheap.org/PILLS", None, "", "x"]
    expected = ["block", "block", "allow", "allow", "block", "allow", "allow", "allow"]
    pages = spark.createDataFrame([(k, u, "old", "h") for k, u in [*enumerate(urls), (0, urls[0])]], "page_id long, url string, url_filter string, host string")
    judged = judge_urls(pages, RULES)
    assert sorted(judged.columns) == sorted(pages.columns)
    assert [r.url_filter.verdict for r in sorted(judged.collect(), key=lambda r: r.page_id)] == [expected[0], *expected]
    assert judge_urls(pages.limit(0)).count() == 0
    assert judge_urls(pages, strict=(), soft=()).filter("url_filter.verdict = 'block'").count() == 0
