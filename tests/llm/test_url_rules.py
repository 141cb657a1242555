"""Verdicts on web addresses against trying every rule."""

import re

import pytest

from fleetmeter.llm.url_rules import judge_urls, rule_table

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"),
         ("block", "example.net/en/x/"), ("allow", "a.b/"), ("block", "a.b/")]
URLS = [None, "", "no address", "http://", "://net/", "http://Example.NET/en/1", "http://www.example.net/en", "http://example.net",
        "http://example.net/", "https://notexample.net/en/", "https://m.example.net/en/x/y?u=http://a/b", "http://example.net/En/",
        "http://example.com/de/", "http://example.com/de", "http://x.org/fr/a/b/#t", "http://x.org?/fr/", "http://net:80/", "a\nb://c.net/d",
        "http://a.b//", "http://net./", "http://..net/x", "http://" + "s." * 200 + "net/" + "p/" * 200, "http://É.net/é/"]


def verdict(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
    path = m[2] if m else ""
    fits = []
    for verdict, rule in RULES:
        h, _, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((len(rule), len(h), verdict, rule))
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_same_as_trying_every_rule(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id bigint, url string").selectExpr("*", "'x' as rule", "'y' as host")
    rows = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rule_table(spark, RULES)).collect()}
    assert rows == {i: verdict(u) for i, u in enumerate(URLS)}
    assert judge_urls(pages.where("false"), rule_table(spark, RULES)).count() == 0


def test_long_addresses_are_expanded_as_deep_as_the_rules(spark):
    deep = "http://" + "s." * 25_000 + "example.net/en/" + "p/" * 25_000
    urls = [deep, "http://" + "h" * 50_000 + ".net/" + "q" * 50_000, "http://" + "s." * 50_000 + "org/" + "fr/" * 9]
    pages = spark.createDataFrame(list(enumerate(urls * 40)), "page_id bigint, url string")
    rows = judge_urls(pages, rule_table(spark, RULES)).select("page_id", "rule").collect()
    assert {r.page_id: r.rule for r in rows} == {i: verdict(u)[2] for i, u in enumerate(urls * 40)}
    assert judge_urls(pages, rule_table(spark, RULES).where("false")).where("verdict = 'allow' and rule is null").count() == 120


def test_a_rule_needs_host_and_closing_slash(spark):
    for rule in ("/en/", "net", "net/en"):
        with pytest.raises(ValueError):
            rule_table(spark, [("block", rule)])
