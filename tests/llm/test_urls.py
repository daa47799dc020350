from __future__ import annotations

import random

from strata.llm.urls import judge_pages, mine_rules

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1")]


def test_given_rules(spark):
    cases = [("http://WWW.Example.ORG/es/9?x#y", "www.example.org", "/es/9", "example.org/es/", "block"),
             ("https://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
             ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
             ("ftp://example.org", "example.org", "", None, "allow"), ("http://a.net?u=http://b.org/", "a.net", "", None, "allow"),
             ("example.org/es/", "", "", None, "allow"), (None, "", "", None, "allow"), ("://", "", "", None, "allow")]
    pages = spark.createDataFrame([(c[0], i, "old") for i, c in enumerate(cases)] + [(None, 6, "old")], "url string, page_id long, rule string")
    got = judge_pages(spark, pages, RULES, spark.createDataFrame([], "url string, verdict string")).orderBy("page_id").collect()
    assert len(got) == len(cases) + 1
    for r in got:
        assert (r.url, r.host, r.path, r.rule, r.verdict) == cases[r.page_id]


def test_mined_rules(spark):
    draw = random.Random(2)
    rows = [(f"http://{draw.choice(['www', 'm'])}.{name}.com/{draw.choice(['en', 'de'])}/{i}", "block" if name == "cheap-pills" else "allow")
            for i in range(200) for name in ("cheap-pills", "news")]
    labelled = spark.createDataFrame(rows + [("http://x.com/", None)], "url string, verdict string")
    rules = [(r.words, r.verdict, r.confidence) for r in mine_rules(labelled).collect()]
    assert (["host:cheap-pills"], "block", 1.0) in rules and all(c >= 0.8 for _, _, c in rules)
    pages = spark.createDataFrame([("http://cheap-pills.net/new",), ("http://news.com/en",), ("http://other.net",)], "url string")
    assert {r.url: r.verdict for r in judge_pages(spark, pages, [], labelled).collect()} == {
        "http://cheap-pills.net/new": "block", "http://news.com/en": "allow", "http://other.net": "allow"}


def test_small_site_among_many_pages_gets_its_rule(spark):
    """Sites and labels are made up."""
    rows = [(f"http://site{'abcdefghij'[i % 10]}.com/en/{i}", "allow") for i in range(5000)] + [(f"http://bad.com/en/{i}", "block") for i in range(12)]
    labelled = spark.createDataFrame(rows, "url string, verdict string")
    pages = spark.createDataFrame([("http://bad.com/new",), ("http://sitea.com/new",)], "url string")
    assert {r.url: r.verdict for r in judge_pages(spark, pages, [], labelled).collect()} == {"http://bad.com/new": "block", "http://sitea.com/new": "allow"}
    assert [r.words for r in mine_rules(labelled).where("verdict = 'block'").collect()] == [["host:bad"]]


def test_long_address_that_is_often_repeated(spark):
    """A combination of all its words would give a billion rules."""
    long = "http://bad.com/" + "/".join(a + b for a in "abcdef" for b in "vwxyz")
    rows = [(long, "block")] * 12 + [(f"http://good.com/en/{i}", "allow") for i in range(20)]
    rules = mine_rules(spark.createDataFrame(rows, "url string, verdict string")).collect()
    assert [(r.words, r.verdict) for r in rules if r.verdict == "block"] == [(["host:bad"], "block")]
