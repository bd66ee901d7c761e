"""URL verdicts against a plain loop over all rules."""

import re

from clinstream.llm.url_filter import UNWANTED_HOSTS, Rule, judge_urls, literal_tokens

RULES = [Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"),
         Rule("allow", "com/fr/"), Rule("block", "com/de/"), Rule("block", "net/*/secret.")]

URLS = ["http://example.org/", "https://EXAMPLE.org/es/5", "https://a.example.org/en/12?x=/es/", "http://notexample.org/es/",
        "http://example.org", "http://org/x", "http://borg/x", "http://a.com/fr/", "http://a.com/FR/", "http://a.com/de/1#x",
        "http://www.casino-win.example.net/en/4", "http://casino.net/", "http://a.net/casino-win/", "http://a.com?u=http://b.org/",
        "http://x.net/a/b/secret.txt", "http://x.net/a/secretary", "no scheme", "", None, "://", "http://\n.org/é", "ftp://a.org:80/x",
        "http://example.org/en/2", "http://example.org.evil.com/en/1", "x" * 200_000 + "://a.org/", "http://a.org/" + "y/" * 100_000]


def judged(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = lambda r: re.match(r"(?s)([^/]*\.)?" + re.escape(r.text).replace(r"\*", ".*"), host + path)
    best = lambda rules: max((r for r in rules if fits(r)), key=lambda r: (len(r.text), r.text), default=None)
    rule, pattern = best(RULES), best(UNWANTED_HOSTS)
    return host, path, rule and rule.text, (rule or pattern or Rule("allow", "")).verdict


def test_equals_all_rules(spark):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(URLS * 2)], "page_id int, url string, pattern string")
    rows = judge_urls(pages, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [judged(u) for u in URLS * 2]
    assert {"block", "allow"} == {r.verdict for r in rows}


def test_no_rules_and_no_rows(spark):
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    assert [r.verdict for r in judge_urls(pages, [], []).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), RULES).collect() == []


def test_only_whole_tokens_are_filed():
    assert literal_tokens("example.org/en/1") == ["example", "org", "en"]
    assert literal_tokens("a*.b-c*/d/") == ["b", "d"]
    assert literal_tokens("xxx") == []


def test_runs_no_python_and_no_shuffle(spark):
    plan = judge_urls(spark.createDataFrame([("http://a.org/",)], "url string"), RULES)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
