"""Verdicts on made-up urls by trie, by join and by trying every rule."""

from __future__ import annotations

import random

from cohortlens.llm import url_rules

HOSTS = ["com", "a.com", "b.a.com", "xa.com", "net", "a.net", "", "a..com"]
PATHS = ["/", "/en/", "/en", "/e", "/en/x", "/en/x/", "//", ""]


def plain_verdict(host: str, path: str, rules: list) -> tuple[str | None, str]:
    fitting = [
        (h.count("."), len(p), verdict == "allow", h + p, verdict)
        for verdict, h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return max(fitting)[3:] if fitting else (None, "allow")


def test_trie_join_and_plain_search_agree(spark):
    rng = random.Random(3)
    urls = [f"http://{h}{p}{end}" for h in [*HOSTS, "c.b.a.com"] for p in PATHS for end in ("", "?q=/en/", "x/y/z")]
    pages = [(i, url) for i, url in enumerate([*urls, None, "no scheme", "HTTP://B.A.COM/en/", *urls[:5]])]
    pages = spark.createDataFrame(pages, "page_id int, url string")
    choices = [(v, h, p) for v in ("allow", "block") for h in HOSTS if h for p in PATHS]
    for size in (0, 4, 40):
        rules = rng.sample(choices, size)
        by_trie = sorted(map(tuple, url_rules.judge_urls(pages, rules).collect()))
        table = spark.createDataFrame(rules, "verdict string, host string, path string")
        by_join = sorted(map(tuple, url_rules.judge_urls_by_join(pages, table).collect()))
        assert by_trie == by_join
        for _, host, path, rule, verdict in by_trie:
            assert (rule, verdict) == plain_verdict(host, path, rules), (host, path)


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id int, url string")
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "verdict string, host string, path string")
    assert url_rules.judge_urls(pages, url_rules.PAGE_RULES).count() == url_rules.judge_urls_by_join(pages, rules).count() == 0
