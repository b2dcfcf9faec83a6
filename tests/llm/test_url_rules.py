import re

import pytest

from oficina.llm import url_rules


def brute(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1], m[2]) if m else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    best = None
    for rule, verdict in url_rules.RULES:
        h, _, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            best = max(best or (0,), (len(rule), rule, verdict))
    return host, path, best[1] if best else None, best[2] if best else None


def test_verdicts_equal_brute_force(spark, tables):
    urls = [None, "", "no scheme", "http://a.com", "http://A.COM/", "http://www.example.com/en/1?q=/fr/",
            "http://m.www.example.com/en/", "http://example.com/en", "http://xexample.com/en/1",
            "https://b.net/es/4#x", "https://b.net/fr/", "https://net/fr/9", "http://é.net/es/é",
            "http://com//en/", "x://y://z.com/", "http://u@a.com:80/", "http://..com/a", "http://a.com\n/en/",
            "http://spam-farm.example.org/es/7", "http://a." + "b." * 500 + "com/" + "c/" * 500]
    rows = [(k % 18, u, "x") for k, u in enumerate(urls + urls[:3])]
    folder = tables(rows, "page_id long, url string, html string", "pages")
    got = sorted(map(tuple, url_rules.page_verdicts(spark, folder).collect()), key=str)
    want = []
    for page_id, url, _ in rows:
        host, path, rule, verdict = brute(url)
        listed = rule is None and "spam-farm" in host
        want.append((page_id, host, path, rule, verdict or ("block" if listed else "allow"), listed))
    assert got == sorted(want, key=str)


def test_rules_must_end_in_a_slash_and_empty_input_is_fine(spark):
    pages = spark.createDataFrame([], "url string, host int, row int, rank int, prefix int")
    assert url_rules.judge_urls(pages, url_rules.RULES).count() == 0
    assert url_rules.judge_urls(pages, []).count() == 0
    with pytest.raises(ValueError):
        url_rules.judge_urls(pages, [("example.com", "block")])
