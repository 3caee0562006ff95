from __future__ import annotations

from loglens.llm.url_filter import RULES, UrlClassifier, filter_urls, url_examples


def test_rules_then_classifier(spark):
    urls = {  # made-up pages
        "http://WWW.Example.ORG/es/1": ("example.org/es/", "block"),
        "http://example.org/en/12": ("example.org/en/1", "block"),
        "http://notexample.org/es/1": ("org/", "allow"),
        "https://a.b.com/de/x?y#z": ("com/de/", "block"),
        "https://a.com?x=/de/": (None, "allow"),
        "http://org": (None, "allow"),
        "http://buy-pills.example.net/en/5": (None, "block"),
        "http://m.casino-royal.example.net/fr/7": (None, "block"),
        "http://evening-news.example.net/en/5": (None, "allow"),
        "no scheme org/es/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate([*urls, None])], "page_id int, url string, host string, features string")
    rows = filter_urls(pages, RULES, UrlClassifier(url_examples(spark))).collect()
    assert len(rows) == len(urls) + 1
    assert {r.url: (r.rule, r.verdict) for r in rows} == urls
    parts = {r.url: (r.host, r.path, r.features) for r in rows}
    assert parts["http://WWW.Example.ORG/es/1"] == ("www.example.org", "/es/1", "y")
    assert parts["https://a.com?x=/de/"] == ("a.com", "", "y") and parts[None] == ("", "", "y") == parts["no scheme org/es/"]


def test_held_out_hosts(spark):
    examples = url_examples(spark)
    held = examples.where("crc32(cast(parse_url(url, 'HOST') as binary)) % 5 = 0")
    judged = filter_urls(held, [], UrlClassifier(examples.join(held, "url", "left_anti")))
    right = judged.where("(verdict = 'block') = (blocked = 1)").count()
    assert right >= 0.7 * held.count()
