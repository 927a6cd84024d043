import math
from collections import Counter

from pyspark.sql import functions as F

from tally.llm.url_filter import judge_urls, page_text, split_name

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]


def test_splits_names_into_likely_words():
    counts = {"cheap": 50, "pills": 40, "the": 900, "rapist": 2, "therapist": 60, "a": 500}
    assert split_name("cheappills", counts, 2_000) == ["cheap", "pills"]
    assert split_name("therapist", counts, 2_000) == ["therapist"]
    assert split_name("zzqcheap", counts, 2_000) == ["zzq", "cheap"]


def test_rules_then_words(spark):
    urls = {
        "http://www.Example.com/en/x?q": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "https://shop.example.com/en/1": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://garden.org#a/b": ("garden.org", "", None, "allow"),
        "http://a.net/es/2": ("a.net", "/es/2", "net/es/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://x.com?u=http://y.org/": ("x.com", "", None, "allow"),
        "http://shop.gloomyowl.org/garden": ("shop.gloomyowl.org", "/garden", None, "block"),
        "no scheme.com/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    rows = [(i, url, "<p>my garden gloomy owl</p>" * 9, None) for i, url in enumerate(urls)]
    # Examples made up for the test: pages of one host are bad, whatever its name.
    rows += [(100 + i, f"http://garden.org/{i}", None, False) for i in range(60)] + [(None, "http://garden.org/", "", None), rows[0]]
    rows += [(200 + i, f"http://gloomyowl.org/{i}", None, True) for i in range(20)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "page_id long, url string, html string, bad boolean, n int, host string").repartition(3)
    out = judge_urls(table, RULES).collect()
    assert len(out) == len(rows)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out}
    assert [got[i] for i in range(len(urls))] == list(urls.values())
    assert all(got[100 + i][3] == "allow" for i in range(60))


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string, bad boolean"), RULES).collect() == []


def test_odds_as_worked_out_by_hand(spark):
    urls = [("http://red.org/a", True), ("http://red.org/a", False), ("http://blue.org/a", False), ("http://red.blue.org/", True), ("http://green.org/", None), (None, True)]
    table = spark.createDataFrame([(i, url, "red blue green org a " * 50, bad) for i, (url, bad) in enumerate(urls)], "page_id long, url string, html string, bad boolean")
    words = lambda url: (url or "").replace("http://", "").replace("/", ".").replace(".", " ").split()
    block, allow = (Counter(w for url, bad in urls if bad is kind for w in words(url)) for kind in (True, False))
    kinds = len(block | allow)
    for row in judge_urls(table, []).collect():
        want = math.log((3 + 1) / (2 + 1)) + sum(math.log((block[w] + 1) / (block.total() + kinds + 1) * (allow.total() + kinds + 1) / (allow[w] + 1)) for w in words(urls[row.page_id][0]) if (block | allow)[w])
        assert abs(row.block_odds - want) < 1e-9, row


def test_page_text(spark):
    html = "<head><style>p{}</style><script>var a='<p>';</script></head><body><p>One <b>two</b></p>\n <!-- no --><p>three</p>"
    assert spark.range(1).select(page_text(F.lit(html))).first()[0].split() == ["One", "two", "three"]
