import random

from caisse.llm.components import connected_components
from caisse.llm.url_rules import judge_pages


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1064)] + [(2000, 2000 + i) for i in range(200)] + [(5, None), (7, 7)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if b is not None and a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == sorted((x, find(x)) for x in parent)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rules_and_aliases(spark):
    # Made-up addresses and page sources.
    link = '<html><link rel="canonical" href="{}"></html>'
    rows = [
        (1, "https://shop.example.net/de/1", None, "block", "net/"),
        (2, "https://shop.Example.NET/en/1?x=1", "", "allow", "example.net/en/"),
        (3, "http://a.test/1", link.format("https://shop.example.net/de/1"), "block", None),
        (4, "http://www.a.test/1.html?utm_source=feed#top", "", "block", None),
        (5, "http://b.test/1", '<meta http-equiv="refresh" content="0; url=/2">', "allow", None),
        (6, "http://b.test/2", link.format("https://shop.example.net/en/1?x=1"), "allow", None),
        (7, "http://b.test/3", link.format("https://x.example.com/de/7") + link.format("http://b.test/1"), "allow", None),
        (8, "https://x.example.com/de/7", "", "block", "example.com/de/"),
        (9, None, None, "allow", None),
        (10, "no address", link.format("https://x.example.com/de/7"), "allow", None),
        (11, "http://a.net", None, "allow", None),
        (12, "http://a.net/?q", None, "block", "net/"),
        (12, "http://a.net/?q", None, "block", "net/"),
    ]
    pages = spark.createDataFrame([(*r[:3], "own") for r in rows], "page_id long, url string, html string, verdict string")
    found = sorted((r.page_id, r.verdict, r.rule or "") for r in judge_pages(pages).collect())
    assert found == sorted((r[0], r[3], r[4] or "") for r in rows)
    host, path = judge_pages(pages).where("page_id = 2").select("host", "path").first()
    assert (host, path) == ("shop.example.net", "/en/1")
    assert judge_pages(pages.limit(0)).count() == 0
