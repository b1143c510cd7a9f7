"""URL rules and host reputation on made-up urls."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelquant.llm.common import read_text_table
from panelquant.llm.urls import filter_urls, page_verdicts, registered_domain, url_suffix

CASES = [
    ("https://Shop.Example.COM/en/1?x#y", "shop.example.com", "/en/1", "example.com/en/", "block"),
    ("http://www.example.com/en/2", "www.example.com", "/en/2", "www.example.com/en/", "allow"),
    ("http://a.www.example.com/en/", "a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://example.com/EN/2", "example.com", "/EN/2", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://notexample.com/en/2", "notexample.com", "/en/2", "com/", "allow"),
    ("ftp://x.net/es/a#b", "x.net", "/es/a", "net/es/", "block"),
    ("http://x.net?u=http://y.com/en/", "x.net", "", None, "allow"),
    ("x.net/es/1", "", "", None, "allow"),
    ("http://ÄB.Org/ä\n/b", "Äb.org", "/ä\n/b", None, "allow"),
    ("", "", "", None, "allow"), (None, "", "", None, "allow"),
]


def test_rules_and_parts(spark):
    pages = spark.createDataFrame([(i, c[0], None, "z") for i, c in enumerate(CASES)],
                                  "page_id long, url string, good int, host string")
    got = {r["page_id"]: tuple(r)[1:5] for r in filter_urls(pages).collect()}
    assert [got[i] for i in range(len(CASES))] == [c[1:] for c in CASES]


def test_reputation_needs_evidence(spark):
    rows = [("bad.org", 0)] * 40 + [("bad.org", None)] + [("unlucky.org", 0)] + [("fine.org", 1)] * 60 + \
           [(f"h{i}.site{i % 9}.org", 1) for i in range(60)] + [("new.fine.org", None)]
    pages = spark.createDataFrame([(i, f"http://{h}/x", g) for i, (h, g) in enumerate(rows)],
                                  "page_id long, url string, good int")
    got = {r["host"]: r["verdict"] for r in filter_urls(pages).collect()}
    assert [h for h, v in got.items() if v == "block"] == ["bad.org"]


def test_domains(spark):
    row = spark.createDataFrame([("a.b.co.uk", "a.b.com", "localhost")], "x string, y string, z string").select(
        *[f(F.col(c)) for c in "xyz" for f in (registered_domain, url_suffix)]).first()
    assert tuple(row) == ("b.co.uk", "co.uk", "b.com", "com", "localhost", "localhost")


def test_every_page_once(spark, small, odd):
    for root in (small, odd):
        assert page_verdicts(spark, root).count() == read_text_table(spark, root, "pages").count()
    none = spark.createDataFrame([], "page_id long, url string, good int")
    assert filter_urls(none).count() == 0
