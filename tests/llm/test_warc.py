"""Round trips through archives and index."""

import hashlib
from collections import Counter

from servicebay.llm import warc

LONG = "<p>" + "wash and polish " * 80


def expected(rows):
    """What each row must come back as: the largest id among equal large payloads keeps the payload."""
    out = []
    for page_id, url, html in rows:
        data = (html or "").encode()
        origin = max((r[0] for r in rows if r[2] == html and r[0] is not None), default=None)
        revisit = len(data) >= 1000 and origin is not None and page_id != origin
        out.append((page_id, url, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                    origin if revisit else None, None if revisit else data))
    return Counter(out)


def test_round_trip_of_odd_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    rows = [(k, "http://www.shop.example/a?b=c d", f"<p>é {k}") for k in range(20)]
    rows += [(30, "https://shop.example/x", LONG), (31, "https://shop.example/y", LONG), (32, None, LONG),
             (None, "http://[bad", LONG), (33, "", None), (33, "", None), (34, "ftp://x.y.z", "a\r\n\r\nb"),
             (35, "http://é.example/ü", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, origin string")
    parts = warc.archive_pages(pages, scratch + "/a")
    assert Counter(map(tuple, warc.look_up(pages, parts, scratch + "/a").collect())) == expected(rows)
    one = warc.look_up(pages.where("page_id = 31"), parts, scratch + "/a").collect()
    assert [(r.page_id, r.refers_to) for r in one] == [(31, 32)]
    assert warc.look_up(pages.where("page_id < 0"), parts, scratch + "/a").count() == 0


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.look_up(none, warc.archive_pages(none, scratch + "/b"), scratch + "/b").count() == 0


def test_url_keys_sort_by_site():
    assert warc.url_key("https://www.shop.example:80/a/b?q=1#top") == "example,shop)/a/b?q=1"
    assert warc.url_key(None) == ""


def test_every_page_comes_back(spark, odd):
    assert warc.archived_pages(spark, odd).count() == spark.read.parquet(f"{odd}/pages.parquet").count()
