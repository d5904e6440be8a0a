"""Extraction from made-up pages whose article is known, and from broken markup."""

import html as markup
import re

import pyarrow.parquet as pq
import pytest

from servicebay.llm import extraction

FURNITURE = """<header class="top"><h2>Shop</h2></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><aside>Popular posts</aside><form>Your name <input></form>"""
AFTER = """<section id="comments"><p>First reader</p></section><div class="sidebar2">More</div><footer>&copy; Shop</footer>
<script>var a = "<p>no</p>";</script></body></html>"""


def page(body, box="div class='post-12 text'"):
    return f"<!doctype html><html><head><title>T</title></head><body>{FURNITURE}<{box}>{body}</{box.split()[0]}>{AFTER}"


@pytest.mark.parametrize("body,text", [
    ("<h1>Wash &amp; wax</h1><p>One\n  two <b>th</b>ree.<p>Four<br>five &lt;six&gt; &quot;x", 'Wash & wax One two three. Four five <six> "x'),
    ("<p>Cars <a href='x'>and vans</a></p><!-- <p>hidden</p> --><ul><li>a<li>b</ul>", "Cars and vans a b"),
    ("<p>Before</p><div class='ad'>Buy!</div><p>after &am", "Before after &am"),
])
def test_article_only(body, text):
    assert extraction.main_text(page(body), None) == text


@pytest.mark.parametrize("box", ["article", "main class='m'", "div class='post'"])
def test_title_lead_and_parts_beside_the_body(box):
    body = f"<div class='entry-content'><p>{'Long text. ' * 40}</p></div>"
    parts = f"<h1>Title</h1><div class='lead'><p>A lead.</p></div>{body}<div class='more'><h2>Part</h2><p>Shorter.</p></div>"
    want = f"Title A lead. {'Long text. ' * 40}Part Shorter."
    inner = "html/body/" + box.replace(" class='", ".").rstrip("'") + "/div.entry-content"
    assert extraction.main_text(page(parts, box), None) == extraction.main_text(page(parts, box), inner) == want
    # lists of links beside the body stay out
    links = f"{body}<div class='x'><ul><li><a href='/a'>Another page</a><li><a href='/b'>One more page</a></ul></div>"
    assert extraction.main_text(page(links, box), inner) == ("Long text. " * 40).strip()


@pytest.mark.parametrize("wrapper", ["div class='content-sidebar-wrap'", "div class='site has-sidebar'", "form id='aspnetForm'",
                                     "div class='no-comments'"])
@pytest.mark.parametrize("article", ["article class='post category-social'", "div class='post comments-open'"])
def test_wrappers_that_mention_furniture(wrapper, article):
    inner = (f"<{wrapper}><div class='main-menu'>Home</div><{article}><h1>Title</h1><p>{'Long text. ' * 9}</p>"
             f"<div class='share-box'>Tell a friend</div></{article.split()[0]}>"
             f"<div class='site-sidebar'><p>Popular</p></div><ol class='comment-list'><li>{'A long comment. ' * 40}</ol></{wrapper.split()[0]}>")
    for html in (f"<html><body>{inner}</body></html>", page("").replace("<div class='post-12 text'></div>", inner)):
        assert extraction.main_text(html, None) == f"Title {'Long text. ' * 9}".strip()


def test_headers_go_with_their_titles():
    assert extraction.main_text(page("<header><h1>Title</h1></header><p>Text.</p>", "article"), None) == "Text."


def test_pages_follow_their_host(spark):
    usual = [(k, f"http://a.example/{k}", page(f"<p>{'Long text of the article. ' * 9}{k}")) for k in range(5)]
    # one page with little text in the usual place and much elsewhere
    odd = (9, "http://A.example/9", page("<p>Short.</p>").replace("<footer>", f"<div class='extra'><p>{'Other text. ' * 30}</p></div><footer>"))
    rows = [*usual, odd, (None, None, None), (10, "x", ""), (10, "x", ""), (11, "http://b.example", "just text &gt; <b>bold")]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, path string")
    got = {r.page_id: r.text for r in extraction.extract(pages).collect()}
    assert got[9] == "Short." and got[0].endswith("article. 0")
    assert got[None] == got[10] == "" and got[11] == "just text > bold"
    assert extraction.extract(pages.where("page_id > 99")).count() == 0


def test_pages_with_an_article_element(spark, sf01):
    got = {r.page_id: r for r in extraction.page_texts(spark, sf01).collect()}
    rows = pq.read_table(f"{sf01}/pages.parquet").to_pylist()
    assert len(got) == len(rows)
    for row in rows:
        article = row["html"].partition("<article>")[2].partition("</article>")[0].partition("<footer>")[0]
        want = " ".join(markup.unescape(re.sub(r"</?(?:h1|p|br)>", " ", re.sub("</?b>", "", article))).split())
        assert got[row["page_id"]].text == want and got[row["page_id"]].n_chars == len(want)
