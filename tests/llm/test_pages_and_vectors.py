"""Web archives, main text and vector search on small rows made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from linewise.llm import main_text, nearest, warc

RECORD = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"


def test_archives_give_back_every_page(spark, scratch):
    # Payloads that hold whole records must not be taken for records.
    pages = [None, "", "x" * 200, "x" * 200, RECORD * 3 + "é" * 50, "WARC/1.0\r\n", RECORD * 3 + "é" * 50, "a" + RECORD,
             "é\r\n\r\n" * 30, "WARC/1.0\r\n" * 5 + "z", "x" * 99, "x" * 99]
    rows = [(i, None if i == 3 else f"http://a.example/\r\n{i}", p) for i, p in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(table.coalesce(2), f"{scratch}/archives")
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest)
           for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    payloads = [(p or "").encode() for p in pages]
    assert got == {i: ("response" if i not in (3, 6) else "revisit", {3: 2, 6: 4}.get(i), len(p), hashlib.sha256(p).hexdigest())
                   for i, p in enumerate(payloads)}


def test_main_text_of_a_page():
    page = """<html><head><title>t</title></head><body class="has-menu"><header>top</header><nav><a href=x>menu</a></nav>
        <article><header><h1>T &amp; U</h1></header><p>a < b <i>c</i><br>d<p>second
        <script>if (a<b) "</p>"</script><div class="comments"><p>reader</p></div><aside>more</aside><ul><li>1<li>2</ul>
        <form>mail</form></article><footer>&copy; me</footer>"""
    assert main_text.main_blocks(main_text.page_blocks(page)) == ["T & U", "a < b c d", "second", "1", "2"]
    assert main_text.main_blocks(main_text.page_blocks("plain &lt;text")) == ["plain <text"]
    assert main_text.page_blocks("") == []


def test_names_alone_do_not_remove_text(spark):
    def text(page: str) -> list[str]:
        return main_text.main_blocks(main_text.page_blocks(page))

    assert text('<div class="article-body has-related">story</div><div class="related-links">more</div>') == ["story"]
    assert text('<article><p>story</p><div class="share-price">12.50</div><div class="share-buttons">send</div></article>') == [
        "story", "12.50"]
    for name in ("post-comments", "related-posts", "site-footer", "adBanner", "comment-body"):
        assert text(f'<div>story</div><div class="{name}">more</div>') == ["story"]
    # On this site the text stands in a branch with the name of something else.
    pages = [(i, "http://site.example/p", f"<div class='widget'>story {i} is long enough to read</div><div class='ad'>buy {i}</div><div>by me</div>")
             for i in range(12)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(table).collect()}
    assert got == {i: f"story {i} is long enough to read" for i in range(12)}


def test_branches_that_repeat_on_a_site_are_removed(spark):
    pages = [(i, "http://site.example/p", f"<body><div class='box'>Read our terms</div><div class='t'>story {i} is long enough</div>")
             for i in range(12)]
    pages += [(20, None, "<div>no host</div>"), (21, "http://other.example/", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(table).collect()}
    assert got == {i: f"story {i} is long enough" for i in range(12)} | {20: "no host", 21: ""}


def test_search_matches_brute_force(spark, monkeypatch):
    # Small blocks and leaves make the trees deep and the blocks many.
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 60)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 8)
    rng = np.random.default_rng(3)
    x = (rng.normal(0, 3, (400, 5)) + 20 * rng.integers(-1, 2, (400, 1))).astype(int)
    x[50:60] = x[0]
    rows = [(i, [int(v) for v in row]) for i, row in enumerate(x)] + [(None, [1] * 5), (900, None), (901, [None] * 5), (902, [1])]
    table = spark.createDataFrame(rows, "vec_id long, values array<int>")
    got = sorted(tuple(r) for r in nearest.top_inner_products(table, F.col("vec_id") % 20 == 0, 5).collect())
    expected = []
    for q in range(0, 400, 20):
        order = sorted((i for i in range(400) if i != q), key=lambda i: (-int(x[q] @ x[i]), i))[:5]
        expected += [(q, rank, i, int(x[q] @ x[i])) for rank, i in enumerate(order, 1)]
    assert got == expected
    assert nearest.top_inner_products(table.limit(0), F.col("vec_id") % 20 == 0, 5).count() == 0


def test_articles_that_are_not_the_page():
    story = "The story is long enough to be what the page is about, and it goes on for a while."

    def text(page: str) -> list[str]:
        return main_text.main_blocks(main_text.page_blocks(page))

    assert text(f"<main><p>{story}</p></main><article>teaser</article>") == [story]
    assert text(f"<main><p>{story}</p><article><h2>More</h2>teaser</article></main>") == [story]
    assert text("<main>story</main><article>a teaser longer than the story</article>") == ["story"]
    for comments in ("<article>nice</article><article>no</article>", "<section id=comments><article><p>nice</article></section>",
                     f"<article class='comment'>{story} I agree.</article>", "<aside><article>teaser</article></aside>"):
        assert text(f"<div><p>{story}</p></div>{comments}") == [story]
    # Neither tag; a short article with the heading; a menu that was not closed; a page inside one form.
    assert text(f"<div class=nav>menu</div><table><tr><td>{story}</table><div class=footer>end</div>") == [story]
    assert text(f"<div>{story}</div><article><h1>Title</h1><p>It is a short article today.</p></article>") == ["Title", "It is a short article today."]
    assert text(f"<nav><a>menu</a><article><p>{story}</p></article>") == [story]
    assert text(f"<form><main><p>{story}</p></main></form>") == [story]


def test_columns_of_pages_stay(spark):
    rows = [(1, "http://a.example/", "<p>one</p>", "mine", "b", "t", "old")] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, site string, branches string, texts string, text string")
    got = main_text.extract_main_text(pages)
    assert sorted(got.columns) == sorted(pages.columns)
    assert [(r.site, r.branches, r.texts, r.text) for r in got.collect()] == [("mine", "b", "t", "one")] * 2
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
