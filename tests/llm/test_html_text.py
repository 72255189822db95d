"""Main text of small built pages."""

from __future__ import annotations

import html
import time

from snapshot_ledger.llm.html_text import extract_text, html_text_plan, main_text

LONG = "This is the first paragraph of the story, and it is long enough to be judged by itself."


def test_article_is_kept_whole():
    page = f"""<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/x">Menu</a></ul></nav>
    <div class="ad">Buy this</div><article><header><h1>Fish &amp; chips</h1></header><p>Short.<p><b>Bold&nbsp;text<br>goes <a href="/y">on</a></b></p>
    <aside>More</aside><!-- note --><div class="comments"><p>{LONG}</p></div><pre>1 &lt; 2</pre></article><footer>(c)</footer>"""
    assert main_text(page) == "Fish & chips\nShort.\nBold text goes on\n1 < 2"


def test_names_of_layout_do_not_discard_the_article():
    article = f"<article><p>{LONG}</p></article>"
    for name in ("layout has-sidebar", "no-sidebar", "sidebar", "with-menu"):
        assert main_text(f'<body><div class="{name}">{article}</div></body>') == LONG
    assert main_text(f'<article class="post comments-open"><p>{LONG}</p></article>') == LONG
    assert main_text(f'<main class="widget"><p>{LONG}</p><div class="comments"><article>Nice!</article></div></main>') == LONG
    assert main_text(f'{article}<div class="related"><article>Another story</article></div>') == LONG


def test_open_blocks_take_the_nearest_verdict():
    links = "<div>" + "<a href='/a'>One link after another</a> " * 5 + "</div>"
    assert main_text(f"<body><h1>Head</h1><p>{LONG}</p><p>Short.</p>{links}<p>Imprint</p></body>") == f"Head\n{LONG}\nShort."


def test_text_beside_an_article_goes():
    """Copyright lines, notices and menus in plain elements are no part of the article."""
    for beside in ("(c) 2024 The Paper", "We use cookies.", "Home | News | Sport", LONG):
        assert main_text(f"<div>{beside}</div><article><p>{LONG}</p></article><div>{beside}</div>") == LONG


def test_names_count_as_a_whole():
    for name in ('class="share-price"', 'id="related-work"', 'class="menuetto notice-period"', 'class="banner"'):
        assert main_text(f"<article><p>{LONG}</p><div {name}><p>Kept.</p></div></article>") == f"{LONG}\nKept."
    for name in ('class="x ad"', 'id="comments"', 'class="comment-list"', 'class="social-share"', 'class="site-footer"', 'role=navigation', 'class="ad-slot"'):
        assert main_text(f"<article><p>{LONG}</p><div {name}><p>Gone.</p></div></article>") == LONG


def test_broken_pages_take_linear_time():
    """Doubling a page of broken tags about doubles the time it takes."""
    for part in ("<a ", "</i>", "<div><i>", "<a b='", '<a b="c>', "<!--", "<! ", "<script>", "<article>", '<div class="ad"><article>', "</", "<div class='ad'>x</b>"):
        times = []
        for n in (20_000, 40_000):
            start = time.process_time()
            main_text("<p>text</p>" + part * n)
            times.append(time.process_time() - start)
        assert times[1] < 3 * times[0] + 0.1, part


def test_odd_pages(spark):
    pages = ["", None, "plain", "<p>a<p", "<nav>x", "<a title=\"q>z</a>", "<" * 5000, "<p hidden>x</p><p>y</p>", "<p>" + "w " * 400000]
    rows = extract_text(spark.createDataFrame([(i, "u", p, 1) for i, p in enumerate(pages)], "page_id long, url string, html string, Text int")).collect()
    found = {r.page_id: r.text for r in rows}
    assert (found[0], found[1], found[2], found[4], found[7]) == ("", "", "plain", "", "y")
    assert all(r.n_chars == len(r.text) for r in rows) and len(found[8]) == 799999


def test_whole_table(spark, tables):
    rows = html_text_plan(spark, tables).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    assert len(rows) == len(pages)
    for r in rows:
        article = pages[r.page_id].partition("<article>")[2].partition("</article>")[0]
        expected = article.replace("<br>", " ")
        for tag in ("<h1>", "</h1>", "<p>", "</p>", "<b>", "</b>"):
            expected = expected.replace(tag, "" if "b>" in tag else "\n")
        lines = [" ".join(html.unescape(x).split()) for x in expected.split("\n")]
        assert r.text == "\n".join(x for x in lines if x)
