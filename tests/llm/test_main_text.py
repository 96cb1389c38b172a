"""The article extractor on pages that the tests build."""

from __future__ import annotations

import pytest

from sinistral.llm.main_text import article_text, extract_articles

LONG = "word " * 80

PAGES = [
    (None, ""),
    ("", ""),
    ("<script>no()</script>", ""),
    ("plain &amp; simple", "plain & simple"),
    # Short blocks stay, whatever surrounds them; inline marks and line breaks separate no blocks.
    (f"<nav>Menu</nav><article><h1>T</h1><p>A<br>b <b>c</b>d<p>{LONG}</p><p>x</p></article><footer>f</footer>", f"T\nA b cd\n{LONG.strip()}\nx"),
    ("<article><header><h1>T</h1></header><p>one<aside>see also</aside><form>f</form><div class='ad'>Buy</div><p>two</article>", "T\none\ntwo"),
    ("<div class=menu><a href=/>Home</a></div><div id=content><h1>T</h1><p>" + LONG + "</div><div class=comments><p>" + LONG + "</div>", "T\n" + LONG.strip()),
    # Regions that were left open, or that frame the whole page, do not hide the article.
    ("<nav><ul><li>a</ul><article><p>kept</article>", "kept"),
    ("<form id=page><div class='has-sidebar'><main><p>kept</main></div></form>", "kept"),
    ("<main><p>kept</p><section id=comments><article><p>a reply</article></section></main>", "kept"),
    ("<p>1 < 2 &lt;b&gt; &amp;amp; &#233;\n\n x</p><!-- <p>no</p> --><p>cut <a hre", "1 < 2 <b> &amp; é x\ncut"),
]


@pytest.mark.parametrize("html,text", PAGES)
def test_article_of_a_page(html, text):
    assert article_text(html) == text


def test_thin_stretches_outside_an_article_are_left_out():
    gap = "</div></div><div><div>"
    html = f"<div><div>short note{gap}<p>{LONG}</p><p>end</p>{gap}{gap}(c) 2024</div></div>"
    assert article_text(html) == f"{LONG.strip()}\nend"


def test_odd_markup_takes_little_time():
    for html in ("<a<a" * 50_000, "<script>" * 50_000, '<a x="' * 50_000, "<" * 200_000):
        article_text(html)


def test_rows_keep_their_ids(spark):
    pages = spark.createDataFrame([(1, "u", "<p>é</p>", "x"), (1, "u", "<p>é</p>", "x"), (None, None, None, None)], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_articles(pages).collect()), key=str) == [(1, "u", "é", 1), (1, "u", "é", 1), (None, None, "", 0)]
    assert extract_articles(pages.limit(0)).count() == 0
