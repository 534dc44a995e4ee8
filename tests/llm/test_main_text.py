"""Main text of pages made up for the tests and of the sample pages."""

from __future__ import annotations

import html as entities
import re

from kennel.llm.main_text import INSIDE, extract_main_text, fit_to_pages, is_main, main_text

TREE = fit_to_pages()
LONG = "Words that make a paragraph long enough to be told from a menu by their mere number of twenty or more."
PAGE = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var a="</p><p>no";</script></head><body>
<header>no <a href="/">no</a></header><nav><ul><li><a href="/a">no</a></li><li><a href="/b">no</a></ul></nav><div class="cookie-notice">{LONG}</div>
<article><h1>Title &amp; more</h1><p><b>First  line.<br><p>{LONG}<p>A.</p><div class="ad">{LONG}</div><p>5 &lt; 6&nbsp;&#x1F600;
 <a href="x">link</a></p><form>no<input value="no"></form><p>End</article><section id="comments"><p>{LONG}</p></section>
<aside>{LONG}</aside><footer>&copy; no</footer>"""


def test_keeps_the_article_only():
    assert main_text(PAGE, TREE).split("\n") == ["Title & more", "First line.", LONG, "A.", "5 < 6 😀 link", "End"]


def test_page_without_marked_article():
    menu = "".join(f'<div><a href="/{i}">Menu item</a></div>' for i in range(5))
    assert main_text(f"<div>{menu}</div><div><p>{LONG}</p><p>{LONG}</p></div>{menu}", TREE) == f"{LONG}\n{LONG}"


def test_head_without_end_tag():
    assert main_text(f"<head><title>T</title><meta charset=utf-8><article><p>{LONG}</article>", TREE) == LONG


def test_names_of_elements_around_the_article():
    for name in ("content-sidebar-wrap", "right-sidebar", "has-menu"):
        for inner in (f"<main><p>{LONG}</p></main>", f"<article><p>{LONG}</p></article>", f'<main><div class="{name}"><article><p>{LONG}</p></article></div></main>'):
            page = f'<div class="{name}">{inner}<div class="sidebar"><p>{LONG}</p></div></div><div id="comments"><article><p>{LONG}</p></article></div>'
            assert main_text(page, TREE) == LONG, page
    assert main_text(f'<div class="has-menu"><main><p>{LONG}</p></main></div>', TREE) == LONG
    assert main_text(f"<p>{LONG}</p><aside><article><p>no</p></article></aside>", TREE) == LONG


def test_articles_with_links():
    title, menu = "A title of six short words", '<div><a href="/">A menu entry of five</a></div>' * 2
    some = f'{LONG} <a href="/x">With five words in links</a>'
    most = 'See <a href="/x">the long list of works</a> and <a href="/y">the notes on them</a> for more about the whole matter'
    listed = '<ul><li><a href="/a">First of the works</a><li><a href="/b">Second</a></ul>'
    plain = lambda html: re.sub(r"<[^>]+>", "", html)
    body = f"<h1>{title}</h1><p>{some}</p><p>{LONG}</p><p>{most}</p><p>{LONG}</p>"
    want = [title, plain(some), LONG, plain(most), LONG]
    assert main_text(f"{menu}<div>{body}</div>{menu}", TREE).split("\n") == want
    assert main_text(f"<nav>{menu}</nav><article>{body}{listed}<p>{some}<p>End.</article>{menu}", TREE).split("\n") == [*want, "First of the works", "Second", plain(some), "End."]


def test_odd_pages_and_columns(spark):
    rows = [(1, None, "old"), (2, "", "old"), (3, "plain", "old"), (4, "<p", "old"), (5, "<p>" + "word " * 100_000, "old"), (5, "<article>x</article></article>", "")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, html string, text string"))
    assert got.columns == ["page_id", "text"]
    assert sorted(map(tuple, got.collect())) == [(1, ""), (2, ""), (3, "plain"), (4, ""), (5, ("word " * 100_000).strip()), (5, "x")]
    assert extract_main_text(spark.createDataFrame([], "html string")).count() == 0


def test_sample_pages_give_their_articles(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    got = {row["page_id"]: row["text"] for row in extract_main_text(pages).collect()}
    for row in pages.where("html is not null").collect():
        article = re.search(r"<article>(.*)</article>", row["html"], re.S)[1]
        blocks = (entities.unescape(re.sub(r"<[^>]+>", " ", part)).split() for part in re.split(r"</?(?:p|h1)>", article))
        assert got[row["page_id"]] == "\n".join(" ".join(words) for words in blocks if words)


def test_every_block_of_a_marked_article_stays():
    sizes = [(1, 0), (1, 1), (2, 0), (5, 0), (5, 5), (9, 3), (12, 12), (14, 0), (30, 3), (45, 0), (45, 5), (100, 40)]
    for around in [(0, 0.0), *((words, linked / words) for words, linked in sizes)]:
        for after in [(0, 0.0), *((words, linked / words) for words, linked in sizes)]:
            for words, linked in sizes:
                assert is_main(TREE, (*around, words, linked / words, *after, INSIDE)), (around, words, linked, after)


def test_parts_of_an_article_that_look_like_something_else():
    # Made-up sections: the first ones belong to the article, the others are beside it.
    page = f"""<article><header><h1>Title</h1></header><section id="related-work"><h2>Related work</h2><p>{LONG} <a href="/a">See</a></p><p>So it is.</p></section>
      <p>Let <math><mi>x</mi><annotation>no</annotation></math> be one.</p><section id="comments"><p>{LONG}</p></section><div class="related-posts">{LONG}</div></article>"""
    assert main_text(page, TREE).split("\n") == ["Title", "Related work", f"{LONG} See", "So it is.", "Let x be one."]
