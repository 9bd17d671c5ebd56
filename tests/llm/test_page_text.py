"""Main text of small pages, and line alignment against the textbook table."""

import random
import time

import pytest

from paddock.llm import page_text

SCHEMA = "page_id long, url string, html string, text string, lines string, n int"


def texts(spark, pages):
    rows = page_text.extract(spark.createDataFrame([(i, u, h, "t", "l", 0) for i, u, h in pages], SCHEMA)).collect()
    assert len(rows) == len(pages)
    return {r.page_id: r.text for r in rows}


def test_marked_article(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Menu</a></nav><div class="ad">Buy</div>
        <article><h1>Head &amp; line</h1><p>One  <b>bold</b>\n text<br>next &lt;p&gt;<p>Two &#233;</p><script>var a="</p>";</script>
        <form>Sign up</form><section class="comments"><p>Nice post</p></section></article><footer>&copy; x</footer></body></html>"""
    assert texts(spark, [(1, "http://a.org/1", page), (2, "http://a.org/2", None), (3, None, "")]) == {
        1: "Head & line\nOne bold text next <p>\nTwo é", 2: "", 3: ""}


def test_lines_of_near_pages_are_deleted(spark):
    page = lambda own: f"<div>Site name</div><div>All rights reserved</div><div>{own}</div><div>{own} more</div><div>Imprint</div>"
    found = texts(spark, [(i, f"http://a.org/p/{i}", page(f"Story {i}")) for i in range(6)] + [(9, "http://b.org/", page("Story 9"))])
    assert all(found[i] == f"Story {i}\nStory {i} more" for i in range(6))
    assert found[9].startswith("Site name")  # no other page of its host


def test_copies_and_odd_markup(spark):
    same = "<p>Only text</p><p>And more</p>"
    found = texts(spark, [(1, "http://a.org/1", same), (2, "http://a.org/1", same), (3, "x", "<p>broken <b>mark <div"), (4, "y", "<" * 5000)])
    assert found[1] == found[2] == "Only text\nAnd more" and found[3].startswith("broken mark")


@pytest.mark.parametrize("page,text", [
    ("<div class=it's>kept</div> and <i title='a>b'>this</i>", "kept\nand this"),
    ("a <a href=x?q=\"1>link</a> b < c, d <= e", "a link b < c, d <= e"),
    ("one<!-->two<!-- x --!>three<?x?>four</ >five<!doctype html>", "onetwothreefourfive"),
    ("<p>last words<p class=\"open", "last words"),
    ("<p>last words</p><script>if (a</script >after", "last words\nafter"),
    ("end <b", "end")])
def test_markup_is_read_as_browsers_do(page, text):
    assert "\n".join(page_text.blocks(page)[1]) == text


@pytest.mark.parametrize("piece", ["<a b c ", "<a b='", '<a b="x" ', "<b>", "</b>", "<div>", "<b></i>", "<!-", "<", "<script>", "<p class=", "</", "<!--"])
def test_long_broken_pages_take_linear_time(piece):
    began = time.monotonic()
    page_text.blocks("<p>begin</p>" + piece * (1_000_000 // len(piece)))
    assert time.monotonic() - began < 20


def test_short_page_under_a_long_template(spark):
    page = lambda own: "".join(f"<div>Template {i}</div>" for i in range(20)) + f"<div>{own}</div>"
    assert texts(spark, [(i, f"http://a.org/{i}", page(f"Story {i}")) for i in range(3)]) == {i: f"Story {i}" for i in range(3)}


def test_table_of_pages(spark, tmp_path):
    rows = [(1, "http://a.org/1", "<article>Été &amp; 😀</article>"), (2, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, page_text.run_page_texts(spark, str(tmp_path)).collect())) == [(1, "http://a.org/1", "Été & 😀", 7), (2, None, "", 0)]


def test_empty_table(spark):
    assert page_text.extract(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_common_lines(seed):
    pick = random.Random(seed)
    a, b = (pick.choices(range(6), k=pick.randint(0, 40)) for _ in "ab")
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    found = page_text.common_lines(a, b)
    rest = iter(b)
    assert len(found) == table[-1][-1] and all(a[i] in rest for i in found)


def test_pages_with_and_without_a_marked_article_are_compared(spark):
    page = lambda own: f"<div>Site name</div>{own}<div>Imprint</div>"
    assert texts(spark, [(1, "http://a.org/1", page("<article><p>Marked story</p></article>")), (2, "http://a.org/2", page("<p>Open story</p>"))]) == {
        1: "Marked story", 2: "Open story"}
