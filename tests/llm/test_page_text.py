"""Main text of web pages.  All pages and their wording are made up for the tests."""

from __future__ import annotations

import time

import pytest

from tickerpulse.llm import page_templates as PT

PAGES = "page_id int, url string, html string, host string, slots int, token int, _host int"
ARTICLE = "<h1>Title {0}</h1><p>Words of article {0}, which are its own.</p><p>More of number {0}, to be long enough.</p>"
TEXT = "Title {0}\nWords of article {0}, which are its own.\nMore of number {0}, to be long enough."


def texts(spark, bodies: list[str | None], url: str = "https://news.example/{}") -> list[str]:
    rows = [(i, url.format(i), body, None, 1, 2, 3) for i, body in enumerate(bodies)]
    found = PT.main_text(spark.createDataFrame(rows, PAGES)).select("page_id", "main_text").collect()
    return [r.main_text for r in sorted(found, key=lambda r: r.page_id)]


@pytest.mark.parametrize("pages, having", [(9, 9), (10, 10), (20, 16), (3, 3)])
def test_fixed_line_of_a_host_goes_whatever_its_size(spark, pages, having):
    fixed = "<p>Read all our stories on paper.</p>"
    bodies = [f"<body><div class=a>{ARTICLE.format(i)}{fixed if i < having else ''}</div></body>" for i in range(pages)]
    assert texts(spark, bodies) == [TEXT.format(i) for i in range(pages)]


def test_passages_that_few_pages_share_stay(spark):
    passage = "<p>A passage that two of the articles quote.</p>"
    bodies = [f"<article>{ARTICLE.format(i)}{passage if i < 2 else ''}</article>" for i in range(6)]
    want = [TEXT.format(i) + ("\nA passage that two of the articles quote." if i < 2 else "") for i in range(6)]
    assert texts(spark, bodies) == want


def test_copies_of_one_article_are_not_a_template(spark):
    bodies = [f"<article>{ARTICLE.format('one')}<p>Printed on day {i}.</p></article>" for i in range(5)]
    assert texts(spark, bodies) == [f"{TEXT.format('one')}\nPrinted on day {i}." for i in range(5)]


def test_phrase_out_of_the_template_order_is_the_article_s_own(spark):
    # Every page ends in "Terms.", "Contact."; one article has the word "Contact." in its first lines too.
    tail = "<p>Terms.</p><p>Contact.</p>"
    bodies = [f"<div>{ARTICLE.format(i)}{tail}</div>" for i in range(5)]
    bodies[3] = f"<div><h1>Title 3</h1><p>Contact.</p><p>{'Long text. ' * 9}</p>{tail}</div>"
    assert texts(spark, bodies)[3] == "Title 3\nContact.\n" + ("Long text. " * 9).strip()


@pytest.mark.parametrize("layout", [
    "<html class='menu'><body class='has-sidebar'><main id='nav'><article class='post comments-open'>{}<div class=share>no</div></article></main>",
    "<div class='top has-sidebar'><div class='nav'>Home</div>{}<div class='sidebar'>Other news</div></div>",
    "<div class='header-fixed no-ads'><ul class=menu><li>Home</ul>{}</div><footer>Imprint</footer>",
    "<form action='/'><header><h2>The Site</h2></header>{}<input name=state><footer>Imprint</footer></form>",
    "<div class='widget-page'><article>{}</article></div>",
    "<div id=text>{}</div><section class='comments'><article><p>" + "A reader's comment. " * 40 + "</article></section>",
    "<div id=text>{}</div><section class='reader-comments'><p>" + "A reader's comment. " * 40 + "</section>",
    "<head><title>T</title><div>{}</div><script>var t = '</p>';</script><div class='cookie-notice'>Agree?</div>",
    "<article>{}<!-- <p>hidden</p> --><aside>Box</aside><form>Write to us</form></article>",
    "<div class=x title='a > b'>{}</div><style>p {{ }}</style>",
])
def test_common_layouts_keep_their_article(spark, layout):
    for pages in (1, 12):
        assert texts(spark, [layout.format(ARTICLE.format(i)) for i in range(pages)]) == [TEXT.format(i) for i in range(pages)]


def test_pages_without_an_article_are_empty(spark):
    bodies = [None, "", "<nav>Home</nav><form>Search</form><div class=ad>Buy</div>", "<!-- never closed", "<script>never closed", "a &amp;\n\tb&nbsp;c"]
    assert texts(spark, bodies) == ["", "", "", "", "", "a & b c"]
    assert texts(spark, []) == []


def test_null_urls_and_repeated_rows(spark):
    rows = [(1, None, f"<p>{ARTICLE.format(1)}", None, 1, 2, 3)] * 2 + [(None, None, None, None, 1, 2, 3)]
    found = PT.main_text(spark.createDataFrame(rows, PAGES))
    assert sorted(r.main_text for r in found.collect()) == ["", TEXT.format(1), TEXT.format(1)]
    assert found.columns == ["page_id", "url", "html", "host", "slots", "token", "_host", "main_text"]


@pytest.mark.parametrize("page", [
    "<div>x" * 20_000, "if a <b and " * 100_000, "<a \">\"" * 50_000 + "\"", "<!-- " * 50_000, "<script " * 50_000, "<title>x" * 50_000,
    "<div>" * 30_000 + "</section>" * 30_000, "<div class=nav>x" * 20_000, "<" * 200_000, "<p>word</p>" * 50_000,
])
def test_odd_pages_take_time_in_proportion_to_their_length(page):
    started = time.process_time()
    PT.page_tokens(page)
    PT.fill_of_main_slot(page, set(), {})
    assert time.process_time() - started < 2


def test_longest_part_in_order():
    assert PT.in_order([]) == set()
    assert PT.in_order([5, 1, 2, 9, 3, 4]) == {1, 2, 4, 5}
