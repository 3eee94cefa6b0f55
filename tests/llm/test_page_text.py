"""Articles read through the wrappers of their templates; all pages are made up for the tests."""

import pytest

from ledgerline.llm import page_text

WORDS = "long text of one page that differs from all others"


def texts(spark, htmls):
    pages = spark.createDataFrame(
        [(i, "https://a.example/x", h) for i, h in enumerate(htmls)], "page_id long, url string, html string"
    )
    return [r.text for r in page_text.extract_text(pages).orderBy("page_id").collect()]


@pytest.mark.parametrize(
    "page",
    [
        "<div><h1>Title {0}</h1><div><p>{1} {0}</div></div>",
        "<main><h1>Title {0}</h1><article><p>{1} {0}</article></main>",
        "<h1>Title {0}</h1><div><p>{1} {0}</div><section>See also {0}</section>",
        "<div class=content><h1>Title {0}</h1><section class='related-work'><p>{1} {0}</section></div>",
        "<article><h1>Title {0}</h1><p class=advert>Buy {0}!<p>{1} {0}</article>",
        "<article class=post><header class='entry-header'><h1>Title {0}</h1></header><p>{1} {0}</article>",
    ],
)
def test_article_has_its_title_and_whole_text(spark, page):
    got = texts(spark, ["<body><nav>Menu</nav>" + page.format(i, WORDS) for i in range(4)])
    assert got == [f"Title {i}\n{WORDS} {i}" for i in range(4)]


SITE = (
    "<body><div><h1>The Daily Example</h1><div><p>{1} {0}</div><p>Written by {0}</div>"
    "<section>A word about this site, which is the same on each of its pages and {2} long</section>"
)


def test_constant_text_of_a_site_is_told_from_the_article(spark):
    pages = [SITE.format(i, WORDS, "very " * 20) for i in range(4)]
    want = [f"{WORDS} {i}" for i in range(4)]
    assert texts(spark, pages) == want
    # without a wrapper, nothing tells that the longest text belongs to the site
    alone = [page_text.article(page_text.page_frame(page)[1], "") for page in pages]
    assert all("about this site" in text for text in alone)


def test_page_of_a_rare_template_keeps_its_article(spark):
    common = "<body><div class=text><p>{1} {0}</div>"
    rare = "<body><div class=by>By {0}</div><section><h1>Rare {0}</h1><p>{1} {0}</section>"
    got = texts(spark, [(rare if i == 7 else common).format(i, WORDS) for i in range(20)])
    assert got[7] == f"Rare 7\n{WORDS} 7" and got[8] == f"{WORDS} 8"


def test_wrapper_covers_both_pages():
    wrapper = None
    for i, extra in enumerate(["", "<p>a<p>b", ""]):
        page = f"<body><h2>Site</h2><div>{i}</div>{extra}<section>{WORDS * 3} {i}</section>"
        tokens = [page_text.with_digest(part) for part in page_text.page_frame(page)[1]]
        wrapper = page_text.align(wrapper, tokens) if wrapper else tokens
    site, optional = wrapper[1], [token for token in wrapper if token.startswith("[")]
    assert site.startswith("#h2!")  # the same on all pages
    assert len(optional) == 1 and optional[0].startswith("[(#p)+=") and "#main" in wrapper


def test_wrappers_meet_in_several_levels(spark, monkeypatch):
    monkeypatch.setattr(page_text, "FAN_IN", 2)
    rows = [("a.example", SITE.format(i, WORDS, "so")) for i in range(24)]
    pages = spark.createDataFrame(rows, "host string, html string").repartition(7)
    found = page_text.infer_wrappers(pages).collect()
    *frame, site = found[0].tokens.split("\n")
    assert len(found) == 1 and frame == ["<body>", "#main h1", "<section>"] and site.startswith("#!")


def test_odd_pages_have_defined_texts(spark):
    page = f"<body><div><h1>Same</h1><div><p>{WORDS}</div></div>"
    got = texts(spark, [page, page, None, "", "<nav>Menu</nav>", "plain words", "<p", "</div></p>x"])
    assert got[0] == got[1] == f"Same\n{WORDS}"
    assert got[2:] == ["", "", "", "plain words", "<p", "x"]
    empty = spark.createDataFrame([], "page_id long, url string, html string, host int, text int")
    assert page_text.extract_text(empty).columns == ["page_id", "url", "text", "n_chars"]
    assert page_text.extract_text(empty).count() == 0
