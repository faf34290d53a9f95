"""Card extraction: golden cards, layout rules and whole-table cross-checks."""

import datetime as dt

from pyspark.sql import Row

from tests.conftest import data_dir
from tests.frames import assert_same, duck
from vitrine.functions import html_cards as H
from vitrine.operators import cards
from vitrine.plans import extraction
from vitrine.plans.extraction_sql import CRAWL_FRONTIER_SQL

ARTICLE = """<article class="x productCard"><a class="productLink" href="/p/1">
  <span class="nameCard"> Memória <b>XPG</b> 8GB </span></a>
  <span class="priceCard">R$&nbsp;199,90</span></article>"""
GRID = '<div class="MuiGrid-item"><a href="/p/1"><h2>Memória XPG 8GB</h2><div>R$ 199,90</div></a></div>'


def test_article_card_golden():
    assert H.extract(ARTICLE, "article") == [(1, "Memória XPG 8GB", "\xa0199.90", "https://www.kabum.example/p/1")]


def test_article_card_without_name_or_href_keeps_row():
    html = '<article class="productCard"><a class="productLink"></a><span class="priceCard">R$ ----</span></article>'
    assert H.extract(html, "article") == [(1, None, " ----", None)]


def test_grid_rules():
    assert H.extract(GRID, "grid") == [(1, "Memória XPG 8GB", "199.90", "/p/1")]
    nested = '<div class="MuiGrid-item">' + GRID + "</div>"
    assert [r[0] for r in H.extract(nested, "grid")] == [1, 2]
    no_heading = '<div class="MuiGrid-item"><a href="/x"><div>R$ 1,00</div></a></div>' + GRID
    assert H.extract(no_heading, "grid") == [(2, "Memória XPG 8GB", "199.90", "/p/1")]
    no_href = '<div class="MuiGrid-item"><a><h2>A &amp; B</h2><div>12x R$&nbsp;50,00</div></a></div>'
    assert H.extract(no_href, "grid") == [(1, "A & B", "1250.00", "Não encontrado")]


def test_legacy_layout():
    card = ('<div id="main-content"><div><div class="p-[3px] rounded-4 group bg-white card-shadow hover:shadow-lg">'
            '<a class="productLink" href="/produto/9"><img class="imageCard" title="Placa &quot;X&quot;"></a>'
            '<span class="priceCard">R$ 1.299,90</span></div>'
            '<div class="p-[3px] rounded-4 group bg-white card-shadow">ignored</div></div></div>')
    assert H.extract(card, "legacy") == [(1, 'Placa "X"', "129990", "/produto/9")]
    assert H.extract(card.replace('id="main-content"', 'id="other"'), "legacy") == []


def test_unclosed_tags_and_none():
    assert H.extract(None, "article") == []
    html = "<div><br><p>open" + ARTICLE.replace("</article>", "<br></article>")
    assert len(H.extract(html, "article")) == 1


def _pages(spark, rows):
    return spark.createDataFrame(
        [Row(page_id=i, site=s, category="memoria-ram", page_no=1, data_collect=dt.date(2026, 6, 1),
             fetched_at=dt.datetime(2026, 6, 1), url="u", html=h) for i, (s, h) in enumerate(rows, start=1)],
        "page_id bigint, site string, category string, page_no int, data_collect date, fetched_at timestamp, url string, html string",
    )


def test_price_carry_forward_golden(spark):
    def card(price):
        span = f'<span class="priceCard">{price}</span>' if price else ""
        return f'<article class="productCard"><span class="nameCard">x</span>{span}</article>'
    html = "".join(card(p) for p in [None, "R$ 10,00", None, "R$ ----", None])
    out = cards.price_carry_forward(cards.cards_article(_pages(spark, [("kabum", html)]))).orderBy("card_pos").collect()
    assert [None if r.price is None else float(r.price) for r in out] == [0.0, 10.0, 10.0, None, None]
    assert [r.carried for r in out] == [True, False, True, False, True]


def test_empty_pages(spark):
    pages = _pages(spark, [("kabum", ARTICLE), ("kabum", "<html>challenge</html>"), ("pichau", None),
                           ("pichau", "  \n "), ("pichau", GRID)])
    got = {(r.page_id, r.reason) for r in cards.empty_listing_pages(pages).collect()}
    assert got == {(2, "no_cards"), (3, "no_html"), (4, "no_html")}


def test_article_cards_cover_every_card_on_stored_pages(spark):
    """Every productCard article of the stored kabum pages yields exactly one row."""
    root = data_dir("sf0.01")
    con = duck(root)
    expected = con.execute(
        "SELECT coalesce(sum(len(regexp_extract_all(html, '<article class=\"[^\"]*productCard'))), 0) "
        "FROM listing_pages WHERE site = 'kabum'"
    ).fetchone()[0]
    got = extraction.cards_article(spark, root)
    assert got.count() == expected
    assert got.select("page_id", "card_pos").distinct().count() == expected


def test_crawl_frontier_matches_reference_sql(spark):
    for sf in ("sf0.01", "odd"):
        root = data_dir(sf)
        assert_same(extraction.crawl_frontier(spark, root), duck(root), CRAWL_FRONTIER_SQL)
