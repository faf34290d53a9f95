"""Product cards out of stored listing pages, and the crawl frontier.

Pages are independent, so card extraction is a ``mapInPandas`` over the page
table: Spark splits the pages across tasks and each task parses its own pages
with the per-page helper. Only the columns the parser needs cross into Python,
and the page filter (shop, non-NULL html) runs in the JVM before that.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from vitrine.functions import html_cards
from vitrine.functions.prices import PRICE_TYPE
from vitrine.operators.clean import PRODUCT_CATEGORIES
from vitrine.session import ensure_checkpoint_dir

CARD_SCHEMA = (
    "page_id bigint, card_pos int, data_collect date, category string, "
    "name string, price_text string, link string"
)
_PAGE_COLUMNS = ["page_id", "data_collect", "category", "html"]


def _extractor(layout: str):
    def run(batches):
        for pdf in batches:
            rows = []
            for page_id, day, category, html in pdf.itertuples(index=False, name=None):
                for pos, name, price, link in html_cards.extract(html, layout):
                    rows.append((page_id, pos, day, category, name, price, link))
            yield pd.DataFrame(rows, columns=["page_id", "card_pos", "data_collect", "category",
                                              "name", "price_text", "link"])
    return run


def extract_cards(pages: DataFrame, site: str, layout: str) -> DataFrame:
    """One row per card of ``site``'s pages in ``layout`` (article, grid or legacy)."""
    chosen = pages.where((F.col("site") == site) & F.col("html").isNotNull()).select(*_PAGE_COLUMNS)
    return chosen.mapInPandas(_extractor(layout), CARD_SCHEMA)


def cards_article(pages: DataFrame) -> DataFrame:
    return extract_cards(pages, "kabum", "article")


def cards_grid(pages: DataFrame) -> DataFrame:
    return extract_cards(pages, "pichau", "grid")


def cards_legacy(pages: DataFrame) -> DataFrame:
    return extract_cards(pages, "kabum", "legacy")


def price_carry_forward(article_cards: DataFrame) -> DataFrame:
    """A card without a price takes the previous priced card's price text on its page,
    or '0' when none precedes it; the text is then read as decimal(12,2).

    The window is per page, so each window partition is one page's cards.
    """
    upto = Window.partitionBy("page_id").orderBy("card_pos").rowsBetween(Window.unboundedPreceding, 0)
    carried_text = F.coalesce(F.last("price_text", ignorenulls=True).over(upto), F.lit("0"))
    return article_cards.select(
        "page_id", "card_pos",
        carried_text.alias("price_text"),
        F.col("price_text").isNull().alias("carried"),
    ).withColumn("price", F.regexp_replace("price_text", r"[^0-9.]", "").try_cast(PRICE_TYPE))


_card_count = F.pandas_udf(
    lambda html, site: pd.Series([html_cards.card_count(h, s) for h, s in zip(html, site)], dtype="int32"),
    IntegerType(),
)


def empty_listing_pages(pages: DataFrame) -> DataFrame:
    """Fetches that yield no card in their shop's layouts: ``no_html`` for a missing or
    blank page, ``no_cards`` otherwise. Each fetch is judged on its own."""
    blank = F.col("html").isNull() | (F.regexp_replace("html", r"(?U)\s", "") == "")
    counted = pages.select(
        "page_id", "site", "category", "page_no", "data_collect", "url",
        F.when(blank, F.lit("no_html")).alias("blank_reason"),
        F.when(~blank, _card_count(F.col("html"), F.col("site"))).alias("cards"),
    )
    return counted.where(F.col("blank_reason").isNotNull() | (F.col("cards") == 0)).select(
        "page_id", "site", "category", "page_no", "data_collect", "url",
        F.coalesce(F.col("blank_reason"), F.lit("no_cards")).alias("reason"),
    )


@dataclass(frozen=True)
class SiteAdapter:
    """How to crawl and read one shop: its URL builder and card extractors.

    ``slugs`` maps a category (compared ignoring case) to the shop's URL slug;
    other categories get ``default_slug``. ``layouts`` lists (layout, price rule)
    pairs whose cards become raw listings; the price rule turns the card's price
    text into the raw listing's value text. A new shop brings its own layout as a function
    (see ``html_cards.extract_all``), so none has to be added to the library.
    """

    site: str
    host: str
    pages: int
    url_template: str          # format string with {host}, {slug}, {page}
    slugs: dict
    default_slug: str
    layouts: tuple = field(default_factory=tuple)

    def frontier(self, categories: DataFrame, *keep: str) -> DataFrame:
        """The shop's listing pages for each row of ``categories``, whose columns ``keep`` stay."""
        lowered = F.lower(F.col("category"))
        slug = F.lit(self.default_slug)
        for cat, s in reversed(list(self.slugs.items())):
            slug = F.when(lowered == cat, F.lit(s)).otherwise(slug)
        head, tail = self.url_template.split("{page}")
        head = head.replace("{host}", self.host)
        before, after = head.split("{slug}")
        page = F.explode(F.sequence(F.lit(1), F.lit(self.pages))).alias("page_no")
        return categories.select(*keep, F.lit(self.site).alias("site"), "category", slug.alias("slug"), page).select(
            *keep, "site", "category", F.col("page_no").cast(IntegerType()).alias("page_no"),
            F.concat(F.lit(before), F.col("slug"), F.lit(after), F.col("page_no").cast("string"), F.lit(tail)).alias("url"),
        )


# The two shops. URL templates and slugs are those the shops' listing pages use.
KABUM = SiteAdapter(
    site="kabum",
    host="https://www.kabum.example",
    pages=5,
    url_template="{host}/hardware/{slug}?page_number={page}&page_size=100&facet_filters=&sort=most_searched",
    slugs={"placas-mae": "placas-mae", "placa-de-video-vga": "placa-de-video-vga", "processadores": "processadores"},
    default_slug="memoria-ram",
    layouts=(("article", "as_is"), ("legacy", "centavos")),
)
PICHAU = SiteAdapter(
    site="pichau",
    host="https://www.pichau.example",
    pages=3,
    url_template="{host}/hardware/{slug}?page={page}",
    slugs={"placas-mae": "placa-m-e", "placa-de-video-vga": "placa-de-video", "processadores": "processadores"},
    default_slug="memorias",
    layouts=(("grid", "as_is"),),
)
SITE_ADAPTERS = (KABUM, PICHAU)


def crawl_frontier(pages: DataFrame, adapters=SITE_ADAPTERS) -> DataFrame:
    """Listing-page URLs to fetch per shop, category (as stored) and page number."""
    categories = pages.select("category").distinct()
    out = None
    for adapter in adapters:
        f = adapter.frontier(categories)
        out = f if out is None else out.unionByName(f)
    return out


def _reais(digits):
    """Centavos without a separator as reais with a decimal point."""
    padded = F.when(F.length(digits).between(1, 2), F.lpad(digits, 3, "0")).otherwise(digits)
    return F.regexp_replace(padded, r"^(\d+)(\d\d)$", "$1.$2")


def _adapter_cards(pages: DataFrame, adapter: SiteAdapter) -> DataFrame:
    """The shop's cards in all of its layouts; each page is parsed once."""
    layouts = [layout for layout, _ in adapter.layouts]

    def run(batches):
        for pdf in batches:
            rows = [(page_id, day, category, *card) for page_id, day, category, html in pdf.itertuples(index=False, name=None)
                    for card in html_cards.extract_all(html, layouts)]
            yield pd.DataFrame(rows, columns=["page_id", "data_collect", "category", "layout", "card_pos", "name", "price_text", "link"])

    chosen = pages.where((F.col("site") == adapter.site) & F.col("html").isNotNull()).select(*_PAGE_COLUMNS)
    return chosen.mapInPandas(run, f"{CARD_SCHEMA}, layout int")


def card_function(adapter: SiteAdapter):
    """The shop's extractors as a table function: once registered, SQL joins pages with it by
    ``LATERAL name(html)`` and gets a row for each card."""
    layouts = [layout for layout, _ in adapter.layouts]

    class Cards:
        def eval(self, html: str):
            yield from html_cards.extract_all(html, layouts)

    return F.udtf(Cards, returnType="layout int, card_pos int, name string, price_text string, link string")


def raw_listings_from_pages(pages: DataFrame, adapters=SITE_ADAPTERS) -> DataFrame:
    """Raw listings in the shared schema (site, data_collect, page_id, card_pos,
    category, name, value, link) from every adapter's layouts.

    Prices are in reais and links absolute, whatever the layout. Of several fetches of a
    page on one day the last with cards counts.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    found = []
    for adapter in adapters:
        price, link = F.col("price_text"), F.col("link")
        in_centavos = F.col("layout").isin([k for k, (_, rule) in enumerate(adapter.layouts) if rule == "centavos"])
        found.append(_adapter_cards(pages, adapter).select(
            F.lit(adapter.site).alias("site"), "data_collect", "page_id", "card_pos", "category", "name",
            F.when(in_centavos, _reais(price)).otherwise(price).alias("value"),
            F.when(link.startswith("/"), F.concat(F.lit(adapter.host), link)).otherwise(link).alias("link"),
        ))
    cards = reduce(DataFrame.unionByName, found).checkpoint()
    fetches = pages.join(cards.select("page_id").distinct(), "page_id", "left_semi")
    last = fetches.groupBy("site", "category", "page_no", "data_collect").agg(F.max(F.struct("fetched_at", "page_id")).alias("last"))
    return cards.join(last.select("last.page_id"), "page_id", "left_semi").select(*cards.columns)


def crawl_coverage(pages: DataFrame, adapters=SITE_ADAPTERS) -> DataFrame:
    """What became of every page that a day's crawl had to fetch: ``fetched``, ``failed`` or ``missing``.

    The plan holds each shop's pages of the product categories, for every day in ``pages``.
    A fetch succeeded if it has cards; ``page_id`` names the last such one of the day.
    """
    days = pages.select("data_collect").distinct()
    planned = days.select("data_collect", F.explode(F.array(*map(F.lit, PRODUCT_CATEGORIES))).alias("category"))
    plan = reduce(DataFrame.unionByName, [adapter.frontier(planned, "data_collect") for adapter in adapters])
    has_cards = F.coalesce(_card_count("html", "site"), F.lit(0)) > 0
    fetches = pages.select("data_collect", "url", "fetched_at", "page_id", has_cards.alias("good")).groupBy("data_collect", "url").agg(
        F.count("*").alias("fetches"), F.max(F.when(F.col("good"), F.struct("fetched_at", "page_id"))).alias("last"))
    status = F.when(F.col("fetches").isNull(), "missing").when(F.col("last").isNull(), "failed").otherwise("fetched")
    return plan.join(fetches, ["data_collect", "url"], "left").select(
        "data_collect", "site", "category", "page_no", "url", F.coalesce("fetches", F.lit(0)).alias("fetches"), status.alias("status"), "last.page_id")
