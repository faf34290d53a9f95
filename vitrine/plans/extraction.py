"""Jobs over the stored listing pages: card extraction, landing and the frontier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import cards
from vitrine.sources import raw_json
from vitrine.sources.tables import read_table
from vitrine.session import new_run_dir


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_pages")


def cards_article(spark: SparkSession, root: str) -> DataFrame:
    return cards.cards_article(_pages(spark, root))


def cards_grid(spark: SparkSession, root: str) -> DataFrame:
    return cards.cards_grid(_pages(spark, root))


def cards_legacy(spark: SparkSession, root: str) -> DataFrame:
    return cards.cards_legacy(_pages(spark, root))


def price_carry_forward(spark: SparkSession, root: str) -> DataFrame:
    return cards.price_carry_forward(cards.cards_article(_pages(spark, root)))


def empty_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    return cards.empty_listing_pages(_pages(spark, root))


def crawl_frontier(spark: SparkSession, root: str) -> DataFrame:
    return cards.crawl_frontier(_pages(spark, root))


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Each day's planned listing pages with what became of them."""
    return cards.crawl_coverage(_pages(spark, root))


def site_adapter(spark: SparkSession, root: str) -> DataFrame:
    """Raw listings produced by the registered shop adapters from the stored pages."""
    return cards.raw_listings_from_pages(_pages(spark, root))


def extract_listing_cards(spark: SparkSession, root: str) -> DataFrame:
    """Extract every card of both shops and land them as raw JSON by site and day;
    returns the landed records as read back, with their landing path."""
    landing = new_run_dir(spark, "rawzone") + "/rawzone"
    raw_json.land_listings(cards.raw_listings_from_pages(_pages(spark, root)), landing)
    return raw_json.read_landed(spark, landing)
