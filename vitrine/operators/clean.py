"""Typing, tagging and triage of landed raw listings.

A raw listing carries no site or day of its own: both come from the landing
path. Rows whose path names no known shop, or no day, or whose category feeds
no product table are set aside with a reason, so accepted plus quarantined
rows always equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.paths import day_from_path, day_text_from_path, site_from_path
from vitrine.functions.prices import price_by_site
from vitrine.functions.text import normalize_title

# The four product categories and their fixed warehouse category keys.
PRODUCT_CATEGORIES = {
    "memoria-ram": 1,
    "processadores": 2,
    "placa-de-video-vga": 3,
    "placas-mae": 4,
}

RAW_COLUMNS = ("source_path", "category", "name", "value", "link", "landed_at")


def tag_listings(raw: DataFrame) -> DataFrame:
    """Add site, collection day, normalised title and typed price to every raw row."""
    path = F.col("source_path")
    site = site_from_path(path)
    return raw.select(
        *RAW_COLUMNS,
        site.alias("site"),
        day_text_from_path(path).alias("day_text"),
        day_from_path(path).alias("data_collect"),
        normalize_title(F.col("name")).alias("title"),
        price_by_site(site, F.col("value")).alias("price"),
    )


def clean_raw_listings(raw: DataFrame) -> DataFrame:
    """Every raw row of a known shop, typed: site and day from the path, the shop's
    price rule applied, the title stripped and upper-cased. Repeats stay."""
    return tag_listings(raw).where(F.col("site").isNotNull()).select(
        "source_path", "site", "data_collect", "category", "title", "price", "link", "landed_at"
    )


def is_product_category(category):
    return category.isin(*PRODUCT_CATEGORIES)


def accepted_listings(raw: DataFrame) -> DataFrame:
    """Tagged rows that reach a product table: known shop, a day in the path and an
    exact product category."""
    return tag_listings(raw).where(
        F.col("site").isNotNull()
        & F.col("day_text").isNotNull()
        & is_product_category(F.col("category"))
    )


def quarantine_reason():
    return (
        F.when(F.col("site").isNull(), F.lit("unknown_site"))
        .when(F.col("day_text").isNull(), F.lit("no_date"))
        .when(
            F.col("category").isNull() | ~is_product_category(F.col("category")),
            F.lit("unknown_category"),
        )
    )


def quarantine_raw_listings(raw: DataFrame) -> DataFrame:
    """Raw rows that can reach no product table, each with its first failing reason:
    ``unknown_site``, ``no_date`` or ``unknown_category``."""
    path = F.col("source_path")
    tagged = raw.select(
        *RAW_COLUMNS,
        site_from_path(path).alias("site"),
        day_text_from_path(path).alias("day_text"),
    )
    return (
        tagged.withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select(*RAW_COLUMNS, "reason")
    )
