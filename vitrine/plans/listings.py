"""Jobs over the landed raw listings: cleaning, silver tables, dimensions, facts,
keys and price analytics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import analytics, clean, dimensions, facts, keys, products, silver
from vitrine.sources.tables import read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_listings")


def _brands(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "brand_marks")


def clean_raw_listings(spark: SparkSession, root: str) -> DataFrame:
    """Typed and tagged raw listings of the known shops."""
    return clean.clean_raw_listings(_raw(spark, root))


def quarantine_raw_listings(spark: SparkSession, root: str) -> DataFrame:
    """Raw listings that reach no product table, with the reason."""
    return clean.quarantine_raw_listings(_raw(spark, root))


def silver_memory(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_table(_raw(spark, root), silver.MEMORY)


def silver_processors(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_table(_raw(spark, root), silver.PROCESSOR)


def silver_video_cards(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_table(_raw(spark, root), silver.VIDEO_CARD)


def silver_motherboards(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_table(_raw(spark, root), silver.MOTHERBOARD)


def processor_extended_specs(spark: SparkSession, root: str) -> DataFrame:
    return silver.processor_extended_specs(_raw(spark, root))


def video_card_bus_width(spark: SparkSession, root: str) -> DataFrame:
    return silver.video_card_bus_width(_raw(spark, root))


def brand_dimension(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.brand_dimension(_raw(spark, root))


def category_dimension(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.category_dimension(_raw(spark, root))


def preview_silver(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    acc = clean.accepted_listings(raw)
    return analytics.preview({t.label: silver.parse_product(acc, t) for t in silver.PRODUCT_TABLES})


def _fact(spark: SparkSession, root: str, table: silver.ProductTable) -> DataFrame:
    return facts.build_facts(silver.silver_table(_raw(spark, root), table), _brands(spark, root), table)


def fact_memory(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root, silver.MEMORY)


def fact_processor(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root, silver.PROCESSOR)


def fact_video_card(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root, silver.VIDEO_CARD)


def fact_motherboard(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root, silver.MOTHERBOARD)


def unmatched_brand_rows(spark: SparkSession, root: str) -> DataFrame:
    return facts.unmatched_brands(silver.silver_brands(_raw(spark, root)), _brands(spark, root))


def site_key_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return facts.site_key_mismatches(clean.clean_raw_listings(_raw(spark, root)))


def assign_brand_keys(spark: SparkSession, root: str) -> DataFrame:
    names = silver.silver_brands(_raw(spark, root)).select("name_mark")
    return keys.assign_brand_keys(_brands(spark, root), names)


def assign_category_keys(spark: SparkSession, root: str) -> DataFrame:
    return keys.assign_category_keys(dimensions.category_dimension(_raw(spark, root)))


def assign_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    new_rows = fact_memory(spark, root)
    return keys.assign_fact_keys(new_rows, read_table(spark, root, "memory_facts"), "id_memory")


def price_history_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_history_daily(clean.clean_raw_listings(_raw(spark, root)))


def daily_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_price_changes(clean.clean_raw_listings(_raw(spark, root)))


def cheapest_site_by_title(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cheapest_site_by_title(clean.clean_raw_listings(_raw(spark, root)))


def brand_price_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.brand_price_summary(read_table(spark, root, "memory_facts"), _brands(spark, root))


def listing_lifespan(spark: SparkSession, root: str) -> DataFrame:
    return analytics.listing_lifespan(clean.clean_raw_listings(_raw(spark, root)))


def memory_price_per_gb(spark: SparkSession, root: str) -> DataFrame:
    return analytics.memory_price_per_gb(silver_memory(spark, root))


def category_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_daily_counts(clean.clean_raw_listings(_raw(spark, root)))


def approx_distinct_links_per_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_links_per_day(clean.clean_raw_listings(_raw(spark, root)))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_price_quantiles(clean.clean_raw_listings(_raw(spark, root)))


def price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose lowest daily price fell by more than a tenth below all earlier days."""
    return analytics.price_alerts(clean.clean_raw_listings(_raw(spark, root)))


def brand_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of listings and median price of every brand per category and day."""
    raw = _raw(spark, root)
    tables = [silver.silver_table(raw, t).select("data_collect", F.lit(name).alias("category"), "name_mark", "value")
              for t in silver.PRODUCT_TABLES for name, key in clean.PRODUCT_CATEGORIES.items() if key == t.category_key]
    return analytics.brand_share_daily(reduce(DataFrame.unionByName, tables))


def match_products_across_shops(spark: SparkSession, root: str) -> DataFrame:
    """For each kabum title the most similar pichau title with the same specifications."""
    return products.match_products_across_shops(clean_raw_listings(spark, root))


def cheapest_compatible_pc(spark: SparkSession, root: str) -> DataFrame:
    """Each day's cheapest set of parts that fit together, per socket and DDR generation."""
    return products.cheapest_compatible_pc(clean.accepted_listings(_raw(spark, root)))


def price_index_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily price index of each product category."""
    return analytics.price_index_daily(clean_raw_listings(spark, root))


def extraction_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Shops and categories that yield less than half of what they usually do."""
    return analytics.extraction_alerts(clean_raw_listings(spark, root))
