"""Warehouse fact rows: silver rows with category, site and brand keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.paths import SITE_KEYS, site_key_from_link
from vitrine.operators.silver import ProductTable

FACT_TAIL = ("value", "uri", "datacolect", "id_category_fk", "id_site_fk", "id_mark_fk")


def build_facts(silver: DataFrame, brands: DataFrame, table: ProductTable) -> DataFrame:
    """Silver rows joined to the brand dimension on the exact brand name.

    An inner join, as the warehouse load does: rows whose brand is unknown or
    NULL drop out (``unmatched_brands`` returns them). The join strategy is left
    to the planner: the dimension grows with the product range, so it is
    broadcast only when its measured size is under the broadcast threshold, and
    adaptive execution splits a skewed brand otherwise.
    """
    dim = brands.select("id_mark", "name_mark")
    joined = silver.join(dim, "name_mark", "inner")
    return joined.select(
        *table.fact_columns,
        "value",
        "uri",
        F.col("data_collect").alias("datacolect"),
        F.lit(table.category_key).cast("bigint").alias("id_category_fk"),
        site_key_from_link(F.col("uri")).alias("id_site_fk"),
        F.col("id_mark").alias("id_mark_fk"),
    )


def unmatched_brands(silver_brand_rows: DataFrame, brands: DataFrame) -> DataFrame:
    """Silver rows whose brand matches no dimension name (NULL brands included)."""
    known = brands.select("name_mark").where(F.col("name_mark").isNotNull()).distinct()
    return silver_brand_rows.join(known, "name_mark", "left_anti").select(
        "fact_table", "site", "data_collect", "name_mark", "uri", "value"
    )


def site_key_mismatches(clean: DataFrame) -> DataFrame:
    """Per (site, day, category): listings whose link-derived site key differs from
    the shop of their file, and how many of those have no link at all."""
    path_key = F.when(F.col("site") == "kabum", F.lit(SITE_KEYS["kabum"])).otherwise(F.lit(SITE_KEYS["pichau"]))
    mismatch = site_key_from_link(F.col("link")) != path_key
    return (
        clean.groupBy("site", "data_collect", "category")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count(F.when(mismatch, 1)).alias("mismatched"),
            F.count(F.when(mismatch & F.col("link").isNull(), 1)).alias("null_links"),
        )
        .where(F.col("mismatched") > 0)
    )
