"""One key for each product, whatever the shop, link or wording of its listings.

Listings that ever carried the same title are one product, and so are all that a chain of
such pairs joins. Only listings with several titles join titles, so the graph to search
holds these titles alone; all other listings follow from their one title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import title_key
from vitrine.operators import keys
from vitrine.operators.analytics import MISSING_LINK
from vitrine.operators.clean import is_product_category
from vitrine.operators.components import connected_components

LISTING = ("category", "site", "link")


def build_product_dimension(clean: DataFrame, database: str) -> DataFrame:
    """Write ``tb_dim_product`` and ``tb_listing_product`` to ``database``; returns every listing with its product.

    A listing is a category, site and link. ``product_name`` is the smallest title of all of
    a product's listings. A listing that never had a title is a product of its own, without a
    name. Both tables are replaced; the same listings get the same keys again.
    """
    spark = clean.sparkSession
    rows = clean.where(is_product_category(F.col("category")) & (F.col("link") != MISSING_LINK))
    titled = rows.select(*LISTING, F.nullif(title_key(F.col("title")), F.lit("")).alias("title")).distinct()
    listings = titled.groupBy(*LISTING).agg(F.min("title").alias("least"))
    node = lambda title: F.struct("category", F.col(title).alias("title"))
    links = titled.join(listings, [*LISTING]).where("title <> least").select(node("least").alias("a"), node("title").alias("b"))
    joined = connected_components(links).select(F.col("id.category").alias("category"), F.col("id.title").alias("least"), F.col("root.title").alias("root"))
    named = listings.join(joined, ["category", "least"], "left").select(*LISTING, F.coalesce("root", "least").alias("product_name"))
    # Without a name, site and link tell products apart.
    own = [F.when(F.col("product_name").isNull(), F.col(c)).alias(f"own_{c}") for c in ("site", "link")]
    named = named.select("*", *own).checkpoint()
    product = ["category", "product_name", "own_site", "own_link"]
    products = keys.with_sequential_keys(named.groupBy(*product).agg(F.count("*").alias("product_listings")), "id_product", product, 1)

    def replace(df: DataFrame, table: str) -> DataFrame:
        df.write.format("parquet").mode("overwrite").saveAsTable(f"{database}.{table}")
        return spark.table(f"{database}.{table}")

    products = products.checkpoint()
    same = [named[c].eqNullSafe(products[c]) for c in product]
    mapping = named.join(products, same).select(*(named[c] for c in LISTING), "id_product")
    dimension = replace(products.select("id_product", "category", "product_name", "product_listings"), "tb_dim_product")
    return replace(mapping, "tb_listing_product").join(dimension.drop("category"), "id_product").select(
        *LISTING, "id_product", "product_name", "product_listings")
