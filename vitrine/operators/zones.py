"""Writing the silver zone and loading the warehouse star schema.

Silver layout under a root folder, every dataset partitioned by site and day:

* ``products`` - the four parsed product tables (``placa_mae``, ``memoria_k``,
  ``processador_k``, ``placa_video_k``), told apart by ``table_name``
* ``dimensions`` - the members of ``dim_site``, ``dim_marca`` and ``dim_categoria``,
  told apart by ``table_name``
* ``_quarantine`` - raw rows that reach no product table, with the reason, by day
* ``_manifest`` - rows written per site, day and table, written last
* ``_dropped`` - product rows that the warehouse load could not key, by day

Writes use dynamic partition overwrite, so a rerun replaces the site-days of its input
and leaves every other day alone. A partition is only replaced if something is written to
it, so each gets one marker row without a ``table_name`` or ``reason``, which readers skip:
a site-day that has become empty then holds nothing else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.paths import SITE_KEYS, site_key_from_link
from vitrine.operators import clean, keys, silver
from vitrine.operators.clean import PRODUCT_CATEGORIES
from vitrine.session import ensure_checkpoint_dir
from vitrine.sources import catalog

DIMENSIONS = ("dim_site", "dim_marca", "dim_categoria")
SILVER_TABLES = tuple(t.silver_name for t in silver.PRODUCT_TABLES) + DIMENSIONS
RAW_LISTING_SCHEMA = (
    "source_path string, category string, name string, value string, link string, landed_at timestamp_ntz"
)


def _overwrite(df: DataFrame, path: str, *partitions: str) -> None:
    """Dynamic-overwrite write partitioned by ``partitions``. Rebalancing gathers the rows
    of small partitions into one file each and splits large ones over several tasks."""
    (
        df.hint("rebalance", *partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def read_product(spark: SparkSession, silver_root: str, table: silver.ProductTable) -> DataFrame:
    """One silver product table, pruned to its rows and columns."""
    products = spark.read.parquet(f"{silver_root}/products")
    return products.where(F.col("table_name") == table.silver_name).select(*silver.table_columns(table))


def read_dimension(spark: SparkSession, silver_root: str, name: str) -> DataFrame:
    """``site``, ``data_collect`` and ``member`` of one silver dimension."""
    rows = spark.read.schema("table_name string, member string, id bigint, site string, data_collect date")
    return rows.parquet(f"{silver_root}/dimensions").where(F.col("table_name") == name).select("site", "data_collect", "member")


def _stored_products(site_days: DataFrame, silver_root: str) -> DataFrame:
    """Table and brand of the stored products of ``site_days``; files of other days aren't read."""
    stored = site_days.sparkSession.read.schema("table_name string, name_mark string, site string, data_collect date").parquet(f"{silver_root}/products")
    days = [x[0] for x in site_days.select("data_collect").distinct().collect()]  # calendar days
    of_days = F.col("data_collect").isNull() | F.col("data_collect").isin([x for x in days if x is not None])
    same = stored["site"].eqNullSafe(site_days["site"]) & stored["data_collect"].eqNullSafe(site_days["data_collect"])
    return stored.where(of_days & F.col("table_name").isNotNull()).join(site_days, same, "left_semi")


def build_silver_zone(raw: DataFrame, silver_root: str) -> DataFrame:
    """Write the silver zone for every site-day in ``raw``; returns the manifest.

    Titles are parsed once: brands and counts come from the products of these site-days as
    they were just written. The manifest, written last, lists all seven tables of every
    site-day, with 0 for a table that received no row.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    site_day = ["site", "data_collect"]
    tagged = clean.tag_listings(raw).where(F.col("site").isNotNull() & F.col("day_text").isNotNull())
    products = silver.silver_rows_all(tagged.where(clean.is_product_category(F.col("category"))))
    categories = tagged.select(*site_day, F.col("category").alias("member")).distinct().checkpoint()
    days = categories.select(*site_day).distinct()

    day = F.coalesce(F.regexp_extract("source_path", r"(\d{4}-\d{2}-\d{2})", 1), F.lit(""))
    marked = raw.select(day.alias("day")).distinct().unionByName(
        clean.quarantine_raw_listings(raw).withColumn("day", day), allowMissingColumns=True)
    _overwrite(marked, f"{silver_root}/_quarantine", "day")
    _overwrite(products.unionByName(days, allowMissingColumns=True), f"{silver_root}/products", *site_day)
    brands = _stored_products(days, silver_root).groupBy(*site_day, "table_name", F.col("name_mark").alias("member")).agg(F.count("*").alias("n")).checkpoint()

    sites = F.inline(F.array(*[F.struct(F.lit(s).alias("member"), F.lit(k).cast("bigint").alias("id")) for s, k in SITE_KEYS.items()]))
    dimensions = (
        days.select(*site_day, F.lit("dim_site").alias("table_name"), sites)
        .unionByName(brands.select(*site_day, F.lit("dim_marca").alias("table_name"), "member").distinct(), allowMissingColumns=True)
        .unionByName(categories.withColumn("table_name", F.lit("dim_categoria")), allowMissingColumns=True)
    )
    _overwrite(dimensions.select("table_name", "member", "id", *site_day), f"{silver_root}/dimensions", *site_day)

    counts = brands.select(*site_day, "table_name", "n").unionByName(dimensions.select(*site_day, "table_name", F.lit(1).cast("bigint").alias("n")))
    every = days.select(*site_day, F.explode(F.array(*map(F.lit, SILVER_TABLES))).alias("table_name"), F.lit(0).cast("bigint").alias("n"))
    manifest = counts.unionByName(every).groupBy(*site_day, "table_name").agg(F.sum("n").alias("row_count")).checkpoint()
    _overwrite(manifest, f"{silver_root}/_manifest", *site_day)
    return manifest


def create_star_schema(spark: SparkSession, database: str, whole_values: bool = False) -> None:
    """Create the three dimensions and four facts when absent; existing tables keep
    their columns, types and rows. With ``whole_values`` new tables take every silver value
    as it is, instead of the warehouse's widths, and facts are stored by day for :func:`load_facts`."""
    for table, columns in catalog.STAR_SCHEMA.items():
        if whole_values:
            by = "datacolect" if table.startswith("tb_fact_") else None
            catalog.create_table_if_absent(spark, database, table, catalog.widened(columns), by)
        else:
            catalog.create_table_if_absent(spark, database, table, columns)


def load_dimensions(spark: SparkSession, database: str, silver_root: str) -> None:
    """Extend the site, category and brand dimensions with members first seen in
    silver; existing keys never change and new keys continue above the maximum."""
    db = database
    sites = spark.createDataFrame([(k, s) for s, k in SITE_KEYS.items()], "id_site bigint, name_site string")
    new_sites = sites.join(spark.table(f"{db}.tb_dim_site").select("name_site"), "name_site", "left_anti")
    catalog.append_by_name(new_sites, f"{db}.tb_dim_site")

    cats = read_dimension(spark, silver_root, "dim_categoria").select(F.col("member").alias("category"))
    keyed = keys.assign_category_keys(cats).select(F.col("id_category"), F.col("name_category"))
    existing = spark.table(f"{db}.tb_dim_category")
    fresh = keyed.join(existing.select("name_category"), "name_category", "left_anti")
    # Non-product categories continue above the largest stored key.
    offset = max(keys.max_key(existing, "id_category") - len(PRODUCT_CATEGORIES), 0)
    new_categories = fresh.select(
        F.when(F.col("id_category") > len(PRODUCT_CATEGORIES), F.col("id_category") + offset)
        .otherwise(F.col("id_category")).alias("id_category"), "name_category",
    )
    catalog.append_by_name(new_categories, f"{db}.tb_dim_category")

    names = read_dimension(spark, silver_root, "dim_marca").select(F.col("member").alias("name_mark"))
    brands = keys.assign_brand_keys(spark.table(f"{db}.tb_dim_mark"), names)
    catalog.append_by_name(brands.where("is_new"), f"{db}.tb_dim_mark")


def keyed_facts(products: DataFrame, brands: DataFrame) -> DataFrame:
    """Silver rows with their ``fact_table``, its foreign keys and ``datacolect``.

    ``position`` numbers the rows of each ``target``, from 0: the fact table, or '' for rows
    whose brand isn't known. A brand name listed several times stands for its smallest key.
    """
    by_name = {t.silver_name: t for t in silver.PRODUCT_TABLES}
    table_of = lambda value: F.coalesce(*[F.when(F.col("table_name") == name, F.lit(value(t))) for name, t in by_name.items()])
    brands = brands.groupBy("name_mark").agg(F.min("id_mark").alias("id_mark_fk"))
    rows = products.join(brands, "name_mark", "left").withColumns({
        "fact_table": table_of(lambda t: t.fact_table),
        "datacolect": F.date_format("data_collect", "yyyy-MM-dd"),
        "id_category_fk": table_of(lambda t: t.category_key).cast("bigint"),
        "id_site_fk": site_key_from_link(F.col("uri")),
    })
    target = F.when(F.col("id_mark_fk").isNotNull(), F.col("fact_table")).otherwise("")
    return keys.numbered_by_group(rows.withColumn("target", target), "target", "position")


def load_facts(spark: SparkSession, database: str, silver_root: str, days: list[dt.date] | None = None) -> DataFrame:
    """Key the silver rows of ``days``, or of all, and add them to the four fact tables.

    A day's facts are one partition of each table, so loading a day again replaces it. A
    brand name that the dimension lists several times stands for its smallest key. Returns
    per fact table and day the rows loaded and the rows dropped because their brand is NULL;
    the latter are kept under ``_dropped`` in the silver root.
    """
    products = spark.read.parquet(f"{silver_root}/products")
    if days is None:
        days = [x[0] for x in products.select("data_collect").distinct().collect()]
    dated = F.col("data_collect").isin([x for x in days if x is not None])
    wanted = dated | F.col("data_collect").isNull() if None in days else dated
    keyed = keyed_facts(products.where(wanted & F.col("table_name").isNotNull()), spark.table(f"{database}.tb_dim_mark"))
    known = F.col("id_mark_fk").isNotNull()

    texts = [d and f"{d:%Y-%m-%d}" for d in days]
    marked = spark.createDataFrame([(x,) for x in texts], "datacolect string")
    dropped = keyed.where(~known).drop("target", "position")
    _overwrite(marked.unionByName(dropped, allowMissingColumns=True), f"{silver_root}/_dropped", "datacolect")
    for table in silver.PRODUCT_TABLES:
        target = f"{database}.{table.fact_table}"
        first = keys.max_key(spark.table(target), table.fact_key) + 1
        facts = keyed.where(F.col("target") == table.fact_table)
        catalog.replace_partitions(facts.withColumn(table.fact_key, F.col("position") + first), target, "datacolect", texts)
    return keyed.groupBy("fact_table", F.to_date("datacolect").alias("datacolect")).agg(
        F.count_if(known).alias("rows_loaded"), F.count_if(~known).alias("rows_dropped"))
