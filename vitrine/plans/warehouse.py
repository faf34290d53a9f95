"""Jobs that write the lake zones and the warehouse catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import cards, clean, daily_loads, gold, keys, lake, late_loads, product_dimension, silver, zones
from vitrine.plans import listings
from vitrine.sources import catalog, raw_json
from vitrine.sources.tables import read_table, table_path
from vitrine.session import ensure_checkpoint_dir, new_run_dir


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(zones.RAW_LISTING_SCHEMA).parquet(table_path(root, "raw_listings"))


def build_silver_zone(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver zone from the landed raw listings; returns its manifest."""
    return zones.build_silver_zone(_raw(spark, root), new_run_dir(spark, "silverzone"))


#: What the gold zone holds: each table is the result of the job of that name.
GOLD_TABLES = {
    "price_history_daily": listings.price_history_daily,
    "daily_price_changes": listings.daily_price_changes,
    "price_alerts": listings.price_alerts,
    "cheapest_site_by_title": listings.cheapest_site_by_title,
    "brand_share_daily": listings.brand_share_daily,
}


def build_gold_zone(spark: SparkSession, root: str) -> DataFrame:
    """Write the price tables of all days to a new gold zone; returns its manifest."""
    db = catalog.create_database(spark, f"{new_run_dir(spark, 'gold_zone')}/zone", "gold")
    manifest = gold.build_gold_zone(spark, db, {name: job(spark, root) for name, job in GOLD_TABLES.items()})
    return manifest.drop("content")


def _warehouse(spark: SparkSession, run: str, existing_brands: DataFrame) -> str:
    """A fresh warehouse database whose brand dimension holds ``existing_brands``."""
    db = catalog.create_database(spark, f"{run}/warehouse")
    zones.create_star_schema(spark, db, whole_values=True)
    catalog.append_by_name(existing_brands, f"{db}.tb_dim_mark")
    return db


def _load(spark: SparkSession, raw: DataFrame, db: str, run: str) -> DataFrame:
    silver_root = f"{run}/silverzone"
    zones.build_silver_zone(raw, silver_root)
    zones.load_dimensions(spark, db, silver_root)
    return zones.load_facts(spark, db, silver_root)


def load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Build the silver zone, extend the dimensions, key and append the four facts;
    returns rows loaded and dropped per fact table and day."""
    run = new_run_dir(spark, "star_load")
    return _load(spark, _raw(spark, root), _warehouse(spark, run, read_table(spark, root, "brand_marks")), run)


def load_late_listings(spark: SparkSession, root: str) -> DataFrame:
    """Load the listings that landed on their collection day, then bring in those that landed
    later; returns what the latter changed per fact table and day."""
    run, raw = new_run_dir(spark, "late_loads"), _raw(spark, root)
    db = _warehouse(spark, run, read_table(spark, root, "brand_marks"))
    _load(spark, raw.where(~late_loads.landed_late()), db, run)
    return late_loads.load_late_listings(db, raw)


def run_daily_loads(spark: SparkSession, root: str) -> DataFrame:
    """Build the silver zone and load each of its days whose silver output the lake reports
    as complete; returns one row per day with its action and counts."""
    run = new_run_dir(spark, "daily_loads")
    zones.build_silver_zone(_raw(spark, root), f"{run}/silverzone")
    db = _warehouse(spark, run, read_table(spark, root, "brand_marks"))
    gate = lake.load_gate(read_table(spark, root, "lake_objects"))
    return daily_loads.run_daily_loads(spark, db, f"{run}/silverzone", gate)


def pages_to_facts(spark: SparkSession, root: str) -> DataFrame:
    """Stored listing pages end to end: extract cards, land raw JSON, build the
    silver zone and load the star schema; returns the load report."""
    run = new_run_dir(spark, "pages_to_facts")
    landing = f"{run}/rawzone"
    raw_json.land_listings(cards.raw_listings_from_pages(read_table(spark, root, "listing_pages")), landing)
    return _load(spark, raw_json.read_landed(spark, landing), _warehouse(spark, run, read_table(spark, root, "brand_marks")), run)


def create_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Create the warehouse tables that do not exist yet, with the stored brand
    dimension and memory fact registered as the existing tb_dim_mark and
    tb_fact_memory; returns every table's columns and declared types."""
    run = new_run_dir(spark, "star_schema")
    db = catalog.create_database(spark, f"{run}/warehouse")
    catalog.register_external(spark, db, "tb_dim_mark", table_path(root, "brand_marks"))
    catalog.register_external(spark, db, "tb_fact_memory", table_path(root, "memory_facts"))
    zones.create_star_schema(spark, db)
    rows = catalog.describe_columns(spark, db, list(catalog.STAR_SCHEMA))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def external_parquet_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored memory fact exposed as a catalog table over its own files."""
    run = new_run_dir(spark, "external_table")
    db = catalog.create_database(spark, f"{run}/catalog")
    catalog.register_external(spark, db, "tb_fact_memory", table_path(root, "memory_facts"))
    return spark.table(f"{db}.tb_fact_memory")


def _database(spark: SparkSession, database: str | None) -> str:
    """``database``, or a new one."""
    return database or catalog.create_database(spark, f"{new_run_dir(spark, 'catalog')}/catalog")


def insert_select(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Append the latest day's memory facts to a copy of the table, matching columns
    by name; returns the target table after the insert. In a ``database`` that has the copy
    already, every run appends them once more."""
    target = f"{_database(spark, database)}.facts_copy"
    facts = read_table(spark, root, "memory_facts")
    if not spark.catalog.tableExists(target):
        facts.write.format("parquet").saveAsTable(target)
    latest = facts.where(F.col("datacolect") == facts.agg(F.max("datacolect")).first()[0])
    spark.sql(f"INSERT INTO {target} BY NAME SELECT * FROM {{latest}}", latest=latest)
    return spark.table(target)


def table_roundtrip(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Create a table when absent, append the brand dimension rows, read it back."""
    db = _database(spark, database)
    catalog.create_table_if_absent(spark, db, "brands", [("id_mark", "bigint"), ("name_mark", "string")])
    catalog.append_by_name(read_table(spark, root, "brand_marks"), f"{db}.brands")
    return spark.table(f"{db}.brands")


def quarantine_raw_listings(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Write the raw listings that reach no product table, with the reason, to a table of their
    own and return it. A rerun replaces its rows."""
    target = f"{_database(spark, database)}.quarantined_listings"
    clean.quarantine_raw_listings(_raw(spark, root)).write.format("parquet").mode("overwrite").saveAsTable(target)
    return spark.table(target)


def assign_brand_keys(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Add the brands that the dimension lacks to it, with new keys; returns all of its rows.

    A new warehouse starts with the stored brand dimension.
    """
    ensure_checkpoint_dir(spark)
    db = database or _warehouse(spark, new_run_dir(spark, "brands"), read_table(spark, root, "brand_marks"))
    names = silver.silver_brands(_raw(spark, root)).select("name_mark")
    extended = keys.assign_brand_keys(spark.table(f"{db}.tb_dim_mark"), names).checkpoint()
    catalog.append_by_name(extended.where("is_new"), f"{db}.tb_dim_mark")
    return extended


def _append_facts(spark: SparkSession, facts: DataFrame, table: silver.ProductTable, database: str | None) -> DataFrame:
    """Append facts to their warehouse table, which numbers them, and return its rows without the numbers."""
    db = _database(spark, database)
    target = f"{db}.{table.fact_table}"
    catalog.create_table_if_absent(spark, db, table.fact_table, catalog.widened(catalog.STAR_SCHEMA[table.fact_table]))
    first = keys.max_key(spark.table(target), table.fact_key) + 1
    dated = facts.withColumn("datacolect", F.date_format("datacolect", "yyyy-MM-dd"))
    catalog.append_by_name(keys.with_sequential_keys(dated, table.fact_key, (), first), target)
    return spark.table(target).withColumn("datacolect", F.to_date("datacolect")).select(*facts.columns)


def fact_memory(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Append the memory facts to the warehouse; returns what the table holds."""
    return _append_facts(spark, listings.fact_memory(spark, root), silver.MEMORY, database)


def fact_processor(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Append the processor facts to the warehouse; returns what the table holds."""
    return _append_facts(spark, listings.fact_processor(spark, root), silver.PROCESSOR, database)


def fact_video_card(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Append the video-card facts to the warehouse; returns what the table holds."""
    return _append_facts(spark, listings.fact_video_card(spark, root), silver.VIDEO_CARD, database)


def fact_motherboard(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Append the motherboard facts to the warehouse; returns what the table holds."""
    return _append_facts(spark, listings.fact_motherboard(spark, root), silver.MOTHERBOARD, database)


def build_product_dimension(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Give every listing the key of its product; writes the product dimension and the mapping."""
    return product_dimension.build_product_dimension(listings.clean_raw_listings(spark, root), _database(spark, database))
