"""Landing raw listings as JSON Lines by site and day, and reading them back.

Landed files sit under ``<root>/site_dir=<site>/day_dir=<site>_<yyyy-MM-dd>/``, so
the site and the day stay recoverable from the path alone, as the cleaning step
expects. JSON Lines (not one array per file) lets Spark split large days across
tasks, and large days are written by several. A rerun overwrites only the site-days it
writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_SCHEMA = "category string, name string, value string, link string"


def land_listings(listings: DataFrame, root: str) -> None:
    """Write listings (site, data_collect, category, name, value, link) as JSON Lines."""
    out = listings.select(
        F.col("site").alias("site_dir"),
        F.concat_ws("_", F.col("site"), F.date_format("data_collect", "yyyy-MM-dd")).alias("day_dir"),
        "category", "name", "value", "link",
    )
    (
        out.hint("rebalance", "site_dir", "day_dir")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("site_dir", "day_dir")
        .json(root)
    )


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Landed listings with an explicit schema (no inference pass) and their path
    relative to the landing root as ``source_path``."""
    df = spark.read.schema(RAW_SCHEMA).option("basePath", root).json(root)
    return df.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"(site_dir=.*)$", 1).alias("source_path"),
        "category", "name", "value", "link",
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )
