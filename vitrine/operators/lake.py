"""Readiness of silver site-days from the lake's object listing, and the load gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.paths import SITE_KEYS, day_after_first_underscore
from vitrine.operators.silver import PRODUCT_TABLES

PRODUCT_SILVER_NAMES = tuple(t.silver_name for t in PRODUCT_TABLES)


def _keyed(objects: DataFrame) -> DataFrame:
    key = F.col("object_key")
    return objects.select(
        "bucket",
        key.alias("object_key"),
        F.split_part(key, F.lit("/"), F.lit(1)).alias("site"),
        day_after_first_underscore(key).alias("data_collect"),
        F.regexp_extract(key, r"^[^/]*/[^/]*/([^/]*)\.parquet/_SUCCESS$", 1).alias("committed"),
    )


def partition_readiness(objects: DataFrame) -> DataFrame:
    """Per silver site-day: object count, committed product tables, the original
    count rule (at least 4 objects) and the commit rule (all 4 product tables)."""
    silver = _keyed(objects.where(F.col("bucket") == "silverzone")).where(F.col("data_collect").isNotNull())
    committed = F.when(F.col("committed").isin(*PRODUCT_SILVER_NAMES), F.col("committed"))
    agg = silver.groupBy("site", "data_collect").agg(
        F.count(F.lit(1)).alias("object_count"),
        F.count_distinct(committed).cast("int").alias("committed_tables"),
    )
    return agg.select(
        "site", "data_collect", "object_count", "committed_tables",
        (F.col("object_count") >= 4).alias("ready_by_count"),
        (F.col("committed_tables") == len(PRODUCT_SILVER_NAMES)).alias("ready"),
    )


def load_gate(objects: DataFrame, expected_sites=tuple(SITE_KEYS)) -> DataFrame:
    """Per day seen in either bucket: ``load`` when every expected shop is ready,
    else ``alert`` with the missing shops, sorted and comma-joined."""
    keyed = _keyed(objects).where(F.col("data_collect").isNotNull())
    days = keyed.select("data_collect").distinct()
    ready = (
        partition_readiness(objects)
        .where(F.col("ready") & F.col("site").isin(*expected_sites))
        .groupBy("data_collect")
        .agg(F.collect_set("site").alias("ready_sites"))
    )
    expected = F.array(*[F.lit(s) for s in sorted(expected_sites)])
    missing = F.array_except(expected, F.coalesce(F.col("ready_sites"), F.array().cast("array<string>")))
    return days.join(ready, "data_collect", "left").select(
        "data_collect",
        F.when(F.size(missing) == 0, F.lit("load")).otherwise(F.lit("alert")).alias("action"),
        F.array_join(F.array_sort(missing), ",").alias("missing_sites"),
    )
