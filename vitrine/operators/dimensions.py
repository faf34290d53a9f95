"""Dimension members derived from the silver zone and the raw listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.paths import SITE_KEYS, site_from_path
from vitrine.operators.silver import silver_brands


def site_dimension(spark: SparkSession) -> DataFrame:
    """The fixed site dimension: (kabum, 1) and (pichau, 2)."""
    return spark.createDataFrame(
        [(site, key) for site, key in SITE_KEYS.items()], "site string, id_site bigint"
    )


def brand_dimension(raw: DataFrame) -> DataFrame:
    """Distinct brands of the four silver product tables; NOT_INFO kept, NULL once.

    ``distinct`` aggregates partially before the shuffle, so each brand crosses
    the network at most once per input partition.
    """
    return silver_brands(raw).select("name_mark").distinct()


def category_dimension(raw: DataFrame) -> DataFrame:
    """Distinct categories of all rows of a known shop, before any category filter."""
    return (
        raw.where(site_from_path(F.col("source_path")).isNotNull())
        .select("category")
        .distinct()
    )
