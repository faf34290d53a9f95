"""Reading the pipeline's stored tables by name from a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet``.

    Parquet carries its schema, so there is no inference pass; projections and
    filters applied later reach the scan through Catalyst.
    """
    return spark.read.parquet(table_path(root, name))
