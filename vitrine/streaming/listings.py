"""Raw listing files processed as they land, keeping the silver memory table current.

The stream is stateless: each arriving file is cleaned and parsed exactly as the
batch silver job does, and appended into day partitions taken from the file's
path, so a file that lands days late still goes to its own collection day. The
file sink's commit log makes a restart add nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import silver
from vitrine.operators.zones import RAW_LISTING_SCHEMA


def stream_silver_memory(spark: SparkSession, source: str, options: dict, out: str, checkpoint: str) -> None:
    """Run until every raw file available now has been appended to ``out``."""
    raw = spark.readStream.schema(RAW_LISTING_SCHEMA).options(**options).parquet(source)
    parsed = silver.silver_table(raw, silver.MEMORY)
    query = (
        parsed.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy("data_collect")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def silver_memory_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*silver.table_columns(silver.MEMORY))
