"""A headed CSV copy of the comma feed files, refreshed as new files arrive.

Catalog lines arrive as a stream; each micro-batch parses the feed files it
holds and writes their copies under ``batch_id=<n>``. A replayed batch rewrites
its own folder and the checkpoint keeps finished files from being copied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import delimited
from vitrine.plans.connectors import _copy_feed, read_feed_copy

LINE_SCHEMA = "file_name string, line_no int, line string"


def _process(batch: DataFrame, batch_id: int, out: str) -> None:
    rows = delimited.parse_rows(batch, delimited.FEED_EXPORT)
    _copy_feed(rows, f"{out}/batch_id={batch_id}", mode="overwrite")


def refresh_feed_copy(spark: SparkSession, source: str, options: dict, out: str, checkpoint: str) -> None:
    lines = spark.readStream.schema(LINE_SCHEMA).options(**options).parquet(source)
    query = (
        lines.writeStream.foreachBatch(lambda df, bid: _process(df, bid, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def feed_copy_rows(spark: SparkSession, out: str, source_lines: DataFrame) -> DataFrame:
    """The copy's current content read back, with source line numbers."""
    return read_feed_copy(spark, out, delimited.parse_rows(source_lines, delimited.FEED_EXPORT))
