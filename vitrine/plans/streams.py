"""Streaming jobs over the stored tables: the table's files are the stream source.

Each job runs its stream until everything available has been consumed
(``availableNow``), then returns the sink's content. Running a job again on the
same checkpoint consumes nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import new_run_dir
from vitrine.sources.catalog import stream_source_path
from vitrine.sources.tables import read_table, table_path
from vitrine.streaming import alarms, feeds, listings, sensors, turbines


def ingest_sensor_stream(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "sensor_stream")
    source, options = stream_source_path(spark, table_path(root, "sensor_readings"))
    sensors.ingest_sensor_stream(spark, source, options, f"{run}/out", f"{run}/checkpoint")
    return sensors.sensors_table(spark, f"{run}/out")


def turbine_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored sensor files and return the hourly summary of all turbines."""
    run = new_run_dir(spark, "turbine_stream")
    source, options = stream_source_path(spark, table_path(root, "sensor_readings"))
    turbines.summarize_turbines(spark, source, options, f"{run}/out", f"{run}/checkpoint")
    return turbines.hourly_summary(spark, f"{run}/out")


def turbine_temperature_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored sensor files and return all overheating alarms."""
    run = new_run_dir(spark, "alarm_stream")
    source, options = stream_source_path(spark, table_path(root, "sensor_readings"))
    alarms.watch_temperatures(spark, source, options, f"{run}/out", f"{run}/checkpoint")
    return alarms.temperature_alarms(spark, f"{run}/out")


def stream_raw_listings(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "listing_stream")
    source, options = stream_source_path(spark, table_path(root, "raw_listings"))
    listings.stream_silver_memory(spark, source, options, f"{run}/silver_memory", f"{run}/checkpoint")
    return listings.silver_memory_table(spark, f"{run}/silver_memory")


def refresh_copy_on_update(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "feed_stream")
    source, options = stream_source_path(spark, table_path(root, "catalog_lines"))
    feeds.refresh_feed_copy(spark, source, options, f"{run}/copy", f"{run}/checkpoint")
    return feeds.feed_copy_rows(spark, f"{run}/copy", read_table(spark, root, "catalog_lines"))
