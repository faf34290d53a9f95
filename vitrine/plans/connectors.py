"""Jobs over the side inputs: recorded search-API pages and catalog exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import api, delimited, sensors
from vitrine.session import ensure_checkpoint_dir, new_run_dir
from vitrine.sources.tables import read_table


def _api(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


def api_request_windows(spark: SparkSession, root: str) -> DataFrame:
    return api.request_windows(_api(spark, root))


def api_cursor_chains(spark: SparkSession, root: str) -> DataFrame:
    pages = _api(spark, root)
    return api.cursor_chains(pages, api.walk(pages))


def api_page_records(spark: SparkSession, root: str) -> DataFrame:
    return api.page_records(api.walk(_api(spark, root)))


def api_users(spark: SparkSession, root: str) -> DataFrame:
    return api.users(api.walk(_api(spark, root)))


def replay_api_search(spark: SparkSession, root: str) -> DataFrame:
    """Replay every window's cursor walk and land the visited pages as JSON Lines,
    one folder per window with its pages in walk order; windows that stop on a
    repeated or missing cursor are written to a report beside them. Returns the
    landed pages as read back."""
    pages = _api(spark, root)
    visited = api.walk(pages)
    out = new_run_dir(spark, "api_replay")
    (
        api.replay(visited)
        .repartitionByRange("request_id", "page_seq")
        .sortWithinPartitions("request_id", "page_seq")
        .write.partitionBy("request_id")
        .json(f"{out}/pages")
    )
    (
        api.cursor_chains(pages, visited)
        .where(F.col("end_reason").isin("loop", "dangling"))
        .write.json(f"{out}/broken_chains")
    )
    landed = spark.read.schema(
        "page_seq int, response_id bigint, query string, body string, request_id bigint"
    ).json(f"{out}/pages")
    return landed.select("request_id", "page_seq", "response_id", "query", "body")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_lines")


def convert_delimited_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse the semicolon catalogue exports and store them as a Parquet table;
    returns the stored table."""
    out = new_run_dir(spark, "catalog_table")
    delimited.parse_rows(_lines(spark, root), delimited.CATALOG_EXPORT).write.parquet(out)
    return spark.read.parquet(out)


def csv_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Convert the semicolon catalogue exports to JSON Lines, one object per data
    line, one folder per source file in line order; returns the converted lines."""
    ensure_checkpoint_dir(spark)
    converted = delimited.rows_as_json(_lines(spark, root), delimited.CATALOG_EXPORT).checkpoint(eager=True)
    out = new_run_dir(spark, "catalog_json")
    (
        converted.repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "json")
        .write.partitionBy("file_name")
        .text(out)
    )
    return converted


def _copy_feed(rows: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Write feed rows as headed CSV, one folder per source file, in line order."""
    cols = list(delimited.FEED_EXPORT.columns)
    (
        rows.repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", *cols)
        .write.mode(mode)
        .partitionBy("file_name")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out)
    )


def read_feed_copy(spark: SparkSession, out: str, source_rows: DataFrame) -> DataFrame:
    """Read a feed copy back with the same rules, each row with its line in the source.

    The copy holds the six data columns alone. It must have every row exactly as often as
    its source, or a ValueError tells how many differ; then each line of the source stands
    for one row of the copy, so the rows are returned with the source's line numbers.
    """
    columns = ["file_name", *delimited.FEED_EXPORT.columns]
    schema = ", ".join(f"`{c}` string" for c in [*columns[1:], columns[0]])
    copy = spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"').csv(out)
    both = copy.select(*columns, F.lit(1).alias("n")).unionByName(source_rows.select(*columns, F.lit(-1).alias("n")))
    different = both.groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0").count()
    if different:
        raise ValueError(f"{different} distinct rows of the copy in {out} differ from their source")
    return source_rows.select("file_name", "line_no", *columns[1:])


def csv_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copy the comma feed files to headed CSV (no index column) and read the copy
    back; returns the copy's rows with their source line numbers."""
    rows = delimited.parse_rows(_lines(spark, root), delimited.FEED_EXPORT)
    out = new_run_dir(spark, "feed_copy")
    _copy_feed(rows, out)
    return read_feed_copy(spark, out, rows)


def _sensors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_readings")


def parse_sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    return sensors.parse_readings(_sensors(spark, root))


def sensor_rejects(spark: SparkSession, root: str) -> DataFrame:
    return sensors.rejects(_sensors(spark, root))
