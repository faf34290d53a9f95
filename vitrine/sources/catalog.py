"""Catalog tables of the warehouse: databases, DDL and column listings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Warehouse tables: (table, [(column, Spark SQL type)]). The first column is the
# surrogate key; text widths and numeric types follow the warehouse definition.
FACT_TAIL = [
    ("value", "decimal(10,2)"), ("uri", "varchar(255)"), ("datacolect", "varchar(255)"),
    ("id_category_fk", "bigint"), ("id_site_fk", "bigint"), ("id_mark_fk", "bigint"),
]
STAR_SCHEMA = {
    "tb_dim_site": [("id_site", "bigint"), ("name_site", "varchar(255)")],
    "tb_dim_category": [("id_category", "bigint"), ("name_category", "varchar(255)")],
    "tb_dim_mark": [("id_mark", "bigint"), ("name_mark", "varchar(255)")],
    "tb_fact_memory": [("id_memory", "bigint"), ("memory_name", "varchar(200)"), ("mhz", "bigint"),
                       ("ddr", "bigint"), ("gb", "bigint"), ("latency", "bigint")] + FACT_TAIL,
    "tb_fact_processor": [("id_processor", "bigint"), ("model", "varchar(255)"),
                          ("frequency_base", "double"), ("cache", "bigint")] + FACT_TAIL,
    "tb_fact_video_card": [("id_video_card", "bigint"), ("model", "varchar(255)"), ("gb", "int"),
                           ("memory", "varchar(255)")] + FACT_TAIL,
    "tb_fact_motherboard": [("id_motherboard", "bigint"), ("socket", "varchar(255)"), ("ddr", "bigint"),
                            ("model", "varchar(255)")] + FACT_TAIL,
}

#: How partitions of rows without a value are called.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def widened(columns) -> list:
    """Columns with types that hold any parsed value: text of any length, prices and sizes
    as the silver zone has them."""
    wide = {"decimal(10,2)": "decimal(12,2)", "int": "bigint"}
    return [(c, "string" if t.startswith("varchar") else wide.get(t, t)) for c, t in columns]


def create_database(spark: SparkSession, location: str, prefix: str = "vitrine") -> str:
    """A new database stored under ``location``; returns its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def create_table_if_absent(spark: SparkSession, database: str, table: str, columns, partition: str | None = None) -> None:
    """Create a Parquet table. With ``partition``, :func:`replace_partitions` can write to it."""
    cols = ", ".join(f"`{c}` {t}" for c, t in columns)
    by = f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition})" if partition else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({cols}) USING parquet{by}")


def register_external(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Expose existing Parquet data as a catalog table without copying it; dropping
    the table leaves the files. A single file is exposed through its folder with a
    file-name filter."""
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        folder, name = path.rstrip("/").rsplit("/", 1)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{table} USING parquet "
            f"OPTIONS (pathGlobFilter '{name}') LOCATION '{folder}'"
        )
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} USING parquet LOCATION '{path}'")


def describe_columns(spark: SparkSession, database: str, tables) -> list:
    """(table, column, position, declared type) for each table, from the catalog."""
    out = []
    for table in tables:
        position = 0
        for row in spark.sql(f"DESCRIBE TABLE {database}.{table}").collect():
            if not row.col_name or row.col_name.startswith("#"):
                break
            position += 1
            out.append((table, row.col_name, position, row.data_type))
    return out


def stream_source_path(spark: SparkSession, path: str):
    """(folder, options) for a streaming file source over ``path``, which may be a
    folder or a single file (a file source must be pointed at a folder)."""
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return folder, {"pathGlobFilter": name}
    return path, {}


def append_by_name(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table, matching columns by name."""
    columns = df.sparkSession.table(table).columns
    df.select(*columns).write.insertInto(table)


def replace_partitions(df: DataFrame, table: str, column: str, values: list) -> None:
    """Write ``df`` to a table partitioned by ``column``, in place of what its partitions
    ``values`` held. Other partitions stay. Rows of ``df`` lie in these partitions."""
    spark = df.sparkSession
    columns = spark.table(table).columns
    df.select(*columns).hint("rebalance", column).write.insertInto(table, overwrite=True)
    # Partitions that no row went to were not touched by this write.
    emptied = set(values) - {x[0] for x in df.select(column).distinct().collect()}
    stored = {x[0].partition("=")[2] for x in spark.sql(f"SHOW PARTITIONS {table}").collect()} if emptied else set()
    for value in emptied:
        if (_NO_VALUE if value is None else str(value)) in stored:
            spec = "NULL" if value is None else f"'{value}'"
            nothing = ", ".join(["NULL"] * (len(columns) - 1))
            spark.sql(f"INSERT OVERWRITE {table} PARTITION ({column} = {spec}) SELECT {nothing} WHERE false")
