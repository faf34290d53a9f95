"""The gold zone: analysis-ready tables by collection day.

Some tables compare a day with earlier ones, so listings that land late can change later
days as well. A build therefore takes the tables of the whole history, finds the days whose
content differs from what the manifest recorded, and replaces these alone. The manifest is
written last: a build that was cut off is made up for by the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import new_run_dir
from vitrine.sources import catalog

DAY = "data_collect"
MANIFEST = [("table_name", "string"), (DAY, "date"), ("row_count", "bigint"), ("content", "string")]


def _content_by_day(table: DataFrame, name: str) -> DataFrame:
    """Rows of each day and a sum over their hashes, which no order of rows changes."""
    row = [F.struct(*table.columns), F.lit(name)]
    hashed = [F.sum(F.xxhash64(*row, F.lit(seed)).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    return table.groupBy(DAY).agg(F.count("*").alias("row_count"), F.concat_ws(" ", *hashed).alias("content")).withColumn("table_name", F.lit(name))


def changed_days(now: DataFrame, before: DataFrame) -> list[tuple]:
    """``table_name`` and day of everything that one manifest has otherwise than the other."""
    columns = [name for name, _ in MANIFEST]
    now, before = now.select(*columns), before.select(*columns)
    return [tuple(r) for r in now.exceptAll(before).union(before.exceptAll(now)).select("table_name", DAY).distinct().collect()]


def build_gold_zone(spark: SparkSession, database: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Bring the tables of ``database`` in line with ``tables``, day by day; returns the manifest.

    Each table has a ``data_collect`` column. The manifest has one row per table and day with
    rows: ``table_name``, ``data_collect``, ``row_count`` and ``content``, a checksum.
    """
    staged, manifest = new_run_dir(spark, "gold"), f"{database}.gold_manifest"
    catalog.create_table_if_absent(spark, database, "gold_manifest", MANIFEST)
    for name, table in tables.items():
        table.write.parquet(f"{staged}/{name}")
        types = [(f.name, f.dataType.simpleString()) for f in table.schema]
        catalog.create_table_if_absent(spark, database, name, types, DAY)
    built = {name: spark.read.parquet(f"{staged}/{name}") for name in tables}
    now = reduce(DataFrame.unionByName, [_content_by_day(table, name) for name, table in built.items()])
    now.write.parquet(f"{staged}/_manifest")
    now = spark.read.parquet(f"{staged}/_manifest")
    changed = changed_days(now, spark.table(manifest))
    for name, table in built.items():
        if days := [day for own, day in changed if own == name]:
            new = table.where(F.col(DAY).isin([x for x in days if x]) | (F.col(DAY).isNull() & F.lit(None in days)))
            catalog.replace_partitions(new, f"{database}.{name}", DAY, days)
    if changed:
        now.select(*spark.table(manifest).columns).coalesce(1).write.insertInto(manifest, overwrite=True)
    return now.select(*(name for name, _ in MANIFEST))
