"""Listings that land after their day was loaded into the warehouse.

They are first recorded with the keys they will have as facts, in one write, and then
appended to the fact tables. A run that was cut off in between left its record, so the next
one appends only what is missing. Landing files found in the record are never read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.paths import day_from_path
from vitrine.operators import clean, keys, silver, zones
from vitrine.sources import catalog

#: Late rows, with those that were dropped because they have no brand: their ``id_fact`` is NULL.
RECORD = "tb_late_listings"
_FILE = ["source_path", "landed_at"]


def landed_late() -> Column:
    """Whether a raw listing landed after its collection day. Without a day it didn't."""
    return F.coalesce(F.to_date("landed_at") > day_from_path(F.col("source_path")), F.lit(False))


def _record_new(database: str, raw: DataFrame) -> None:
    """Record late rows of new landing files, after adding their brands to the dimension."""
    spark, record, dimension = raw.sparkSession, f"{database}.{RECORD}", f"{database}.tb_dim_mark"
    rows = silver.silver_rows_all(clean.accepted_listings(raw.where(landed_late())), *_FILE)
    first = {t.fact_table: keys.max_key(spark.table(f"{database}.{t.fact_table}"), t.fact_key) for t in silver.PRODUCT_TABLES}
    if spark.catalog.tableExists(record):
        rows = rows.join(spark.table(record).select(*_FILE).distinct(), _FILE, "left_anti")
        for table, key in spark.table(record).groupBy("fact_table").agg(F.max("id_fact")).collect():
            first[table] = max(first[table], key or 0)
    brands = keys.assign_brand_keys(spark.table(dimension), rows.select("name_mark"))
    catalog.append_by_name(brands.where("is_new"), dimension)
    keyed = zones.keyed_facts(rows, spark.table(dimension))
    id_fact = F.coalesce(*(F.when(F.col("target") == table, F.col("position") + key + 1) for table, key in first.items()))
    keyed.withColumn("id_fact", id_fact).drop("target", "position").write.format("parquet").mode("append").saveAsTable(record)


def load_late_listings(database: str, raw: DataFrame) -> DataFrame:
    """Append the late ones among the ``raw`` listings to the fact tables, each once.

    Stored facts and brand keys never change. Returns per fact table and ``datacolect`` with
    late rows: the facts it had before, those added now, and the late rows without a brand.
    A landing file is known by its path and time; it must be complete when it is first read.
    """
    spark = raw.sparkSession
    _record_new(database, raw)
    late = spark.table(f"{database}.{RECORD}")
    counts = []
    for table in silver.PRODUCT_TABLES:
        target = f"{database}.{table.fact_table}"
        own = late.where((F.col("fact_table") == table.fact_table) & F.col("id_fact").isNotNull()).withColumnRenamed("id_fact", table.fact_key)
        stored = spark.table(target).join(own.select("datacolect").distinct(), "datacolect", "left_semi")
        missing = own.join(stored, ["datacolect", table.fact_key], "left_anti").checkpoint()
        count = lambda rows, name: rows.groupBy("datacolect").agg(F.count("*").alias(name))
        before = count(spark.table(target), "rows_before").join(count(missing, "rows_added"), "datacolect", "full")
        counts.append(before.withColumn("fact_table", F.lit(table.fact_table)).checkpoint())
        catalog.append_by_name(missing.hint("rebalance", "datacolect"), target)
    days = late.groupBy("fact_table", "datacolect").agg(F.count_if(F.col("id_fact").isNull()).alias("rows_dropped"))
    report = days.join(reduce(DataFrame.unionByName, counts), ["fact_table", "datacolect"], "left").fillna(0)
    return report.select("fact_table", F.to_date("datacolect").alias("datacolect"), "rows_before", "rows_added", "rows_dropped")
