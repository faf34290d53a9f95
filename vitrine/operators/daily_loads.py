"""Daily warehouse loads that can be repeated, interrupted and resumed.

A ledger lists every loaded day with its counts. A day enters it last, after its brands and
all of its facts, so a run that was cut off has left no entry and the next run loads the
day anew. That replaces what the cut-off run had written (see ``zones.load_facts``).

Brands are recorded with the day that brought them before the dimension grows. A later run
finds them there, so a brand keeps its key and its day however often a load starts again.

All waiting days are loaded together: each step is one job over them, not one per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import keys, zones
from vitrine.sources import catalog

COUNTS = {"tb_fact_memory": "memory_rows", "tb_fact_processor": "processor_rows", "tb_fact_video_card": "video_card_rows", "tb_fact_motherboard": "motherboard_rows"}
LEDGER = [("data_collect", "date"), ("new_brands", "bigint"), *((x, "bigint") for x in COUNTS.values()), ("rows_dropped", "bigint")]


def create_tables(spark: SparkSession, database: str) -> None:
    """Create the star schema, the ledger of loaded days and the record of new brands when absent."""
    zones.create_star_schema(spark, database, whole_values=True)
    catalog.create_table_if_absent(spark, database, "tb_load_ledger", LEDGER)
    catalog.create_table_if_absent(spark, database, "tb_brand_days", [("id_mark", "bigint"), ("name_mark", "string"), ("data_collect", "date")])


def _load_brands(spark: SparkSession, database: str, silver_root: str, days: list[dt.date]) -> None:
    """Add the brands first seen on ``days``; each counts for the earliest of them."""
    dimension, record = f"{database}.tb_dim_mark", f"{database}.tb_brand_days"
    products = spark.read.parquet(f"{silver_root}/products").where(F.col("data_collect").isin(days) & F.col("name_mark").isNotNull())
    seen = products.groupBy("name_mark").agg(F.min("data_collect").alias("data_collect"))
    known = spark.table(dimension).select("name_mark").union(spark.table(record).select("name_mark"))
    first = max(keys.max_key(spark.table(dimension), "id_mark"), keys.max_key(spark.table(record), "id_mark")) + 1
    new = keys.with_sequential_keys(seen.join(known, "name_mark", "left_anti"), "id_mark", ["data_collect", "name_mark"], first)
    catalog.append_by_name(new, record)
    catalog.append_by_name(spark.table(record).join(spark.table(dimension).select("id_mark"), "id_mark", "left_anti").checkpoint(), dimension)


def run_daily_loads(spark: SparkSession, database: str, silver_root: str, gate: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Load every collection day of the silver zone that is ready and not loaded yet.

    ``gate`` says per ``data_collect`` which ``action`` to take; days it does not call
    ``load``, or lacks, are alerts and change nothing. With ``day`` all other days are left
    alone. Returns one row per day: its action, the brands it added, its facts in each table
    and its rows without a brand. For a day loaded earlier these are the counts of that time.
    """
    create_tables(spark, database)
    ledger = f"{database}.tb_load_ledger"
    days = spark.read.parquet(f"{silver_root}/_manifest").select("data_collect").distinct()
    if day is not None:
        days = days.where(F.col("data_collect") == F.lit(day))
    # A row per calendar day reaches the driver.
    ready = days.join(gate.where("action = 'load'").select("data_collect").distinct(), "data_collect", "left_semi")
    waiting = sorted(x[0] for x in ready.join(spark.table(ledger), "data_collect", "left_anti").collect())
    if waiting:
        _load_brands(spark, database, silver_root, waiting)
        loaded = zones.load_facts(spark, database, silver_root, waiting).withColumnRenamed("datacolect", "data_collect")
        brands = spark.table(f"{database}.tb_brand_days").groupBy("data_collect").agg(F.count("*").alias("new_brands"))
        rows = [F.coalesce(F.sum(F.when(F.col("fact_table") == table, F.col("rows_loaded"))), F.lit(0)).alias(name) for table, name in COUNTS.items()]
        counts = loaded.groupBy("data_collect").agg(*rows, F.sum("rows_dropped").alias("rows_dropped"))
        listed = spark.createDataFrame([(x,) for x in waiting], "data_collect date")
        entries = listed.join(counts, "data_collect", "left").join(brands, "data_collect", "left").fillna(0)
        catalog.append_by_name(entries.coalesce(1), ledger)
    entries = spark.table(ledger)
    action = F.when(F.col("rows_dropped").isNull(), F.lit("alert")).otherwise(F.lit("load"))
    report = days.join(entries, "data_collect", "left").withColumn("action", action).fillna(0)
    return report.select("data_collect", "action", *(name for name, _ in LEDGER[1:]))
