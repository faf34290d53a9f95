"""Telling first deliveries of files from later ones, over the whole life of a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import ensure_checkpoint_dir

READING_SCHEMA = "file_name string, arrived_at timestamp_ntz, body string"
_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting all rows of the store, for a metric only, takes one more lookup for each name.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_on_deliveries(spark: SparkSession, source: str, options: dict, checkpoint: str, process: Callable[[DataFrame, int], None]) -> None:
    """Stream all files available now and pass each batch to ``process`` with its number.

    A batch holds its deliveries and, for each file name never seen before, one more row with
    ``is_new`` and the name only; :func:`earliest` puts them together. ``process`` should read
    a batch once and keep what it needs by ``DataFrame.checkpoint``. The names seen so far
    are keyed state on the executors' disks, saved with the checkpoint: a batch looks up its
    own names only, however long the stream has run, and a replayed one gets the same answers.
    """
    ensure_checkpoint_dir(spark)
    stream = spark.readStream.schema(READING_SCHEMA).options(**options).parquet(source)
    new_names = stream.select("file_name", F.lit(True).alias("is_new")).dropDuplicates(["file_name"])
    marked = stream.withColumn("is_new", F.lit(False)).unionByName(new_names, allowMissingColumns=True)
    usual = {key: spark.conf.get(key, None) for key in _STORE}
    for key, value in _STORE.items():
        spark.conf.set(key, value)
    try:
        query = marked.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for key, value in usual.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def earliest(batch: DataFrame) -> DataFrame:
    """One row per file name of a batch: its earliest arrival there (ties: the smallest body),
    whether the name ``is_new``, and how many ``copies`` the batch has."""
    delivery = F.when(~F.col("is_new"), F.struct("arrived_at", "body"))
    names = batch.groupBy("file_name").agg(F.min(delivery).alias("first"), F.bool_or("is_new").alias("is_new"), F.count(delivery).alias("copies"))
    return names.select("file_name", "first.*", "is_new", "copies")


def new_files(batch: DataFrame) -> DataFrame:
    """The deliveries of a batch that count: the earliest of each new file name."""
    return earliest(batch).where("is_new").drop("is_new", "copies")


def update_days(own: DataFrame, batch_id: int, store: str, target: str, rebuild: Callable[[DataFrame], DataFrame]) -> None:
    """File a batch's rows below ``store`` and bring the days that they touch up to date in ``target``.

    ``rebuild`` makes a day's rows in ``target`` from what all batches filed for it; rows of
    both have a ``day``. A replayed batch replaces what it filed before.
    """
    spark = own.sparkSession
    own = own.checkpoint()
    own.repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{store}/batch_id={batch_id}")
    days = [x[0] for x in own.select("day").distinct().collect()]  # calendar days
    filed = spark.read.option("basePath", store).schema(f"{own.drop('day').schema.toDDL()}, batch_id long, day date").parquet(store)
    touched = rebuild(filed.where(F.col("day").isin(days)).drop("batch_id"))
    touched.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(target)
