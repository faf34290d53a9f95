"""Turbine sensor files consumed as a stream into a sensors table.

Each micro-batch validates the first delivery of every new file name, and writes accepted
readings and rejects under ``batch_id=<n>`` folders. A replayed batch rewrites its own
folder, so the sink is idempotent. The checkpoint records which source files and which
file names were consumed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import sensors
from vitrine.streaming.deliveries import earliest, run_on_deliveries


def _process(batch: DataFrame, batch_id: int, out: str) -> None:
    batch = batch.checkpoint()
    checked = sensors.validate(earliest(batch)).checkpoint()
    accepted = checked.where(F.col("is_new") & F.col("reason").isNull()).select("file_name", *sensors.TEXT_FIELDS)
    reason = F.when(F.col("is_new"), F.col("reason")).otherwise("duplicate")
    rejected = checked.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("file_name", "arrived_at", "reason", "body")
    several = batch.where("NOT is_new").join(checked.where("copies > 1").select("file_name"), "file_name", "left_semi")
    repeated = sensors.redeliveries(several).withColumn("reason", F.lit("duplicate"))
    for df, name in ((accepted, "sensors"), (rejected.unionByName(repeated), "rejected")):
        df.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")


def ingest_sensor_stream(spark: SparkSession, source: str, options: dict, out: str, checkpoint: str) -> None:
    """Run the stream until every file available now is consumed."""
    run_on_deliveries(spark, source, options, checkpoint, partial(_process, out=out))


def sensors_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/sensors").select("file_name", *sensors.TEXT_FIELDS)
