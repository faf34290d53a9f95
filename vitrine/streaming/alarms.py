"""Overheating alarms of turbines, kept right while sensor files arrive, late ones included.

An alarm is an unbroken run of readings above a limit. What is stored are stretches: runs of
hot or cool readings within one turbine's day. A late file can lengthen, split or join them, so
each micro-batch draws the stretches of the days that it touches anew. Alarms that pass
midnight are put together from stretches when read, which takes far fewer rows than readings.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators import sensors
from vitrine.streaming.deliveries import new_files, run_on_deliveries, update_days
from vitrine.streaming.turbines import FAILED_PROBE

#: Readings above this temperature are too hot.
LIMIT = 45.0

_STRETCH = "idtemp string, hot boolean, started_at timestamp_ntz, ended_at timestamp_ntz, readings long, peak_temperature double, day date"


def _temperatures(readings: DataFrame) -> DataFrame:
    """The highest temperature of each turbine at each time."""
    known = readings.where(F.col("idtemp").isNotNull() & F.col("reading_ts").isNotNull() & (F.col("temperature") != FAILED_PROBE))
    return known.groupBy("idtemp", "reading_ts").agg(F.max("temperature").alias("temperature"))


def _joined(stretches: DataFrame, *by: str) -> DataFrame:
    """Make one of neighbouring stretches that are both hot or both cool, among those equal in ``by``."""
    order = Window.partitionBy(*by).orderBy("started_at")
    turns = stretches.withColumn("turns", F.coalesce(F.col("hot") != F.lag("hot").over(order), F.lit(True)))
    runs = turns.withColumn("run", F.count_if("turns").over(order))
    return runs.groupBy(*by, "hot", "run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("readings").alias("readings"), F.max("peak_temperature").alias("peak_temperature"),
    ).drop("run")


def _stretches(temperatures: DataFrame, limit: float) -> DataFrame:
    days = temperatures.withColumn("day", F.to_date("reading_ts"))
    # The hottest of readings of one time comes first. This order also serves to join the stretches.
    before = F.lag("reading_ts").over(Window.partitionBy("idtemp", "day").orderBy("reading_ts", F.desc("temperature")))
    once = days.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("reading_ts")))
    single = once.select(
        "idtemp", "day", (F.col("temperature") > limit).alias("hot"),
        F.col("reading_ts").alias("started_at"), F.col("reading_ts").alias("ended_at"), F.lit(1).alias("readings"), F.col("temperature").alias("peak_temperature"))
    return _joined(single, "idtemp", "day")


def _alarms(stretches: DataFrame) -> DataFrame:
    return _joined(stretches, "idtemp").where("hot").drop("hot")


def _process(batch: DataFrame, batch_id: int, out: str, limit: float) -> None:
    readings = sensors.typed(sensors.validate(new_files(batch)))
    own = _temperatures(readings).withColumn("day", F.to_date("reading_ts"))
    update_days(own, batch_id, f"{out}/temperatures", f"{out}/stretches", partial(_stretches, limit=limit))


def watch_temperatures(spark: SparkSession, source: str, options: dict, out: str, checkpoint: str, limit: float = LIMIT) -> None:
    """Run the stream until every file available now is consumed. Keep to one ``limit`` for one ``out``."""
    run_on_deliveries(spark, source, options, checkpoint, partial(_process, out=out, limit=limit))


def temperature_alarms(spark: SparkSession, out: str) -> DataFrame:
    """One row per alarm: turbine, first and last hot reading, their number and the highest temperature."""
    return _alarms(spark.read.schema(_STRETCH).parquet(f"{out}/stretches"))


def alarms_of_readings(readings: DataFrame, limit: float = LIMIT) -> DataFrame:
    """The same alarms of typed readings in one go."""
    return _alarms(_stretches(_temperatures(readings), limit))
