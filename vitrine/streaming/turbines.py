"""An hourly summary of every turbine, kept up to date while sensor files arrive.

Each micro-batch adds partial sums by turbine and hour, filed under its own number and the
day of the readings. Then the days that it touched are summed up again from all batches'
partial sums and replaced in the summary. A late file therefore changes its hour, whenever
it comes, and a replayed batch replaces its own sums instead of adding them twice.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import sensors
from vitrine.streaming.deliveries import new_files, run_on_deliveries, update_days

MEASURES = ("powerfactor", "hydraulic_pressure", "temperature")

#: What a failed temperature probe reports.
FAILED_PROBE = -999


def _partial_sums(readings: DataFrame) -> DataFrame:
    known = readings.where(F.col("idtemp").isNotNull() & F.col("reading_ts").isNotNull())
    known = known.withColumn("temperature", F.nullif("temperature", F.lit(FAILED_PROBE).cast("double")))
    hour = F.expr("reading_ts - make_dt_interval(0, 0, minute(reading_ts), second(reading_ts))").alias("hour")
    sums = [c for m in MEASURES for c in (F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}"))]
    return known.groupBy("idtemp", hour).agg(F.count("*").alias("readings"), *sums, F.max("temperature").alias("max_temperature"))


def _summed_up(sums: DataFrame) -> DataFrame:
    total = sums.groupBy("idtemp", "hour").agg(*(F.sum(c).alias(c) for c in sums.columns if c.startswith(("sum_", "n_", "readings"))), F.max("max_temperature").alias("max_temperature"))
    means = [(F.col(f"sum_{m}") / F.nullif(f"n_{m}", F.lit(0))).alias(f"avg_{m}") for m in MEASURES]
    return total.select("idtemp", "hour", "readings", *means, "max_temperature")


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", F.to_date("hour"))


def _process(batch: DataFrame, batch_id: int, out: str) -> None:
    readings = sensors.typed(sensors.validate(new_files(batch)))
    own = _with_day(_partial_sums(readings))
    update_days(own, batch_id, f"{out}/sums", f"{out}/summary", lambda sums: _with_day(_summed_up(sums)))


def summarize_turbines(spark: SparkSession, source: str, options: dict, out: str, checkpoint: str) -> None:
    """Run the stream until every file available now is consumed."""
    run_on_deliveries(spark, source, options, checkpoint, partial(_process, out=out))


def hourly_summary(spark: SparkSession, out: str) -> DataFrame:
    """One row per turbine and hour: ``readings``, means of the measures and the highest temperature."""
    return spark.read.parquet(f"{out}/summary").drop("day")


def summarize_readings(readings: DataFrame) -> DataFrame:
    """The same summary of typed readings in one go."""
    return _summed_up(_partial_sums(readings))
