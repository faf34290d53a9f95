"""Lake zones, keys and streams: laws that hold whatever the data, and restarts."""

import itertools
import os
import tempfile
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators import keys, sensors, silver, zones
from vitrine.plans import listings, warehouse
from vitrine.sources.catalog import stream_source_path
from vitrine.streaming import listings as stream_listings
from vitrine.streaming import sensors as stream_sensors
from vitrine.streaming import alarms, turbines
from vitrine.streaming.deliveries import run_on_deliveries


def _counts(rows):
    from collections import Counter
    return Counter(tuple(r) for r in rows)


def test_silver_zone_manifest_and_rerun(spark):
    root = data_dir("odd")
    raw = warehouse._raw(spark, root)
    out = tempfile.mkdtemp(prefix="silver-")
    first = sorted(tuple(r) for r in zones.build_silver_zone(raw, out).collect())
    again = sorted(tuple(r) for r in zones.build_silver_zone(raw, out).collect())
    assert first == again
    manifest = {(r[0], r[1], r[2]): r[3] for r in first}
    for table, job in ((silver.MEMORY, listings.silver_memory), (silver.MOTHERBOARD, listings.silver_motherboards)):
        per_day = job(spark, root).groupBy("site", "data_collect").count().collect()
        for r in per_day:
            assert manifest[(r.site, r.data_collect, table.silver_name)] == r["count"]
        stored = zones.read_product(spark, out, table)
        assert _counts(stored.collect()) == _counts(job(spark, root).select(*stored.columns).collect())
    assert all(len([k for k in manifest if k[:2] == sd]) == 7 for sd in {k[:2] for k in manifest})


def test_accepted_plus_quarantined_equals_input(spark):
    root = data_dir("odd")
    n_raw = spark.read.parquet(f"{root}/raw_listings.parquet").count()
    n_q = listings.quarantine_raw_listings(spark, root).count()
    n_s = sum(job(spark, root).count() for job in (listings.silver_memory, listings.silver_processors,
                                                   listings.silver_video_cards, listings.silver_motherboards))
    assert n_q + n_s == n_raw


def test_fact_keys_continue_and_are_stable(spark):
    root = data_dir("odd")
    existing = spark.read.parquet(f"{root}/memory_facts.parquet")
    top = existing.agg(F.max("id_memory")).first()[0]
    a = listings.assign_fact_keys(spark, root)
    ids = [r.id_memory for r in a.select("id_memory").collect()]
    assert sorted(ids) == list(range(top + 1, top + 1 + len(ids)))
    b = listings.assign_fact_keys(spark, root)
    cols = [c for c in a.columns]
    assert _counts(a.select(*cols).collect()) == _counts(b.select(*cols).collect())


def test_brand_keys_second_run_adds_nothing(spark):
    root = data_dir("odd")
    first = listings.assign_brand_keys(spark, root)
    existing = spark.read.parquet(f"{root}/brand_marks.parquet")
    top = existing.agg(F.max("id_mark")).first()[0]
    new = sorted(r.id_mark for r in first.where("is_new").collect())
    assert new == list(range(top + 1, top + 1 + len(new)))
    names = first.select("name_mark")
    second = keys.assign_brand_keys(first.select("id_mark", "name_mark"), names)
    assert second.where("is_new").count() == 0


def test_star_load_accounts_for_every_silver_row(spark):
    root = data_dir("sf0.01")
    report = warehouse.load_star_schema(spark, root).groupBy("fact_table").agg(
        F.sum("rows_loaded").alias("l"), F.sum("rows_dropped").alias("d")).collect()
    sizes = {"tb_fact_memory": listings.silver_memory, "tb_fact_processor": listings.silver_processors,
             "tb_fact_video_card": listings.silver_video_cards, "tb_fact_motherboard": listings.silver_motherboards}
    for r in report:
        assert r.l + r.d == sizes[r.fact_table](spark, root).count()


def _split_by_time(spark, path, column, out_dir, parts=3):
    """Lay the rows of a stored table out as several arrival files, oldest first."""
    df = spark.read.parquet(path)
    ordered = df.withColumn("_r", F.percent_rank().over(Window.orderBy(column)))
    for i in range(parts):
        lo, hi = i / parts, (i + 1) / parts
        part = ordered.where((F.col("_r") >= lo) & ((F.col("_r") < hi) if i < parts - 1 else F.lit(True))).drop("_r")
        part.coalesce(1).write.parquet(os.path.join(out_dir, f"batch{i}"))
    return [os.path.join(out_dir, f"batch{i}") for i in range(parts)]


def _run_in_parts(spark, root, run):
    """Run a stream after each part of the sensor files arrives, and again without new files.

    The last batch's commit is lost in between, so the stream repeats that batch.
    """
    batches = _split_by_time(spark, f"{root}/sensor_readings.parquet", "arrived_at", tempfile.mkdtemp(prefix="sensor-src-"))
    landing = tempfile.mkdtemp(prefix="sensor-landing-")
    out, ckpt = tempfile.mkdtemp(prefix="sensor-out-"), tempfile.mkdtemp(prefix="sensor-ckpt-")
    for i, b in enumerate(batches):
        for f in os.listdir(b):
            if f.endswith(".parquet"):
                os.link(os.path.join(b, f), os.path.join(landing, f"{i}-{f}"))
        run(spark, landing, {}, out, ckpt)
        commits = [f for f in os.listdir(f"{ckpt}/commits") if f.isdigit()]
        for name in (last := max(commits, key=int), f".{last}.crc"):
            os.remove(f"{ckpt}/commits/{name}")
    run(spark, landing, {}, out, ckpt)
    return out


def test_sensor_stream_restarts_without_loss_or_repeats(spark):
    root = data_dir("odd")
    out = _run_in_parts(spark, root, stream_sensors.ingest_sensor_stream)
    streamed = stream_sensors.sensors_table(spark, out)
    batch = spark.read.parquet(f"{root}/sensor_readings.parquet")
    expected = sensors.sensor_rows(batch)
    assert _counts(streamed.collect()) == _counts(expected.select(*streamed.columns).collect())
    rejected = sensors.rejects(batch)
    assert _counts(spark.read.parquet(f"{out}/rejected").select(*rejected.columns).collect()) == _counts(rejected.collect())


def test_names_seen_are_looked_up_without_a_python_call_for_each(spark):
    out, ckpt = tempfile.mkdtemp(prefix="sensor-out-"), tempfile.mkdtemp(prefix="sensor-ckpt-")
    source, options = stream_source_path(spark, f"{data_dir('odd')}/sensor_readings.parquet")
    stream_sensors.ingest_sensor_stream(spark, source, options, out, ckpt)
    state = spark.read.format("state-metadata").load(ckpt)
    assert [r.operatorName for r in state.select("operatorName").distinct().collect()] == ["dedupe"]


def test_the_store_of_names_is_not_counted_and_settings_return(spark):
    source, options = stream_source_path(spark, f"{data_dir('odd')}/sensor_readings.parquet")
    key, provider, seen = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "spark.sql.streaming.stateStore.providerClass", []
    usual = spark.conf.get(provider)
    run_on_deliveries(spark, source, options, tempfile.mkdtemp(prefix="sensor-ckpt-"), lambda batch, _: seen.append((batch.count(), batch.sparkSession.conf.get(key, None))))
    assert seen and all(n and value == "false" for n, value in seen)
    assert (spark.conf.get(key, None), spark.conf.get(provider)) == (None, usual)


def _files_by_day(folder):
    return [len(list(day.glob("*.parquet"))) for day in Path(folder).glob("**/day=*")]


def test_a_batch_writes_one_file_for_each_day(spark):
    source, options = stream_source_path(spark, f"{data_dir('sf0.01')}/sensor_readings.parquet")
    out, ckpt = tempfile.mkdtemp(prefix="sensor-out-"), tempfile.mkdtemp(prefix="sensor-ckpt-")
    turbines.summarize_turbines(spark, source, options, out, ckpt)
    files = _files_by_day(f"{out}/summary")
    assert len(files) > 80 and set(files) == {1}


def test_readings_are_filed_by_several_tasks(spark):
    source, options = stream_source_path(spark, f"{data_dir('sf0.01')}/sensor_readings.parquet")
    out, ckpt = tempfile.mkdtemp(prefix="sensor-out-"), tempfile.mkdtemp(prefix="sensor-ckpt-")
    alarms.watch_temperatures(spark, source, options, out, ckpt)
    tasks = {f.name.split("-")[1] for f in Path(f"{out}/temperatures").glob("**/*.parquet")}
    assert len(tasks) > 1 and set(_files_by_day(f"{out}/temperatures")) == {1}


def _rounded(df):
    return _counts([tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()])


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_turbine_summary_equals_batch_with_late_files_and_restarts(spark, table):
    root = data_dir(table)
    out = _run_in_parts(spark, root, turbines.summarize_turbines)
    readings = sensors.parse_readings(spark.read.parquet(f"{root}/sensor_readings.parquet"))
    assert _rounded(turbines.hourly_summary(spark, out)) == _rounded(turbines.summarize_readings(readings))
    hours = {}
    for r in readings.where("idtemp IS NOT NULL AND reading_ts IS NOT NULL").collect():
        hours.setdefault((r.idtemp, r.reading_ts.replace(minute=0, second=0)), []).append(r)
    summary = turbines.hourly_summary(spark, out).collect()
    assert len(summary) == len(hours)
    for s in summary:
        rows = hours[s.idtemp, s.hour]
        warm = [r.temperature for r in rows if r.temperature not in (None, -999)]
        power = [r.powerfactor for r in rows if r.powerfactor is not None]
        assert s.readings == len(rows) and s.max_temperature == max(warm, default=None)
        assert s.avg_temperature == (pytest.approx(sum(warm) / len(warm)) if warm else None)
        assert s.avg_powerfactor == (pytest.approx(sum(power) / len(power)) if power else None)


def _plain_alarms(readings, limit):
    hottest = {}
    for r in readings:
        if None not in (r.idtemp, r.reading_ts, r.temperature) and r.temperature != -999:
            times = hottest.setdefault(r.idtemp, {})
            times[r.reading_ts] = max(r.temperature, times.get(r.reading_ts, r.temperature))
    found = []
    for turbine, times in hottest.items():
        for hot, run in itertools.groupby(sorted(times.items()), lambda x: x[1] > limit):
            run = list(run)
            if hot:
                found.append((turbine, run[0][0], run[-1][0], len(run), max(t for _, t in run)))
    return sorted(found)


@pytest.mark.parametrize("table,limit", [("odd", 45.0), ("sf0.01", 45.0), ("odd", 20.0)])
def test_alarms_are_right_with_late_files_and_restarts(spark, table, limit):
    root = data_dir(table)
    out = _run_in_parts(spark, root, partial(alarms.watch_temperatures, limit=limit))
    readings = sensors.parse_readings(spark.read.parquet(f"{root}/sensor_readings.parquet"))
    expected = _plain_alarms(readings.collect(), limit)
    columns = ["idtemp", "started_at", "ended_at", "readings", "peak_temperature"]
    assert sorted(map(tuple, alarms.temperature_alarms(spark, out).select(columns).collect())) == expected
    assert sorted(map(tuple, alarms.alarms_of_readings(readings, limit).select(columns).collect())) == expected


def test_stretches_take_the_hottest_reading_of_a_time_with_one_shuffle(spark):
    at = lambda minute, day=1: datetime(2026, 6, day, 10, minute)
    rows = [("A", at(0), 50.0), ("A", at(0), 20.0), ("A", at(1), 44.0), ("A", at(1), 46.0), ("A", at(1), 46.0), ("A", at(2), 45.0), ("A", at(0, 2), 60.0), ("B", at(0), 20.0)]
    found = alarms._stretches(spark.createDataFrame(rows, "idtemp string, reading_ts timestamp_ntz, temperature double"), 45.0)
    columns = ["idtemp", "hot", "started_at", "ended_at", "readings", "peak_temperature"]
    assert sorted(map(tuple, found.select(columns).collect())) == [
        ("A", False, at(2), at(2), 1, 45.0), ("A", True, at(0), at(1), 2, 50.0), ("A", True, at(0, 2), at(0, 2), 1, 60.0), ("B", False, at(0), at(0), 1, 20.0)]
    assert found._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange ") == 1


def test_listing_stream_equals_batch_silver(spark):
    root = data_dir("odd")
    source, options = stream_source_path(spark, f"{root}/raw_listings.parquet")
    out, ckpt = tempfile.mkdtemp(prefix="mem-out-"), tempfile.mkdtemp(prefix="mem-ckpt-")
    stream_listings.stream_silver_memory(spark, source, options, out, ckpt)
    stream_listings.stream_silver_memory(spark, source, options, out, ckpt)
    got = stream_listings.silver_memory_table(spark, out)
    expected = listings.silver_memory(spark, root)
    assert _counts(got.collect()) == _counts(expected.select(*got.columns).collect())
