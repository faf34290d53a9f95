"""Daily loads: repeated, interrupted and single days. All listings are made up."""

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from vitrine.operators import daily_loads, silver, zones
from vitrine.plans import warehouse
from vitrine.sources import catalog

NOW = dt.datetime(2026, 6, 9)
MEMORY = "Memória {}, 8GB, 3200MHz, DDR4"
CARD = "Placa de Vídeo RTX 4060 {}, 8GB GDDR6, 128 bits"
FACTS = [t.fact_table for t in silver.PRODUCT_TABLES]


def listing(day, name, category="memoria-ram"):
    return (f"rawzone/kabum/kabum_2026-06-0{day}/data.json", category, name, "100.00", "https://www.kabum.example/p/1", NOW)


def run(spark, db, out, loads, day=None):
    gate = spark.createDataFrame([(dt.date(2026, 6, d), "load") for d in loads] + [(dt.date(2026, 6, 9), "alert")], "data_collect date, action string")
    report = daily_loads.run_daily_loads(spark, db, out, gate, day and dt.date(2026, 6, day))
    return {r.data_collect.day: tuple(r)[1:] for r in report.collect()}


def stored(spark, db):
    """Facts in each table by day, and whether their keys are unique."""
    found = {}
    for table in FACTS:
        rows = spark.table(f"{db}.{table}").collect()
        assert len({r[0] for r in rows}) == len(rows)
        for r in rows:
            found[table, r.datacolect] = found.get((table, r.datacolect), 0) + 1
    return found


@pytest.fixture
def zone(spark):
    out = tempfile.mkdtemp(prefix="silver-")
    rows = [listing(1, MEMORY.format("Kingston Fury")), listing(1, MEMORY.format("Corsair")), listing(1, None)]
    rows += [listing(2, MEMORY.format("Corsair"))] * 2 + [listing(2, CARD.format("Galax"), "placa-de-video-vga")]
    rows += [listing(3, MEMORY.format("Kingston Fury")), listing(4, "Cabo", "ssd"), listing(9, MEMORY.format("Crucial"))]
    zones.build_silver_zone(spark.createDataFrame(rows, zones.RAW_LISTING_SCHEMA), out)
    db = catalog.create_database(spark, tempfile.mkdtemp(prefix="warehouse-"))
    daily_loads.create_tables(spark, db)
    # One name is listed twice.
    catalog.append_by_name(spark.createDataFrame([(7, "CORSAIR"), (3, "CORSAIR"), (9, None)], "id_mark bigint, name_mark string"), f"{db}.tb_dim_mark")
    return db, out


def test_repeated_loads_add_nothing(spark, zone):
    first = run(spark, *zone, loads=[1, 2, 4])
    assert {d: x[0] for d, x in first.items()} == {1: "load", 2: "load", 3: "alert", 4: "load", 9: "alert"}
    assert first[1][2] + first[1][-1] == 3 and first[2][2] == 2 and sum(first[2][2:]) == 3
    assert first[3][1:] == first[4][1:] == first[9][1:] == (0,) * 6
    facts, brands = stored(spark, zone[0]), sorted(map(tuple, spark.table(f"{zone[0]}.tb_dim_mark").collect()), key=str)
    assert sum(x[1] for x in first.values()) == len(brands) - 3
    corsair = spark.table(f"{zone[0]}.tb_fact_memory").where("memory_name LIKE '%CORSAIR%'").collect()
    assert len(corsair) == 3 and {r.id_mark_fk for r in corsair} == {3}
    assert run(spark, *zone, loads=[1, 2, 4]) == first
    assert stored(spark, zone[0]) == facts
    later = run(spark, *zone, loads=[1, 2, 3, 4])
    assert later[3][0] == "load" and later[1] == first[1] and later[3][2] == 1
    now = sorted(map(tuple, spark.table(f"{zone[0]}.tb_dim_mark").collect()), key=str)
    assert set(brands) <= set(now)


def test_a_single_day_leaves_others_alone(spark, zone):
    assert set(run(spark, *zone, loads=[1, 2], day=2)) == {2}
    assert {day for _, day in stored(spark, zone[0])} == {"2026-06-02"}


@pytest.mark.parametrize("step", ["tb_brand_days", "tb_dim_mark", "tb_fact_video_card", "tb_load_ledger"])
def test_an_interrupted_load_is_made_up_for(spark, zone, monkeypatch, step):
    expected = catalog.create_database(spark, tempfile.mkdtemp(prefix="warehouse-"))
    daily_loads.create_tables(spark, expected)
    catalog.append_by_name(spark.table(f"{zone[0]}.tb_dim_mark"), f"{expected}.tb_dim_mark")
    whole = run(spark, expected, zone[1], loads=[1, 2, 3])

    def failing(write):
        def wrapped(df, table, *rest):
            if table.endswith(step):
                raise RuntimeError("lost the cluster")
            write(df, table, *rest)

        return wrapped

    with monkeypatch.context() as patch:
        for name in ("append_by_name", "replace_partitions"):
            patch.setattr(catalog, name, failing(getattr(catalog, name)))
        with pytest.raises(RuntimeError):
            run(spark, *zone, loads=[1, 2, 3])
    assert run(spark, *zone, loads=[1, 2, 3]) == whole
    assert stored(spark, zone[0]) == stored(spark, expected)
    names = lambda db: sorted(map(tuple, spark.table(f"{db}.tb_dim_mark").collect()), key=str)
    assert names(zone[0]) == names(expected)


def test_a_day_without_rows_of_a_table_replaces_older_ones(spark, zone):
    zones.load_dimensions(spark, *zone)
    day = dt.date(2026, 6, 2)
    zones.load_facts(spark, *zone, [day])
    assert stored(spark, zone[0]) == {("tb_fact_memory", "2026-06-02"): 2, ("tb_fact_video_card", "2026-06-02"): 1}
    zones.build_silver_zone(spark.createDataFrame([listing(2, None)], zones.RAW_LISTING_SCHEMA), zone[1])
    zones.load_facts(spark, *zone, [day])
    assert stored(spark, zone[0]) == {}


def test_loaded_days_add_up_to_the_silver_zone(spark, sf001):
    report = warehouse.run_daily_loads(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/raw_listings.parquet")
    per_day = {r[0]: r[1] for r in silver.silver_brands(raw).groupBy("data_collect").agg(F.count("*")).collect()}
    rows = report.collect()
    assert {r.action for r in rows} == {"load", "alert"} and len(rows) == len({r.data_collect for r in rows}) >= len(per_day)
    for r in rows:
        assert sum(r[3:]) == (per_day.get(r.data_collect, 0) if r.action == "load" else 0)


def test_titles_are_read_once_for_products_and_brands(spark):
    # A made-up name that differs each time it is read.
    name = F.udf(lambda _: f"Processador {uuid.uuid4().hex}").asNondeterministic()
    raw = spark.createDataFrame([listing(1, "", "processadores")] * 3, zones.RAW_LISTING_SCHEMA).withColumn("name", name("name"))
    out = tempfile.mkdtemp(prefix="silver-")
    zones.build_silver_zone(raw, out)
    stored = {r.name_mark for r in spark.read.parquet(f"{out}/products").where("table_name IS NOT NULL").collect()}
    assert len(stored) == 3 and stored == {r.member for r in zones.read_dimension(spark, out, "dim_marca").collect()}
