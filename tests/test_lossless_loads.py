"""Cases in which a load, a copy or a parse could lose or change data. All rows are made up."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from vitrine.operators import analytics, cards, delimited, sensors, silver, zones
from vitrine.plans import connectors
from vitrine.sources import catalog, raw_json

RAW = zones.RAW_LISTING_SCHEMA
NOW = dt.datetime(2026, 6, 3)


def listing(day, name, value="100.00", category="memoria-ram", site="kabum"):
    return (f"rawzone/{site}/{site}_{day}/data.json", category, name, value, "https://www.kabum.example/p/1", NOW)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def new_warehouse(spark):
    db = catalog.create_database(spark, tempfile.mkdtemp(prefix="warehouse-"))
    zones.create_star_schema(spark, db, whole_values=True)
    return db


def test_load_keeps_long_titles_and_large_prices(spark):
    out = tempfile.mkdtemp(prefix="silver-")
    long = "Memória " + "X" * 300 + ", 8GB, 3200MHz, DDR4"
    raw = spark.createDataFrame([listing("2026-06-01", long, "123456789.50"), listing("2026-06-01", None)], RAW)
    zones.build_silver_zone(raw, out)
    db = new_warehouse(spark)
    zones.load_dimensions(spark, db, out)
    report = rows(zones.load_facts(spark, db, out))
    assert report == [("tb_fact_memory", dt.date(2026, 6, 1), 1, 1)]
    stored = spark.table(f"{db}.tb_fact_memory").first()
    assert len(stored.memory_name) > 300 and str(stored.value) == "123456789.50"
    assert spark.read.parquet(f"{out}/_dropped").where("fact_table = 'tb_fact_memory'").count() == 1


def test_days_load_one_by_one(spark):
    out = tempfile.mkdtemp(prefix="silver-")
    name = "Memória Kingston Fury, 8GB, 3200MHz, DDR4"
    zones.build_silver_zone(spark.createDataFrame([listing("2026-06-01", name), listing("2026-06-02", name), listing("2026-06-02", name)], RAW), out)
    db = new_warehouse(spark)
    zones.load_dimensions(spark, db, out)
    for day, n in ((1, 1), (2, 2)):
        assert rows(zones.load_facts(spark, db, out, days=[dt.date(2026, 6, day)])) == [("tb_fact_memory", dt.date(2026, 6, day), n, 0)]
    assert sorted(r.id_memory for r in spark.table(f"{db}.tb_fact_memory").collect()) == [1, 2, 3]


def test_rerun_of_an_emptied_day_leaves_other_days(spark):
    out = tempfile.mkdtemp(prefix="silver-")
    name = "Memória Kingston Fury, 8GB, 3200MHz, DDR4"
    zones.build_silver_zone(spark.createDataFrame([listing("2026-06-01", name), listing("2026-06-02", name)], RAW), out)
    again = zones.build_silver_zone(spark.createDataFrame([listing("2026-06-01", name, category="ssd")], RAW), out)
    counts = {r.table_name: r.row_count for r in again.collect()}
    assert counts["memoria_k"] == counts["dim_marca"] == 0 and counts["dim_categoria"] == 1
    assert [r.data_collect for r in zones.read_product(spark, out, silver.MEMORY).collect()] == [dt.date(2026, 6, 2)]
    assert zones.build_silver_zone(spark.createDataFrame([], RAW), out).count() == 0


def test_csv_copy_keeps_padding_quotes_and_repeats(spark):
    lines = ["sku,title,brand,price,stock,updated", '1, padded ,b,1.0,2,x', '2,"say ""hi"", you",b,,,y', '1, padded ,b,1.0,2,x']
    source = spark.createDataFrame([("exports/feed_1.csv", k + 1, x) for k, x in enumerate(lines)], "file_name string, line_no int, line string")
    parsed = delimited.parse_rows(source, delimited.FEED_EXPORT)
    out = tempfile.mkdtemp(prefix="copy-") + "/feed"
    connectors._copy_feed(parsed, out)
    copied = connectors.read_feed_copy(spark, out, parsed)
    assert [r.title for r in copied.orderBy("line_no").collect()] == [" padded ", 'say "hi", you', " padded "]
    with pytest.raises(ValueError, match="differ"):
        connectors.read_feed_copy(spark, out, parsed.where("line_no > 2"))


def test_sensor_bodies(spark):
    good = '{"idtemp":"1","powerfactor":"0.9","hydraulicpressure":1.50,"temperature":"41.5","timestamp":"2026-06-01T10:00:00"}'
    bodies = {
        "good": good,
        "nested": '{"extra":{"temperature":7},' + good[1:],
        "joined": good + good,
        "trailing": good + ',"x":1',
        "fraction": good.replace("10:00:00", "10:00:00.5"),
    }
    files = spark.createDataFrame([(k, NOW, v) for k, v in bodies.items()], "file_name string, arrived_at timestamp_ntz, body string")
    read = {r.file_name: r for r in sensors.parse_readings(files).collect()}
    assert set(read) == {"good", "nested", "fraction"}
    assert read["nested"].temperature == 41.5 and read["fraction"].reading_ts is None and read["good"].reading_ts is not None
    assert {r.file_name: r.hydraulicpressure for r in sensors.sensor_rows(files).collect()}["good"] == "1.50"
    assert {r.file_name: r.reason for r in sensors.rejects(files).collect()} == {"joined": "not_json", "trailing": "not_json"}


def test_centavos_become_reais(spark):
    df = spark.createDataFrame([("129990",), ("5",), ("",), (None,)], "d string")
    assert [r[0] for r in df.select(cards._reais(F.col("d"))).collect()] == ["1299.90", "0.05", "", None]


def test_price_alerts_and_brand_shares(spark):
    prices = [(1, "100"), (2, "90"), (3, "80.99"), (4, "80.99"), (5, "0")]
    df = spark.createDataFrame([("kabum", "u", dt.date(2026, 6, d), p) for d, p in prices], "site string, link string, data_collect date, p string")
    alerts = analytics.price_alerts(df.withColumn("price", F.col("p").cast("decimal(12,2)"))).collect()
    assert [(r.data_collect.day, str(r.trailing_min)) for r in alerts] == [(3, "90.00")]
    day = dt.date(2026, 6, 1)
    listed = [(day, "c", "A", "10"), (day, "c", "A", "20"), (day, "c", "A", "0"), (day, "c", None, None)]
    shares = spark.createDataFrame(listed, "data_collect date, category string, name_mark string, v string").withColumn("value", F.col("v").cast("decimal(12,2)"))
    assert [(r.name_mark, r.listings, r.share, r.median_price and str(r.median_price)) for r in analytics.brand_share_daily(shares).orderBy("name_mark").collect()] == [
        (None, 1, 0.25, None), ("A", 3, 0.75, "10.00")]


def test_large_site_day_is_landed_by_several_tasks(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before, root = spark.conf.get(size), tempfile.mkdtemp(prefix="landing-") + "/raw"
    listings = spark.range(0, 20_000, 1, 8).selectExpr(
        "'kabum' AS site", "DATE'2026-06-03' AS data_collect", "'memoria-ram' AS category", "sha2(string(id), 256) AS name", "'R$ 1,00' AS value", "string(id) AS link"
    )
    spark.conf.set(size, "100k")
    try:
        raw_json.land_listings(listings, root)
    finally:
        spark.conf.set(size, before)
    landed = raw_json.read_landed(spark, root)
    assert landed.select("name", "link").exceptAll(listings.select("name", "link")).isEmpty() and landed.count() == 20_000
    assert len(landed.inputFiles()) > 1
