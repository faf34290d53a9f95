"""Late listings: the warehouse ends up as if all had landed in time."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators import late_loads, silver, zones
from vitrine.plans import warehouse
from vitrine.sources import catalog
from vitrine.sources.tables import read_table


def facts(spark, db):
    """All facts without their own keys, which must be unique."""
    found = []
    for t in silver.PRODUCT_TABLES:
        rows = spark.table(f"{db}.{t.fact_table}")
        assert rows.select(t.fact_key).distinct().count() == rows.count()
        names = spark.table(f"{db}.tb_dim_mark").groupBy("name_mark").agg(F.min("id_mark").alias("id_mark_fk"))
        found += [(t.fact_table, *map(str, r)) for r in rows.drop(t.fact_key).join(names, "id_mark_fk").drop("id_mark_fk").collect()]
    return sorted(found)


@pytest.mark.parametrize("cut_off", [None, "tb_fact_memory", "tb_fact_motherboard"])
def test_late_rows_complete_each_day(spark, monkeypatch, cut_off):
    root = data_dir("odd")
    raw = warehouse._raw(spark, root).where("source_path RLIKE '2026-06-0[1-4]'").coalesce(1).checkpoint()
    brands = read_table(spark, root, "brand_marks")
    # The day of a few files is moved back, so that there are enough late rows.
    raw = raw.withColumn("landed_at", F.expr("landed_at + make_dt_interval(IF(hash(source_path) % 4 = 0, 3, 0))"))
    run = tempfile.mkdtemp(prefix="late-")
    whole, db = warehouse._warehouse(spark, f"{run}/whole", brands), warehouse._warehouse(spark, f"{run}/db", brands)
    loaded = {(r.fact_table, r.datacolect): r.rows_loaded for r in warehouse._load(spark, raw, whole, f"{run}/whole").collect()}
    warehouse._load(spark, raw.where(~late_loads.landed_late()), db, f"{run}/db")
    before = facts(spark, db)
    if cut_off:
        append = catalog.append_by_name

        def stop(df, table):
            if table.endswith(cut_off):
                raise InterruptedError
            append(df, table)

        monkeypatch.setattr(catalog, "append_by_name", stop)
        with pytest.raises(InterruptedError):
            late_loads.load_late_listings(db, raw)
        monkeypatch.undo()
    report = late_loads.load_late_listings(db, raw).collect()
    after = facts(spark, db)
    assert after == facts(spark, whole) and len(after) > len(before)
    assert report and all(r.rows_before + r.rows_added == loaded[r.fact_table, r.datacolect] for r in report)
    if not cut_off:
        assert len(after) - len(before) == sum(r.rows_added for r in report)
    again = late_loads.load_late_listings(db, raw).collect()
    assert facts(spark, db) == after and sum(r.rows_added for r in again) == 0
    assert sorted((r.fact_table, r.datacolect, r.rows_dropped) for r in again) == sorted((r.fact_table, r.datacolect, r.rows_dropped) for r in report)


def test_late_rows_of_a_day_are_appended_as_one_file(spark):
    # Made-up listings, all late for one day.
    rows = [("rawzone/kabum/kabum_2026-06-01/data.json", "memoria-ram", f"Memória Kingston {i}GB", "100.00", "https://www.kabum.example/p/1", dt.datetime(2026, 6, 9)) for i in range(40)]
    db = warehouse._warehouse(spark, tempfile.mkdtemp(prefix="late-"), spark.createDataFrame([(1, "KINGSTON")], "id_mark bigint, name_mark string"))
    late_loads.load_late_listings(db, spark.createDataFrame(rows, zones.RAW_LISTING_SCHEMA).repartition(4)).collect()
    stored = spark.table(f"{db}.tb_fact_memory").select(F.input_file_name()).collect()
    assert len(stored) == 40 and len(set(stored)) == 1
