"""The gold zone after late files, reruns and cut-off builds. Listings come from the stored tables."""

import tempfile
from collections import Counter

import pytest

from tests.conftest import data_dir
from vitrine.operators import gold
from vitrine.plans import warehouse
from vitrine.sources import catalog

NAMES = list(warehouse.GOLD_TABLES)


def build(spark, db, raw):
    """Build from a copy of the listings ``raw``; returns the manifest."""
    root = tempfile.mkdtemp(prefix="landed-")
    raw.write.parquet(f"{root}/raw_listings.parquet")
    tables = {name: job(spark, root) for name, job in warehouse.GOLD_TABLES.items()}
    return sorted(map(tuple, gold.build_gold_zone(spark, db, tables).collect()), key=str)


def content(spark, db):
    return {name: Counter(tuple(r[c] for c in sorted(r.asDict())) for r in spark.table(f"{db}.{name}").collect()) for name in NAMES}


def test_late_files_and_reruns(spark, monkeypatch):
    new = lambda: catalog.create_database(spark, tempfile.mkdtemp(prefix="gold-"))
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/raw_listings.parquet")
    late = raw.where("source_path LIKE '%2026-06-0_/%' AND pmod(hash(link), 3) = 0")
    first, whole = new(), new()
    build(spark, first, raw.exceptAll(late))
    expected = build(spark, whole, raw)
    replaced = []
    write = catalog.replace_partitions

    def cut_off(df, table, column, values):
        if replaced:
            raise RuntimeError("lost the cluster")
        replaced.append(table)
        write(df, table, column, values)

    with monkeypatch.context() as patch:
        patch.setattr(catalog, "replace_partitions", cut_off)
        with pytest.raises(RuntimeError):
            build(spark, first, raw)
    assert build(spark, first, raw) == expected
    assert content(spark, first) == content(spark, whole)
    assert {(n, d): c for n, d, c, _ in expected} == {
        (n, r[0]): r[1] for n in NAMES for r in spark.table(f"{whole}.{n}").groupBy("data_collect").count().collect()}

    monkeypatch.setattr(catalog, "replace_partitions", lambda *_: pytest.fail("nothing has changed"))
    assert build(spark, first, raw) == expected


def test_emptied_days_are_cleared(spark):
    db = catalog.create_database(spark, tempfile.mkdtemp(prefix="gold-"))
    rows = spark.createDataFrame([(1, "2026-06-01"), (2, "2026-06-02"), (3, None)], "x int, day string").selectExpr("x", "date(day) AS data_collect")
    for kept in ("true", "x = 2", "x > 1", "false"):
        gold.build_gold_zone(spark, db, {"t": rows.where(kept)})
        assert sorted(r.x for r in spark.table(f"{db}.t").collect()) == sorted(r.x for r in rows.where(kept).collect())
