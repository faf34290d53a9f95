"""Jobs that write to warehouse tables: what they store, and what a second run adds."""

import tempfile
from collections import Counter

import pytest

from tests.conftest import data_dir
from vitrine.plans import listings, warehouse
from vitrine.sources import catalog


def counted(df, times=1):
    return Counter({row: times * n for row, n in Counter(map(tuple, df.collect())).items()})


@pytest.fixture
def database(spark):
    return catalog.create_database(spark, tempfile.mkdtemp(prefix="writes-"))


@pytest.mark.parametrize("name", ["fact_memory", "fact_processor", "fact_video_card", "fact_motherboard"])
def test_facts_are_appended_and_numbered(spark, database, name):
    root = data_dir("odd")
    facts = getattr(listings, name)(spark, root)
    for run in (1, 2):
        stored = getattr(warehouse, name)(spark, root, database)
        assert stored.dtypes == facts.dtypes and counted(stored) == counted(facts, run)
    ids = [r[0] for r in spark.table(f"{database}.tb_{name}").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_runs_append_and_brands_are_added_once(spark, database):
    root = data_dir("odd")
    brands, facts = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("brand_marks", "memory_facts"))
    latest = facts.where(facts.datacolect == facts.agg({"datacolect": "max"}).first()[0])
    for run in (1, 2):
        assert counted(warehouse.table_roundtrip(spark, root, database)) == counted(brands, run)
        assert counted(warehouse.insert_select(spark, root, database)) == counted(facts) + counted(latest, run)
        assert counted(warehouse.quarantine_raw_listings(spark, root, database)) == counted(listings.quarantine_raw_listings(spark, root))
    db = warehouse._warehouse(spark, tempfile.mkdtemp(prefix="brands-"), brands)
    added = warehouse.assign_brand_keys(spark, root, db).where("is_new")
    assert added.count() and counted(spark.table(f"{db}.tb_dim_mark")) == counted(brands) + counted(added.drop("is_new"))
    assert warehouse.assign_brand_keys(spark, root, db).where("is_new").count() == 0
