"""The product dimension against a plain search for connected listings."""

import re
import tempfile

import numpy as np
import pytest

from tests.conftest import data_dir
from vitrine.operators.product_dimension import build_product_dimension
from vitrine.plans import listings
from vitrine.sources import catalog

SLUGS = ("placas-mae", "memoria-ram", "processadores", "placa-de-video-vga")


def plain_products(rows):
    """For each listing the smallest title and the number of listings of its product."""
    titles = {}
    for category, site, link, title in rows:
        if category in SLUGS and link not in (None, "Não encontrado"):
            own = titles.setdefault((category, site, link), set())
            own |= {re.sub(r"\s+", " ", title)} if title else set()
    carrying = {}
    for listing, own in titles.items():
        for title in own:
            carrying.setdefault((listing[0], title), []).append(listing)
    found = {}
    for listing in titles:
        if listing in found:
            continue
        product, waiting = {listing}, [listing]
        while waiting:
            at = waiting.pop()
            near = {x for t in titles[at] for x in carrying[at[0], t]} - product
            product |= near
            waiting += near
        name = min((t for x in product for t in titles[x]), default=None)
        found |= {x: (name, len(product), min(product)) for x in product}
    return found


def check(clean, db):
    rows = build_product_dimension(clean, db).collect()
    expected = plain_products([tuple(r) for r in clean.select("category", "site", "link", "title").distinct().collect()])
    assert {(r.category, r.site, r.link): (r.product_name, r.product_listings) for r in rows} == {k: x[:2] for k, x in expected.items()}
    assert len(rows) == len(expected)
    pairs = {(r.id_product, r.category, expected[r.category, r.site, r.link][2]) for r in rows}
    assert len(pairs) == len({x[0] for x in pairs}) == len({x[1:] for x in pairs})
    return {(r.category, r.site, r.link): r.id_product for r in rows}


@pytest.fixture
def db(spark):
    return catalog.create_database(spark, tempfile.mkdtemp(prefix="products-"))


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_stored_listings(spark, db, table):
    clean = listings.clean_raw_listings(spark, data_dir(table))
    ids = check(clean, db)
    assert check(clean.union(clean).repartition(5), db) == ids
    assert spark.table(f"{db}.tb_dim_product").count() == len(set(ids.values())) and spark.table(f"{db}.tb_listing_product").count() == len(ids)


def test_long_chains_of_made_up_titles(spark, db):
    random = np.random.default_rng(4)
    rows = [(SLUGS[0], "kabum", f"chain/{k}", f"T{k + j:03}") for k in range(60) for j in (0, 1)]
    rows += [(SLUGS[k % 2], ("kabum", "pichau")[k % 3 % 2], f"p/{random.integers(200)}", f"N {random.integers(250)}") for k in range(300)]
    rows += [(SLUGS[1], "kabum", "none", None), (SLUGS[1], "pichau", "none", ""), (SLUGS[0], "kabum", None, "T001"), ("ssd", "kabum", "x", "T001")]
    made_up = spark.createDataFrame(rows, "category string, site string, link string, title string")
    check(made_up, db)
    assert build_product_dimension(made_up.limit(0), db).count() == 0
