"""Products across shops, parts that fit, and crawls, against brute force over the stored tables."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators import cards, products
from vitrine.plans import extraction, listings

SLUGS = ("placas-mae", "memoria-ram", "processadores", "placa-de-video-vga")


def best_matches(titles):
    """``titles``: (category, site, title) triples."""
    words = {t: frozenset(re.findall(r"(?:[^\W\d_]|[0-9])+", t)) for _, _, t in titles}
    specs = {t: frozenset(w for w in own if re.search("[0-9]", w)) for t, own in words.items()}
    found = {}
    for category, site, title in titles:
        if site == "kabum" and words[title]:
            fits = [t for c, s, t in titles if c == category and s == "pichau" and words[t] and specs[t] == specs[title]]
            ranked = sorted((-len(words[title] & words[t]) / len(words[title] | words[t]), t) for t in fits)
            found[category, title] = (ranked[0][1], -ranked[0][0]) if ranked else (None, None)
    return found


def matched(rows):
    return {(r.category, r.kabum_title): (r.pichau_title, r.similarity) for r in rows}


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_matches_equal_brute_force(spark, table):
    root = data_dir(table)
    clean = listings.clean_raw_listings(spark, root).where(F.col("title").isNotNull() & F.col("category").isin(*SLUGS))
    titles = {(r.category, r.site, re.sub(r"\s+", " ", r.title)) for r in clean.select("category", "site", "title").distinct().collect()}
    assert matched(listings.match_products_across_shops(spark, root).collect()) == best_matches(titles)


def test_matches_of_made_up_titles(spark):
    random = np.random.default_rng(6)
    vocabulary = np.array(["RAM", "MEMÓRIA", "RGB", "FURY", "PRO", "BLACK", "X", "Ç", "8GB", "16GB", "-", "..."])
    titles = {(SLUGS[k % 2], ("kabum", "pichau")[k % 3 % 2], " ".join(random.choice(vocabulary, random.integers(1, 8)))) for k in range(500)}
    table = spark.createDataFrame([*titles, (SLUGS[0], "kabum", None), ("ssd", "kabum", "RAM")], "category string, site string, title string")
    assert matched(products.match_products_across_shops(table).collect()) == best_matches(titles)
    assert products.match_products_across_shops(table.limit(0)).count() == 0


def test_words_are_found_once_for_each_title(spark):
    rows = [(SLUGS[0], "kabum", title) for title in ("RAM 8GB", "RAM  8GB", "...", None)]
    found = products._title_words(spark.createDataFrame(rows, "category string, site string, title string"))
    assert {r.title: r["size"] for r in found.collect() if r["size"] and r["size"] > 0} == {"RAM 8GB": 2}
    above, _, below = found._jdf.queryExecution().optimizedPlan().toString().partition("Aggregate")
    assert "regexp_extract_all" in above + below.partition("\n")[0] and "regexp_extract_all" not in below.partition("\n")[2]


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_cheapest_sets_equal_brute_force(spark, table):
    root = data_dir(table)
    offers = lambda df: [r for r in df.where("value > 0 AND uri IS NOT NULL AND uri <> 'Não encontrado' AND data_collect IS NOT NULL").distinct().collect()]
    plain = lambda s: None if s in (None, "", "NOT_INFO") else re.sub(r"\s", "", s)
    boards, memory, video = (offers(f(spark, root)) for f in (listings.silver_motherboards, listings.silver_memory, listings.silver_video_cards))
    sockets = listings.processor_extended_specs(spark, root).select("title", "socket").distinct()
    clean = listings.clean_raw_listings(spark, root).where("category = 'processadores'").withColumnsRenamed({"price": "value", "link": "uri"})
    processors = offers(clean.select("title", "data_collect", "value", "uri").join(sockets, "title"))
    best = {}
    for b in boards:
        if plain(b.socket) and b.ddr:
            key = b.data_collect, plain(b.socket), b.ddr
            best[key] = min(best.get(key, (b.value, b.uri)), (b.value, b.uri))
    want = {}
    for (day, socket, ddr), board in best.items():
        fits = [[(r.value, r.uri) for r in rows] for rows in (
            [r for r in processors if r.data_collect == day and plain(r.socket) == socket],
            [r for r in memory if r.data_collect == day and r.ddr == ddr],
            [r for r in video if r.data_collect == day])]
        if all(fits):
            parts = [board, *map(min, fits)]
            want[day, socket, ddr] = (*(x for part in parts for x in part), sum(p for p, _ in parts))
    found = {tuple(r[:3]): tuple(r[3:]) for r in listings.cheapest_compatible_pc(spark, root).collect()}
    assert found == want and want


def test_crawl_coverage(spark):
    root = data_dir("sf0.001")
    stored = spark.read.parquet(f"{root}/listing_pages.parquet").drop("html").collect()
    empty = {r.page_id for r in extraction.empty_listing_pages(spark, root).collect()}
    report = extraction.crawl_coverage(spark, root).collect()
    days = {r.data_collect for r in stored}
    assert len(report) == 32 * len(days) == len({(r.data_collect, r.url) for r in report})
    for r in report:
        fetches = [p for p in stored if (p.data_collect, p.url) == (r.data_collect, r.url)]
        good = [(p.fetched_at, p.page_id) for p in fetches if p.page_id not in empty]
        assert (r.fetches, r.page_id) == (len(fetches), max(good)[1] if good else None)
        assert r.status == ("fetched" if good else "failed" if fetches else "missing")


def test_a_third_shop_brings_its_own_extractor(spark):
    def rows(html):  # made-up pages of a made-up shop
        for k, line in enumerate(html.split("\n"), 1):
            yield k, *line.split("|")

    shop = cards.SiteAdapter("megabit", "https://megabit.example", 2, "{host}/{slug}/{page}", {}, "tudo", ((rows, "centavos"),))
    page = (1, "megabit", "memoria-ram", 1, "RAM 8GB|19990|/p/1\nRAM 16GB|5|https://x.example/2")
    pages = spark.createDataFrame([page], "page_id bigint, site string, category string, page_no int, html string").withColumns(
        {"data_collect": F.lit("2026-06-01").cast("date"), "fetched_at": F.lit("2026-06-01").cast("timestamp_ntz")})
    found = cards.raw_listings_from_pages(pages, (*cards.SITE_ADAPTERS, shop)).orderBy("card_pos").collect()
    assert [(r.site, r.name, r.value, r.link) for r in found] == [
        ("megabit", "RAM 8GB", "199.90", "https://megabit.example/p/1"), ("megabit", "RAM 16GB", "0.05", "https://x.example/2")]
    assert [r.url for r in shop.frontier(pages.select("category")).collect()] == ["https://megabit.example/tudo/1", "https://megabit.example/tudo/2"]
    spark.udtf.register("megabit_cards", cards.card_function(shop))
    pages.createOrReplaceTempView("megabit_pages")
    assert [r.name for r in spark.sql("SELECT c.name FROM megabit_pages, LATERAL megabit_cards(html) c ORDER BY c.card_pos").collect()] == ["RAM 8GB", "RAM 16GB"]
