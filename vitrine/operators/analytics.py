"""Price analytics over cleaned listings and the warehouse facts.

All of them aggregate before anything order-dependent runs: per-day minima are
computed with partial (map-side) aggregation, and windows only ever see one row
per listing and day, so a listing repeated millions of times costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.paths import SITE_KEYS
from vitrine.functions.text import is_blank, title_key
from vitrine.operators.clean import PRODUCT_CATEGORIES, is_product_category

MISSING_LINK = "Não encontrado"


def _priced_links(clean: DataFrame) -> DataFrame:
    return clean.where(
        F.col("price").isNotNull() & F.col("link").isNotNull() & (F.col("link") != MISSING_LINK)
    )


def price_history_daily(clean: DataFrame) -> DataFrame:
    """Per shop, link and day: lowest and highest price and how often it was seen."""
    return _priced_links(clean).groupBy("site", "link", "data_collect").agg(
        F.min("category").alias("category"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("observations"),
    )


def daily_price_changes(clean: DataFrame) -> DataFrame:
    """Day-over-day change of each listing's lowest price, against the previous day
    it was seen; unchanged days are left out."""
    daily = _priced_links(clean).groupBy("site", "link", "data_collect").agg(F.min("price").alias("price"))
    by_listing = Window.partitionBy("site", "link").orderBy("data_collect")
    change = F.col("price") - F.col("prev_price")
    return (
        daily.select(
            "site", "link", "data_collect",
            F.lag("data_collect").over(by_listing).alias("prev_date"),
            F.lag("price").over(by_listing).alias("prev_price"),
            "price",
        )
        .where(F.col("prev_date").isNotNull())
        .select(
            "site", "link", "data_collect", "prev_date", "prev_price", "price",
            change.cast("decimal(13,2)").alias("change"),
            F.when(F.col("prev_price") != 0, change.cast("double") / F.col("prev_price").cast("double")).alias("pct_change"),
        )
        .where(F.col("change") != 0)
    )


def cheapest_site_by_title(clean: DataFrame) -> DataFrame:
    """For titles listed on both shops on a day: each shop's lowest price, the
    cheaper shop (or ``tie``) and the difference."""
    rows = clean.where(
        F.col("title").isNotNull() & F.col("price").isNotNull() & is_product_category(F.col("category"))
    )
    per_title = rows.groupBy(title_key(F.col("title")).alias("title_key"), "data_collect").agg(
        F.min(F.when(F.col("site") == "kabum", F.col("price"))).alias("kabum_price"),
        F.min(F.when(F.col("site") == "pichau", F.col("price"))).alias("pichau_price"),
    )
    k, p = F.col("kabum_price"), F.col("pichau_price")
    return per_title.where(k.isNotNull() & p.isNotNull()).select(
        "title_key", "data_collect", "kabum_price", "pichau_price",
        F.when(k < p, F.lit("kabum")).when(p < k, F.lit("pichau")).otherwise(F.lit("tie")).alias("cheaper_site"),
        F.abs(k - p).cast("decimal(12,2)").alias("difference"),
    )


def brand_price_summary(facts: DataFrame, brands: DataFrame) -> DataFrame:
    """Warehouse memory prices per brand and month: listings, min, mean and max.

    The facts are aggregated per brand key and month first, and only the small
    aggregate is joined to the brand dimension.
    """
    day = F.try_to_date(F.col("datacolect"), "yyyy-MM-dd")
    monthly = (
        facts.where(F.col("value").isNotNull() & day.isNotNull() & F.col("id_mark_fk").isNotNull())
        .groupBy(F.col("id_mark_fk").alias("id_mark"), F.trunc(day, "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.min("value").alias("min_value"),
            F.avg(F.col("value").cast("double")).alias("avg_value"),
            F.max("value").alias("max_value"),
        )
    )
    return monthly.join(brands.select("id_mark", "name_mark"), "id_mark", "inner").select(
        "id_mark", "name_mark", "month", "listings", "min_value", "avg_value", "max_value"
    )


def listing_lifespan(clean: DataFrame) -> DataFrame:
    """Per shop and link: first and last day seen, days seen, rows and distinct prices."""
    rows = clean.where(F.col("link").isNotNull() & (F.col("link") != MISSING_LINK))
    # Reduce to one row per listing, day and price before counting distinct values,
    # so the heavily repeated listings shrink map-side.
    per_day_price = rows.groupBy("site", "link", "data_collect", "price").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_day_price.groupBy("site", "link", "data_collect").agg(F.sum("n").alias("n"))
    days = per_day.groupBy("site", "link").agg(
        F.min("data_collect").alias("first_seen"),
        F.max("data_collect").alias("last_seen"),
        F.count(F.lit(1)).alias("days_seen"),
        F.sum("n").alias("rows_seen"),
    )
    prices = (
        per_day_price.where(F.col("price").isNotNull())
        .select("site", "link", "price").distinct()
        .groupBy("site", "link").agg(F.count(F.lit(1)).alias("distinct_prices"))
    )
    return days.join(prices, ["site", "link"], "left").select(
        "site", "link", "first_seen", "last_seen", "days_seen",
        F.col("rows_seen").cast("bigint").alias("rows_seen"),
        F.coalesce(F.col("distinct_prices"), F.lit(0)).cast("bigint").alias("distinct_prices"),
    )


def lower_median(df: DataFrame, keys, value: str, alias: str) -> DataFrame:
    """Exact lower median of ``value`` per group.

    Values are first counted per (group, value), which shrinks repeated values
    map-side; a running count over the distinct values then finds the first one
    reaching rank ceil(n / 2). A group's rows never have to sit in one task.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
    w_total = Window.partitionBy(*keys)
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.select(
        *keys, value,
        F.sum("__c").over(w_run).alias("__run"),
        F.sum("__c").over(w_total).alias("__n"),
    )
    return (
        ranked.where(F.col("__run") >= F.ceil(F.col("__n") / 2))
        .groupBy(*keys)
        .agg(F.min(value).alias(alias))
    )


def memory_price_per_gb(silver_memory: DataFrame) -> DataFrame:
    """Price per gigabyte of memory modules by DDR generation and day."""
    rows = silver_memory.where((F.col("gb") > 0) & (F.col("value") > 0)).select(
        "ddr", "data_collect",
        (F.col("value").cast("double") / F.col("gb").cast("double")).alias("price_per_gb"),
    )
    keys = ["ddr", "data_collect"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("price_per_gb").alias("min_per_gb"),
        F.max("price_per_gb").alias("max_per_gb"),
    )
    median = lower_median(rows, keys, "price_per_gb", "median_per_gb")
    return stats.join(median, keys).select(
        "ddr", "data_collect", "listings", "min_per_gb", "median_per_gb", "max_per_gb"
    )


def category_daily_counts(clean: DataFrame) -> DataFrame:
    """Listings per shop, category and day, with counts of missing title, price or
    link and of files that landed after their collection day."""
    return clean.groupBy("site", "data_collect", "category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(is_blank(F.col("title")), 1)).alias("no_title"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("no_price"),
        F.count(F.when(F.col("link").isNull() | (F.col("link") == MISSING_LINK), 1)).alias("no_link"),
        F.count(F.when(F.to_date(F.col("landed_at")) > F.col("data_collect"), 1)).alias("late"),
    )


def approx_distinct_links_per_day(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct links per shop and day (relative standard
    error ``rsd``); sketches merge map-side, so cost does not grow with repeats."""
    rows = clean.where(F.col("link").isNotNull() & (F.col("link") != MISSING_LINK))
    return rows.groupBy("site", "data_collect").agg(
        F.approx_count_distinct("link", rsd=rsd).cast("bigint").alias("approx_links")
    )


def approx_price_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Price quartiles per category and day from a mergeable quantile sketch; the
    rank error is at most n / accuracy."""
    rows = clean.where(F.col("price").isNotNull() & is_product_category(F.col("category")))
    q = F.percentile_approx(F.col("price").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (
        rows.groupBy("category", "data_collect")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "category", "data_collect", "n",
            F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        )
    )


def preview(tables: dict, n: int = 15) -> DataFrame:
    """The first ``n`` rows of each silver table under a fixed total order:
    data_collect, site, uri, value, name_mark, then the remaining columns,
    ascending with NULLs first. Each table is cut with a top-k, never sorted whole."""
    out = None
    for label, df in tables.items():
        lead = ["data_collect", "site", "uri", "value", "name_mark"]
        order = lead + [c for c in df.columns if c not in lead]
        top = df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
        w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
        ranked = top.select(
            F.lit(label).alias("table_name"),
            F.row_number().over(w).cast("int").alias("rank"),
            "site", "data_collect", "name_mark", "uri", "value",
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def price_alerts(clean: DataFrame, share: str = "0.10") -> DataFrame:
    """Days on which a listing's lowest price fell by more than ``share`` (a decimal
    fraction) below the lowest of all its earlier days; a first day never alerts."""
    daily = _priced_links(clean).where("price <> 0").groupBy("site", "link", "data_collect").agg(F.min("price").alias("price"))
    earlier = Window.partitionBy("site", "link").orderBy("data_collect").rowsBetween(Window.unboundedPreceding, -1)
    drop = F.col("trailing_min") - F.col("price")
    return (
        daily.withColumn("trailing_min", F.min("price").over(earlier))
        .where(drop > F.lit(share).cast("decimal(4,2)") * F.col("trailing_min"))
        .withColumn("drop_share", drop.cast("double") / F.col("trailing_min").cast("double"))
    )


def brand_share_daily(silver_rows: DataFrame) -> DataFrame:
    """Each brand's listings, their share of all listings of the day and category, and
    their median price (of prices above 0, the lower of two middle ones)."""
    group = ["data_collect", "category", "name_mark"]
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value) FILTER (WHERE value > 0)")
    brands = silver_rows.groupBy(*group).agg(F.count("*").alias("listings"), median.cast("decimal(12,2)").alias("median_price"))
    total = F.sum("listings").over(Window.partitionBy("data_collect", "category"))
    return brands.select(*group, "listings", (F.col("listings") / total).alias("share"), "median_price")


def price_index_daily(clean: DataFrame) -> DataFrame:
    """How prices move per product category and day, whichever products are listed.

    A listing has a price from its first day to its last, the latest earlier one on days
    without a row. ``listings`` have one on the day, ``matched`` also had one on the
    category's previous day. ``price_index`` starts at 100 and moves by the geometric mean of
    the matched listings' price ratios.

    Kept prices have a ratio of 1, so only the days with a row of their own are read: they
    give the ratios, and a listing's first and last day say how long it counts.
    """
    rows = _priced_links(clean).where((F.col("price") > 0) & is_product_category(F.col("category")) & F.col("data_collect").isNotNull())
    daily = rows.groupBy("category", "site", "link", "data_collect").agg(F.min("price").cast("double").alias("price"))
    by_listing = Window.partitionBy("category", "site", "link").orderBy("data_collect")
    seen = daily.withColumns({"before": F.lag("price").over(by_listing), "after": F.lead("price").over(by_listing)})
    days = seen.groupBy("category", "data_collect").agg(
        F.count_if(F.col("before").isNull()).alias("begin"),
        F.count_if(F.col("after").isNull()).alias("end"),
        F.coalesce(F.sum(F.ln("price") - F.ln("before")), F.lit(0.0)).alias("moved"),
    )
    # From here on there is one row per category and calendar day.
    by_day = Window.partitionBy("category").orderBy("data_collect")
    listings = F.sum("begin").over(by_day) - F.sum("end").over(by_day) + F.col("end")
    days = days.withColumn("listings", listings).withColumn("matched", F.col("listings") - F.col("begin"))
    step = F.when(F.col("matched") > 0, F.col("moved") / F.col("matched")).otherwise(0.0)
    return days.withColumn("step", step).select(
        "category", "data_collect", "listings", "matched", (100 * F.exp(F.sum("step").over(by_day))).alias("price_index"))


def extraction_alerts(clean: DataFrame, days: int = 7, share: float = 0.5) -> DataFrame:
    """Shops whose pages suddenly yield much less than usual, as after a change of layout.

    Counts per site, product category and day the ``listings`` and those with a title, a price
    and a link. Returns each count, ``found``, below ``share`` of the ``usual`` one: the median
    of the ``days`` collection days before (the lower one if ``days`` is even). Days on which
    a shop yields nothing count as 0, the first ``days`` days give no alert.
    """
    rows = clean.where(is_product_category(F.col("category")) & F.col("data_collect").isNotNull())
    key = ["site", "category", "data_collect"]
    measures = {
        "listings": F.lit(True),
        "titles": F.col("title") != "",
        "prices": F.col("price") > 0,
        "links": F.col("link") != MISSING_LINK,
    }
    counts = rows.groupBy(*key).agg(*(F.count_if(c).alias(m) for m, c in measures.items()))
    groups = F.array(*(F.struct(F.lit(s).alias("site"), F.lit(c).alias("category")) for s in SITE_KEYS for c in PRODUCT_CATEGORIES))
    every = counts.select("data_collect").distinct().select("data_collect", F.inline(groups))
    counts = every.join(counts, key, "left").fillna(0)
    earlier = Window.partitionBy("site", "category", "measure").orderBy("data_collect").rowsBetween(-days, -1)
    found = counts.unpivot(key, list(measures), "measure", "found").withColumn("earlier", F.sort_array(F.collect_list("found").over(earlier)))
    usual = found.where(F.size("earlier") == days).withColumn("usual", F.get("earlier", F.lit((days - 1) // 2)))
    return usual.where(F.col("found") < share * F.col("usual")).select(*key, "measure", "found", "usual")
