"""Products of both shops side by side: equal products under different titles, and parts that fit together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import title_key
from vitrine.functions.title_rules import PROCESSOR_EXTENDED_RULES
from vitrine.operators import silver
from vitrine.operators.analytics import MISSING_LINK
from vitrine.operators.clean import is_product_category
from vitrine.session import new_run_dir

#: Similarities at which titles look for partners in turn. Few need the last and longest search.
SEARCHES = (0.75, 0.5, 0.0)

_PROCESSOR_SOCKET = next(rule for rule in PROCESSOR_EXTENDED_RULES if rule.column == "socket")


def _title_words(clean: DataFrame) -> DataFrame:
    """Distinct titles per category and shop with their ``size`` in words, their specifications
    (words with a digit) as ``specs``, and their other words. Missing titles have no ``size``.

    Nothing is filtered by title here: the filter would move below the distinct and find the
    words of every listing instead of every title."""
    titles = clean.where(is_product_category(F.col("category")))
    titles = titles.select("category", "site", title_key(F.col("title")).alias("title")).distinct()
    words = F.array_distinct(F.regexp_extract_all("title", F.lit(r"[\p{L}0-9]+"), F.lit(0)))
    is_spec = lambda x: x.rlike("[0-9]")
    return titles.withColumn("words", words).select(
        "category", "site", "title", F.size("words").alias("size"),
        F.array_join(F.array_sort(F.filter("words", is_spec)), " ").alias("specs"),
        F.filter("words", lambda x: ~is_spec(x)).alias("others"),
    )


def match_products_across_shops(clean: DataFrame) -> DataFrame:
    """For each kabum title the most similar pichau title with the same specifications.

    Similarity is the share of common words among all words of both titles; ties go to the
    first title by code point. Titles without a candidate get NULLs.

    Titles meet through shared words, the rarest first. To reach a similarity, two titles
    must share one of their rarest words, and the higher it is, the fewer of these have to be
    looked up. So titles first look for very similar partners, and only those without any
    search on with more of their words. Titles that share nothing but their specifications
    need no lookup: the best of them is the shortest one.
    """
    spark, folder = clean.sparkSession, new_run_dir(clean.sparkSession, "title_match")
    _title_words(clean).write.parquet(f"{folder}/titles")
    titles = spark.read.parquet(f"{folder}/titles").where("size > 0")
    word = titles.select("category", "site", "title", F.explode("others").alias("word"))
    often = word.groupBy("category", "word").agg(F.count("*").alias("n"))
    ranked = word.join(often, ["category", "word"]).groupBy("category", "site", "title").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
    titles = titles.drop("others").join(ranked, ["category", "site", "title"], "left")
    titles.withColumn("others", F.coalesce(F.col("ranked")["word"], F.array().cast("array<string>"))).drop("ranked").write.parquet(f"{folder}/ranked")
    titles = spark.read.parquet(f"{folder}/ranked")
    ours = titles.where("site = 'kabum'").select("category", "specs", *(F.col(x).alias(f"kabum_{x}") for x in ("title", "size", "others")))
    theirs = titles.where("site = 'pichau'").select("category", "specs", *(F.col(x).alias(f"pichau_{x}") for x in ("title", "size", "others")))

    n_specs = F.col("kabum_size") - F.size("kabum_others")
    shortest = theirs.groupBy("category", "specs").agg(F.min(F.struct("pichau_size", "pichau_title")).alias("short"))
    alone = n_specs / (F.col("kabum_size") + F.col("short.pichau_size") - n_specs)
    # The first of these pairs is the best one: highest similarity, then first title.
    best = lambda similarity, title: F.struct((-similarity).alias("down"), title.alias("pichau_title"))
    waiting = ours.join(shortest, ["category", "specs"], "left").withColumn("found", F.when(F.col("short").isNotNull(), best(alone, F.col("short.pichau_title")))).drop("short")
    matched = []
    for k, least in enumerate(SEARCHES):
        waiting.write.parquet(f"{folder}/search_{k}")
        waiting = spark.read.parquet(f"{folder}/search_{k}")
        rarest = lambda side, least=least: F.explode(F.slice(f"{side}_others", 1, (F.col(f"{side}_size") - F.ceil(least * F.col(f"{side}_size")) + 1).cast("int"))).alias("word")
        pairs = waiting.select("*", rarest("kabum")).join(theirs.select("*", rarest("pichau")), ["category", "specs", "word"])
        common = n_specs + F.size(F.array_intersect("kabum_others", "pichau_others"))
        similarity = common / (F.col("kabum_size") + F.col("pichau_size") - common)
        partners = pairs.groupBy("category", "kabum_title").agg(F.min(best(similarity, F.col("pichau_title"))).alias("partner"))
        searched = waiting.join(partners, ["category", "kabum_title"], "left").withColumn("found", F.least("found", "partner")).drop("partner")
        done = F.col("found").isNull() | (-F.col("found.down") >= least)
        matched.append(searched.where(done))
        waiting = searched.where(~done)
    result = matched[0].unionByName(matched[1]).unionByName(matched[2])
    return result.select("category", "kabum_title", "found.pichau_title", (-F.col("found.down")).alias("similarity"))


def cheapest_compatible_pc(accepted: DataFrame) -> DataFrame:
    """Per day, socket and DDR generation the cheapest board, processor, memory and video card.

    Each part's cheapest offer is found first, for every kind that has to fit. The joins then
    see one row per day and kind, however many listings there are.
    """
    offers = accepted.where((F.col("price") > 0) & F.col("link").isNotNull() & (F.col("link") != MISSING_LINK))
    socket = lambda c: F.nullif(F.nullif(F.regexp_replace(c, r"(?U)\s", ""), F.lit("")), F.lit("NOT_INFO"))
    ddr = F.nullif(F.col("ddr"), F.lit(0))

    def cheapest(rows: DataFrame, part: str, *fits) -> DataFrame:
        kinds = [F.col("data_collect"), *fits]
        known = rows.select(*kinds, F.struct("value", "uri").alias("offer")).dropna()
        return known.groupBy(*(c for c in known.columns if c != "offer")).agg(F.min("offer").alias(part))

    boards = cheapest(silver.parse_product(offers, silver.MOTHERBOARD), "board", socket(F.col("socket")).alias("socket"), ddr.alias("ddr"))
    processors = offers.where(F.col("category") == silver.PROCESSOR.slug).select("data_collect", F.col("price").alias("value"), F.col("link").alias("uri"), _PROCESSOR_SOCKET.apply(F.col("title")))
    found = (
        boards.join(cheapest(processors, "processor", socket(F.col("socket")).alias("socket")), ["data_collect", "socket"])
        .join(cheapest(silver.parse_product(offers, silver.MEMORY), "memory", ddr.alias("ddr")), ["data_collect", "ddr"])
        .join(cheapest(silver.parse_product(offers, silver.VIDEO_CARD), "video_card"), "data_collect")
    )
    parts = ("board", "processor", "memory", "video_card")
    prices = [c for p in parts for c in (F.col(f"{p}.value").alias(f"{p}_price"), F.col(f"{p}.uri").alias(f"{p}_uri"))]
    total = sum((F.col(f"{p}.value") for p in parts[1:]), F.col("board.value"))
    return found.select("data_collect", "socket", F.col("ddr").cast("bigint").alias("ddr"), *prices, total.cast("decimal(14,2)").alias("total_price"))
