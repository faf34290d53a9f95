"""The silver zone: one parsed product table per category.

Products are data: each table is described once by its category slug, its
rules and its output columns, so one code path serves all four.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import title_rules as R
from vitrine.operators.clean import accepted_listings


@dataclass(frozen=True)
class ProductTable:
    slug: str               # category slug of the raw listings
    silver_name: str        # silver table name in the lake
    label: str              # short name used in reports
    fact_table: str         # warehouse fact table
    category_key: int       # fixed warehouse category key
    rules: tuple            # title rules producing the parsed columns
    parsed: tuple           # parsed columns, in silver order
    fact_columns: tuple     # fact columns ahead of the shared tail
    fact_key: str           # surrogate key column of the fact table


MEMORY = ProductTable(
    "memoria-ram", "memoria_k", "memory", "tb_fact_memory", 1, R.MEMORY_RULES,
    ("memory_name", "name_mark", "mhz", "gb", "ddr", "latency"),
    ("memory_name", "mhz", "ddr", "gb", "latency"), "id_memory",
)
PROCESSOR = ProductTable(
    "processadores", "processador_k", "processor", "tb_fact_processor", 2, R.PROCESSOR_RULES,
    ("name_mark", "model", "frequency_base", "cache"),
    ("model", "frequency_base", "cache"), "id_processor",
)
VIDEO_CARD = ProductTable(
    "placa-de-video-vga", "placa_video_k", "video_card", "tb_fact_video_card", 3, R.VIDEO_CARD_RULES,
    ("name_mark", "model", "gb", "memory"),
    ("model", "gb", "memory"), "id_video_card",
)
MOTHERBOARD = ProductTable(
    "placas-mae", "placa_mae", "motherboard", "tb_fact_motherboard", 4, R.MOTHERBOARD_RULES,
    ("name_mark", "model", "socket", "ddr"),
    ("socket", "ddr", "model"), "id_motherboard",
)

PRODUCT_TABLES = (MEMORY, PROCESSOR, VIDEO_CARD, MOTHERBOARD)
SILVER_TAIL = ("value", "uri", "category")


def parse_product(accepted: DataFrame, table: ProductTable) -> DataFrame:
    """Silver rows of one product table from accepted listings (see ``accepted_listings``).

    One select, so Catalyst keeps the category filter at the scan and the
    whole projection in one code-generated stage.
    """
    title = F.col("title")
    parsed = {rule.column: rule.apply(title) for rule in table.rules}
    parsed["memory_name"] = title.alias("memory_name")
    return accepted.where(F.col("category") == table.slug).select(
        "site",
        "data_collect",
        *[parsed[name] for name in table.parsed],
        F.col("price").alias("value"),
        F.col("link").alias("uri"),
        "category",
    )


def silver_table(raw: DataFrame, table: ProductTable) -> DataFrame:
    return parse_product(accepted_listings(raw), table)


def brand_of(category: Column, title: Column) -> Column:
    """The brand rule of whichever product table the category feeds."""
    expr = None
    for table in PRODUCT_TABLES:
        rule = next(r for r in table.rules if r.column == "name_mark")
        branch = rule.apply(title)
        expr = F.when(category == table.slug, branch) if expr is None else expr.when(category == table.slug, branch)
    return expr


def fact_table_of(category: Column) -> Column:
    expr = None
    for table in PRODUCT_TABLES:
        expr = (F.when if expr is None else expr.when)(category == table.slug, F.lit(table.fact_table))
    return expr


def silver_brands(raw: DataFrame) -> DataFrame:
    """Every silver row of the four product tables, reduced to what brand keying needs:
    fact_table, site, data_collect, name_mark, uri, value. One scan of the input."""
    acc = accepted_listings(raw)
    return acc.select(
        fact_table_of(F.col("category")).alias("fact_table"),
        "site",
        "data_collect",
        brand_of(F.col("category"), F.col("title")).alias("name_mark"),
        F.col("link").alias("uri"),
        F.col("price").alias("value"),
    )


def processor_extended_specs(raw: DataFrame) -> DataFrame:
    """Turbo clock, generation and socket of processor listings."""
    acc = accepted_listings(raw).where(F.col("category") == PROCESSOR.slug)
    return acc.select(
        "site", "data_collect", F.col("link").alias("uri"), "title",
        *R.apply_rules(F.col("title"), R.PROCESSOR_EXTENDED_RULES),
    )


def video_card_bus_width(raw: DataFrame) -> DataFrame:
    """Memory bus width of video-card listings."""
    acc = accepted_listings(raw).where(F.col("category") == VIDEO_CARD.slug)
    return acc.select(
        "site", "data_collect", F.col("link").alias("uri"), "title",
        *R.apply_rules(F.col("title"), R.VIDEO_CARD_EXTENDED_RULES),
    )


def _union_columns():
    """Every parsed column of the four tables with the product tables that have it."""
    cols: dict = {}
    for table in PRODUCT_TABLES:
        for rule in table.rules:
            cols.setdefault(rule.column, []).append((table, rule))
    return cols


def silver_rows_all(accepted: DataFrame, *kept: str) -> DataFrame:
    """All four product tables in one pass over the accepted listings.

    Each row carries its ``table_name`` and the union of the parsed columns; a column
    a table lacks is NULL. Columns named in ``kept`` stay beside them. Writing this one DataFrame partitioned by table, site and
    day fills the whole silver zone with a single scan of the input and no shuffle.
    """
    category, title = F.col("category"), F.col("title")
    parsed = []
    for column, owners in _union_columns().items():
        expr = None
        for table, rule in owners:
            branch = rule.apply(title)
            expr = F.when(category == table.slug, branch) if expr is None else expr.when(category == table.slug, branch)
        parsed.append(expr.alias(column))
    table_name = None
    for table in PRODUCT_TABLES:
        table_name = (F.when if table_name is None else table_name.when)(category == table.slug, F.lit(table.silver_name))
    return accepted.select(
        table_name.alias("table_name"), "site", "data_collect",
        F.when(category == MEMORY.slug, title).alias("memory_name"),
        *parsed,
        F.col("price").alias("value"), F.col("link").alias("uri"), "category", *kept,
    )


def table_columns(table: ProductTable) -> list:
    """The silver columns of one product table, in order."""
    return ["site", "data_collect", *table.parsed, *SILVER_TAIL]
