"""Surrogate keys without a database sequence.

Keys are consecutive integers after the largest existing key. Rows are put in
a total order by a distributed range sort; each row's key is its position in
that order, computed from per-partition counts. Nothing is collected to the
driver beyond one count per partition, and no window runs over the whole
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.clean import PRODUCT_CATEGORIES
from vitrine.session import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_sequential_keys(df: DataFrame, key: str, order_cols, first_key) -> DataFrame:
    """Add ``key`` = ``first_key`` + position of the row in ``order_cols`` order.

    ``first_key`` is a column or a number. Rows equal in every order column are
    interchangeable, so a per-row tie-breaker spreads a heavily repeated row over
    several range partitions instead of piling it into one task. The sorted data is
    checkpointed, so counting and numbering read the very same partitions even when
    an executor is lost in between. Without ``order_cols`` rows are numbered where they are,
    which saves the sort.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tie = "__tie"
    order = [F.col(c).asc_nulls_first() for c in order_cols] + [F.col(tie)]
    tied = df.withColumn(tie, F.monotonically_increasing_id())
    ordered = (
        (tied.orderBy(*order) if order_cols else tied)
        .checkpoint(eager=True)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
    )
    counts = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    first = first_key if not isinstance(first_key, (int,)) else F.lit(first_key)
    return (
        ordered.join(F.broadcast(offsets), "__part")
        .withColumn(key, (first + F.col("__offset") + F.col("__pos")).cast("bigint"))
        .drop("__part", "__pos", "__offset", tie)
    )


def numbered_by_group(df: DataFrame, group: str, position: str) -> DataFrame:
    """Add each row's position among those of its ``group``, from 0, in no particular order.

    Rows are sorted within their partitions only and checkpointed, so no row moves, and all
    readers of the result see the same numbers.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.sortWithinPartitions(group).checkpoint().withColumns({
        "__part": F.spark_partition_id(),
        "__pos": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
    })
    # A row for each partition and group: the earlier groups of the partition come off, the
    # group's rows in earlier partitions are added.
    counts = stored.groupBy("__part", group).agg(F.count("*").alias("__n"))
    earlier = lambda by, order: F.coalesce(F.sum("__n").over(Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shift = counts.select("__part", group, (earlier(group, "__part") - earlier("__part", group)).alias("__shift"))
    return stored.join(F.broadcast(shift), ["__part", group]).withColumn(position, F.col("__pos") + F.col("__shift")).drop("__part", "__pos", "__shift")


def max_key(df: DataFrame, column: str) -> int:
    """Largest existing key, 0 for an empty table (a single scalar reaches the driver)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_brand_keys(existing: DataFrame, names: DataFrame) -> DataFrame:
    """Existing brand rows unchanged (is_new false) plus one row per new name with a
    key above the current maximum (is_new true). Names compare exactly."""
    new_names = (
        names.where(F.col("name_mark").isNotNull())
        .select("name_mark")
        .distinct()
        .join(existing.select("name_mark").where(F.col("name_mark").isNotNull()), "name_mark", "left_anti")
    )
    start = max_key(existing, "id_mark") + 1
    fresh = with_sequential_keys(new_names, "id_mark", ["name_mark"], start)
    return existing.select("id_mark", "name_mark", F.lit(False).alias("is_new")).unionByName(
        fresh.select("id_mark", "name_mark", F.lit(True).alias("is_new"))
    )


def assign_category_keys(categories: DataFrame) -> DataFrame:
    """Fixed keys 1-4 for the product categories, then 5, 6, ... for every other
    non-NULL category seen."""
    spark = categories.sparkSession
    fixed = spark.createDataFrame(
        [(key, name, True) for name, key in PRODUCT_CATEGORIES.items()],
        "id_category bigint, name_category string, is_product boolean",
    )
    others = (
        categories.where(F.col("category").isNotNull() & ~F.col("category").isin(*PRODUCT_CATEGORIES))
        .select(F.col("category").alias("name_category"))
        .distinct()
    )
    numbered = with_sequential_keys(others, "id_category", ["name_category"], len(PRODUCT_CATEGORIES) + 1)
    return fixed.unionByName(numbered.select("id_category", "name_category", F.lit(False).alias("is_product")))


def assign_fact_keys(new_rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Give new fact rows keys continuing after the existing maximum, with no gaps.

    The order is over all fact columns, so a rerun on the same input assigns the
    same keys; identical repeated rows still get distinct keys.
    """
    start = max_key(existing, key) + 1
    keyed = with_sequential_keys(new_rows, key, new_rows.columns, start)
    return keyed.select(key, *new_rows.columns)
