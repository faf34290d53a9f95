"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import ensure_checkpoint_dir


def _to_roots(above: DataFrame) -> DataFrame:
    """Follow ``id`` to ``root`` until every root is its own; ways get twice as long in each turn."""
    while True:
        next_ = above.select(F.col("id").alias("root"), F.col("root").alias("top"))
        moved = above.join(next_, "root").select("id", F.col("root").alias("old"), F.col("top").alias("root")).checkpoint()
        above = moved.select("id", "root")
        if moved.where("root <> old").isEmpty():
            return above


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is connected with, for every id in ``links`` (``a``, ``b``).

    Every id follows its smallest neighbour. Then links are drawn between the roots that
    were reached, and those within one are dropped, so each turn has far fewer of them.
    """
    ensure_checkpoint_dir(links.sparkSession)
    left = links.select("a", "b").distinct().checkpoint()
    roots = None
    while True:
        both = left.union(left.select("b", "a"))
        near = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
        found = _to_roots(near.select("id", F.least("id", "near").alias("root")))
        top = found.select(F.col("id").alias("root"), F.col("root").alias("top"))
        if roots is None:
            roots = found
        else:
            roots = roots.join(top, "root", "left").select("id", F.coalesce("top", "root").alias("root")).checkpoint()
        a, b = (found.select(F.col("id").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab")
        left = left.join(a, "a").join(b, "b").where("a_root <> b_root").select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct().checkpoint()
        if left.isEmpty():
            return roots
