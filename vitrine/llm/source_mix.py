"""Mixing sources to target weights by balanced sampling with the cube method.

Every document gets an expected number of copies, its source's target divided by the
source's size. Whole copies are certain; the fraction is a probability of one more. The
cube method turns these probabilities into 0 or 1 without changing, on the way, the
expected number of documents or words: it moves the probabilities of a few documents at a
time along a direction in which both totals stand still, until one of them is decided.
Blocks of documents do so side by side. The few that each block leaves undecided meet in
the next round, until one block a source is left, whose last documents are landed.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import ensure_checkpoint_dir

_UNIT = "doc_id long, source string, size long, source_size long, target double, whole long, part long, chance double"
_COLUMNS = [x.split()[0] for x in _UNIT.split(", ")]

#: Documents of a source that are kept for the landing, where their lengths make up for what the flight left.
LANDING = 12


def word_count(text: str = "text"):
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source in ``sizes`` (``source``, ``size``).

    Weights are dealt to the sources in order of their names, null last, over and over. All
    targets together are ``share`` of all sizes. None exceeds ``most_copies`` times its
    source; what is above goes to the others by weight. In the order in which sources reach
    their cap, the first that stays below it tells what a unit of weight gets.
    """
    total = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    # One row a source: the windows below hold as many rows as there are sources.
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    total = total.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int")))
    total = total.withColumn("cap", F.lit(float(most_copies)) * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, behind = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.lit(float(share)) * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    total = total.withColumn("each", left / F.sum("weight").over(behind))
    fits = F.when(F.col("each") <= F.col("cap") / F.col("weight"), F.col("each"))
    total = total.withColumn("each", F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return total.select("source", "source_size", F.least("cap", F.coalesce(F.col("each") * F.col("weight"), F.col("cap"))).alias("target"))


def _fly(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move ``chance`` until at most two entries lie between 0 and 1."""
    chance, size = chance.tolist(), size.tolist()
    draws = random.random(len(chance) + 1).tolist()
    open_: list[int] = []
    for k in range(len(chance)):
        if 0.0 < chance[k] < 1.0:
            open_.append(k)
        if len(open_) < 3:
            continue
        a, b, c = (size[i] for i in open_)
        step = (c - b, a - c, b - a) if a != b or b != c else (1.0, -1.0, 0.0)
        # How far until one of them is decided, in either direction.
        up = min((((1 - chance[i]) if s > 0 else chance[i]) / abs(s)) for i, s in zip(open_, step, strict=True) if s)
        down = min(((chance[i] if s > 0 else (1 - chance[i])) / abs(s)) for i, s in zip(open_, step, strict=True) if s)
        move = up if draws[k] * (up + down) < down else -down
        for i, s in zip(open_, step, strict=True):
            moved = chance[i] + move * s
            chance[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        open_ = [i for i in open_ if 0.0 < chance[i] < 1.0]
    return np.array(chance)


def _land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last documents together: the choice that changes both totals least."""
    at = np.flatnonzero((chance > 0) & (chance < 1))
    choices = (np.arange(1 << len(at))[:, None] >> np.arange(len(at)) & 1) - chance[at]
    off = np.abs(choices @ size[at]) / max(1.0, size.mean()) * 10 + np.abs(choices.sum(axis=1))
    chance[at] = np.round(choices[off.argmin()] + chance[at])
    return chance


def _decide(final: bool, seed: int):
    def decide(units: pd.DataFrame) -> pd.DataFrame:
        units = units.sort_values(["doc_id", "size", "part"], kind="stable", na_position="first")
        key = zlib.crc32(f"{seed} {units['source'].iloc[0]} {units['doc_id'].iloc[0]}".encode())
        size = units["size"].to_numpy(float)
        chance = units["chance"].to_numpy(float).copy()
        random = np.random.default_rng(key)
        by = random.permutation(len(units))
        by = by[LANDING:] if final else by
        chance[by] = _fly(chance[by], size[by], random)
        return units.assign(chance=_land(chance, size) if final else chance)

    return decide


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_copies: float = 2,
    block_rows: int = 10_000,
    seed: int = 1,
) -> DataFrame:
    """Choose how often each document enters the mix.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words wanted from its source), ``copies`` and ``taken`` (words the mix takes
    from it, repeats counted). See :func:`source_targets` for the targets. ``copies`` differs
    from the target divided by the source's size by less than one, so no document is taken
    more than ``most_copies`` times if that is a whole number. Reruns give the same mix.

    Null and empty texts have size 0 and take part in no balancing; a null source is a source.
    Rows that repeat are chosen on their own. Other columns are ignored; an empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    # Sizes are used for the totals and for the choice; the texts are read for them once.
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count().alias("size")).checkpoint()
    targets = source_targets(sizes, weights, share, most_copies).withColumnRenamed("source", "name")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    units = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("whole", F.floor(expected))
        .withColumn("chance", F.when(F.col("size") > 0, expected - F.col("whole")).otherwise(F.lit(0.0)))
    )
    blocks, seen = max(1, -(-sizes.count() // block_rows)), []
    while True:
        units = units.withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(blocks))).select(*_COLUMNS)
        units = units.groupBy("source", "part").applyInPandas(_decide(blocks == 1, seed + len(seen)), _UNIT).checkpoint()
        seen.append(units.where("chance = 0 OR chance = 1"))
        if blocks == 1:
            break
        # Each block leaves two documents at most.
        units, blocks = units.where("chance > 0 AND chance < 1"), -(-2 * blocks // block_rows)

    copies = F.col("whole") + F.col("chance").cast("long")
    return reduce(DataFrame.unionByName, seen).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
