"""The tree of shared beginnings of conversations, with what reusing them would save.

A turn's key is a hash of its role and text and of the key before it, so it names the whole
sequence up to there. Identical conversations are collapsed first: from then on there is one
row for each turn of a distinct sequence, weighted with its conversations, however many
share it. Sequences that go on from no other's end are the leaves.

Sums over subtrees need no walk up the tree. Every node belongs to the sequence of its
smallest conversation, which passes through it. That sequence adds up its own nodes from
its end, and each node sums what the sequences through it bring from there on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import new_run_dir

#: Ids in a piece of an end list differ by less than this.
PIECE_IDS = 4096

ROOT = b""


def _turn_keys(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``key``, ``parent`` and ``words`` of every turn; only hashes of texts are moved."""
    part = lambda x: F.coalesce(F.col(x).cast("string"), F.lit(""))
    words = F.regexp_count(part("text"), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    # The role's length keeps its end apart from the beginning of the text.
    content = F.unhex(F.sha2(F.concat(F.length(part("role")).cast("string"), F.lit(":"), part("role"), part("text")), 256))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", content.alias("content"), words.alias("words"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "content").select("conv_id", "content", "words")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, depth, key = None, 0, ROOT
        for batch in batches:
            made = []
            for conv_id, content, words in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if conv_id != conversation:
                    conversation, depth, key = conv_id, 0, ROOT
                parent, depth = key, depth + 1
                key = hashlib.blake2b(parent + content, digest_size=16).digest()
                made.append((conv_id, depth, key, parent, words))
            if made:
                types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*made, strict=True), types, strict=True)], ["conv_id", "depth", "key", "parent", "words"])

    return rows.mapInArrow(chain, "conv_id long, depth long, key binary, parent binary, words long")


def _end_lists(ends: DataFrame) -> DataFrame:
    """For each key, the SHA-256 of the comma-joined ids that end there, ascending.

    Ids are joined in pieces of bounded size, and the pieces of a key are hashed one by one.
    """
    piece = F.floor(F.col("conv_id") / PIECE_IDS)
    pieces = ends.groupBy("key", piece.alias("piece")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    pieces = pieces.repartition("key").sortWithinPartitions("key", "piece").select("key", "ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda: pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [own.hexdigest()]})
        key = own = None
        for batch in batches:
            for k, ids in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if own is None or k != key:
                    if own is not None:
                        yield row()
                    key, own = k, hashlib.sha256(ids.encode())
                else:
                    own.update(b"," + ids.encode())
        if own is not None:
            yield row()

    return pieces.mapInArrow(digest, "key binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one (depth 0) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name
    further ``conv_id`` that have no turns. Returns ``conv_id`` (the smallest that begins so),
    ``depth``, ``parent_conv_id`` (that of the beginning without the last turn), ``n_convs``,
    ``n_children``, ``n_leaves`` (beginnings in the subtree that no conversation goes on
    from), ``saved_tokens`` (words of the subtree that would not be read again if each
    beginning were read once) and ``ends_sha256`` (of the comma-joined ids of conversations
    that end here).

    Null turns come first, turns of equal number in an order that their content decides, and
    repeated rows are turns of their own. Null roles and texts count as empty, rows without
    ``conv_id`` are left out. Without any conversation the result is empty.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "trie")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    keys = written(_turn_keys(turns), "turns")
    ends = keys.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(ROOT).alias("key"))
        ends = ends.union(named).groupBy("conv_id").agg(F.max("key").alias("key"))
    ends = written(ends, "ends")

    # One sequence for all conversations that are the same.
    sequences = ends.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    beginnings = keys.select(F.col("parent").alias("key")).distinct()
    leaves = sequences.join(beginnings, "key", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    sequences = written(sequences.drop("key").join(leaves, "conv_id", "left").fillna(0, "leaf"), "sequences")
    root = sequences.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("key"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("words"), "weight", "leaf")
    paths = written(keys.join(sequences, "conv_id").select(root.columns).union(root), "paths")

    nodes = paths.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"), F.max("words").alias("words"),
    )
    nodes = written(nodes, "nodes")

    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("own"))
    from_end = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    brought = paths.select("conv_id", "depth", "key").join(own, ["conv_id", "depth"], "left")
    saved = brought.withColumn("rest", F.sum(F.coalesce("own", F.lit(0))).over(from_end)).groupBy("key").agg(F.sum("rest").alias("saved_tokens"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    whole = nodes.join(saved, "key").join(children, "key", "left").join(_end_lists(ends), "key", "left")
    whole = written(whole.fillna({"n_children": 0, "ends_sha256": hashlib.sha256(b"").hexdigest()}), "whole")

    # The root is the parent of any number of nodes, so its conversation is looked up once.
    first = sequences.agg(F.min("conv_id")).first()[0]
    above = nodes.where("depth > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    parent = F.when(F.col("depth") == 1, F.lit(first)).otherwise(F.col("above")).cast("long")
    deeper = whole.where("depth > 1").join(above, "parent")
    top = whole.where("depth <= 1").withColumn("above", F.lit(None).cast("long"))
    return deeper.select(top.columns).union(top).select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
