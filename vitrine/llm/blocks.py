"""Finding equal content across a corpus without moving the texts to it.

Documents are dealt into blocks of bounded size by a hash. Each block announces what
it holds as packed arrays of hashes, cut into buckets by hash; the task of a bucket
sees equal hashes of all blocks together and answers each block with the places
concerned. The exchange of the documents themselves is one and the same in every
round, so Spark runs it once and reads it again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block. A task holds one block and its arrays at a time.
BLOCK_BYTES = 4 << 20

#: keys, extra: what a block announces. places: where that is. known: places that need no answer of others.
MESSAGE = "bucket int, block int, keys binary, places binary, extra binary, known binary"
ANSWER = "block int, places binary"
_MESSAGE = pa.schema([("bucket", pa.int32()), ("block", pa.int32())] + [(x, pa.binary()) for x in ("keys", "places", "extra", "known")])
_ANSWER = pa.schema([("block", pa.int32()), ("places", pa.binary())])


def count_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks the texts of ``docs`` fill."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    return max(1, -(-(total or 0) // block_bytes))


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """``doc_id``, ``text`` and the block of each document, by a hash of both."""
    return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"))


def ordered(table: pa.Table) -> pa.Table:
    """The rows of a block in an order that every round repeats: null ids first, ties by text."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")]) if table.num_rows > 1 else table


def ids_of(table: pa.Table) -> np.ndarray:
    """Document ids as numbers; null comes before all others."""
    return table["doc_id"].cast(pa.int64()).combine_chunks().fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the stretches that begin at ``starts``, one stretch after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def pack_places(places: np.ndarray) -> bytes:
    """Places as stretches of consecutive ones: all starts, then all sizes."""
    new = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    return np.concatenate((places[new], np.diff(np.append(new, len(places))))).astype(np.int32).tobytes()


def unpack_places(packed: bytes) -> np.ndarray:
    starts, sizes = np.frombuffer(packed, np.int32).reshape(2, -1).astype(np.int64)
    return spread(starts, sizes)


def messages(block: int, buckets: int, hashes: np.ndarray, keys, places: np.ndarray, extra: np.ndarray, known: np.ndarray) -> pa.Table:
    """Pack a block's announcements by bucket, which ``hashes`` decide; they keep their order within each.

    ``keys`` are numbers, or bytes and the start of each announcement's stretch in them; the
    stretch is then as long as ``extra`` says.
    """
    bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
    by = np.argsort(bucket.astype(np.uint16 if buckets < 1 << 16 else np.int64), kind="stable")
    cuts = np.searchsorted(bucket[by], np.arange(buckets + 1, dtype=np.uint64))
    places, extra, key_cuts = places[by].astype(np.int32), extra[by], cuts
    if isinstance(keys, tuple):
        key_cuts = np.concatenate(([0], np.cumsum(extra)))[cuts]
        keys = keys[0][spread(keys[1][by], extra)]
    else:
        keys = keys[by]
    filled = np.flatnonzero(np.diff(cuts))
    cut = lambda x, at=cuts: [x[at[b] : at[b + 1]].tobytes() for b in filled]
    rows = [filled.tolist(), [block] * len(filled), cut(keys, key_cuts), cut(places), cut(extra), [b""] * len(filled)]
    if len(known):
        for column, value in zip(rows, (block % buckets, block, b"", b"", b"", pack_places(known)), strict=True):
            column.append(value)
    return pa.table([pa.array(x, f.type) for x, f in zip(rows, _MESSAGE, strict=True)], schema=_MESSAGE)


def answered(table: pa.Table) -> np.ndarray:
    """All places that a block's answers name."""
    return np.concatenate([np.zeros(0, np.int64), *map(unpack_places, table["places"].to_pylist())])


def exchange(
    blocks: DataFrame,
    announce: Callable[[int, pa.Table, np.ndarray], pa.Table],
    choose: Callable[[bytes, np.ndarray, bytes, np.ndarray], tuple[np.ndarray, np.ndarray]],
    answers: DataFrame | None = None,
) -> DataFrame:
    """One round between all blocks.

    ``announce`` gets a block's number, its documents and the places of the last round's
    answers, and returns :func:`messages`. ``choose`` gets the keys, places and extra of all
    messages to a bucket and the message of each announcement, and returns the places to
    answer with the message of each, ascending.
    """

    def send(key, table: pa.Table, told: np.ndarray) -> pa.Table:
        return announce(key[0].as_py(), ordered(table), told)

    def settle(table: pa.Table) -> pa.Table:
        keys, places, extra, known = (table[x].to_pylist() for x in ("keys", "places", "extra", "known"))
        own = np.repeat(np.arange(len(keys)), [len(x) // 4 for x in places])
        chosen, own = choose(b"".join(keys), np.frombuffer(b"".join(places), np.int32), b"".join(extra), own)
        cuts = np.searchsorted(own, np.arange(len(keys) + 1))
        block = table["block"].to_pylist()
        back = [(block[i], pack_places(chosen[cuts[i] : cuts[i + 1]])) for i in range(len(keys)) if cuts[i] < cuts[i + 1]]
        back += [(b, x) for b, x in zip(block, known, strict=True) if x]
        return pa.table([pa.array([x[i] for x in back], f.type) for i, f in enumerate(_ANSWER)], schema=_ANSWER)

    if answers is None:
        sent = blocks.groupBy("block").applyInArrow(lambda key, table: send(key, table, np.zeros(0, np.int64)), MESSAGE)
    else:
        sent = both(blocks, answers, lambda key, table, told: send(key, table, answered(told)), MESSAGE)
    return sent.groupBy("bucket").applyInArrow(settle, ANSWER)


def both(blocks: DataFrame, answers: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Call ``function`` with each block's number, documents and answers."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(function, schema)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once: each is searched in the merged, sorted list of all."""
    merged = np.sort(keys)
    twice = np.unique(merged[1:][merged[1:] == merged[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return np.flatnonzero(twice[at] == keys)


def recurring(keys: bytes, places: np.ndarray, _, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A choice for :func:`exchange`: places of keys that several blocks announce."""
    again = repeated(np.frombuffer(keys, np.uint64))
    return places[again], own[again]


def first_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys in order of place: which are the first of their kind, and which occur more than once."""
    by = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[by][1:] != keys[by][:-1]
    first = np.zeros(len(keys), bool)
    first[by[new]] = True
    size = np.diff(np.append(np.flatnonzero(new), len(keys)))
    more = np.zeros(len(keys), bool)
    more[by[np.repeat(size > 1, size)]] = True
    return first, more
