"""Finding personal data, and the words that give it away.

Addresses and numbers with a fixed form are found by pattern. A text without them can
still tell whose they are, if it has words that elsewhere only stand beside them. How much
a word discloses is measured in bits on the whole corpus: the information that word and
value share where they occur in the same documents, as a share of the value's own
information. A word that discloses more than a threshold is reported wherever it stands,
also in documents without the value.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import NOT_WHITE, U64, byte_hash, row_chunks, text_bytes, word_bounds
from vitrine.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "term")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Not from within a number: what fails from its first digit fails from all others.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_CHUNK = 1 << 20

#: Slots of a filter, and pairs that a task counts before it passes them on.
_SLOTS = 1 << 24
_PAIRS = 1 << 20


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address is what surrounds an @, so only there is anything to look at."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            last = domain.end()
        at = text.find("@", max(at + 1, last))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _part(digits: str) -> int:
    """The number in a part of an address, whatever the zeros ahead of it; 1000 stands for all larger ones."""
    digits = digits.lstrip("0")
    return int(digits or 0) if len(digits) < 4 else 1000


def find_base(text: str | None) -> list[tuple[str, int, int]]:
    """Spans of addresses and numbers by kind, then place; ends are exclusive."""
    text = text or ""
    found = [("email", *x) for x in _emails(text)]
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_part(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() > 12 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _words_outside(texts: pa.Array, wanted: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple]:
    """For each text: itself, its spans by pattern, and hash, start and end of the wanted words outside them."""
    _, offsets = text_bytes(texts)
    for a, b in row_chunks(offsets, _CHUNK):
        part = texts.slice(a, b - a)
        data, own = text_bytes(part)
        starts, ends, first = word_bounds(data, own, NOT_WHITE)
        hashes = byte_hash(data)(starts, ends)
        at = np.flatnonzero(wanted(hashes))
        hashes, row = hashes[at].view(np.int64), np.searchsorted(first, at, side="right") - 1
        points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))  # code points before each byte
        starts, ends = points[starts[at]] - points[own[row]], points[ends[at]] - points[own[row]]
        bounds = np.searchsorted(at, first)
        for k, text in enumerate(part.to_pylist()):
            spans, free = find_base(text), np.arange(bounds[k], bounds[k + 1])
            for _, start, end in spans if len(free) else ():
                free = free[(ends[free] <= start) | (starts[free] >= end)]
            yield text, spans, hashes[free], starts[free], ends[free]


def _filter(hashes: DataFrame) -> np.ndarray:
    """A table of fixed size that is true in the slots of all given hashes, and so of few others."""
    table = np.zeros(_SLOTS, bool)
    slots = hashes.select(F.pmod(F.col(hashes.columns[0]), F.lit(_SLOTS)).cast("int").alias("slot")).distinct()
    table[slots.toArrow()["slot"].to_numpy()] = True
    return table


def _disclosing_terms(texts: DataFrame, threshold: float, least_docs: int) -> np.ndarray:
    """Sorted hashes of the words that disclose a value."""

    def find_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_hash(v) for text in batch.column("text").to_pylist() for v in {text[a:b] for _, a, b in find_base(text)}]
            yield pa.RecordBatch.from_pydict({"entity": pa.array(found, pa.int64())})

    values = texts.mapInArrow(find_values, "entity long").groupBy("entity").agg(F.count("*").alias("n_value"))
    values = values.where(F.col("n_value") >= least_docs).checkpoint()
    most = values.agg(F.max("n_value")).first()[0]
    if most is None:
        return np.zeros(0, np.int64)
    every = float(texts.count())
    # A word in more documents than this can't disclose enough of any value, even if it occurs with all of it.
    limit = every ** (1 - threshold) * most**threshold * (1 + 1e-9)
    counts = _document_counts(texts).where(F.col("n_term").between(least_docs, limit)).checkpoint()
    sent = texts.sparkSession.sparkContext.broadcast((_filter(values), _filter(counts)))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some_values, some_terms = sent.value
        entities, terms, size = [], [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            pairs = pa.table({"entity": np.concatenate(entities), "term": np.concatenate(terms)})
            pairs = pairs.group_by(["entity", "term"], use_threads=False).aggregate([([], "count_all")])
            yield from pairs.select(["entity", "term", "count_all"]).rename_columns(["entity", "term", "both"]).to_batches()

        for batch in batches:
            for text, spans, words, _, _ in _words_outside(batch.column("text"), lambda x: some_terms[x % U64(_SLOTS)]):
                words = np.unique(words) if spans else words[:0]
                for value in {_hash(text[a:b]) for _, a, b in spans} if len(words) else ():
                    if some_values[value % _SLOTS]:
                        entities.append(np.full(len(words), value))
                        terms.append(words)
                        size += len(words)
                if size > _PAIRS:
                    yield from counted()
                    entities, terms, size = [], [], 0
        if size:
            yield from counted()

    together = texts.mapInArrow(pair, "entity long, term long, both long").groupBy("entity", "term").agg(F.sum("both").alias("both"))
    together = together.where(F.col("both") >= least_docs).join(values, "entity").join(counts, "term")
    shared = F.log(every * F.col("both") / (F.col("n_value") * F.col("n_term")))
    found = together.where(shared >= threshold * F.log(every / F.col("n_value"))).select("term").distinct()
    return np.sort(found.toArrow()["term"].to_numpy())


def find_personal_data(docs: DataFrame, threshold: float = 0.9, least_docs: int = 3) -> DataFrame:
    """Report personal data in whole texts.

    By pattern: e-mail addresses, IP addresses (parts up to 255), card numbers (13 to 19
    digits with a valid check digit) and phone numbers (a plus sign and 9 to 15 digits).
    Besides, as kind ``term``, every occurrence of a word that shares ``least_docs`` documents
    or more with such a value and discloses ``threshold`` of it or more, in all documents.
    With p(x) the share of all documents that have x, a word w discloses of a value v
    log(p(v, w) / p(v) p(w)) / -log p(v): 1 if it occurs with that value only, 0 if by chance.

    Returns one row per document: ``doc_id``, the counts ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``, ``base_sha256`` (of the spans found by pattern) and ``spans``. Spans are
    written kind:start:end in code points, end exclusive, by kind and start, with commas.

    Null and empty texts have no spans. Repeated rows are reported each; other columns are
    ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sent = docs.sparkSession.sparkContext.broadcast(_disclosing_terms(texts.select("text"), threshold, least_docs))

    def disclosing(hashes: np.ndarray) -> np.ndarray:
        terms, hashes = sent.value, hashes.view(np.int64)
        if not len(terms):
            return np.zeros(len(hashes), bool)
        return terms[np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)] == hashes

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [[] for _ in KINDS[:4]], [], []
            for _, found, _, starts, ends in _words_outside(batch.column("text"), disclosing):
                base = [f"{k}:{a}:{b}" for k, a, b in found]
                for kind, count in zip(KINDS, counts, strict=False):
                    count.append(sum(k == kind for k, _, _ in found))
                digests.append(hashlib.sha256(",".join(base).encode()).hexdigest())
                spans.append(",".join(base + [f"term:{a}:{b}" for a, b in zip(starts, ends, strict=True)]))
            columns = [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in counts), pa.array(digests, pa.string()), pa.array(spans, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *(f"n_{k}" for k in KINDS[:4]), "base_sha256", "spans"])

    return texts.mapInArrow(write, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def _document_counts(texts: DataFrame) -> DataFrame:
    """``term`` and ``n_term``, the number of documents that have it, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, counts = np.zeros(0, U64), np.zeros(0, np.int64)
        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            for a, b in row_chunks(offsets, _CHUNK):
                data, own = text_bytes(batch.column("text").slice(a, b - a))
                starts, ends, first = word_bounds(data, own, NOT_WHITE)
                hashes = byte_hash(data)(starts, ends)
                # A word counts once in a document: sorted by document, then by word.
                rows = np.repeat(np.arange(b - a), np.diff(first))
                by = np.lexsort((hashes, rows))
                new = np.ones(len(by), bool)
                new[1:] = (hashes[by][1:] != hashes[by][:-1]) | (rows[by][1:] != rows[by][:-1])
                terms, at = np.unique(np.concatenate((terms, hashes[by][new])), return_inverse=True)
                counts = np.bincount(at, np.concatenate((counts, np.ones(new.sum(), np.int64)))).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"term": terms.view(np.int64), "n_term": counts})

    return texts.mapInArrow(count, "term long, n_term long").groupBy("term").agg(F.sum("n_term").alias("n_term"))


def mask_spans(text: str | None, spans: str) -> str | None:
    """The text with every span replaced by its kind in brackets; a word within an address goes with it."""
    if not text or not spans:
        return text
    parts, last = [], 0
    for start, end, kind in sorted((int(a), int(b), k) for k, a, b in (x.split(":") for x in spans.split(","))):
        if start >= last:
            parts += [text[last:start], f"[{kind}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])
