"""Corpus operators against plain Python on small made-up documents, odd rows included."""

import hashlib
import os
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.conftest import data_dir
from vitrine.llm import near_duplicates as near
from vitrine.llm import queries
from vitrine.llm.benchmark_overlap import benchmark_overlap, without_benchmark_text
from vitrine.llm.byte_repeats import remove_repeated_bytes
from vitrine.llm.page_text import extract_pages, main_text
from vitrine.llm.personal_data import find_personal_data, mask_spans
from vitrine.llm.source_mix import mix_sources
from vitrine.llm.suffix_arrays import common_prefixes, suffix_array
from vitrine.llm.token_store import checksums, read_tokens, write_tokens
from vitrine.llm.toxicity import fit_toxicity, score_toxicity, without_toxic
from vitrine.llm.vector_search import nearest_vectors
from vitrine.llm.word_repeats import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The last columns clash with names that the operators use inside.
SCHEMA = "doc_id long, text string, source string, block int, part string, copies int, row int, id string"


def words(seed, n, vocabulary=400):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, vocabulary, n)]


def sample():
    base, shared = words(1, 300), " ".join(words(2, 60))
    near_copy = list(base)
    near_copy[100] = "changed"
    texts = [
        " ".join(base), " ".join(near_copy), " ".join(base).upper(), shared, f"start here {shared} and end", "ab" * 400, "x" * 900,
        None, "", "  \n\t ", "one", "one two three", "é" * 250, " ".join(words(3, 20000)), "Ünïcode, wörds. " * 60,
    ]
    rows = [(k, t, f"s{k % 3}" if k % 5 else None) for k, t in enumerate(texts)]
    rows += [rows[0], rows[3], (None, "no id, but text", None), (None, None, None), (4, "a second text of number four", "s1")]
    return [(*r, 1, "p", 2, 3, "i") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sample(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def same(df, expected):
    assert Counter(tuple(r) for r in df.collect()) == Counter(expected)


def test_suffix_array_and_common_prefixes():
    for text in (b"banana" * 30, b"a" * 100, b"", b"x", bytes(np.random.default_rng(1).integers(0, 3, 500, np.uint8))):
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data, len(text) + 1)
        assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:])
        for limit in (5, 1000) if len(text) > 1 else ():
            shared = common_prefixes(data, order, limit)
            for a, b, n in zip(order, order[1:], shared[1:]):
                assert n == min(limit, len(os.path.commonprefix([text[a:], text[b:]])))


def test_repeated_bytes(docs, nothing):
    texts = [(r[0], (r[1] or "").encode()) for r in sample()]
    seen = Counter(t[k : k + 400] for _, t in texts for k in range(len(t) - 399))
    expected = []
    for number, text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        expected.append((number, len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    same(remove_repeated_bytes(docs, with_text=False, block_bytes=20_000), expected)
    assert remove_repeated_bytes(nothing).count() == 0


def test_repeated_passages(docs, nothing):
    seen, expected = set(), []
    for number, text in sorted(((r[0], r[1] or "") for r in sample()), key=lambda r: (r[0] is not None, r)):
        own = WORD.findall(text)
        gone = [False] * len(own)
        for k in range(len(own) - 19):
            window = tuple(own[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(own, gone, strict=True) if not g)
        expected.append((number, len(own), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    same(remove_repeated_passages(docs, with_text=False, block_bytes=20_000), expected)
    assert remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("task_shingles", [near.TASK_SHINGLES, 500])
def test_near_duplicates(spark, nothing, monkeypatch, task_shingles):
    monkeypatch.setattr(near, "TASK_SHINGLES", task_shingles)
    rows = [(r[0], r[1]) for r in sample()[:-1]]
    center = words(9, 120)
    for k in range(40):  # copies that differ from the center by a word, and from each other by two
        copy = list(center)
        copy[3 * k] = f"new{k}"
        rows.append((100 + k, " ".join(copy)))
    sets = []
    for _, text in rows:
        own = WORD.findall((text or "").lower())
        sets.append({tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and rows[a][0] is not None and rows[b][0] is not None and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root = [root[b] if x == root[a] else x for x in root]
    least = {r: min((rows[k][0] for k in range(len(rows)) if root[k] == r and rows[k][0] is not None), default=None) for r in root}
    expected = [(rows[k][0], len(sets[k]), least[root[k]], rows[k][0] is None or rows[k][0] == least[root[k]]) for k in range(len(rows))]
    same(near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")), expected)
    assert near.near_duplicates(nothing).count() == 0


def test_benchmark_overlap(spark, docs, nothing):
    passage = " ".join(words(2, 60)[20:35])
    items = spark.createDataFrame([(1, passage.upper()), (2, "one"), (3, None), (4, "..."), (1, "wörds Ünïcode")], "item_id long, text string")
    found = {(r.doc_id, r.n_words): (r.n_hit, r.items) for r in benchmark_overlap(docs, items).collect()}
    assert found[3, 60] == (15, ["1"]) and found[10, 1] == (1, ["2"]) and found[7, 0] == (0, []) and found[0, 300] == (0, [])
    assert found[14, 120][0] == 118
    assert benchmark_overlap(docs, items, part_bytes=20).drop("items").exceptAll(benchmark_overlap(docs, items).drop("items")).isEmpty()
    clean = without_benchmark_text(docs, items)
    assert clean.schema == docs.schema and clean.count() == sum(not n for n, _ in ((r.n_hit, 0) for r in benchmark_overlap(docs, items).collect()))
    assert benchmark_overlap(nothing, items).count() == 0 and benchmark_overlap(docs, items.limit(0)).where("contaminated").count() == 0


def test_token_files_round_trip(spark, docs, nothing):
    from tokenizers import Tokenizer

    model = queries.word_tokenizer()
    tokenizer = Tokenizer.from_str(model)
    odd = ["it's, 'quoted' x.y,z 12.5%", "<|endoftext|>a", "é. «bon» a×b naïve…. ,́x", "Σας. 中文。ok! a\x1cb"]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame([(50 + k, t) for k, t in enumerate(odd)], "doc_id long, text string"))
    for apart in (True, False):
        folder = tempfile.mkdtemp(prefix="tokens-") + "/files"
        write_tokens(texts, folder, model, end_id=1, words_apart=apart)
        stored = sorted(checksums(read_tokens(spark, folder)).collect(), key=lambda r: r.start)
        assert all(a.start + a.n_tokens == b.start and (a.doc_id is None or a.doc_id <= b.doc_id) for a, b in zip(stored, stored[1:]))
        ids = lambda t: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in stored) == Counter((r.doc_id, len(ids(r.text)), zlib.crc32(ids(r.text))) for r in texts.collect())
    write_tokens(nothing, folder + "-empty", model, end_id=1)
    assert read_tokens(spark, folder + "-empty").count() == 0


def test_source_mix(spark, docs, nothing):
    many = spark.createDataFrame([(k, " ".join(["w"] * (1 + k % 97)), "abc"[k % 3] if k % 10 else None) for k in range(6000)], "doc_id long, text string, source string")
    mixed = mix_sources(many, block_rows=500).toPandas()
    for _, own in mixed.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) < 0.01 * own["target"].iloc[0]
    assert abs(mixed.groupby("source", dropna=False)["target"].first().sum() / mixed["size"].sum() - 1.5) < 1e-9 and set(mixed["copies"]) <= {0, 1, 2}
    same(mix_sources(docs), [tuple(r) for r in mix_sources(docs.repartition(7)).collect()])
    assert mix_sources(docs).count() == docs.count() and mix_sources(nothing).count() == 0


def test_toxicity(spark, docs, nothing):
    insults = ["idiot", "moron", "scum"]
    rows = [(k, " ".join(words(k, 30, 60) + ([insults[k % 3]] if k % 4 == 0 else []) + (["muslim"] if k % 8 == 0 else []))) for k in range(1600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(1200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = fit_toxicity(texts, labels)
    scores = {r.doc_id: r.score for r in score_toxicity(texts, model).collect()}
    caught = [scores[k] >= 0.7 for k in range(1200, 1600)]
    assert sum(caught[::4]) >= 95 and sum(caught) == sum(caught[::4])
    neutral = spark.createDataFrame([(1, "a muslim neighbour"), (2, "a christian neighbour")], "doc_id long, text string")
    free = fit_toxicity(texts, labels, fairness=0.0)
    gap = lambda m: abs(np.subtract(*[np.log(r.score / (1 - r.score)) for r in score_toxicity(neutral, m).orderBy("doc_id").collect()]))
    assert gap(model) < 0.5 * gap(free)
    assert without_toxic(docs, model).count() == docs.count() and score_toxicity(nothing, model).count() == 0
    assert fit_toxicity(texts, labels.limit(0)).scores(texts.limit(1).toArrow()["text"].combine_chunks()) < 0.7


def test_personal_data(spark, nothing):
    # Made-up addresses and numbers; 4111... is a well-known test card number.
    text = "Write to a.b@mail.example.org. or x@y@z.de, from 10.0.0.255 not 300.1.1.1; card 4111 1111-1111 1111, call +49 (30) 1234567."
    rows = [(1, text), (2, None), (3, ""), (4, "7" * 5000 + "@")] + [(10 + k, f"agent orchid lives at spy@home.example today {k}") for k in range(5)]
    rows += [(100 + k, f"today agent number {k} lives at home") for k in range(50)]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = [(k, text[int(a) : int(b)]) for k, a, b in (x.split(":") for x in found[1].spans.split(","))]
    assert spans == [("email", "a.b@mail.example.org"), ("email", "y@z.de"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"), ("phone", "+49 (30) 1234567")]
    assert found[2].spans == found[4].spans == "" and found[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert mask_spans(rows[4][1], found[10].spans) == "agent [term] lives at [email] today 0"
    assert find_personal_data(nothing).count() == 0


def test_words_that_disclose_from_afar(spark):
    # A made-up address; the word stands far from it, and once without it.
    rows = [(k, f"é orchid a b c d e f g h spy@home.example {k} orchid") for k in range(5)] + [(5, "an orchid, or an orchid here"), (6, None)]
    rows += [(100 + k, f"é an a b c d e f g h or here {k}") for k in range(60)]
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == "email:25:41,term:2:8,term:44:50" and found[5] == "term:17:23"
    assert not any(found[k] for k in found if k > 5)


def test_nearest_vectors(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(3000, 16)).astype(np.float32)
    vectors[5:40] = vectors[0]  # ties
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16), (0, vectors[0].tolist())]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0")).toPandas()
    scores = np.einsum("qd,vd->qv", vectors[::20].astype(float), vectors.astype(float))
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :20]
    true = {(20 * q, int(v)) for q, own in enumerate(best) for v in own}
    assert len(true & set(zip(found.query_id, found.vec_id, strict=True))) >= 0.9 * len(true)
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist() == best[0].tolist()
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_nearest_vectors_in_many_lists(spark):
    vectors = np.random.default_rng(2).normal(size=(6000, 48)).astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), list_rows=8).toPandas()  # 750 lists
    scores = vectors[::20].astype(float) @ vectors.T.astype(float)
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    true = {(20 * q, int(v)) for q, own in enumerate(np.argsort(-scores, axis=1)[:, :20]) for v in own}
    assert len(true & set(zip(found.query_id, found.vec_id, strict=True))) >= 0.9 * len(true)


def test_page_text(spark):
    menu = "<nav><ul><li>Home<li>News</ul></nav><header>Site name</header>"
    body = "<p>First paragraph, with some text &amp; marks.<p>Second   one, which is <b>longer</b> than<br>the first.</p><div class='ad'>Buy now, buy a lot, today.</div><p>End.</p>"
    want = "Title\nFirst paragraph, with some text & marks.\nSecond one, which is longer than the first.\nEnd."
    comments = "<section id=comments><p>I disagree, and strongly so, with all of it.</p></section><footer>Imprint</footer>"
    for open_, close in (("<article>", "</article>"), ("<div class='content'>", "</div>")):
        assert main_text(f"<html><script>var a='<p>x</p>';</script><body>{menu}{open_}<h1>Title</h1>{body}{close}{comments}") == want
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p>é &lt;"), (3, "u", "<p>é &lt;"), (4, "u", "<nav>only</nav><")], "page_id long, url string, html string")
    same(extract_pages(pages), [(1, "u", "", 0), (2, None, "", 0), (3, "u", "é <", 3), (3, "u", "é <", 3), (4, "u", "<", 1)])


def test_page_text_beside_the_longest_part():
    long = "".join(f"<p>Paragraph {k} is long, has marks, and says what the others say, more or less.</p>" for k in range(9))
    short = "<p>The second part is short, has marks, and says something else.</p>"
    lines = re.findall("<p>(.*?)</p>", long)
    end = re.findall("<p>(.*?)</p>", short)
    menu = "<div><a href=/>Home</a></div>"
    assert main_text(f"<body>{menu}<h1>Title</h1><p>A lead.</p><div>{long}</div>").split("\n") == ["Title", "A lead.", *lines]
    assert main_text(f"<body>{menu}<div><h1>Title</h1></div><div>By A. Writer</div><div>{long}</div>").split("\n") == ["Title", "By A. Writer", *lines]
    assert main_text(f"<body>{menu}<div><section>{long}</section><section>{short}</section></div>").split("\n") == lines + end
    assert main_text(f"<body><article>{long}</article><article>{short}</article>").split("\n") == lines + end


@pytest.mark.parametrize(
    "mark", ["class='content no-sidebar'", "class='elementor-widget'", 'style="overflow: hidden"', "class='widget'", 'title="a class=ad b"', "id=main-menu data-x='hidden'"]
)
def test_page_text_in_wrappers(mark):
    lines = [f"Paragraph {k} is long, has marks, and says what the others say." for k in range(6)]
    aside = "<div class='ad-slot top'>Buy now, buy a lot, today.</div><div class='site-footer'>All rights, and so on.</div>"
    talk = "<div class='comments-area'>" + "<p>I disagree, and strongly so, with all of it.</p>" * 20 + "</div>"
    body = "".join(f"<p>{x}</p>" for x in lines)
    assert main_text(f"<body><div {mark}>{body}{aside}</div>{aside}").split("\n") == lines
    assert main_text(f"<body><article>{body[: body.index('<p>', 1)]}<div {mark}>{body[body.index('<p>', 1) :]}</div></article>").split("\n") == lines
    assert main_text(f"<body><div {mark}>{body}{talk}</div>{aside}").split("\n") == lines


def test_pipeline_stages(spark):
    root = data_dir("odd")
    docs, sizes = spark.read.parquet(f"{root}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        folder = tempfile.mkdtemp(prefix="stage-") + "/docs"
        result = stage(spark, docs, root)
        assert k == len(corpus_pipeline.STAGES) - 1 or result.columns == docs.columns
        result.write.parquet(folder)
        docs = spark.read.parquet(folder)
        sizes.append(docs.count())
    assert 1000 > sizes[0] > sizes[1] > sizes[2] > 0 and sizes[3] == sizes[4]
