"""Jobs over the stored tables ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``.

Each takes a session and the folder of the tables, applies one operator of this package
with its production settings to a whole table, and returns a digest of what it did.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import toxicity
from vitrine.llm.benchmark_overlap import benchmark_overlap
from vitrine.llm.byte_repeats import remove_repeated_bytes
from vitrine.llm.near_duplicates import near_duplicates
from vitrine.llm.page_text import extract_pages
from vitrine.llm.personal_data import find_personal_data
from vitrine.llm.source_mix import mix_sources
from vitrine.llm.token_store import checksums, read_tokens, small_transfers, write_tokens
from vitrine.llm.vector_search import nearest_vectors
from vitrine.llm.word_repeats import remove_repeated_passages
from vitrine.session import new_run_dir
from vitrine.sources.tables import read_table

#: Texts that score as much or more count as toxic.
TOXIC_SCORE = 0.7


def word_tokenizer() -> str:
    """The tokenizer with word ends in the folder that TOKENIZER_DIR names; it drops white space."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def tokenize(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the texts' tokens to a new shared folder and return what is read back."""
    folder = new_run_dir(spark, "tokens")
    write_tokens(docs, folder, word_tokenizer(), end_id=1, words_apart=True)
    return read_tokens(spark, folder)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, from the written files."""
    folder = new_run_dir(spark, "token-checks")
    tokens = tokenize(spark, read_table(spark, root, "documents"))
    with small_transfers(spark):
        checksums(tokens).write.parquet(folder)
    return spark.read.parquet(folder)


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without byte strings of 400 that occur more than once."""
    return remove_repeated_bytes(read_table(spark, root, "documents"), with_text=False)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in each document."""
    return find_personal_data(read_table(spark, root, "documents"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near duplicates."""
    return near_duplicates(read_table(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def _held_out():
    """A third of the documents, by a hash of their ids, is kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, root, "labels").where(~_held_out())
    return toxicity.fit_toxicity(read_table(spark, root, "documents"), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, and whether its label was out of the model's reach."""
    scored = toxicity.score_toxicity(read_table(spark, root, "documents"), toxicity_model(spark, root))
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return extract_pages(read_table(spark, root, "pages"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document comes from benchmark items."""
    return benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document enters a mix of sources with target weights."""
    return mix_sources(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    return remove_repeated_passages(read_table(spark, root, "documents"), with_text=False)
